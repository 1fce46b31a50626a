"""A small byte-level convolutional network for text classification, implemented in NumPy.

Each text is split into overlapping chunks, which pass through a convolution, global max pooling and
a hidden layer. The chunk logits are averaged to give one probability per text.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from farfield.llm.arrays import (
    ArrowColumn,
    lengths_to_offsets,
    from_binary,
    row_sums,
    ragged_indices,
)

CHUNK_BYTES = 256
FILTER_BYTES = 6
STRIDE = CHUNK_BYTES - 2 * FILTER_BYTES
NUM_FILTERS = 16
HIDDEN_UNITS = 16
# Pads texts shorter than a chunk. This byte never occurs in valid UTF-8.
PADDING = 0xFF
INFERENCE_BATCH_CHUNKS = 32

BATCH_TEXTS = 48
BATCH_CHUNKS = 2
LEARNING_RATE = 0.02
# Adam's decay rates for the first and second moments of the gradient (beta1 and beta2).
MOMENTUM, SCALING = 0.9, 0.99


def chunk_texts(texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one chunk per row, and each text's row offsets. A text's last chunk aligns with its end."""
    data, offsets = from_binary(texts)
    lengths = np.diff(offsets)
    last_start = np.maximum(lengths - CHUNK_BYTES, 0)
    chunk_counts = -(-last_start // STRIDE) + 1
    text_indices, chunk_indices = ragged_indices(chunk_counts)
    starts = offsets[text_indices] + np.minimum(
        chunk_indices * STRIDE, last_start[text_indices]
    )
    chunks = sliding_window_view(np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES)[starts]
    chunks[np.arange(CHUNK_BYTES) >= lengths[text_indices, None]] = PADDING
    return chunks, lengths_to_offsets(chunk_counts)


class ByteNetwork(NamedTuple):
    """Network parameters. ``filters[tap, byte]`` holds every filter's weight for that byte at that kernel position."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, texts: ArrowColumn) -> np.ndarray:
        chunks, offsets = chunk_texts(texts)
        logits = np.einsum(
            "ch,h->c", self._activations(self._maxima(chunks)), self.output
        )
        return _sigmoid(row_sums(logits, offsets) / np.diff(offsets) + self.output_bias)

    def _maxima(self, chunks: np.ndarray) -> np.ndarray:
        """Apply the convolution and max pooling. Precomputed byte-pair tables halve the number of lookups."""
        pair_tables = (
            self.filters[::2, :, None] + self.filters[1::2, None, :]
        ).reshape(-1, 256 * 256, NUM_FILTERS)
        pooled = np.empty((len(chunks), NUM_FILTERS))
        num_windows = CHUNK_BYTES - FILTER_BYTES + 1
        for start in range(0, len(chunks), INFERENCE_BATCH_CHUNKS):
            columns = chunks[start : start + INFERENCE_BATCH_CHUNKS].T.astype(
                np.intp, order="C"
            )
            byte_pairs = columns[:-1] << 8 | columns[1:]
            feature_maps = pair_tables[0].take(byte_pairs[:num_windows], axis=0)
            for tap in range(2, FILTER_BYTES, 2):
                feature_maps += pair_tables[tap // 2].take(
                    byte_pairs[tap : tap + num_windows], axis=0
                )
            pooled[start : start + INFERENCE_BATCH_CHUNKS] = feature_maps.max(axis=0)
        return pooled

    def _activations(self, pooled: np.ndarray) -> np.ndarray:
        return np.tanh(np.einsum("cf,fh->ch", pooled, self.hidden) + self.hidden_bias)

    def gradient(self, chunks: np.ndarray, labels: np.ndarray) -> "ByteNetwork":
        """Return the gradient of the mean cross-entropy. Each text must have the same number of consecutive chunks."""
        windows = sliding_window_view(
            chunks.T.astype(np.intp, order="C"), FILTER_BYTES, axis=0
        )
        feature_maps = sum(
            self.filters[tap].take(windows[..., tap], axis=0)
            for tap in range(FILTER_BYTES)
        )
        pooled = feature_maps.max(axis=0)
        argmax_windows = windows[
            (feature_maps == pooled).argmax(axis=0), np.arange(len(chunks))[:, None]
        ]
        activations = self._activations(pooled)
        logits = (activations @ self.output).reshape(len(labels), -1).mean(
            axis=1
        ) + self.output_bias

        grad_logits = np.repeat(
            _sigmoid(logits) - labels, len(chunks) // len(labels)
        ) / len(chunks)
        grad_hidden = np.outer(grad_logits, self.output) * (1 - activations**2)
        grad_filters = np.zeros_like(self.filters)
        weight_indices = (
            np.arange(FILTER_BYTES),
            argmax_windows,
            np.arange(NUM_FILTERS)[:, None],
        )
        np.add.at(
            grad_filters,
            weight_indices,
            (grad_hidden @ self.hidden.T).astype(grad_filters.dtype)[..., None],
        )
        return ByteNetwork(
            grad_filters,
            pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            grad_logits @ activations,
            grad_logits.sum(),
        )


def train(
    chunks: np.ndarray, offsets: np.ndarray, labels: np.ndarray, steps: int, seed: int
) -> ByteNetwork:
    """Train with Adam on random chunks of random texts. If a class is missing, predict the smoothed class prior."""
    rng = np.random.default_rng(seed)
    network = ByteNetwork(
        filters=rng.normal(0, 0.05, (FILTER_BYTES, 256, NUM_FILTERS)).astype(
            np.float32
        ),
        hidden=rng.normal(0, NUM_FILTERS**-0.5, (NUM_FILTERS, HIDDEN_UNITS)),
        hidden_bias=np.zeros(HIDDEN_UNITS),
        output=np.zeros(HIDDEN_UNITS),
        output_bias=np.log([(labels.sum() + 1) / (len(labels) - labels.sum() + 1)]),
    )
    if len(np.unique(labels)) < 2:
        return network
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        text_indices = rng.integers(len(labels), size=BATCH_TEXTS)
        chunk_indices = rng.integers(
            offsets[text_indices].repeat(BATCH_CHUNKS),
            offsets[text_indices + 1].repeat(BATCH_CHUNKS),
        )
        step_size = (
            LEARNING_RATE
            * (1 - (step - 1) / steps)
            * (1 - SCALING**step) ** 0.5
            / (1 - MOMENTUM**step)
        )
        grads = network.gradient(chunks[chunk_indices], labels[text_indices])
        for weights, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments, strict=True
        ):
            first_moment += (1 - MOMENTUM) * (grad - first_moment)
            second_moment += (1 - SCALING) * (grad**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-4)
    return network


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
