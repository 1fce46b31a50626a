"""Split batches of texts into 64-bit word hashes without allocating a Python object per word."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farfield.llm.arrays import (
    GOLDEN_GAMMA,
    ArrowColumn,
    lengths_to_offsets,
    sliding_uint64,
    from_binary,
    row_sums,
    mix64,
    slices_by_weight,
    ragged_indices,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE = ord(" ")
# Maps A-Z to a-z and all ASCII whitespace to a space.
LOWER_CASE_TABLE = bytes(
    SPACE if 0x09 <= byte <= 0x0D else byte for byte in range(256)
).lower()
SLICE_BYTES = 2 << 20
ROW_BYTES = 32


class Words(NamedTuple):
    """Word hashes and positions for a batch of texts.

    ``hashes`` is a ragged array with per-text offsets in ``bounds``. ``starts`` and ``ends`` are byte
    offsets into the concatenated texts.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def text_slices(texts: ArrowColumn, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return row slices sized so that their intermediate arrays fit in task memory. Texts are never split."""
    return slices_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy() + ROW_BYTES, max_bytes
    )


def split_batches_by_text_size(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split record batches into smaller ones based on the byte size of the ``text`` column."""
    return (batch[rows] for batch in batches for rows in text_slices(batch["text"]))


def lower_case_words(texts: ArrowColumn) -> Words:
    """Lowercase A-Z and split on ASCII whitespace."""
    data, offsets = from_binary(texts)
    return split_on_spaces(data.tobytes().translate(LOWER_CASE_TABLE), offsets)


def split_on_spaces(data: bytes, offsets: np.ndarray) -> Words:
    in_word = np.frombuffer(data, np.uint8) != SPACE
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word > continues_word[:-1])
    ends = np.flatnonzero(in_word > continues_word[1:]) + 1
    return Words(
        _hash_spans(data, starts, ends - starts),
        np.searchsorted(starts, offsets),
        starts,
        ends,
    )


def _hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    windows = sliding_uint64(data)

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        surplus_bits = (64 - 8 * np.minimum(remaining, 8)).view(np.uint64)
        return mix64(
            mix64(windows[positions] << surplus_bits)
            + remaining.view(np.uint64) * GOLDEN_GAMMA
        )

    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_spans] - 1) // 8
    rows, chunk_indices = ragged_indices(extra_chunks)
    spans = long_spans[rows]
    offsets = 8 * chunk_indices + 8
    hashes[long_spans] += row_sums(
        hash_chunks(starts[spans] + offsets, lengths[spans] - offsets),
        lengths_to_offsets(extra_chunks),
    )
    return hashes


def ngram_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``size``-word n-grams and their per-text offsets.

    A text with fewer than ``size`` words produces a single hash, or none if it has no words.
    """
    counts = np.diff(words.bounds)
    remaining = np.repeat(words.bounds[1:], counts) - np.arange(len(words.hashes))
    hashes = words.hashes.copy()
    for step in range(1, size):
        np.copyto(
            hashes[:-step],
            hashes[:-step] * GOLDEN_GAMMA + words.hashes[step:],
            where=remaining[:-step] > step,
        )
    is_ngram_start = remaining >= size
    is_ngram_start[words.bounds[:-1][counts > 0]] = True
    return mix64(hashes[is_ngram_start]), lengths_to_offsets(
        np.maximum(counts - size + 1, counts > 0)
    )
