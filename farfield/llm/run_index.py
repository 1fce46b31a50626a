"""Run-length Burrows-Wheeler transform (BWT) index for streaming matching statistics over bounded-size text.

The index stores one entry per BWT run, with the suffix array sampled at both run boundaries
(Gagie, Navarro and Prezza, 2018). Matching statistics follow Boucher et al. (2021). Many small
collections share one set of arrays, and matching is vectorized across their patterns.
"""

from dataclasses import dataclass

import numpy as np

from farfield.llm.arrays import is_run_start, stable_argsort

END_OF_COLLECTION = 0
END_OF_STRING = 1
FIRST_BYTE = 2
SYMBOL_BITS = 9
SEED_SYMBOLS = 3


@dataclass(frozen=True)
class StringBatch:
    """Byte strings stored as rows of a padded matrix, with their lengths and collection IDs."""

    matrix: np.ndarray
    lengths: np.ndarray
    collections: np.ndarray


class RunIndex:
    """Run-length BWT index of ``strings``, whose collections must be numbered from 0 in ascending order."""

    def __init__(self, strings: StringBatch):
        self.text, collection_ids = _concatenate(strings)
        suffixes = _suffix_array(self.text, collection_ids)
        bwt = collection_ids << SYMBOL_BITS | self.text[suffixes - 1]
        self.starts = np.flatnonzero(is_run_start(bwt))
        self.lengths = np.diff(self.starts, append=len(bwt))
        self.heads = bwt[self.starts]
        self.first_samples = suffixes[self.starts]
        self.last_samples = suffixes[self.starts + self.lengths - 1]

        self.by_symbol = stable_argsort(self.heads)
        self.symbol_keys = self.heads[self.by_symbol] * len(self.heads) + self.by_symbol
        self.mapped_starts = np.empty_like(self.starts)
        self.mapped_starts[self.by_symbol] = (
            np.cumsum(self.lengths[self.by_symbol]) - self.lengths[self.by_symbol]
        )

    def matching_statistics(self, patterns: StringBatch) -> np.ndarray:
        """Return the length of the longest match in each pattern's collection, starting at each pattern byte."""
        collection_tags = patterns.collections << SYMBOL_BITS
        run = np.searchsorted(self.heads >> SYMBOL_BITS, patterns.collections)
        row = self.starts[run]
        position = self.first_samples[run]
        match_length = np.zeros(len(collection_tags), np.int64)
        statistics = np.zeros(patterns.matrix.shape, np.int32, order="F")
        for column in reversed(range(patterns.lengths.max(initial=0))):
            active = np.flatnonzero(patterns.lengths > column)
            symbol = (
                collection_tags[active] + patterns.matrix[active, column] + FIRST_BYTE
            )
            run = np.searchsorted(self.starts, row[active], "right") - 1
            if len(mismatches := np.flatnonzero(self.heads[run] != symbol)):
                pattern_ids = active[mismatches]
                (
                    run[mismatches],
                    row[pattern_ids],
                    position[pattern_ids],
                    match_length[pattern_ids],
                ) = self._nearest_run_end(
                    run[mismatches],
                    symbol[mismatches],
                    position[pattern_ids],
                    match_length[pattern_ids],
                )
                found = self.heads[run] == symbol
                active, run = active[found], run[found]
            row[active] += self.mapped_starts[run] - self.starts[run]
            position[active] -= 1
            match_length[active] += 1
            statistics[:, column] = match_length
        return statistics

    def _nearest_run_end(
        self,
        run: np.ndarray,
        symbol: np.ndarray,
        position: np.ndarray,
        match_length: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Move to the previous or next run of ``symbol``, whichever preserves the longer match.

        Returns the run, row, text position and match length. The length is 0 if no such run exists.
        """
        insertion_idx = np.searchsorted(
            self.symbol_keys, symbol * len(self.heads) + run
        )
        prev_run = self.by_symbol.take(insertion_idx - 1, mode="clip")
        next_run = self.by_symbol.take(insertion_idx, mode="clip")
        prev_lcp, next_lcp = (
            self._common(
                position,
                samples[runs],
                np.where(self.heads[runs] == symbol, match_length, -1),
            )
            for runs, samples in [
                (prev_run, self.last_samples),
                (next_run, self.first_samples),
            ]
        )
        use_prev = prev_lcp > next_lcp
        run = np.where(use_prev, prev_run, np.where(next_lcp >= 0, next_run, run))
        row = self.starts[run] + use_prev * (self.lengths[run] - 1)
        position = np.where(use_prev, self.last_samples[run], self.first_samples[run])
        return run, row, position, np.maximum(np.maximum(prev_lcp, next_lcp), 0)

    def _common(
        self, left: np.ndarray, right: np.ndarray, max_length: np.ndarray
    ) -> np.ndarray:
        """Return the longest common prefix (LCP) length of each pair of suffixes, capped at ``max_length``."""
        lcp, active, stride = (
            np.minimum(max_length, 0),
            np.flatnonzero(max_length > 0),
            2,
        )
        while len(active):
            offsets = lcp[active, None] + np.arange(stride)
            left_symbols, right_symbols = (
                self.text.take(side[active, None] + offsets, mode="clip")
                for side in (left, right)
            )
            n_matched = np.logical_and.accumulate(
                left_symbols == right_symbols, axis=1
            ).sum(axis=1)
            lcp[active] += n_matched
            active, stride = (
                active[(n_matched == stride) & (lcp[active] < max_length[active])],
                4 * stride,
            )
        return np.minimum(lcp, max_length)


def _concatenate(strings: StringBatch) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the strings with terminators, returning the text and the collection ID of each position."""
    count, width = strings.matrix.shape
    symbols = np.full((count, width + 1), FIRST_BYTE, np.int16)
    symbols[:, :width] += strings.matrix
    is_collection_end = np.roll(is_run_start(strings.collections), -1)
    symbols[np.arange(count), strings.lengths] = np.where(
        is_collection_end, END_OF_COLLECTION, END_OF_STRING
    )
    valid_mask = np.arange(width + 1) <= strings.lengths[:, None]
    return symbols[valid_mask], np.repeat(strings.collections, strings.lengths + 1)


def _suffix_array(text: np.ndarray, collection_ids: np.ndarray) -> np.ndarray:
    """Sort the suffixes of each collection by prefix doubling. Each round sorts only those still tied."""
    size = len(text)
    padded = np.pad(text, (0, SEED_SYMBOLS))
    keys = collection_ids
    for step in range(SEED_SYMBOLS):
        keys = keys << SYMBOL_BITS | padded[step : step + size]
    suffixes = np.arange(size)
    tied = np.arange(size)
    ranks = np.empty(size, np.int64)
    depth = SEED_SYMBOLS
    while len(tied):
        order = stable_argsort(keys)
        suffixes[tied] = reordered = suffixes[tied][order]
        is_group_start = is_run_start(keys[order])
        ranks[reordered] = np.maximum.accumulate(tied * is_group_start)
        still_tied = ~(is_group_start & np.roll(is_group_start, -1))
        tied = tied[still_tied]
        reordered = reordered[still_tied]
        keys = ranks[reordered] * size + ranks[reordered + depth]
        depth = 2 * depth
    return suffixes
