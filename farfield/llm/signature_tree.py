"""Exact Jaccard similarity join of two bounded collections of sets, by dual traversal of signature trees.

Each leaf encodes one set as a bitmap, with a bit for each token that could be in an intersection. An
internal node stores the OR of its children's bitmaps and their size range. A node pair is expanded only
if its shared bits could give its smallest sets enough overlap. This test is exact at the leaves.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from farfield.llm.arrays import factorize, ragged_indices

FANOUT = 4
BITMAP_WORDS_PER_BATCH = 1 << 20


class TokenSets(NamedTuple):
    """Ragged ``tokens`` with offsets ``bounds``. Tokens unique to one set may be omitted but still count in ``sizes``."""

    tokens: np.ndarray
    bounds: np.ndarray
    sizes: np.ndarray


class _Level(NamedTuple):
    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> "_Level":
        group_starts = np.arange(0, len(self.bitmaps), FANOUT)
        return _Level(
            np.bitwise_or.reduceat(self.bitmaps, group_starts),
            np.minimum.reduceat(self.smallest, group_starts),
            np.maximum.reduceat(self.largest, group_starts),
        )


def similar_pairs_within(sets: TokenSets, threshold: Fraction) -> Iterator[np.ndarray]:
    """Yield batches of row pairs ``i < j`` with Jaccard similarity of at least ``threshold``."""
    codes = factorize(sets.tokens)[1]
    leaves = _build_leaves(sets, codes, np.bincount(codes) > 1)
    return (
        pairs[pairs[:, 0] < pairs[:, 1]]
        for pairs in _traverse(leaves, leaves, threshold)
    )


def similar_pairs_between(
    left: TokenSets, right: TokenSets, threshold: Fraction
) -> Iterator[np.ndarray]:
    """Yield batches of (left, right) row pairs with Jaccard similarity of at least ``threshold``."""
    tokens, codes = factorize(np.concatenate([left.tokens, right.tokens]))
    left_codes, right_codes = np.split(codes, [len(left.tokens)])
    is_shared = (np.bincount(left_codes, minlength=len(tokens)) > 0) & (
        np.bincount(right_codes, minlength=len(tokens)) > 0
    )
    return _traverse(
        _build_leaves(left, left_codes, is_shared),
        _build_leaves(right, right_codes, is_shared),
        threshold,
    )


def _build_leaves(sets: TokenSets, codes: np.ndarray, is_shared: np.ndarray) -> _Level:
    keep_mask = is_shared[codes]
    rows = ragged_indices(np.diff(sets.bounds))[0][keep_mask]
    bits = (np.cumsum(is_shared) - 1)[codes[keep_mask]]
    bitmaps = np.zeros(
        (len(sets.sizes), np.count_nonzero(is_shared) // 64 + 1), np.uint64
    )
    np.add.at(
        bitmaps.ravel(),
        rows * bitmaps.shape[1] + (bits >> 6),
        np.uint64(1) << (bits & 63).view(np.uint64),
    )
    return _Level(bitmaps, sets.sizes, sets.sizes)


def _traverse(left: _Level, right: _Level, threshold: Fraction) -> Iterator[np.ndarray]:
    """Traverse both trees depth-first, processing node pairs in bounded batches."""
    is_self_join = left is right
    levels = [(left, right)]
    while any(len(side.bitmaps) > FANOUT for side in levels[-1]):
        levels.append(tuple(side.parents() for side in levels[-1]))
    child_offsets = np.indices((FANOUT, FANOUT)).reshape(2, -1).T
    batch_size = max(
        1, BITMAP_WORDS_PER_BATCH // (left.bitmaps.shape[1] + 8) // len(child_offsets)
    )
    numerator, denominator = threshold.as_integer_ratio()

    stack = [(len(levels) - 1, np.zeros((1, 2), np.int64))]
    while stack:
        height, parents = stack.pop()
        left_level, right_level = levels[height]
        pairs = (parents[:, None] * FANOUT + child_offsets).reshape(-1, 2)
        i, j = pairs.T
        pairs = pairs[
            (i < len(left_level.bitmaps))
            & (j < len(right_level.bitmaps))
            & ((i <= j) | (not is_self_join))
        ]
        i, j = pairs.T
        overlap = np.bitwise_count(left_level.bitmaps[i] & right_level.bitmaps[j]).sum(
            axis=1, dtype=np.int64
        )
        overlap = np.minimum(
            overlap, np.minimum(left_level.largest[i], right_level.largest[j])
        )
        union = (
            np.maximum(left_level.smallest[i], overlap)
            + np.maximum(right_level.smallest[j], overlap)
            - overlap
        )
        pairs = pairs[denominator * overlap >= numerator * union]
        if height:
            stack += [
                (height - 1, pairs[start : start + batch_size])
                for start in range(0, len(pairs), batch_size)
            ]
        else:
            yield pairs
