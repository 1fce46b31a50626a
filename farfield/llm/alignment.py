"""Smith-Waterman local alignment of word sequences, vectorized over a batch of pairs."""

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1
# Each DP cell packs its score into the high 32 bits and its alignment start into the low 32 bits.
SCORE_SCALE = 1 << 32


def align(
    items: np.ndarray, passages: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the best alignment score and its start and end offsets in the passage, for each pair of rows.

    Ties resolve to the latest start. Passages may be padded with a value that appears in no item.
    """
    initial_row = np.arange(passages.shape[1] + 1)
    cumulative_gap_penalty = initial_row * GAP * SCORE_SCALE
    dp_row = np.tile(initial_row, (len(passages), 1))
    best_cells = dp_row.copy()
    for words in items.T:
        diagonal = dp_row[:, :-1] + np.where(
            passages == words[:, None], MATCH * SCORE_SCALE, MISMATCH * SCORE_SCALE
        )
        dp_row = np.maximum(dp_row + GAP * SCORE_SCALE, initial_row)
        np.maximum(dp_row[:, 1:], diagonal, out=dp_row[:, 1:])
        dp_row = (
            np.maximum.accumulate(dp_row - cumulative_gap_penalty, axis=1)
            + cumulative_gap_penalty
        )
        np.maximum(best_cells, dp_row, out=best_cells)
    return *np.divmod(best_cells.max(axis=1), SCORE_SCALE), best_cells.argmax(axis=1)
