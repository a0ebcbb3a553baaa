"""Row counts per pair of candidate splits (cuts), enough to fit a depth-2 tree with L1 loss.

The L1 gradient depends only on whether a row is overpredicted. A new tree flips that for only a
few rows, so the counts are updated incrementally from those rows instead of being recomputed.
"""

from collections.abc import Iterable

import numpy as np

from foldwright.learning.binned import (
    NUM_BYTE_CODES,
    Bins,
    Block,
    TransitionTable,
    Tree,
)

# The cost per row is quadratic in the number of cuts; above this, one scan per level is cheaper.
MAX_PAIRED_CUTS = 256
# Batch size for each matrix product, small enough for float32 counts to be exact.
ROWS_PER_PRODUCT = 2_048


def pair_changes(
    blocks: Iterable[Block], bins: Bins, newest: Tree, is_first: bool
) -> np.ndarray:
    """Compute the deltas that the ``newest`` tree causes in the statistics of each pair of cuts.

    Each entry covers the rows to the left of both cuts and is a complex number: the real part is
    the row count and the imaginary part is the residual sum. All rows are counted for the first
    tree. The last row and column represent a sentinel cut that sends every row left.
    """
    cut_bytes, goes_right = bins.sides()
    transitions = TransitionTable(newest, cut_bytes, goes_right)
    size = len(cut_bytes) + 1
    order = np.argsort(cut_bytes, kind="stable")
    left_masks = [~goes_right[cut_bytes == byte_idx] for byte_idx in range(bins.width)]
    left_masks[-1] = np.vstack([left_masks[-1], np.ones(NUM_BYTE_CODES, bool)])
    left_masks = [np.ascontiguousarray(mask.T, np.float32) for mask in left_masks]

    def accumulate_counts(counts: np.ndarray, codes: np.ndarray) -> None:
        for start in range(0, codes.shape[1], ROWS_PER_PRODUCT):
            batch = codes[:, start : start + ROWS_PER_PRODUCT]
            goes_left = np.hstack(
                [
                    mask.take(byte_codes, axis=0)
                    for mask, byte_codes in zip(left_masks, batch)
                ]
            )
            counts += goes_left.T @ goes_left

    over_counts, under_counts = np.zeros((2, size, size))
    for block in blocks:
        overpredicted = block.labels < block.margins + newest.values.take(
            transitions.ends(block.codes)
        )
        changed = np.flatnonzero(
            is_first | (overpredicted != (block.labels < block.margins))
        )
        accumulate_counts(
            over_counts, block.codes.take(changed[overpredicted[changed]], axis=1)
        )
        accumulate_counts(
            under_counts, block.codes.take(changed[~overpredicted[changed]], axis=1)
        )
    deltas = (
        under_counts + over_counts + 1j * (under_counts - over_counts)
        if is_first
        else 2j * (under_counts - over_counts)
    )
    inverse_order = [*np.argsort(order), -1]
    return deltas[np.ix_(inverse_order, inverse_order)]


def paired_sums(pairs: np.ndarray, tree: Tree, first: int) -> np.ndarray:
    """Compute ``level_sums`` for the root or its children from the accumulated ``pair_changes``."""
    root, left = pairs[-1], pairs[tree.cuts[0]]
    node_sums = np.array([left, root - left] if first else [root])
    # Every residual is 1 or -1, so the sum of squares equals the row count.
    return np.column_stack([node_sums, node_sums[:, -1].real])
