"""Multikey quicksort (Bentley and Sedgewick, 1997), vectorized across all active partitions."""

import numpy as np


def multikey_quicksort(strings: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a byte matrix. Its width must be a multiple of eight.

    Each partition is split three ways around a random eight-byte pivot. Only rows equal to the
    pivot advance to their next eight bytes, so a common prefix is never compared twice.
    """
    symbols = np.ascontiguousarray(strings).view(">u8")
    num_rows, width = symbols.shape
    ranks = np.empty(num_rows, np.int64)
    rows = np.random.default_rng(0).permutation(num_rows)
    keys = symbols[rows, 0].astype(np.uint64)
    partition_ids = np.zeros(num_rows, np.int64)
    starts = np.zeros(1, np.int64)
    depths = np.zeros(1, np.int64)
    while len(rows):
        pivots = np.empty(len(starts), np.uint64)
        pivots[partition_ids] = keys
        row_pivots = pivots[partition_ids]
        child_ids = 3 * partition_ids + (
            (keys > row_pivots).view(np.int8) + (keys >= row_pivots).view(np.int8)
        )
        sizes = np.bincount(child_ids, minlength=3 * len(starts))
        starts = np.repeat(starts, 3)
        depths = np.repeat(depths, 3)
        starts[1::3] += sizes[::3]
        starts[2::3] += sizes[::3] + sizes[1::3]
        depths[1::3] += 1

        is_active = (sizes > 1) & (depths < width)
        unsorted = is_active[child_ids]
        finished = np.flatnonzero(~unsorted)
        to_advance = np.flatnonzero(unsorted & (keys == row_pivots))
        ranks[rows[finished]] = starts[child_ids[finished]]
        keys[to_advance] = symbols[rows[to_advance], depths[child_ids[to_advance]]]
        rows = rows[unsorted]
        keys = keys[unsorted]
        partition_ids = (np.cumsum(is_active) - 1)[child_ids[unsorted]]
        starts = starts[is_active]
        depths = depths[is_active]
    return np.argsort(ranks)


def common_prefix_lengths(strings: np.ndarray) -> np.ndarray:
    """Return each row's longest common prefix (LCP) length with the previous row, in bytes; 0 for the first row."""
    is_mismatch = np.ones((len(strings), strings.shape[1] + 1), bool)
    np.not_equal(strings[1:], strings[:-1], out=is_mismatch[1:, :-1])
    return is_mismatch.argmax(axis=1)
