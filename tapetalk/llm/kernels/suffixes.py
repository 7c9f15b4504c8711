"""Sparse suffix array for finding every duplicate window of a given length.

Each window has an *anchor*: the start position of its ``lead``-byte substring with the smallest hash (a
minimizer; Roberts et al., 2004). Equal windows have their anchors at the same offset, and adjacent
windows usually share one. Only the suffixes that start at anchors therefore need sorting, each stored
with its context: the surrounding bytes that its windows cover.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tapetalk.llm.kernels.arrays import (
    MIX_A,
    MIX_B,
    sliding_uint64_view,
    hash_uint64,
    lengths_to_offsets,
    zero_pad,
    concat_ranges,
    find_runs,
)
from tapetalk.llm.kernels.multikey import common_prefix_lengths, multikey_quicksort

# A suffix starts at ``position`` in its document; its windows start ``near`` to ``far`` bytes earlier.
SUFFIX_DTYPE = np.dtype(
    [
        ("place", "<i8"),
        ("variant", "<i8"),
        ("position", "<i4"),
        ("near", "u1"),
        ("far", "u1"),
    ]
)
MAX_REACH = 63
SCAN_BYTES = 1 << 15
POSITION_MASK = np.uint64(2 * SCAN_BYTES - 1)


@dataclass(frozen=True)
class WindowLayout:
    """Anchor and context layout for windows of ``length`` bytes."""

    length: int

    @property
    def lead(self) -> int:
        """Length in bytes of the prefix of a suffix that is contained in all of its windows."""
        return max(min(self.length, 16), self.length - MAX_REACH)

    @property
    def reach(self) -> int:
        """Maximum distance in bytes from the start of a window to its anchor."""
        return self.length - self.lead

    def anchors(
        self, data: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return ``position, near, far`` for the anchors in ``data``, skipping windows that cross any of ``ends``."""
        num_windows = max(len(data) - self.length + 1, 0)
        window_anchors = np.empty(num_windows, np.int32)
        for chunk_start in range(0, num_windows, SCAN_BYTES):
            chunk = data[chunk_start : chunk_start + SCAN_BYTES + self.length - 1]
            window_anchors[chunk_start : chunk_start + SCAN_BYTES] = (
                self._least_leads(chunk) + chunk_start
            )
        crossing_counts = np.minimum(np.diff(ends, prepend=0), self.length - 1)
        crossing_windows = concat_ranges(ends - crossing_counts, crossing_counts)
        window_anchors[crossing_windows[crossing_windows < num_windows]] = -1
        starts, sizes = find_runs(window_anchors)
        starts, sizes = (
            starts[window_anchors[starts] >= 0],
            sizes[window_anchors[starts] >= 0],
        )
        positions = window_anchors[starts].astype(np.int64)
        return positions, positions - (starts + sizes - 1), positions - starts

    def sort_keys(
        self, data: np.ndarray, positions: np.ndarray, salts: np.ndarray
    ) -> np.ndarray:
        """Build binary keys that sort suffixes by prefix, salted to spread out equal prefixes."""
        prefixes = sliding_window_view(zero_pad(data, 0, self.lead), self.lead)[
            positions
        ]
        keys = np.hstack(
            [
                prefixes,
                hash_uint64(salts.astype(np.uint64)).view(np.uint8).reshape(-1, 8),
            ]
        )
        return keys.view(f"S{self.lead + 8}").ravel()

    def context_sizes(self, suffixes: np.ndarray) -> np.ndarray:
        """Return the number of bytes covered by the windows of each suffix."""
        return suffixes["far"].astype(np.int64) - suffixes["near"] + self.length

    def _least_leads(self, data: np.ndarray) -> np.ndarray:
        num_prefixes = len(data) - self.lead + 1
        words = sliding_uint64_view(zero_pad(data, 0, 8)).copy()
        hashes = np.zeros(num_prefixes, np.uint64)
        for offset in range(0, self.lead, 8):
            hashes += words[offset : offset + num_prefixes] << np.uint64(
                8 * max(offset + 8 - self.lead, 0)
            )
            hashes *= MIX_A
            hashes ^= hashes >> np.uint64(32)
        hashes = (hashes * MIX_B & ~POSITION_MASK) | np.arange(
            num_prefixes, dtype=np.uint64
        )
        covered = 1
        while covered <= self.reach:
            step = min(covered, self.reach + 1 - covered)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered = covered + step
        return (hashes & POSITION_MASK).astype(np.int32)


def pack(
    layout: WindowLayout, suffixes: np.ndarray, data: np.ndarray, positions: np.ndarray
) -> tuple[bytes, bytes]:
    """Compress the fields and context bytes of the suffixes at ``positions`` in ``data`` for the shuffle."""
    width = layout.length + layout.reach
    is_covered = np.arange(width) < layout.context_sizes(suffixes)[:, None]
    contexts = sliding_window_view(data, width)[positions - suffixes["far"]][is_covered]
    byte_planes = suffixes.view(np.uint8).reshape(-1, SUFFIX_DTYPE.itemsize).T.tobytes()
    return pa.compress(byte_planes, "zstd", asbytes=True), pa.compress(
        contexts, "zstd", asbytes=True
    )


def unpack_suffixes(
    layout: WindowLayout, count: int, fields: bytes, contexts: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Decompress a packed block into its suffixes and their concatenated context bytes."""
    byte_planes = np.frombuffer(
        pa.decompress(fields, count * SUFFIX_DTYPE.itemsize, "zstd"), np.uint8
    )
    suffixes = (
        byte_planes.reshape(SUFFIX_DTYPE.itemsize, count)
        .T.copy()
        .view(SUFFIX_DTYPE)
        .ravel()
    )
    size = int(layout.context_sizes(suffixes).sum())
    return suffixes, np.frombuffer(
        pa.decompress(contexts, size, "zstd", asbytes=True), np.uint8
    )


class SuffixBucket:
    """The sorted suffixes in the key range between two splitters.

    Only match candidates are retained: suffixes that share their ``lead``-byte prefix with an adjacent
    suffix or with a splitter, in which case the match may be in another bucket.
    """

    def __init__(
        self,
        layout: WindowLayout,
        suffixes: np.ndarray,
        contexts: np.ndarray,
        splitters: np.ndarray,
    ):
        self.windows = layout
        width = -(-layout.length // 8) * 8
        self.data = zero_pad(contexts, width, width)
        anchors = (
            width
            + lengths_to_offsets(layout.context_sizes(suffixes))[:-1]
            + suffixes["far"]
        )
        strings = sliding_window_view(self.data, width)[anchors]
        order = multikey_quicksort(strings)
        strings = strings[order]
        forward_lcp = common_prefix_lengths(strings)

        prefix_dtype = f"S{layout.lead}"
        on_boundary = np.isin(
            strings.view(f"S{width}").ravel().astype(prefix_dtype),
            splitters.astype(prefix_dtype),
        )
        matches_previous = forward_lcp >= layout.lead
        is_candidate = (
            matches_previous | np.append(matches_previous[1:], False) | on_boundary
        )
        self.suffixes = suffixes[order[is_candidate]]
        self.anchors = anchors[order[is_candidate]]
        self.ahead = forward_lcp[is_candidate]
        self.on_boundary = on_boundary[is_candidate]

    def equal_windows(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each distance before the anchor, the suffix rows with a window there, and a duplicate mask.

        Two windows are equal if the longest common prefixes (LCP) forward and backward from their anchors
        cover the whole window. A window is a duplicate if an equal one occurs in an earlier document.
        """
        backward_order, backward_lcp = self._backward_order()
        backward_rank = np.argsort(backward_order)
        doc_keys, near, far = (
            self.suffixes[field].copy() for field in ("place", "near", "far")
        )
        for distance in range(self.windows.reach + 1):
            rows = np.flatnonzero((near <= distance) & (distance <= far))
            if not len(rows):
                continue
            forward_groups = np.cumsum(self.ahead < self.windows.length - distance)[
                rows
            ]
            backward_groups = np.cumsum(backward_lcp < distance)[backward_rank[rows]]
            window_keys = forward_groups * (len(doc_keys) + 1) + backward_groups
            order = np.argsort(window_keys)
            starts, sizes = find_runs(window_keys[order])
            window_docs = doc_keys[rows[order]]
            yield distance, rows[order], window_docs > np.repeat(
                np.minimum.reduceat(window_docs, starts), sizes
            )

    def window_bytes(self, rows: np.ndarray, distances: np.ndarray) -> np.ndarray:
        """Return the windows that start ``distances`` bytes before the suffixes in ``rows``."""
        return sliding_window_view(self.data, self.windows.length)[
            self.anchors[rows] - distances
        ]

    def _backward_order(self) -> tuple[np.ndarray, np.ndarray]:
        width = self.windows.reach // 8 * 8 + 8
        strings = np.ascontiguousarray(
            sliding_window_view(self.data, width)[self.anchors - width][:, ::-1]
        )
        order = multikey_quicksort(strings)
        return order, common_prefix_lengths(strings[order])
