"""A hierarchical index for Hamming search (Tang et al., *Efficient Processing of Hamming-Distance-Based
Similarity-Search Queries over MapReduce*, EDBT 2015).

Fingerprints that are adjacent in Gray code order share many bits. Each node stores the bits common to all
fingerprints in its subtree, excluding those stored by its ancestors. A search accumulates Hamming distance
as it descends and prunes a subtree as soon as the distance exceeds the limit.
"""

from collections.abc import Iterator

import numpy as np

from tapetalk.llm.kernels.arrays import find_runs

FANOUT = 4
MAX_FRONTIER = 1 << 15


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each 64-bit code in the reflected Gray code sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


class GrayIndex:
    """A tree of masked bit patterns over unsigned fingerprints sorted by group and Gray rank."""

    def __init__(self, fingerprints: np.ndarray, groups: np.ndarray):
        order = np.lexsort((gray_rank(fingerprints), groups))
        self.fingerprints = fingerprints[order]
        starts, sizes = find_runs(groups[order])
        self.group_ends = np.repeat(starts + sizes, sizes)

        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        and_bits = or_bits = self.fingerprints
        while len(and_bits) > 1:
            pattern = and_bits
            common_mask = ~(and_bits ^ or_bits)
            child_starts = np.arange(0, len(pattern), FANOUT)
            and_bits = np.bitwise_and.reduceat(and_bits, child_starts)
            or_bits = np.bitwise_or.reduceat(or_bits, child_starts)
            self.levels.append(
                (
                    common_mask & np.repeat(and_bits ^ or_bits, FANOUT)[: len(pattern)],
                    pattern,
                )
            )
        self.levels.append((~(and_bits ^ or_bits), and_bits))

    def near_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of all same-group pairs within Hamming distance ``max_distance``, in bounded batches."""
        count = len(self.fingerprints)
        stack = [
            (
                len(self.levels) - 1,
                np.arange(count),
                np.zeros(count, np.int64),
                np.zeros(count, np.uint8),
            )
        ]
        while stack:
            level, *frontier = stack.pop()
            if len(frontier[0]) > MAX_FRONTIER:
                stack.append((level, *(column[MAX_FRONTIER:] for column in frontier)))
            query, node, distance = (column[:MAX_FRONTIER] for column in frontier)
            mask, pattern = self.levels[level]
            distance = distance + np.bitwise_count(
                (self.fingerprints[query] ^ pattern[node]) & mask[node]
            )
            query, node, distance = (
                column[distance <= max_distance] for column in (query, node, distance)
            )
            if level == 0:
                yield query[node > query], node[node > query]
            elif len(query):
                # Only visit subtrees with fingerprints that follow the query within its group.
                child = FANOUT * node[:, None] + np.arange(FANOUT)
                width = FANOUT ** (level - 1)
                has_candidates = np.maximum(
                    child * width, query[:, None] + 1
                ) < np.minimum((child + 1) * width, self.group_ends[query, None])
                parent = np.nonzero(has_candidates)[0]
                stack.append(
                    (level - 1, query[parent], child[has_candidates], distance[parent])
                )

    def spanning_links(self, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
        """Return at most one edge per fingerprint, preserving the connected components of the near-pair graph."""
        unique_fingerprints, inverse = np.unique(self.fingerprints, return_inverse=True)
        roots = np.arange(len(unique_fingerprints))
        for left, right in self.near_pairs(max_distance):
            left = roots[inverse[left]]
            right = roots[inverse[right]]
            while (left != right).any():
                np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
                while (roots[roots] != roots).any():
                    roots = roots[roots]
                left, right = roots[left], roots[right]
        is_non_root = roots != np.arange(len(unique_fingerprints))
        return unique_fingerprints[is_non_root], unique_fingerprints[roots[is_non_root]]
