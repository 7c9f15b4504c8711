"""A MinHash index for finding short items contained in long texts.

Jaccard similarity is uninformative when one set is a thousand times larger than the other. Instead, each
item is sketched by its ``k`` smallest shingle hashes, and the fraction found in a text estimates containment.
Items are partitioned by size, and each partition's ``k`` exceeds the number of missing shingles allowed for
any of its items. A matching text therefore always contains enough of the sketch: there are no false negatives.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tapetalk.llm.kernels.arrays import (
    MIX_A,
    sliding_uint64_view,
    hash_uint64,
    lengths_to_offsets,
    zero_pad,
    concat_ranges,
)

SPARE_HASHES = 3
# Maps every non-alphanumeric ASCII character to a space.
ASCII_SEPARATOR_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)
NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7f\pL\pN\pM]"


def normalize_texts(texts: pa.Array) -> list[bytes]:
    """Lowercase each text and replace everything except letters, digits and combining marks with spaces."""
    lowercased = pc.utf8_lower(
        pc.replace_substring_regex(texts, NON_ASCII_SEPARATOR_PATTERN, " ")
    )
    return [
        text.translate(ASCII_SEPARATOR_TABLE)
        for text in lowercased.cast(pa.large_binary()).to_pylist()
    ]


def iter_shingles(text: bytes, width: int) -> Iterator[tuple[bytes, ...]]:
    """Iterate over the ``width``-word shingles of a normalized text. A shorter text forms a single shingle."""
    words = text.split()
    return zip(*(words[n:] for n in range(min(width, len(words)))), strict=False)


def hash_shingles(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every shingle in the normalized ``texts``."""
    data = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
    is_space = data == ord(" ")
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    # Hash only each word's length and its first and last eight bytes; matches are verified on whole words.
    view = sliding_uint64_view(zero_pad(data, 8, 8))
    excess_bits = (8 * np.maximum(8 - (ends - starts), 0)).astype(np.uint64)
    word_hashes = hash_uint64(
        hash_uint64(view[starts + 8] << excess_bits)
        + (view[ends] >> excess_bits)
        + (ends - starts).astype(np.uint64)
    )

    word_offsets = np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in texts])
    )
    word_counts = np.diff(word_offsets)
    padded = np.zeros(len(word_hashes) + (width - 1) * (len(texts) + 1), np.uint64)
    padded_starts = word_offsets[:-1] + (width - 1) * np.arange(len(texts))
    padded[concat_ranges(padded_starts, word_counts)] = word_hashes
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for n in range(width):
        hashes += padded[n : n + len(hashes)]
        hashes *= MIX_A
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    return (
        np.repeat(np.arange(len(texts)), shingle_counts),
        hashes[concat_ranges(padded_starts, shingle_counts)],
    )


@dataclass(frozen=True)
class SizePartition:
    """Sketches of similarly sized items, stored as sorted ``hashes`` with a parallel array of item indices."""

    hashes: np.ndarray
    items: np.ndarray

    def hits(
        self, text_ids: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the text and item indices for each sketch hash found in a text, ignoring repeats within the text."""
        in_range = np.flatnonzero(hashes <= self.hashes[-1])
        starts = np.searchsorted(self.hashes, hashes[in_range])
        is_match = self.hashes[starts] == hashes[in_range]
        text_ids, starts = np.divmod(
            np.unique(
                text_ids[in_range[is_match]] * len(self.hashes) + starts[is_match]
            ),
            len(self.hashes),
        )
        counts = np.searchsorted(self.hashes, self.hashes[starts], "right") - starts
        return np.repeat(text_ids, counts), self.items[concat_ranges(starts, counts)]


class ContainmentIndex:
    """Finds the ``items`` that have at least a ``threshold`` fraction of their distinct shingles in a text."""

    def __init__(self, items: list[bytes], width: int, threshold: float):
        self.items = items
        self.width = width
        self.threshold = Fraction(str(threshold))
        self.needed_hits = np.ones(len(items), np.int64)
        item_ids, hashes = hash_shingles(items, width)
        sketches_by_size = defaultdict(list)
        for item_id, item_hashes in enumerate(
            np.split(hashes, np.searchsorted(item_ids, np.arange(1, len(items))))
        ):
            if len(item_hashes):
                num_shingles = len(set(iter_shingles(items[item_id], width)))
                size_bound = 1 << (num_shingles - 1).bit_length()
                sketch = np.unique(item_hashes)[
                    : self._may_lack(size_bound) + SPARE_HASHES
                ]
                self.needed_hits[item_id] = max(
                    len(sketch) - self._may_lack(num_shingles), 1
                )
                sketches_by_size[size_bound].append(
                    (sketch, np.full(len(sketch), item_id))
                )
        self.partitions = []
        for sketches in sketches_by_size.values():
            hashes, sketch_item_ids = map(np.concatenate, zip(*sketches, strict=True))
            order = np.argsort(hashes)
            self.partitions.append(SizePartition(hashes[order], sketch_item_ids[order]))

    def search(self, texts: list[bytes]) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(text index, item index, shared shingle count, item shingle count)`` per match. Counts are exact."""
        current_text_id, text_shingles = None, set()
        for text_id, item_id in self._candidates(texts):
            if text_id != current_text_id:
                current_text_id = text_id
                text_shingles = set(iter_shingles(texts[text_id], self.width))
            item_shingles = set(iter_shingles(self.items[item_id], self.width))
            if (num_missing := len(item_shingles - text_shingles)) <= self._may_lack(
                len(item_shingles)
            ):
                yield text_id, item_id, len(item_shingles) - num_missing, len(
                    item_shingles
                )

    def _candidates(self, texts: list[bytes]) -> list[tuple[int, int]]:
        hashed_shingles, candidates = hash_shingles(texts, self.width), []
        for partition in self.partitions:
            text_ids, item_ids = partition.hits(*hashed_shingles)
            pair_keys, hit_counts = np.unique(
                text_ids * len(self.items) + item_ids, return_counts=True
            )
            candidates += pair_keys[
                hit_counts >= self.needed_hits[pair_keys % len(self.items)]
            ].tolist()
        return [divmod(pair_key, len(self.items)) for pair_key in sorted(candidates)]

    def _may_lack(self, num_shingles: int) -> int:
        return num_shingles - math.ceil(self.threshold * num_shingles)
