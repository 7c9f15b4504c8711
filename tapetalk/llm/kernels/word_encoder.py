"""Encode a text column to token ids, tokenizing each distinct word only once.

A byte-level BPE tokenizer never merges across pre-token boundaries. A text can therefore be split at any
guaranteed pre-token boundary, and the concatenated ids of the parts equal the ids of the whole text.
"""

import codecs
import json
import string
from collections.abc import Iterator
from itertools import chain, pairwise
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tapetalk.llm.kernels.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    iter_chunk_slices,
    concat_ranges,
)

# Every non-ASCII whitespace character starts with one of these bytes in UTF-8.
WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
# A run of Latin, Greek or Cyrillic letters with an optional leading space is a single pre-token.
SINGLE_PRETOKEN_PATTERN = r"^ ?[^\PL\x{530}-\x{10FFFF}]+$"
# Byte-level vocabularies map printable bytes to themselves and the rest to consecutive code points from U+0100.
NON_PRINTABLE_BYTES = [*range(33), *range(127, 161), 173]
BYTE_CHARACTERS = "".join(
    chr(256 + NON_PRINTABLE_BYTES.index(byte) if byte in NON_PRINTABLE_BYTES else byte)
    for byte in range(256)
)
CUT_BEFORE, CUT_BETWEEN = 1, 2
SCAN_BYTES = 1 << 18
ENCODE_BYTES = 1 << 12
OUTPUT_BYTES = 1 << 20


def get_token_id_dtype(tokenizer_json: str) -> np.dtype:
    """Return little-endian uint16 if it fits every token id of the tokenizer, otherwise uint32."""
    return np.dtype(
        "<u2"
        if max(Tokenizer.from_str(tokenizer_json).get_vocab().values()) < 1 << 16
        else "<u4"
    )


class WordEncoder:
    """Encoder that produces the same ids as the tokenizer in ``tokenizer_json``, without adding special tokens."""

    def __init__(self, tokenizer_json: str, dtype: np.dtype):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.dtype = dtype
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.cut_rules = _build_split_rules(json.loads(tokenizer_json))

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield the row slice, concatenated token ids and per-row token offsets for each chunk of ``texts``."""
        data, offsets = get_bytes_and_offsets(texts)
        split_offsets = self._cuts(data, offsets)
        words = to_binary_array(data, split_offsets).dictionary_encode()
        ids, starts, sizes = self._encode_distinct(words.dictionary.cast(pa.string()))
        word_indices = words.indices.to_numpy()
        word_offsets = np.searchsorted(split_offsets, offsets)
        for rows in iter_chunk_slices(offsets, OUTPUT_BYTES):
            bounds = word_offsets[rows.start : rows.stop + 1]
            chunk_indices = word_indices[bounds[0] : bounds[-1]]
            lengths = sizes[chunk_indices]
            yield rows, ids[
                concat_ranges(starts[chunk_indices], lengths)
            ], lengths_to_offsets(lengths)[bounds - bounds[0]]

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        for start in range(0, len(data), SCAN_BYTES):
            chunk = data[start : start + SCAN_BYTES + 1]
            flags = self.cut_rules.ravel()[
                (chunk[:-1].astype(np.uint16) << 8) | chunk[1:]
            ]
            is_boundary[start : start + len(flags)] |= flags & CUT_BEFORE > 0
            is_boundary[start + 1 : start + 1 + len(flags)] |= flags & CUT_BETWEEN > 0
        # The byte after the end of a text belongs to the next text, so ignore splits derived from that pair.
        is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary).astype(np.int32)

    def _encode_distinct(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all words, with each word's start offset and token count."""
        is_pretoken = (
            pc.match_substring_regex(words, SINGLE_PRETOKEN_PATTERN).to_numpy(
                zero_copy_only=False
            )
            & self.cut_rules.any()
        )
        ids, sizes = [np.zeros(0, self.dtype)], []
        for encode, mask in (
            (self._encode_texts, ~is_pretoken),
            (self._encode_pieces, is_pretoken),
        ):
            subset = words.filter(mask)
            for rows in iter_chunk_slices(
                get_bytes_and_offsets(subset)[1], ENCODE_BYTES
            ):
                encoded, lengths = encode(subset[rows])
                ids.append(np.fromiter(encoded, self.dtype))
                sizes += lengths
        inverse_order = np.argsort(np.argsort(is_pretoken, kind="stable"))
        return (
            np.concatenate(ids),
            lengths_to_offsets(sizes)[inverse_order].astype(np.int32),
            np.array(sizes, np.int32)[inverse_order],
        )

    def _encode_texts(self, texts: pa.Array) -> tuple[Iterator[int], Iterator[int]]:
        encoded = [
            encoding.ids
            for encoding in self.tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
        ]
        return chain.from_iterable(encoded), map(len, encoded)

    def _encode_pieces(
        self, pretokens: pa.Array
    ) -> tuple[Iterator[int], Iterator[int]]:
        """Encode single pre-tokens directly with the tokenizer's model, which is more than twice as fast."""
        data, offsets = get_bytes_and_offsets(pretokens)
        byte_chars, _ = codecs.charmap_decode(data, "strict", BYTE_CHARACTERS)
        tokenize = self.tokenizer.model.tokenize
        encoded = [
            tokenize(byte_chars[start:end]) for start, end in pairwise(offsets.tolist())
        ]
        return map(attrgetter("id"), chain.from_iterable(encoded)), map(len, encoded)


def _build_split_rules(config: dict) -> np.ndarray:
    """Build a lookup table of split flags for adjacent byte pairs. Unsupported tokenizers get no splits."""
    rules = np.zeros((256, 256), np.uint8)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens") or []
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    is_context_sensitive = any(
        token["lstrip"] or token["rstrip"] or token["single_word"]
        for token in added_tokens
    )
    matches_in_words = any(
        token["content"] == " " or token["content"].removeprefix(" ").isalpha()
        for token in added_tokens
    )
    if (
        not is_byte_level
        or pre_tokenizer["add_prefix_space"]
        or config.get("normalizer")
        or is_context_sensitive
        or matches_in_words
    ):
        return rules
    non_whitespace = [
        byte for byte in range(ord("!"), 256) if byte not in WHITESPACE_LEAD_BYTES
    ]
    rules[ord(" "), non_whitespace], rules[ord("\n"), non_whitespace] = (
        CUT_BEFORE,
        CUT_BEFORE | CUT_BETWEEN,
    )
    rules[
        np.ix_(list(string.ascii_letters.encode()), list(string.punctuation.encode()))
    ] = CUT_BETWEEN
    for token in added_tokens:
        content = np.frombuffer(token["content"].encode(), np.uint8)
        rules[content[:-1], content[1:]] = rules[:, content[0]] = rules[
            content[-1], :
        ] = 0
    return rules
