"""Tests for repeated span removal, checked against a brute-force index of all byte windows."""

import hashlib
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapetalk.llm import queries, repeated_spans
from tapetalk.llm.kernels.multikey import multikey_quicksort
from tapetalk.llm.kernels.suffixes import WindowLayout
from tapetalk.llm.repeated_spans import remove_repeated_spans
from tests.llm import plain
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.parallel import parametrize_concurrently


def make_two_letter_docs() -> list:
    rng = random.Random(1)
    return [
        (n, "".join(rng.choices("aaaaab", k=rng.randrange(400)))) for n in range(60)
    ]


def make_shared_passage_docs() -> list:
    return [
        (
            n,
            f"{plain.generate_text(n, n % 7)} {plain.generate_text(-1, 30)[n % 40 :]} {plain.generate_text(n, 9)}",
        )
        for n in range(400)
    ]


CASES = {
    "odd_rows": (plain.make_edge_case_docs(), {}),
    "no_rows": ([], {}),
    "ties_among_small_buckets": (
        make_two_letter_docs(),
        {"min_bytes": 24, "bucket_suffixes": 128},
    ),
    "short_windows": (
        make_two_letter_docs(),
        {"min_bytes": 13, "bucket_suffixes": 2000},
    ),
    "a_passage_across_buckets": (
        make_shared_passage_docs(),
        {"bucket_suffixes": 200, "buckets_per_pass": 12},
    ),
    "long_windows": (make_shared_passage_docs(), {"min_bytes": 150}),
}


@parametrize_concurrently(CASES)
def test_repeated_spans_match_brute_force(name, spark):
    docs, options = CASES[name]
    result_df = remove_repeated_spans(
        plain.table(spark, docs, clashing=True), **options
    )
    assert_same_rows(
        result_df, plain.find_repeated_spans(docs, options.get("min_bytes", 50))
    )


def test_50_byte_threshold_is_exact_across_chunk_boundaries(spark, monkeypatch):
    monkeypatch.setattr(repeated_spans, "STRETCH_BYTES", 37)
    text = "".join(map(chr, range(40, 120)))
    docs = [
        (1, text),
        (2, f"~{text[5:55]}~"),
        (3, text[9:58]),
        (4, text[:30]),
        (5, text[30:60]),
        (6, "}" * 200),
    ]
    result_df = remove_repeated_spans(plain.table(spark, docs)).select("doc_id", "kept")
    assert_same_rows(
        result_df, [(n, b"~~" if n == 2 else text.encode()) for n, text in docs]
    )


def test_query_reports_digests_of_deduplicated_text(spark, sample_dir):
    docs = collect_rows(
        pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    )
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in plain.find_repeated_spans(
            docs, 50
        )
    ]
    assert_same_rows(queries.repeated_spans(spark, sample_dir), expected)


def test_rejects_zero_min_bytes(spark):
    with pytest.raises(ValueError, match="min_bytes"):
        remove_repeated_spans(plain.table(spark, []), min_bytes=0)


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 0, 0, 255]), min_size=16, max_size=16), max_size=40
    )
)
def test_multikey_quicksort_sorts_lexicographically(rows):
    strings = np.array(rows, np.uint8).reshape(-1, 16)
    assert strings[multikey_quicksort(strings)].tolist() == sorted(rows)


def test_anchors_are_sparse_and_cover_each_window_once():
    data = np.frombuffer(plain.generate_text(1, 20_000).encode(), np.uint8)
    positions, min_offsets, max_offsets = WindowLayout(50).anchors(
        data, np.array([len(data)])
    )
    window_starts = [
        position - offset
        for position, low, high in zip(positions, min_offsets, max_offsets, strict=True)
        for offset in range(high, low - 1, -1)
    ]
    assert window_starts == list(range(len(data) - 49))
    assert len(positions) < len(data) / 15
