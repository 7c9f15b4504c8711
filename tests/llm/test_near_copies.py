"""Tests for SimHash near-duplicate detection, checked against brute-force pairwise Hamming distances."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from tapetalk.llm import queries
from tapetalk.llm.kernels.gray_index import GrayIndex, gray_rank
from tapetalk.llm.near_copies import (
    build_block_masks,
    drop_near_duplicates,
    group_near_duplicates,
    build_fingerprint_edges,
)
from tests.llm import plain
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.parallel import parametrize_concurrently


def generate_similar_fingerprints(count: int) -> list[int]:
    """Generate fingerprints by flipping up to six bits of an earlier one, producing chains, dense clusters and near misses."""
    rng = random.Random(4)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    return sorted(set(fingerprints))


EDITED_DOCS = [
    (n, f"{plain.generate_text(n % 5, 400)} {plain.generate_text(n, n % 30)}")
    for n in range(120)
]
SHORT_DOCS = [
    (200, "One"),
    (201, "ONE"),
    (202, "É"),
    (203, "é"),
    (204, "a\vb c"),
    (205, "a\xa0b c"),
    (206, "a b a b a b"),
]
CASES = {
    "odd_rows": plain.make_edge_case_docs() + SHORT_DOCS,
    "no_rows": [],
    "edited_copies": EDITED_DOCS,
}


@parametrize_concurrently(CASES)
def test_near_duplicate_groups_match_brute_force(name, spark):
    rows = collect_rows(
        group_near_duplicates(plain.table(spark, CASES[name], clashing=True))
    )
    assert_same_rows(
        [
            (n, fingerprint % 2**64, component_id)
            for n, fingerprint, component_id in rows
        ],
        plain.find_near_duplicates(CASES[name]),
    )


@pytest.mark.parametrize("cell_rows", [40, 10_000])
def test_splitting_skewed_keys_preserves_connected_components(strained, cell_rows):
    fingerprints = generate_similar_fingerprints(400)
    fingerprints_df = strained.createDataFrame(
        [(bits - (bits >> 63 << 64),) for bits in fingerprints], "fingerprint long"
    ).coalesce(2)
    edges = {
        frozenset(node % 2**64 for node in edge)
        for edge in build_fingerprint_edges(fingerprints_df, 4, cell_rows).collect()
    }
    components = plain.find_connected_components(
        fingerprints, lambda a, b: {a, b} in edges
    )
    assert components == plain.find_connected_components(
        fingerprints, lambda a, b: (a ^ b).bit_count() <= 4
    )


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    text = plain.generate_text(1, 3000)
    docs = [
        (2, text),
        (2, text),
        (5, None),
        (2, "other"),
        (3, f"{text} more"),
        (None, text),
        (6, " "),
    ]
    deduplicated_df = drop_near_duplicates(plain.table(spark, docs, clashing=True))
    assert_same_rows(deduplicated_df, plain.table(spark, docs[1:4], clashing=True))


def test_query_groups_near_duplicates_in_sample_data(spark, sample_dir):
    docs = collect_rows(
        pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    )
    expected = [
        (n, f"{fingerprint:016x}", component_id)
        for n, fingerprint, component_id in plain.find_near_duplicates(docs)
    ]
    assert_same_rows(queries.near_copies(spark, sample_dir), expected)


def test_adjacent_gray_codes_differ_by_one_bit():
    codes = np.arange(1024, dtype=np.uint64)
    sorted_codes = codes[np.argsort(gray_rank(codes))]
    assert (np.bitwise_count(sorted_codes[1:] ^ sorted_codes[:-1]) == 1).all()


@pytest.mark.parametrize("count", [2, 5, 17, 1500])
def test_gray_index_pairs_match_brute_force(count):
    fingerprints = np.array(generate_similar_fingerprints(count), np.uint64)
    index = GrayIndex(fingerprints, np.zeros(len(fingerprints), int))
    pairs = sorted(
        pair for batch in index.near_pairs(4) for pair in np.transpose(batch).tolist()
    )
    distances = np.bitwise_count(index.fingerprints[:, None] ^ index.fingerprints)
    assert pairs == np.argwhere(np.triu(distances <= 4, 1)).tolist()


@pytest.mark.parametrize(
    ("count", "tables"), [(10**5, 5), (10**8, 15), (3 * 10**10, 35)]
)
def test_block_masks_scale_with_corpus_size_without_false_negatives(count, tables):
    masks = build_block_masks(count, 4)
    rng = random.Random(5)
    assert len(masks) == tables
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(flipped_bits & mask == 0 for mask in masks)
