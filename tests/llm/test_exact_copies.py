"""Tests for exact deduplication, checked against Python and SQL reference implementations."""

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tapetalk.llm import queries, snapshots
from tapetalk.llm.exact_copies import (
    drop_exact_duplicates,
    find_first_occurrences,
    group_exact_duplicates,
)
from tapetalk.llm.kernels.binary_fuse import BinaryFuseFilter
from tapetalk.llm.snapshots import Snapshot
from tests.llm import plain
from tests.support.compare import assert_same_rows
from tests.support.parallel import parametrize_concurrently

WHITESPACE_SEPARATORS = [
    character * count for character in " \t\n\v\f\r\xa0" for count in range(4)
]
WHITESPACE_VARIANT_DOCS = [
    (
        n,
        plain.generate_text(n % 40 if n % 3 else 0, 12).replace(
            " ", WHITESPACE_SEPARATORS[n % len(WHITESPACE_SEPARATORS)]
        ),
    )
    for n in range(300)
]
CASES = {
    "odd_rows": (plain.make_edge_case_docs(), 2),
    "no_rows": ([], 2),
    "one_batch": (WHITESPACE_VARIANT_DOCS, 1),
    "three_batches": (WHITESPACE_VARIANT_DOCS, 3),
}


@parametrize_concurrently(CASES)
def test_duplicate_groups_match_python_reference(name, strained):
    docs, num_batches = CASES[name]
    assert_same_rows(
        group_exact_duplicates(plain.table(strained, docs, clashing=True), num_batches),
        plain.find_exact_duplicates(docs),
    )


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    docs = [
        (3, "ab"),
        (2, "a b"),
        (4, "a\tb"),
        (5, "é"),
        (5, "é"),
        (5, "e"),
        (None, None),
        (None, None),
    ]
    deduplicated_df = drop_exact_duplicates(plain.table(spark, docs, clashing=True))
    expected_df = plain.table(
        spark, [(2, "a b"), (5, "é"), (5, "e"), (None, None)], clashing=True
    )
    assert deduplicated_df.columns == expected_df.columns
    assert_same_rows(deduplicated_df, expected_df)


def test_resolves_hash_collisions_by_comparing_bytes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        Snapshot, "digest", staticmethod(lambda sha256: F.xxhash64(sha256) % 3)
    )
    monkeypatch.setattr(snapshots, "KEYS_PER_TASK", 2)
    Snapshot.write(
        plain.table(spark, [(n, f"text {n}") for n in range(30)]), f"{tmp_path}/old"
    )
    batch = [(n, f"text{n - 100}") for n in range(120, 140)] + [
        (200, "text 25"),
        (201, "text 35"),
    ]
    new_snapshot = Snapshot.write(plain.table(spark, batch), f"{tmp_path}/new")
    result_df = find_first_occurrences(
        new_snapshot, [Snapshot.open(spark, f"{tmp_path}/old")]
    ).select("best.doc_id", "copies", "origin")
    singleton_rows = [
        (n, 1, int(n >= 130)) for n in range(120, 140) if n not in (125, 135)
    ]
    assert_same_rows(result_df, [*singleton_rows, (200, 2, 0), (201, 2, 1)])


def test_snapshot_filters_unknown_digests_and_rejects_overwrite(strained, tmp_path):
    docs_df = plain.table(strained, [(n, f"text {n}") for n in range(500)])
    snapshot = Snapshot.write(docs_df, str(tmp_path / "snapshot"))
    probes_df = snapshot.entries().select("digest").union(strained.range(5000))
    assert 500 <= snapshot.screen(probes_df, 5500).count() < 550
    assert (
        "Bucketed: false"
        not in snapshot.shared_with(snapshot)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    with pytest.raises(Exception, match="already exists"):
        Snapshot.write(docs_df, snapshot.path)


def test_query_matches_reference_sql(spark, sample_dir):
    expected = duckdb.read_parquet(f"{sample_dir}/documents.parquet").query(
        "documents", queries.EXACT_DUPLICATES_SQL
    )
    assert_same_rows(
        queries.exact_copies(spark, sample_dir), pa.table(expected.arrow())
    )


@pytest.mark.parametrize("count", [0, 1, 2, 3, 50, 1000, 200_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(count):
    keys = np.arange(-count // 2, count // 2) * 7
    fuse_filter = BinaryFuseFilter.build(np.concatenate([keys, keys]))
    assert fuse_filter.may_contain(keys).all()
    assert fuse_filter.may_contain(np.arange(100_000) * 7 + 1).mean() < 1 / 200
    assert count < 200_000 or 8 * len(fuse_filter.slots) / count < 9.5
