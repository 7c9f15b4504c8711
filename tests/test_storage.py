"""Tests for keyed tables, batch folders and store maintenance jobs."""

from dataclasses import replace
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tapetalk.functions.time import DAY, WEEK
from tapetalk.operators.posts import PostAnalyzer
from tapetalk.operators.tickers import TickerDictionary
from tapetalk.operators.trades import price_writes
from tapetalk.storage import keyed_table, upkeep
from tapetalk.storage.batch_folder import BatchFolder
from tapetalk.storage.files import Folder
from tapetalk.storage.keyed_table import KeyedTable, TableSpec, list_tables
from tapetalk.storage.store import COMMENTS_SPEC, PRICES_SPEC, Store
from tapetalk.storage.sync import synchronise
from tests.support.compare import assert_same_rows
from tests.support.market import at, make_df

NOTES = TableSpec(
    name="notes",
    columns={
        "owner": "string",
        "time": "timestamp",
        "version": "int",
        "note": "string",
    },
    key=("owner", "time"),
    time="time",
    version=("version",),
)


@pytest.fixture
def notes(spark):
    return lambda *rows: make_df(
        spark, list(rows), "owner string, time timestamp, version int, note string"
    )


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), NOTES)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


def texts(df):
    return sorted(row.note for row in df.collect())


def test_upsert_keeps_highest_version_regardless_of_write_order(table, notes):
    table.upsert(
        notes(
            ("a", at(0), 2, "newest"),
            ("a", at(0), 1, "same batch"),
            ("b", at(DAY), 1, "replaced"),
        )
    )
    table.upsert(
        notes(("a", at(0), 0, "replayed"), ("b", at(DAY), 1, "equal but later"))
    )
    assert texts(table.read()) == ["equal but later", "newest"]
    assert texts(table.read_for(notes(("a", None, None, None)))) == ["newest"]


def test_read_for_falls_back_to_join_for_many_keys(table, notes, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_LISTED_KEYS", 1)
    table.upsert(notes(*((owner, at(0), 1, owner) for owner in "abc")))
    assert texts(
        table.read_for(notes(*((owner, None, None, None) for owner in "acc")))
    ) == ["a", "c"]


def test_reopening_table_preserves_rows_and_rejects_mismatched_spec(
    spark, tmp_path, table, notes
):
    table.upsert(
        notes(("a", at(0), 1, "kept")).select("note", "version", "time", "owner")
    )
    assert [
        texts(listed_table.read()) for listed_table in list_tables(spark, str(tmp_path))
    ] == [["kept"]]
    with pytest.raises(ValueError, match="another definition"):
        KeyedTable(spark, str(tmp_path), replace(NOTES, first_wins=True))


def test_many_small_writes_are_merged(table, notes):
    for i in range(10):
        table.upsert(notes(("a", at(0), 1, str(i))))
    assert len(table.parts()) < keyed_table.PARTS_PER_MERGE
    assert texts(table.read()) == ["9"]


def test_failed_rewrite_leaves_table_unchanged(table, notes):
    table.upsert(notes(("a", at(0), 1, "safe")))
    with pytest.raises(Exception, match="interrupted"):
        table.rewrite(lambda df: df.withColumn("note", F.raise_error("interrupted")))
    assert texts(table.read()) == ["safe"]


def test_rewrite_preserves_concurrent_upsert(table, notes):
    def uppercase_with_concurrent_upsert(df):
        table.upsert(notes(("b", at(0), 1, "meanwhile")))
        return df.withColumn("note", F.upper("note"))

    table.upsert(notes(("a", at(0), 1, "old"), ("b", at(0), 1, "outdated")))
    table.rewrite(uppercase_with_concurrent_upsert)
    assert texts(table.read()) == ["OLD", "meanwhile"]


def test_first_text_returns_existing_content_on_write_conflict(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    assert folder.first_text("claim/text", "winner") == "winner"
    with patch.object(folder, "exists", return_value=False):
        assert folder.first_text("claim/text", "a moment too late") == "winner"


def test_synchronise_rewrites_only_changed_day_partitions(table, notes):
    table.upsert(
        notes(
            ("a", at(0), 1, "same"), ("a", at(DAY), 9, "old"), ("b", at(DAY), 1, "gone")
        )
    )
    first_day_part = min(table.parts(), key=lambda part: part.day)
    synchronise(
        table, table.read(), notes(("a", at(0), 1, "same"), ("a", at(DAY), 1, "new"))
    )
    assert texts(table.read()) == ["new", "same"]
    assert first_day_part in table.parts()


def test_compaction_orders_files_by_symbol_and_time(market, store):
    store.prices.append(price_writes(market.table("trade_records")))
    store.prices.compact()
    assert_same_rows(store.prices.read_versions(), market.prices())
    compacted_parts = store.prices.parts()
    for part in compacted_parts:
        files = sorted(Path(store.root, PRICES_SPEC.name, part.path).glob("*.parquet"))
        keys = [
            (row["symbol"], row["timestamp"])
            for file in files
            for row in pq.read_table(file).to_pylist()
        ]
        assert keys == sorted(keys)
    store.prices.compact()
    assert store.prices.parts() == compacted_parts


def test_unused_folders_excludes_parts_replaced_after_cutoff(table, notes, tmp_path):
    before_write = datetime.now(UTC)
    table.append(notes(("a", at(0), 1, "first")))
    (replaced_part,), before_compaction = table.parts(), datetime.now(UTC)
    table.compact()
    assert (
        table.unused_folders(before_write)
        == table.unused_folders(before_compaction)
        == []
    )
    assert table.unused_folders(datetime.now(UTC)) == [
        str(tmp_path / NOTES.name / replaced_part.path)
    ]


def test_expiry_uses_last_write_time(spark, store):
    now, epsilon = at(WEEK), timedelta(microseconds=1)
    arrivals = [
        ("GONE", at(0)),
        ("KEPT", at(0) + epsilon),
        ("RENEWED", at(-DAY)),
        ("RENEWED", at(DAY)),
    ]
    for seq, (symbol, received_at) in enumerate(arrivals):
        store.prices.append(
            price_writes(
                make_df(
                    spark,
                    [(seq, received_at, None, 1.0, symbol, 0, 1.0)],
                    "trade_records",
                )
            )
        )
    retained_stats = [
        ("prices", "KEPT", 1, 0, at(0) + epsilon),
        ("prices", "RENEWED", 1, 0, at(DAY)),
    ]
    assert_same_rows(
        upkeep.expire(store, now), [("prices", "GONE", 0, 1, None), *retained_stats]
    )
    assert_same_rows(upkeep.expire(store, now), retained_stats)


def test_backfill_matches_fresh_load_and_is_idempotent(market, store):
    records_df = market.table("comment_records")
    analyzer = market.analyzer()
    partial_dictionary = TickerDictionary(
        market.table("tickers").filter("ticker NOT IN ('TWB', 'NEV')")
    )
    store.comments.upsert(
        PostAnalyzer(partial_dictionary, analyzer.scorer).comment_writes(records_df)
    )
    changes_df = upkeep.backfill_tickers(store.comments, records_df, analyzer)
    assert {row.action for row in changes_df.collect()} == {
        "insert",
        "update",
        "delete",
    }
    assert_same_rows(
        store.comments.read(), market.comments().select(*COMMENTS_SPEC.columns)
    )
    assert upkeep.backfill_tickers(store.comments, records_df, analyzer).isEmpty()


def test_rescoring_is_idempotent(market, store):
    store.comments.upsert(market.comments())
    scorer = replace(market, rules="context").scorer()
    first_df, second_df = (
        upkeep.rescore_comments(store.comments, scorer).agg(F.sum("changed_rows"))
        for _ in range(2)
    )
    assert first_df.first()[0] > 0 == second_df.first()[0]


def test_batch_folder_ignores_duplicate_batch_ids(spark, tmp_path):
    folder = BatchFolder(spark, str(tmp_path), "id bigint")
    for batch_id, start in (("one", 1), ("one", 5), ("two", 2)):
        folder.append(spark.range(start, start + 1), batch_id)
    assert_same_rows(folder.read(), [(1,), (2,)])
