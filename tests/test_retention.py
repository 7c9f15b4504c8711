"""Test that expired rows and withdrawn texts are removed from both the tables and their data files."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tapetalk.cli.main import main
from tapetalk.codecs.json_format import JsonCodec
from tapetalk.functions.time import DAY, HOUR
from tapetalk.operators.trades import price_writes
from tapetalk.sources.capture import Capture
from tapetalk.storage.purge import purge_withdrawn
from tapetalk.storage.store import Store
from tapetalk.storage.sweeper import RetentionPolicy, RetentionSweeper
from tapetalk.streaming.processor import RetentionProcessor
from tests.support.compare import assert_same_rows
from tests.support.market import START, at, make_df, write_capture


def read_parquet_column(table: Path, column: str) -> list:
    return sorted(
        value
        for file in table.rglob("*.parquet")
        for value in pq.read_table(file)[column].to_pylist()
    )


def write_broker_log(directory: Path, *trades: tuple[str, int]) -> None:
    template = '{{"p": 1, "s": "{}", "t": 0, "v": 1}}'
    log = [
        ("stockprices", 0, second, at(second), None, template.format(symbol).encode())
        for symbol, second in trades
    ]
    write_capture(directory, {"broker_log": log})


def test_live_processor_sweeps_after_each_interval(market, tmp_path):
    store = Store(market.spark, f"{tmp_path}/store")
    retention = RetentionPolicy(timedelta(hours=2), timedelta(hours=1))
    processor = RetentionProcessor(
        store, market.analyzer(), JsonCodec(), retention=retention
    )
    write_broker_log(tmp_path, ("OLD", 0), ("RENEWED", 1))
    stream = Capture(market.spark, str(tmp_path)).stream("broker_log", in_order=True)
    query = processor.start(stream, f"{tmp_path}/progress", live=True)
    try:
        query.processAllAvailable()
        write_broker_log(tmp_path, ("NEW", 3 * HOUR), ("RENEWED", 2 * HOUR + 1))
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(store.prices.read().select("symbol"), [("RENEWED",), ("NEW",)])
    sweeps = processor.sweeper.log.read().filter("store = 'prices'").drop("store")
    assert_same_rows(
        sweeps, [(at(1), 0, 2, at(0)), (at(2 * HOUR + 1), 1, 1, at(2 * HOUR + 1))]
    )


def test_process_command_removes_expired_rows_from_data_files(
    spark, market_dir, tmp_path
):
    write_broker_log(tmp_path, ("OLD", 0), ("NEW", DAY))
    path_args = f"--source {tmp_path}/broker_log.parquet --store {tmp_path}/store --progress {tmp_path}/progress"
    main(
        f"process --data {market_dir} {path_args} --wire-format json --sweep-hours 6 --days 1".split()
    )
    assert read_parquet_column(tmp_path / "store" / "prices", "symbol") == ["NEW"]


def test_file_deletion_is_deferred_one_sweep_and_skips_other_runs(spark, tmp_path):
    def upsert_price(store, symbol):
        store.prices.upsert(
            price_writes(
                make_df(spark, [(1, at(0), None, 1.0, symbol, 0, 1.0)], "trade_records")
            )
        )

    upsert_price(Store(spark, str(tmp_path)), "EARLIER_RUN")
    upsert_price(store := Store(spark, str(tmp_path)), "THIS_RUN")
    sweeper = RetentionSweeper(store)
    snapshot = store.prices.read()
    sweeper.sweep(at(7 * DAY))
    assert store.prices.is_empty() and snapshot.count() == 2
    sweeper.sweep(at(8 * DAY))
    assert read_parquet_column(tmp_path / "prices", "symbol") == ["EARLIER_RUN"]


def test_retention_policy_rejects_zero_interval():
    with pytest.raises(ValueError, match="at least a second"):
        RetentionPolicy(interval=timedelta(0))


def test_withdrawn_text_is_purged_from_all_versions_and_copies(market, tmp_path):
    def make_post(seq, post_id, **fields):
        return {
            "seq": seq,
            "received_at": at(seq),
            "id": post_id,
            "created_utc": START + len(post_id) * DAY,
        } | fields

    def make_comment(seq, post_id, body, thread):
        return make_post(
            seq,
            post_id,
            body=body,
            submissionid=thread,
            submissiontitle="ZORV",
            submissionselftext=thread,
        )

    threads = [
        make_post(1, "good", title="ZORV", selftext="good"),
        make_post(2, "good", title="", selftext="[removed]"),
    ]
    first = [
        make_comment(1, "c", "fine", "good"),
        make_comment(2, "cc", "regret", "kept"),
        make_comment(4, "ccc", "bad", "kept"),
    ]
    second = [
        make_comment(5, "cc", "[removed]", "kept"),
        make_comment(3, "ccc", "[deleted]", "kept"),
    ]
    records = make_df(market.spark, threads, "submission_records"), make_df(
        market.spark, first + second, "comment_records"
    )
    store = Store(market.spark, str(tmp_path))
    analyzer = market.analyzer()
    store.submissions.upsert(analyzer.submission_writes(records[0]))
    for batch in (first, second):
        store.comments.upsert(
            analyzer.comment_writes(make_df(market.spark, batch, "comment_records"))
        )

    report = purge_withdrawn(store.submissions, store.comments, *records).select(
        "field", "id", "old_score"
    )
    expected = [
        ("selftext", "good", 0.4404),
        ("submissionselftext", "c", 0.4404),
        ("body", "ccc", -0.5423),
    ]
    assert_same_rows(report, expected)
    assert read_parquet_column(tmp_path / "submissions", "selftext") == ["[deleted]"]
    assert read_parquet_column(tmp_path / "comments", "body") == [
        "[deleted]",
        "[removed]",
        "fine",
    ]
    assert read_parquet_column(tmp_path / "comments", "submissionselftext") == [
        "[deleted]",
        "kept",
        "kept",
    ]
    assert read_parquet_column(tmp_path / "comments", "body_sentiment_score") == [
        0,
        0,
        0,
    ]
    assert purge_withdrawn(store.submissions, store.comments, *records).isEmpty()
