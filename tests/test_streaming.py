"""Tests that streaming results match an uninterrupted run regardless of batch boundaries or failures."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from tapetalk.codecs.avro_format import AvroCodec
from tapetalk.codecs.json_format import JsonCodec
from tapetalk.codecs.records import COMMENT, RECORD_TYPES
from tapetalk.dashboard.overview import build_ticker_overview
from tapetalk.functions.time import DAY, MINUTE
from tapetalk.operators.delivery import get_arrival_range
from tapetalk.operators.trades import build_price_rows, price_writes
from tapetalk.plans.statements import get_query_sql
from tapetalk.sources.capture import Capture
from tapetalk.sources.topics import FolderTopics
from tapetalk.storage.keyed_table import KeyedTable
from tapetalk.storage.mirror import MirrorSink
from tapetalk.storage.store import PRICES_SPEC, Store
from tapetalk.streaming.application import run_application
from tapetalk.streaming.loaders import OFF_TAPE, TableLoader, load_prices, load_tape
from tapetalk.streaming.post_producer import run_post_producer
from tapetalk.streaming.processor import MessageValidator, TopicProcessor, run_processor
from tapetalk.streaming.views import run_view
from tests.support.compare import assert_matches_sql, assert_same_rows, run_sql
from tests.support.market import START, TABLES, at, make_df, write_capture

STATIC_TABLES = (
    "tickers",
    "lexicon",
    "word_modifiers",
    "followed_forums",
    "forum_colours",
)
VIEW_STATEMENTS = {
    "quotes": "stream_latest_quote",
    "outages": "stream_feed_silences",
    "lateness": "stream_late_rows",
    "minute-bars": "stream_minute_bars",
    "alerts": "stream_price_move_alerts",
    "sliding-sentiment": "stream_sliding_sentiment",
    "comment-counts": "stream_running_count",
    "bursts": "stream_discussion_bursts",
    "comment-parents": "stream_comment_parent_join",
    "price-sentiment": "stream_price_sentiment_windows",
}
WRITE_ERROR = OSError("made-up write failure")


def write_capture_chunk(folder, chunk, in_order=False):
    """Append one third of the test data to a capture: a contiguous slice if `in_order`, otherwise every third row."""

    def slice_rows(rows):
        return (
            rows[chunk * len(rows) // 3 : (chunk + 1) * len(rows) // 3]
            if in_order
            else rows[chunk::3]
        )

    static = {name: TABLES[name] for name in STATIC_TABLES if chunk == 0}
    return write_capture(
        folder,
        static
        | {
            name: slice_rows(rows)
            for name, rows in TABLES.items()
            if name not in STATIC_TABLES
        },
    )


def patch_write_failure(table):
    return patch.object(table, "_write", side_effect=WRITE_ERROR)


def test_late_comment_merges_bursts_and_timestamp_update_splits_them(spark, tmp_path):
    def ingest_and_get_bursts(*comments):
        rows = [
            {
                "seq": seq,
                "received_at": at(seq),
                "id": comment_id,
                "created_utc": START + minute * MINUTE,
                "submissionid": "s",
            }
            for seq, comment_id, minute in comments
        ]
        capture = Capture(
            spark, write_capture(tmp_path, {"comment_records": rows, "lexicon": []})
        )
        return run_view("bursts", capture, str(tmp_path / "view")).select(
            "burst_start", "comments"
        )

    assert_same_rows(
        ingest_and_get_bursts((1, "a", 0), (2, "b", 60)),
        [(at(0), 1), (at(60 * MINUTE), 1)],
    )
    assert_same_rows(ingest_and_get_bursts((3, "late", 30)), [(at(0), 3)])
    assert_same_rows(
        ingest_and_get_bursts((4, "late", 61)), [(at(0), 1), (at(60 * MINUTE), 2)]
    )


def test_processor_stops_on_write_failure_and_replays_batch(
    market, market_dir, tmp_path
):
    capture = Capture(market.spark, str(tmp_path))
    store = Store(market.spark, str(tmp_path / "store"))
    processor = TopicProcessor(store, market.analyzer(), JsonCodec())
    checkpoint_dir = str(tmp_path / "progress")
    for chunk in range(3):
        write_capture_chunk(tmp_path, chunk)
        if chunk == 1:
            with patch_write_failure(store.comments), pytest.raises(
                StreamingQueryException, match=str(WRITE_ERROR)
            ):
                processor.run(capture.stream("broker_log"), checkpoint_dir)
        processor.run(capture.stream("broker_log"), checkpoint_dir)
    assert_matches_sql(store.listing(), get_query_sql("process_topics"), market_dir)
    assert_matches_sql(
        processor.rejected.read().drop("msg_key"),
        get_query_sql("quarantine_messages"),
        market_dir,
    )


def test_restart_keeps_initial_cutoff_and_mirrors_stored_rows(market, tmp_path):
    def process(cutoff_seconds, *arrival_seconds):
        template = b'{"p": 1, "s": "A", "t": %d000, "v": 1}'
        write_capture(
            tmp_path,
            {
                "broker_log": [
                    ("stockprices", 0, n, at(n), None, template % n)
                    for n in arrival_seconds
                ]
            },
        )
        return run_processor(
            market.spark,
            market.analyzer(),
            JsonCodec(),
            source=f"{tmp_path}/broker_log.parquet",
            store=f"{tmp_path}/store",
            progress=f"{tmp_path}/progress",
            after=at(cutoff_seconds),
            mirror=MirrorSink("parquet", {"path": f"{tmp_path}/mirror/{{topic}}"}),
        )

    process(2, 1, 2, 3)
    assert_same_rows(
        process(DAY, 4).store.prices.read().select("written_at"), [(at(3),), (at(4),)]
    )
    mirrored_df = market.spark.read.parquet(f"{tmp_path}/mirror/stockprices")
    assert (mirrored_df.count(), mirrored_df.columns) == (
        2,
        ["symbol", "timestamp", "price", "volume", "conditions"],
    )


def test_application_resumes_without_data_loss_or_duplicates(
    market, market_dir, tmp_path
):
    polls_df = market.table("forum_polls")
    frames_df = market.table("trade_feed")
    root = str(tmp_path / "root")
    for chunk in range(3):
        capture = Capture(
            market.spark, write_capture_chunk(tmp_path, chunk, in_order=True)
        )
        store = run_application(
            capture, root, get_arrival_range(polls_df).first, AvroCodec()
        )
    overview_df = build_ticker_overview(
        *(table.read() for table in store.tables),
        get_arrival_range(polls_df, frames_df).last,
    )
    assert_matches_sql(overview_df, get_query_sql("feeds_to_dashboard"), market_dir)
    published_count = sum(
        FolderTopics(market.spark, f"{root}/topics").read(topic).count()
        for topic in RECORD_TYPES
    )
    assert published_count == sum(
        len(run_sql(get_query_sql(name), market_dir))
        for name in ("publish_trades", "publish_posts")
    )


def test_orphan_comment_is_buffered_until_parent_arrives(market, tmp_path):
    def publish(seq, **fields):
        poll = {
            "seq": seq,
            "received_at": at(seq),
            "subreddit": "stocks",
            "created_utc": START,
            "score": 1,
        } | fields
        write_capture(tmp_path, {"forum_polls": [poll]})
        paths = {
            "polls": f"{tmp_path}/forum_polls.parquet",
            "topics": f"{tmp_path}/topics",
            "root": str(tmp_path),
        }
        return run_post_producer(
            market.spark,
            market.table("followed_forums"),
            JsonCodec(),
            since=at(0),
            **paths,
        )

    producer = publish(1, feed="comment", id="c", body="early", submissionid="s")
    assert_same_rows(
        producer.orphans.read().select("id", "reason"), [("c", "missing_parent")]
    )
    producer = publish(2, feed="submission", id="s", title="late", selftext="")
    published_df = JsonCodec().decode(producer.topics.read(COMMENT.topic))
    assert_same_rows(
        published_df.select("comment.body", "comment.submissiontitle"),
        [("early", "late")],
    )
    assert_same_rows(
        producer.rejected.read().select("id", "reason"), [("s", "missing_field")]
    )
    assert producer.orphans.read().isEmpty()


def test_tape_keeps_first_delivery_across_batches(spark, market_dir, tmp_path):
    root = str(tmp_path / "root")
    for chunk in range(3):
        tape = load_tape(Capture(spark, write_capture_chunk(tmp_path, chunk)), root)
    assert_matches_sql(tape.read(), get_query_sql("store_trade_tape"), market_dir)
    rejected_seqs = [
        (row["seq"],) for row in TABLES["trade_records"] if min(row["p"], row["v"]) <= 0
    ]
    assert_same_rows(
        KeyedTable(spark, root, OFF_TAPE).read().select("seq"), rejected_seqs
    )


def test_validator_routes_every_message_to_valid_or_rejected(market, tmp_path):
    validator = MessageValidator(market.spark, str(tmp_path), JsonCodec())
    validator.run(market.stream("broker_log"), str(tmp_path / "progress"))
    combined_df = validator.valid.read().union(validator.rejected.read().drop("reason"))
    assert_same_rows(combined_df, market.table("broker_log").distinct())


@pytest.mark.parametrize("tolerate_loss", [True, False])
def test_missing_file_is_skipped_only_with_tolerate_loss(
    spark, tmp_path, tolerate_loss
):
    def delete_file_then_transform(records_df):
        (tmp_path / "trade_records.parquet" / "part-1.parquet").unlink()
        return price_writes(records_df)

    for chunk in range(2):
        capture = Capture(
            spark, write_capture_chunk(tmp_path, chunk), tolerate_loss=tolerate_loss
        )
    loader = TableLoader(
        KeyedTable(spark, str(tmp_path), PRICES_SPEC), delete_file_then_transform
    )
    with nullcontext() if tolerate_loss else pytest.raises(StreamingQueryException):
        loader.run(capture.stream("trade_records"), str(tmp_path / "progress"))
    remaining_records = TABLES["trade_records"][1::3] if tolerate_loss else []
    assert_same_rows(
        loader.table.read(),
        build_price_rows(make_df(spark, remaining_records, "trade_records")),
    )


def test_missing_input_path_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="trade_records"):
        load_prices(Capture(spark, str(tmp_path)), str(tmp_path / "root"))


def test_new_file_with_old_mtime_is_ingested(market, tmp_path):
    capture = Capture(market.spark, write_capture_chunk(tmp_path, 0))
    root = str(tmp_path / "root")
    load_prices(capture, root)
    for chunk in (1, 2):
        write_capture_chunk(tmp_path, chunk)
    os.utime(tmp_path / "trade_records.parquet" / "part-2.parquet", (START, START))
    assert_same_rows(load_prices(capture, root).read(), market.prices())


def test_live_application_ingests_new_data_and_stops_all_queries_on_failure(
    market, market_dir, tmp_path
):
    spark = market.spark.newSession()
    root = str(tmp_path / "root")
    capture = Capture(spark, write_capture_chunk(tmp_path, 0, in_order=True))
    since = TABLES["forum_polls"][0]["received_at"]
    with ThreadPoolExecutor(1) as pool:
        app_future = pool.submit(
            run_application, capture, root, since, JsonCodec(), live=True
        )
        try:
            while len(spark.streams.active) < 3 and not app_future.done():
                time.sleep(0.1)
            for chunk in (1, 2):
                write_capture_chunk(tmp_path, chunk, in_order=True)
            for query in 2 * spark.streams.active:
                query.processAllAvailable()
        finally:
            (tmp_path / "trade_feed.parquet" / "broken.parquet").write_text(
                "made-up damage"
            )
        assert (
            isinstance(app_future.exception(), StreamingQueryException)
            and not spark.streams.active
        )
    overview_df = build_ticker_overview(
        *(table.read() for table in Store(spark, root).tables), at(10 * DAY)
    )
    assert_matches_sql(overview_df, get_query_sql("feeds_to_dashboard"), market_dir)
