"""Ingestion queries that run the producers, the processor and the table loaders."""

from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapetalk.analytics.feeds import reconcile_archive
from tapetalk.codecs.avro_format import AvroCodec
from tapetalk.codecs.json_format import JsonCodec
from tapetalk.codecs.messages import Codec
from tapetalk.codecs.records import COMMENT, RECORD_TYPES, SUBMISSION, TRADE, RecordType
from tapetalk.dashboard.overview import build_ticker_overview
from tapetalk.operators.delivery import POSITION_COLUMNS, get_arrival_range
from tapetalk.session import run_concurrently
from tapetalk.sources.capture import Capture
from tapetalk.sources.topics import FolderTopics
from tapetalk.storage.store import Store
from tapetalk.streaming.application import run_application
from tapetalk.streaming.loaders import (
    load_comments,
    load_prices,
    load_submissions,
    load_tape,
)
from tapetalk.streaming.post_producer import run_post_producer
from tapetalk.streaming.processor import MessageValidator, run_processor
from tapetalk.streaming.republisher import RecordPublisher
from tapetalk.streaming.trade_producer import run_trade_producer
from tapetalk.workspace import new_scratch_path


def publish_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the trade producer on the market feed and decode the published messages."""
    published, _ = _produce_trades(Capture(spark, data_dir))
    return published.selectExpr(
        "msg_partition AS seq", "msg_offset AS item", "topic", "msg_key", "trade.*"
    )


def archive_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the trade producer and reconcile its archive against its topic, trade by trade."""
    published, archived = _produce_trades(Capture(spark, data_dir))
    return reconcile_archive(published.select("trade.*"), archived)


def publish_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the post producer from the first poll's arrival time and decode the published messages."""
    capture = Capture(spark, data_dir)
    root = new_scratch_path(spark, "posts")
    codec = AvroCodec()
    run_post_producer(
        spark,
        capture.table("followed_forums"),
        codec,
        polls=capture.path("forum_polls"),
        topics=f"{root}/topics",
        root=root,
        since=get_arrival_range(capture.table("forum_polls")).first,
    )
    topics = FolderTopics(spark, f"{root}/topics")
    common_columns = ("id", "subreddit", "score", "created_utc")
    return codec.decode(
        topics.read(SUBMISSION.topic).union(topics.read(COMMENT.topic))
    ).selectExpr(
        "msg_partition AS seq",
        "topic",
        "msg_key",
        *(
            f"coalesce(submission.{name}, comment.{name}) AS {name}"
            for name in common_columns
        ),
        "coalesce(submission.title, comment.submissiontitle) AS title",
        "coalesce(submission.selftext, comment.submissionselftext) AS selftext",
        "comment.body",
        "comment.submissionid",
    )


def encode_avro_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three record tables as Avro and return the encoded messages."""
    capture = Capture(spark, data_dir)
    root = new_scratch_path(spark, "republish")
    topics = FolderTopics(spark, f"{root}/topics")

    def republish(record_type: RecordType) -> DataFrame:
        publisher = RecordPublisher(spark, root, topics, record_type, AvroCodec())
        publisher.write_batch(capture.table(f"{record_type.name}_records"), "all")
        return topics.read(record_type.topic)

    published = run_concurrently(
        spark,
        *(partial(republish, record_type) for record_type in RECORD_TYPES.values()),
    )
    return reduce(DataFrame.union, published).selectExpr(
        "topic", "msg_partition AS seq", "msg_key", "msg_value"
    )


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the JSON log and return each rejected message with its rejection reason."""
    root = new_scratch_path(spark, "validate")
    validator = MessageValidator(spark, root, JsonCodec())
    validator.run(Capture(spark, data_dir).stream("broker_log"), f"{root}/progress")
    return (
        validator.rejected.read()
        .withColumn("msg_partition", F.col("msg_partition").cast("int"))
        .drop("msg_key")
    )


def process_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the processor on the JSON log and list the rows of the three output tables."""
    return _run_processor(Capture(spark, data_dir), "broker_log", JsonCodec()).listing()


def process_avro_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the processor on the Avro log and list the rows of the three output tables."""
    return _run_processor(Capture(spark, data_dir), "avro_log", AvroCodec()).listing()


def stream_skip_backlog(
    spark: SparkSession, data_dir: str, running_for: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Start the processor ``running_for`` before the log ends and summarize the stored rows per table and ticker."""
    capture = Capture(spark, data_dir)
    start = get_arrival_range(capture.table("broker_log")).last - running_for
    stored = _run_processor(capture, "broker_log", JsonCodec(), start).listing()
    return stored.groupBy("store", "ticker").agg(
        F.count("*").alias("stored_rows"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
        F.min("written_at").alias("first_write"),
    )


def store_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream trade records into the price table and return its rows."""
    return (
        load_prices(Capture(spark, data_dir), new_scratch_path(spark, "prices"))
        .read()
        .drop(*POSITION_COLUMNS)
    )


def store_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream submission records into the submission table and return its rows."""
    return (
        load_submissions(
            Capture(spark, data_dir), new_scratch_path(spark, "submissions")
        )
        .read()
        .drop(*POSITION_COLUMNS)
    )


def store_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream comment records into the comment table and return its rows."""
    return (
        load_comments(Capture(spark, data_dir), new_scratch_path(spark, "comments"))
        .read()
        .drop(*POSITION_COLUMNS)
    )


def store_trade_tape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream trade records into the trade tape table and return its rows."""
    return load_tape(Capture(spark, data_dir), new_scratch_path(spark, "tape")).read()


def feeds_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline on both raw feeds and return the ticker overview as of the latest arrival."""
    capture = Capture(spark, data_dir)
    polls = capture.table("forum_polls")
    frames = capture.table("trade_feed")
    poll_arrivals, all_arrivals = run_concurrently(
        spark,
        lambda: get_arrival_range(polls),
        lambda: get_arrival_range(polls, frames),
    )
    store = run_application(
        capture,
        new_scratch_path(spark, "application"),
        poll_arrivals.first,
        AvroCodec(),
    )
    return build_ticker_overview(
        *(table.read() for table in store.tables), all_arrivals.last
    )


def _produce_trades(capture: Capture) -> tuple[DataFrame, DataFrame]:
    """Run the trade producer and return its decoded published messages and its archived trades."""
    spark = capture.spark
    root = new_scratch_path(capture.spark, "trades")
    codec = AvroCodec()
    feed_path = capture.path("trade_feed")
    topics_path = f"{root}/topics"
    archive_path = f"{root}/archive"
    producer = run_trade_producer(
        spark,
        capture.dictionary(),
        codec,
        feed=feed_path,
        topics=topics_path,
        archive=archive_path,
        root=root,
    )
    return (
        codec.decode(FolderTopics(spark, topics_path).read(TRADE.topic)),
        producer.archive.read(),
    )


def _run_processor(
    capture: Capture, log_table: str, codec: Codec, after: datetime | None = None
) -> Store:
    spark = capture.spark
    source_path = capture.path(log_table)
    root = new_scratch_path(capture.spark, "store")
    processor = run_processor(
        spark,
        capture.analyzer(),
        codec,
        source=source_path,
        store=root,
        progress=f"{root}/progress",
        after=after,
    )
    return processor.store
