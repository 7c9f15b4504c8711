"""Data quality audits for the message log, record tables and ticker dictionary."""

from pyspark.sql import DataFrame, SparkSession

from tapetalk.analytics import attribution, feeds, message_log, record_quality, trading
from tapetalk.codecs.json_format import JsonCodec
from tapetalk.operators.delivery import get_arrival_range
from tapetalk.operators.posts import deduplicate_post_writes
from tapetalk.operators.trades import get_distinct_trades
from tapetalk.sources.capture import Capture


def topic_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size, offset range and redeliveries of each topic partition."""
    return message_log.topic_inventory(Capture(spark, data_dir).table("broker_log"))


def lost_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset ranges that are missing from the message log."""
    return message_log.find_offset_gaps(Capture(spark, data_dir).table("broker_log"))


def message_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages by outcome: rejected, no ticker, overwritten or stored."""
    capture = Capture(spark, data_dir)
    return message_log.message_accounting(
        capture.table("broker_log"), JsonCodec(), capture.dictionary()
    )


def message_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by reporting the fields observed in each topic's messages."""
    return message_log.detect_schema_drift(Capture(spark, data_dir).table("broker_log"))


def record_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report records with data quality issues per source and day."""
    return record_quality.build_quality_report(
        *Capture(spark, data_dir).record_tables()
    )


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate record arrival latency per hour."""
    return record_quality.compute_arrival_delay(
        *Capture(spark, data_dir).record_tables()
    )


def overwritten_volume_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the trades and volume overwritten because the price table keeps one row per second."""
    capture = Capture(spark, data_dir)
    return trading.compute_overwritten_volume(
        get_distinct_trades(capture.table("trade_records")), capture.prices()
    )


def dictionary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dictionary tickers with no trades or no mentions, and traded symbols missing from the dictionary."""
    capture = Capture(spark, data_dir)
    trades, submissions, _ = capture.record_tables()
    return attribution.compute_dictionary_coverage(
        trades, submissions, capture.dictionary()
    )


def ticker_forum_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forum subscription that covers each ticker, and the gaps in the followed forum list."""
    capture = Capture(spark, data_dir)
    return attribution.get_forum_subscriptions(
        deduplicate_post_writes(capture.submission_mentions()),
        capture.table("followed_forums"),
    )


def stale_ticker_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored rows whose ticker is no longer mentioned in the post's latest version."""
    capture = Capture(spark, data_dir)
    _, submissions, comments = capture.record_tables()
    return attribution.find_stale_rows(submissions, comments, capture.dictionary())


def frame_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw market frames and their elements by trade producer outcome."""
    capture = Capture(spark, data_dir)
    return feeds.frame_accounting(capture.table("trade_feed"), capture.dictionary())


def poll_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count polls by post producer outcome, assuming the producer starts at the first poll."""
    capture = Capture(spark, data_dir)
    polls = capture.table("forum_polls")
    return feeds.poll_accounting(
        polls, capture.table("followed_forums"), get_arrival_range(polls).first
    )
