"""Streaming views, each run until it has processed all captured data."""

from pyspark.sql import DataFrame, SparkSession

from tapetalk.sources.capture import Capture
from tapetalk.streaming.views import run_view
from tapetalk.workspace import new_scratch_path


def stream_latest_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each listed symbol's latest price and price change from the raw market feed."""
    return _run_view_to_completion(spark, data_dir, "quotes")


def stream_feed_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect market feed outages, defined as more than five minutes without a frame."""
    return _run_view_to_completion(spark, data_dir, "outages")


def stream_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trade records that arrived too late for a refresh or for the chart, per symbol and hour."""
    return _run_view_to_completion(spark, data_dir, "lateness")


def stream_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades into one-minute bars per symbol."""
    return _run_view_to_completion(spark, data_dir, "minute-bars")


def stream_price_move_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a symbol's price has moved one percent since its last alert."""
    return _run_view_to_completion(spark, data_dir, "alerts")


def stream_sliding_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sentiment per ticker over a 30-minute window that slides every 30 seconds."""
    return _run_view_to_completion(spark, data_dir, "sliding-sentiment")


def stream_running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running count of distinct comments per ticker."""
    return _run_view_to_completion(spark, data_dir, "comment-counts")


def stream_discussion_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect comment bursts per thread and report their size and sentiment."""
    return _run_view_to_completion(spark, data_dir, "bursts")


def stream_comment_parent_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each comment poll to the text of its parent thread."""
    return _run_view_to_completion(spark, data_dir, "comment-parents")


def stream_price_sentiment_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price movement and sentiment over five-minute windows."""
    return _run_view_to_completion(spark, data_dir, "price-sentiment")


def _run_view_to_completion(spark: SparkSession, data_dir: str, view: str) -> DataFrame:
    return run_view(view, Capture(spark, data_dir), new_scratch_path(spark, view))
