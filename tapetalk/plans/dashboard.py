"""Dashboard panel queries, each evaluated as of the latest arrival time in its source records.

Writes are last-write-wins, so expired records can be filtered out before any further processing.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapetalk.dashboard import board, panels
from tapetalk.functions.time import MILLIS, unix_second
from tapetalk.operators.delivery import WRITE_ORDER, get_arrival_range
from tapetalk.operators.posts import comment_mentions, deduplicate_post_writes
from tapetalk.operators.ranking import first_per_key
from tapetalk.operators.trades import get_latest_price_rows, build_price_rows
from tapetalk.session import run_concurrently
from tapetalk.sources.capture import Capture
from tapetalk.storage.store import Store
from tapetalk.streaming.live_board import LiveBoard
from tapetalk.streaming.loaders import load_comments, load_prices
from tapetalk.streaming.price_sentiment import union_streams
from tapetalk.workspace import new_scratch_path


def panel_sentiment_gauge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest comment score and its trailing averages for each ticker."""
    capture = Capture(spark, data_dir)
    records, as_of = _read_live_records(capture, "comment_records")
    return panels.sentiment_gauge(
        deduplicate_post_writes(capture.analyzer().comment_writes(records)), as_of
    )


def oldest_comment_per_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the oldest unexpired comment for each ticker. Only these comments are scored."""
    capture = Capture(spark, data_dir)
    mentions, as_of = _read_live_mentions(capture)
    oldest = first_per_key(
        mentions, ["ticker"], ["created_utc", "id", *map(F.desc, WRITE_ORDER)]
    )
    return panels.get_oldest_comment(
        capture.scorer().with_scores(oldest, ["body"]), as_of
    )


def panel_comment_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's scored comments from the last three hours, coloured by forum."""
    capture = Capture(spark, data_dir)
    records, as_of = _read_live_records(capture, "comment_records")
    recent = records.filter(
        F.col("created_utc") >= unix_second(as_of - panels.COMMENT_LOOKBACK)
    )
    comments = deduplicate_post_writes(capture.analyzer().comment_writes(recent))
    return panels.comment_sentiment(comments, as_of, capture.table("forum_colours"))


def panel_comment_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tickers by their number of unexpired comments."""
    mentions, as_of = _read_live_mentions(Capture(spark, data_dir))
    return panels.comment_count(deduplicate_post_writes(mentions), as_of)


def panel_latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price for each symbol."""
    records, as_of = _read_live_records(Capture(spark, data_dir), "trade_records")
    return panels.latest_price(get_latest_price_rows(records), as_of)


def panel_price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change between the two latest prices for each symbol."""
    records, as_of = _read_live_records(Capture(spark, data_dir), "trade_records")
    return panels.price_change(get_latest_price_rows(records, 2), as_of)


def price_stat_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the latest price and price change panels as display text."""
    records, as_of = _read_live_records(Capture(spark, data_dir), "trade_records")
    return board.get_price_stat_fields(get_latest_price_rows(records, 2), as_of)


def panel_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's price series for the last two hours."""
    return panels.price_series(*_read_recent_prices(Capture(spark, data_dir)))


def panel_volume_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's volume series for the last two hours."""
    return panels.volume_series(*_read_recent_prices(Capture(spark, data_dir)))


def dashboard_selected_ticker(
    spark: SparkSession, data_dir: str, ticker: str = "ZORV"
) -> DataFrame:
    """Load the price and comment tables, then build all seven panels for one ticker from them."""
    capture = Capture(spark, data_dir)
    store = Store(spark, new_scratch_path(spark, "board"))
    trade_arrivals, comment_arrivals, *_ = run_concurrently(
        spark,
        lambda: get_arrival_range(capture.table("trade_records")),
        lambda: get_arrival_range(capture.table("comment_records")),
        lambda: load_prices(capture, store.root),
        lambda: load_comments(capture, store.root),
    )
    store.register_views("board_")
    prices = spark.table("board_prices")
    comments = spark.table("board_comments")
    return board.build_ticker_dashboard(
        prices, comments, ticker, trade_arrivals.last, comment_arrivals.last
    )


def stream_dashboard_refresh(
    spark: SparkSession, data_dir: str, refreshes: int = 20
) -> DataFrame:
    """Stream trades and comments into their tables while refreshing each ticker's panels at regular intervals."""
    capture = Capture(spark, data_dir)
    table_names = ("trade_records", "comment_records")
    start, end = get_arrival_range(*map(capture.table, table_names))
    refresh_times = [
        start + (end - start) * i // refreshes for i in range(1, refreshes + 1)
    ]
    root = new_scratch_path(spark, "live-board")
    job = LiveBoard(spark, root, capture.analyzer(), refresh_times)
    job.run(
        union_streams(*(capture.stream(name, in_order=True) for name in table_names)),
        f"{root}/progress",
    )
    return job.boards.read()


def _read_live_records(capture: Capture, table: str) -> tuple[DataFrame, datetime]:
    records = capture.table(table)
    as_of = get_arrival_range(records).last
    return panels.filter_unexpired(records, as_of, written="received_at"), as_of


def _read_live_mentions(capture: Capture) -> tuple[DataFrame, datetime]:
    records, as_of = _read_live_records(capture, "comment_records")
    return comment_mentions(records, capture.dictionary()), as_of


def _read_recent_prices(capture: Capture) -> tuple[DataFrame, datetime]:
    records, as_of = _read_live_records(capture, "trade_records")
    return (
        build_price_rows(
            records.filter(
                F.col("t") >= MILLIS * unix_second(as_of - panels.SERIES_LOOKBACK)
            )
        ),
        as_of,
    )
