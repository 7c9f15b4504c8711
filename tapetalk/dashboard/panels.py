"""Queries for the seven dashboard panels, each computed for all tickers from the stored tables.

``now`` is always passed in, so results are reproducible for any point in time. Rows last written a week
or more before ``now`` are expired and excluded, even if they have not been deleted yet.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapetalk.functions.bands import Bands
from tapetalk.functions.numbers import decimal_difference
from tapetalk.operators.distribution import broadcast_if_small
from tapetalk.operators.ranking import first_per_key, last_per_key, top_per_key
from tapetalk.storage.store import RETENTION

# Dashboard lookback windows and colour thresholds.
GAUGE_MINUTES = (30, 60, 120, 480)
SERIES_LOOKBACK = timedelta(minutes=120)
COMMENT_LOOKBACK = timedelta(minutes=180)
GAUGE_BANDS = Bands.by_percent("green", {70: "orange", 85: "red"}, low=-1, high=1)
CHANGE_BANDS = Bands("red", {0: "blue", 0.0001: "green"})
COUNT_BANDS = Bands("green", {80: "dark-blue"})

GAUGE_METRICS = ("most_recent", *(f"avg_{minutes}m" for minutes in GAUGE_MINUTES))


def filter_unexpired(
    df: DataFrame, now: datetime, written: str = "written_at"
) -> DataFrame:
    """Return the rows written within the retention period."""
    return df.filter(F.col(written) > now - RETENTION)


def trailing_mean(now: datetime, minutes: int) -> Column:
    """Build the ``avg_<minutes>m`` aggregate: mean comment sentiment over the trailing window."""
    is_recent = F.col("created_utc") > now - timedelta(minutes=minutes)
    return F.avg(F.when(is_recent, F.col("body_sentiment_score"))).alias(
        f"avg_{minutes}m"
    )


def gauge_aggregates(now: datetime) -> list[Column]:
    """Build the sentiment gauge aggregates: the latest comment's score and the trailing means."""
    latest_score = F.max_by(
        "body_sentiment_score", F.struct("created_utc", "id")
    ).alias("most_recent")
    return [latest_score, *(trailing_mean(now, minutes) for minutes in GAUGE_MINUTES)]


def sentiment_gauge(comments: DataFrame, now: datetime) -> DataFrame:
    """Compute each ticker's latest sentiment score, its colour band and the trailing means in a single pass."""
    gauge_df = (
        filter_unexpired(comments, now).groupBy("ticker").agg(*gauge_aggregates(now))
    )
    return gauge_df.withColumn("band", GAUGE_BANDS.of("most_recent"))


def get_oldest_comment(comments: DataFrame, now: datetime) -> DataFrame:
    """Return each ticker's first comment in storage order, as an unordered ``LIMIT 1`` query would."""
    oldest_df = first_per_key(
        filter_unexpired(comments, now), ["ticker"], ["created_utc", "id"]
    )
    return oldest_df.select("ticker", "created_utc", "id", "body_sentiment_score")


def latest_price(prices: DataFrame, now: datetime) -> DataFrame:
    """Return the latest price for each symbol, rounded to two decimal places."""
    latest_df = last_per_key(filter_unexpired(prices, now), ["symbol"], ["timestamp"])
    return latest_df.selectExpr(
        "symbol", "round(price, 2) AS price", "timestamp AS as_of"
    )


def get_latest_quotes(prices: DataFrame, now: datetime) -> DataFrame:
    """Return each symbol's latest unrounded ``price``, its ``price_time`` and the change from the previous price."""
    latest_two_df = top_per_key(
        filter_unexpired(prices, now), ["symbol"], [F.desc("timestamp")], 2
    )
    quotes_df = latest_two_df.groupBy("symbol").agg(
        F.min_by("price", "place").alias("price"),
        F.max("timestamp").alias("price_time"),
        F.max(F.when(F.col("place") == 2, F.col("price"))).alias("previous"),
    )
    return quotes_df.withColumn(
        "price_change", decimal_difference("price", "previous", 4)
    ).drop("previous")


def price_change(prices: DataFrame, now: datetime) -> DataFrame:
    """Return each symbol's latest price minus its previous price, with the colour band."""
    return get_latest_quotes(prices, now).select(
        "symbol", "price_change", CHANGE_BANDS.of("price_change").alias("band")
    )


def get_recent_comments(comments: DataFrame, now: datetime) -> DataFrame:
    """Return comments from the last three hours with their sentiment scores."""
    recent_df = filter_unexpired(comments, now).filter(
        F.col("created_utc") >= now - COMMENT_LOOKBACK
    )
    return recent_df.select(
        "ticker", "created_utc", "id", "body", "body_sentiment_score", "subreddit"
    )


def comment_sentiment(
    comments: DataFrame, now: datetime, forum_colours: DataFrame
) -> DataFrame:
    """Enrich recent comments with their subreddit's legend index and colour, where defined."""
    recent_df = get_recent_comments(comments, now)
    enriched_df = recent_df.join(broadcast_if_small(forum_colours), "subreddit", "left")
    return enriched_df.select(*recent_df.columns, "legend_index", "colour")


def price_series(prices: DataFrame, now: datetime) -> DataFrame:
    """Return the price time series for the last two hours."""
    return _get_recent_prices(prices, now).selectExpr(
        "symbol", "timestamp", "price", "round(price, 2) AS shown_price"
    )


def volume_series(prices: DataFrame, now: datetime) -> DataFrame:
    """Return volumes for the last two hours. Each is the volume of the trade stored for that second, not a sum."""
    return _get_recent_prices(prices, now).selectExpr(
        "symbol", "timestamp", "volume", "round(volume) AS shown_volume"
    )


def comment_count(
    comments: DataFrame, now: datetime, span: timedelta | None = None
) -> DataFrame:
    """Return each ticker's comment count with its rank and colour band, optionally limited to the last ``span``.

    The unpartitioned window ranks at most one row per ticker in the ticker dictionary.
    """
    filtered_df = (
        filter_unexpired(comments, now)
        if span is None
        else filter_unexpired(comments, now).filter(F.col("created_utc") >= now - span)
    )
    counts_df = filtered_df.groupBy("ticker").agg(F.count("*").alias("cnt"))
    return counts_df.withColumns(
        {
            "place": F.rank().over(Window.orderBy(F.desc("cnt"))),
            "band": COUNT_BANDS.of("cnt"),
        }
    )


def _get_recent_prices(prices: DataFrame, now: datetime) -> DataFrame:
    return filter_unexpired(prices, now).filter(
        F.col("timestamp") >= now - SERIES_LOOKBACK
    )
