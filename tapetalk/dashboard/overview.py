"""Summarize the stored tables as one row per ticker."""

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapetalk.dashboard import panels
from tapetalk.dashboard.panels import (
    GAUGE_MINUTES,
    filter_unexpired,
    get_latest_quotes,
    trailing_mean,
)
from tapetalk.functions.time import HOUR, period_number
from tapetalk.operators.distribution import broadcast_if_small
from tapetalk.operators.posts import POST_KEY, deduplicate_post_writes
from tapetalk.operators.ranking import top_per_key
from tapetalk.operators.trades import deduplicate_price_writes
from tapetalk.session import run_concurrently
from tapetalk.workspace import materialize

DASHBOARD_METRIC_TYPES = {
    **dict.fromkeys(("price", "price_change", *panels.GAUGE_METRICS), "double"),
    **dict.fromkeys(("cnt", "listed_comments", "series_points"), "bigint"),
    **dict.fromkeys(("series_high", "peak_volume"), "double"),
}


def build_ticker_overview(
    prices: DataFrame, submissions: DataFrame, comments: DataFrame, now: datetime
) -> DataFrame:
    """Return the latest quote, post counts and longest-window mean sentiment for each ticker with unexpired rows."""
    avg_sentiment = trailing_mean(now, max(GAUGE_MINUTES))
    submission_counts_df = (
        filter_unexpired(submissions, now)
        .groupBy("ticker")
        .agg(F.count("*").alias("submissions"))
    )
    comment_stats_df = (
        filter_unexpired(comments, now)
        .groupBy("ticker")
        .agg(F.count("*").alias("comments"), avg_sentiment)
    )
    return (
        get_latest_quotes(prices, now)
        .withColumnRenamed("symbol", "ticker")
        .join(submission_counts_df, "ticker", "full")
        .join(comment_stats_df, "ticker", "full")
        .fillna(0, ["submissions", "comments"])
    )


def compute_dashboard_metrics(
    prices: DataFrame, comments: DataFrame, now: datetime
) -> DataFrame:
    """Compute all panel metrics for each ticker with unexpired rows, reducing lists and charts to counts and maxima.

    The tables may contain superseded row versions. Under last-write-wins, a key is unexpired if any version is.
    Only keys whose values are displayed are resolved to their latest version; the rest of the week is just aggregated.
    """
    prices, comments = filter_unexpired(prices, now), filter_unexpired(comments, now)
    quote_starts_df, comment_totals_df = run_concurrently(
        prices.sparkSession,
        lambda: materialize(_get_quote_start_times(prices)),
        lambda: materialize(_get_comment_totals(comments)),
    )
    prices = deduplicate_price_writes(
        _filter_to_display_window(
            prices, "symbol", "timestamp", quote_starts_df, now - panels.SERIES_LOOKBACK
        )
    )
    comment_lookback = max(
        panels.COMMENT_LOOKBACK, timedelta(minutes=max(GAUGE_MINUTES))
    )
    comments = deduplicate_post_writes(
        _filter_to_display_window(
            comments, "ticker", "created_utc", comment_totals_df, now - comment_lookback
        )
    )

    in_series_window = F.col("timestamp") >= now - panels.SERIES_LOOKBACK
    series_by_ticker = prices.filter(in_series_window).groupBy(
        F.col("symbol").alias("ticker")
    )
    metric_dfs = (
        get_latest_quotes(prices, now).selectExpr(
            "symbol AS ticker", "round(price, 2) AS price", "price_change"
        ),
        series_by_ticker.agg(
            F.count("*").alias("series_points"),
            F.max("price").alias("series_high"),
            F.max("volume").alias("peak_volume"),
        ),
        comment_totals_df.select("ticker", "cnt"),
        comments.groupBy("ticker").agg(
            *panels.gauge_aggregates(now),
            F.count_if(F.col("created_utc") >= now - panels.COMMENT_LOOKBACK).alias(
                "listed_comments"
            ),
        ),
    )
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), metric_dfs
    )
    count_columns = [
        name
        for name, data_type in DASHBOARD_METRIC_TYPES.items()
        if data_type == "bigint"
    ]
    return (
        combined_df.groupBy("ticker")
        .agg(*(F.max(name).alias(name) for name in DASHBOARD_METRIC_TYPES))
        .fillna(0, count_columns)
    )


def _get_quote_start_times(prices: DataFrame) -> DataFrame:
    """Return ``start``, a lower bound on the two latest timestamps, for symbols traded in two or more distinct hours."""
    hourly_latest_df = prices.groupBy("symbol", period_number("timestamp", HOUR)).agg(
        F.max("timestamp").alias("start")
    )
    return (
        top_per_key(hourly_latest_df, ["symbol"], [F.desc("start")], 2)
        .filter("place = 2")
        .select("symbol", "start")
    )


def _get_comment_totals(comments: DataFrame) -> DataFrame:
    """Return each ticker's distinct comment count and its latest comment time as ``start``."""
    keys_df = comments.select(*POST_KEY).distinct()
    return keys_df.groupBy("ticker").agg(
        F.count("*").alias("cnt"), F.max("created_utc").alias("start")
    )


def _filter_to_display_window(
    df: DataFrame,
    key_col: str,
    time_col: str,
    start_times_df: DataFrame,
    cutoff: datetime,
) -> DataFrame:
    """Drop rows that are older than both ``cutoff`` and their key's ``start`` time."""
    start_times_df = broadcast_if_small(
        start_times_df.select(F.col(key_col).alias("owner"), "start")
    )
    is_before_window = (
        F.col(key_col).eqNullSafe(F.col("owner"))
        & (F.col(time_col) < F.col("start"))
        & (F.col(time_col) < cutoff)
    )
    return df.join(start_times_df, is_before_window, "left_anti")
