"""Queries on trading activity and its relationship to forum discussion."""

import math

from pyspark.sql import DataFrame, SparkSession

from tapetalk.analytics import backtest, impact, network, signals, trading
from tapetalk.functions.time import DAY, HOUR
from tapetalk.operators.delivery import DELIVERY_ORDER, WRITE_ORDER
from tapetalk.operators.posts import POST_KEY, explode_tickers, deduplicate_post_writes
from tapetalk.operators.ranking import first_per_key
from tapetalk.operators.trades import (
    get_distinct_trades,
    get_boundary_trades,
    build_hourly_bars,
    price_writes,
)
from tapetalk.sources.capture import Capture
from tapetalk.storage.keyed_table import KeyedTable
from tapetalk.workspace import new_scratch_path


def daily_trade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily prices, volume, volatility and maximum drawdown per symbol."""
    return trading.build_daily_summary(
        trading.bucket_trades_by_time(Capture(spark, data_dir).table("trade_records"))
    )


def bad_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades whose price is an outlier relative to the surrounding trades."""
    return trading.find_bad_ticks(
        trading.bucket_trades_by_time(Capture(spark, data_dir).table("trade_records"))
    )


def trade_condition_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each symbol's trades and volume by condition code."""
    return trading.summarize_trade_conditions(Capture(spark, data_dir).tape())


def price_change_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot hourly price changes to one row per symbol and day, with one column per hour."""
    return trading.hourly_change_matrix(
        price_writes(Capture(spark, data_dir).table("trade_records"))
    )


def price_step_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample stored prices to five-minute intervals for long-range charts."""
    return trading.step_grid(
        price_writes(Capture(spark, data_dir).table("trade_records"))
    )


def approx_trade_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of trade size per symbol."""
    return trading.estimate_size_quantiles(
        Capture(spark, data_dir).table("trade_records")
    )


def hourly_ticker_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each ticker's hourly trading and discussion metrics into a fact table and return its rows."""
    capture = Capture(spark, data_dir)
    table = KeyedTable(spark, new_scratch_path(spark, "facts"), impact.HOURLY_FACTS)
    return table.upsert(impact.hourly_facts(capture.tape(), capture.comments()))


def comment_price_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the as-of price and the 30- and 120-minute forward returns for each comment."""
    capture = Capture(spark, data_dir)
    return impact.price_impact(
        capture.comments().select(*POST_KEY, "body_sentiment_score"), capture.tape()
    )


def submission_volume_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a ticker's trading in the 30 minutes before and after each submission that mentions it."""
    capture = Capture(spark, data_dir)
    submissions = capture.scorer().with_scores(
        deduplicate_post_writes(capture.submission_mentions()), ["title"]
    )
    trades = get_distinct_trades(capture.table("trade_records"))
    return impact.volume_impact(
        submissions.select(*POST_KEY, "title_sentiment_score"), trades
    )


def sentiment_return_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lead-lag correlation between each ticker's hourly sentiment and returns."""
    capture = Capture(spark, data_dir)
    return signals.compute_lead_lag_correlation(
        impact.compute_hourly_return_facts(
            capture.table("trade_records"), capture.comments()
        )
    )


def returns_by_sentiment_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate 30-minute forward returns by comment sentiment decile."""
    capture = Capture(spark, data_dir)
    comments = capture.comments().select(
        "ticker", "created_utc", "body_sentiment_score"
    )
    return signals.compute_returns_by_decile(
        impact.price_impact(comments, capture.tape(), minutes=(30,))
    )


def forum_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank forums by how often comment sentiment predicted the direction of the 30-minute forward return."""
    capture = Capture(spark, data_dir)
    comments = capture.comments().select(
        *POST_KEY, *WRITE_ORDER, "subreddit", "body_sentiment_score"
    )
    return signals.forum_hit_rates(
        impact.price_impact(comments, capture.tape(), minutes=(30,))
    )


def overnight_sentiment_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each ticker's opening gaps with its sentiment while the market was closed."""
    capture = Capture(spark, data_dir)
    boundary_trades = get_boundary_trades(
        capture.table("trade_records"), math.gcd(DAY, *signals.TRADING_SESSION)
    )
    return signals.compute_overnight_gaps(boundary_trades, capture.comments())


def backtest_sentiment_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest hourly returns of a long-short sentiment portfolio based on comments delivered in the previous hour."""
    capture = Capture(spark, data_dir)
    comments = first_per_key(
        capture.analyzer().comments(capture.table("comment_records")),
        ["id"],
        DELIVERY_ORDER,
    )
    bars = build_hourly_bars(get_boundary_trades(capture.table("trade_records"), HOUR))
    return backtest.sentiment_portfolio(explode_tickers(comments), bars)


def co_mention_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return correlation between co-mentioned tickers."""
    capture = Capture(spark, data_dir)
    return network.compute_return_correlation(
        get_boundary_trades(capture.table("trade_records"), HOUR),
        capture.submission_mentions(),
    )
