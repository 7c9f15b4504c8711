"""Backtest of an hourly long-short sentiment portfolio, without look-ahead bias."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapetalk.functions.time import HOUR, floor_time, shift_time


def sentiment_portfolio(first_writes: DataFrame, hourly_bars: DataFrame) -> DataFrame:
    """Compute position counts, return, cumulative return and drawdown for each hour with a position.

    ``first_writes`` holds each comment as first delivered, so later edits cannot introduce look-ahead bias.
    A ticker's signal is the exact sum of the scores received in the previous hour, and its weight is that
    signal divided by the sum of absolute signals. Weight assigned to a ticker with no trades stays uninvested.
    The unpartitioned cumulative window processes only one row per hour.
    """
    signal = F.col("signal")
    signals = (
        first_writes.groupBy(
            shift_time(floor_time("written_at", HOUR), HOUR).alias("hour"), "ticker"
        )
        .agg(
            F.sum(F.col("body_sentiment_score").cast("decimal(8, 4)"))
            .cast("double")
            .alias("signal")
        )
        .filter(signal != 0)
    )
    running_window = Window.orderBy("hour").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        signals.join(
            hourly_bars.selectExpr("hour", "symbol AS ticker", "hour_return"),
            ["hour", "ticker"],
            "left",
        )
        .groupBy("hour")
        .agg(
            F.count_if(signal > 0).alias("longs"),
            F.count_if(signal < 0).alias("shorts"),
            F.count("hour_return").alias("traded"),
            (
                F.zeroifnull(F.sum(signal * F.col("hour_return")))
                / F.sum(F.abs(signal))
            ).alias("portfolio_return"),
        )
        .withColumn("total_return", F.sum("portfolio_return").over(running_window))
        .withColumn(
            "drawdown",
            F.greatest(F.max("total_return").over(running_window), F.lit(0.0))
            - F.col("total_return"),
        )
    )
