"""Ticker co-mention graph analytics. The node count is bounded by the size of the ticker dictionary."""

import math

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapetalk.analytics import correlation_tiles
from tapetalk.functions.numbers import CONSTANT_TOLERANCE
from tapetalk.operators.graph import connected_components, page_rank
from tapetalk.operators.trades import build_hourly_bars
from tapetalk.workspace import materialize

cloudpickle.register_pickle_by_value(correlation_tiles)

MIN_SHARED_THREADS = 2
OVERLAP_ONE_IN = 20
MIN_COMMON_HOURS = 10
TILE_SYMBOLS = 128

EDGE_COLUMN_MAPPING = {
    "ticker_a": "node",
    "ticker_b": "other",
    "shared_threads": "weight",
}


def count_shared_threads(mentions: DataFrame) -> DataFrame:
    """Return ``ticker_a, ticker_b, shared_threads, threads_a, threads_b`` in both directions, including self-pairs.

    Threads are pre-aggregated by the set of tickers they mention. Only the distinct sets are then
    exploded, one ticker at a time, and immediately aggregated, which avoids a self-join on threads.
    """
    ticker_threads = F.max("shared_threads")
    return (
        mentions.groupBy("id")
        .agg(F.sort_array(F.collect_set("ticker")).alias("named"))
        .groupBy("named")
        .agg(F.count("*").alias("threads"))
        .withColumn("ticker_a", F.explode("named"))
        .select("threads", "ticker_a", F.explode("named").alias("ticker_b"))
        .groupBy("ticker_a", "ticker_b")
        .agg(F.sum("threads").alias("shared_threads"))
        .withColumns(
            {
                f"threads_{side}": ticker_threads.over(
                    Window.partitionBy(f"ticker_{side}")
                )
                for side in "ab"
            }
        )
    )


def co_mentions(mentions: DataFrame) -> DataFrame:
    """Return each co-mentioned ticker pair with the Jaccard similarity of their threads as ``overlap``."""
    pairs = count_shared_threads(mentions).where("ticker_a < ticker_b")
    return pairs.selectExpr(
        "*", "shared_threads / (threads_a + threads_b - shared_threads) AS overlap"
    )


def compute_ticker_pagerank(mentions: DataFrame) -> DataFrame:
    """Compute each ticker's PageRank, weighting edges by shared thread count."""
    return page_rank(
        count_shared_threads(mentions).withColumnsRenamed(EDGE_COLUMN_MAPPING)
    ).toDF("ticker", "neighbours", "influence")


def groups(mentions: DataFrame) -> DataFrame:
    """Find connected components of tickers, using edges with at least two shared threads and 5% Jaccard similarity."""
    intersection_size = F.col("shared_threads")
    union_size = F.expr("threads_a + threads_b - shared_threads")
    is_strong_edge = (intersection_size >= MIN_SHARED_THREADS) & (
        OVERLAP_ONE_IN * intersection_size >= union_size
    )
    edges = count_shared_threads(mentions).where(
        is_strong_edge | (F.col("ticker_a") == F.col("ticker_b"))
    )
    components = connected_components(
        edges.withColumnsRenamed(EDGE_COLUMN_MAPPING)
    ).toDF("ticker", "group_id")
    return components.withColumn(
        "group_size", F.count("*").over(Window.partitionBy("group_id"))
    )


def compute_return_correlation(
    tape: DataFrame, mentions: DataFrame, tile_size: int = TILE_SYMBOLS
) -> DataFrame:
    """Compute hourly return correlations and shared thread counts for symbol pairs with ten or more common hours.

    A self-join on hour would produce a row per pair and hour. Instead, symbols are hash-partitioned into
    tiles, and each task correlates two tiles as matrices and emits only the result rows.
    """
    returns = materialize(
        build_hourly_bars(tape)
        .withColumn("hours", F.count("*").over(Window.partitionBy("symbol")))
        .where(F.col("hours") >= MIN_COMMON_HOURS)
        .select("symbol", F.unix_seconds("hour").alias("clock"), "hour_return")
    )
    num_tiles = max(
        1,
        math.ceil(
            returns.select(F.approx_count_distinct("symbol")).first()[0] / tile_size
        ),
    )
    thresholds = (MIN_COMMON_HOURS, CONSTANT_TOLERANCE)
    correlations = (
        returns.withColumn("tile", F.pmod(F.hash("symbol"), num_tiles))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(num_tiles - 1))))
        .withColumns(
            {"low": F.least("tile", "other"), "high": F.greatest("tile", "other")}
        )
        .repartition(
            min(
                num_tiles * num_tiles, tape.sparkSession.sparkContext.defaultParallelism
            ),
            "low",
            "high",
        )
        .groupBy("low", "high")
        .applyInPandas(
            lambda pdf: correlation_tiles.correlate_tiles(pdf, *thresholds),
            correlation_tiles.CORRELATION_SCHEMA,
        )
        .selectExpr(
            "least(first, second) AS symbol_a",
            "greatest(first, second) AS symbol_b",
            "hours",
            "correlation",
        )
    )
    thread_counts = count_shared_threads(mentions).selectExpr(
        "ticker_a AS symbol_a", "ticker_b AS symbol_b", "shared_threads"
    )
    return correlations.join(thread_counts, ["symbol_a", "symbol_b"], "left").fillna(
        0, "shared_threads"
    )
