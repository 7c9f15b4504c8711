"""Data distribution helpers for broadcasting, repartitioning and handling skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapetalk.settings import MAX_BROADCAST_BYTES

MAX_GATHERED_BYTES = 256 << 10
MIN_PARTITION_BYTES = 64 << 10
TARGET_PARTITION_BYTES = 32 << 20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``: based on file sizes for a scan, and very large if unknown."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def broadcast_if_small(table: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """Add a broadcast hint if the table's input files are small. Larger tables use a shuffle join.

    If the table was reduced from a ``source``, the source's size is checked instead, as an upper bound.
    """
    size_bytes = estimate_size_bytes(table if source is None else source)
    return (
        F.broadcast(table)
        if size_bytes <= MAX_BROADCAST_BYTES.of(table.sparkSession)
        else table
    )


def single_partition_if_tiny(table: DataFrame) -> DataFrame:
    """Coalesce a tiny table to one partition so that grouping needs no shuffle. Larger tables are unchanged."""
    return (
        table.coalesce(1) if estimate_size_bytes(table) <= MAX_GATHERED_BYTES else table
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose join key may be skewed, to a ``lookup`` that was aggregated on that key.

    Adaptive query execution splits a skewed partition only when both sides come directly from the join's
    own shuffle. The rebalance hint prevents the join from reusing the lookup's partitioning instead.
    """
    return df.join(lookup.hint("rebalance"), list(on), how)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across the available cores before expensive per-row work.

    A Parquet row group cannot be split, so a small file would keep one core busy and the others
    idle. Inputs that are tiny, or large enough to give every core its own input split, are not shuffled.
    """
    size_bytes = estimate_size_bytes(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(num_cores, size_bytes // MIN_PARTITION_BYTES)
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < num_cores * TARGET_PARTITION_BYTES
        else df
    )
