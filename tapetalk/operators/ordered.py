"""Skew-tolerant, order-dependent operations on groups of any size.

A window partitioned by key sorts all rows of a key in one task. Here each key is split into *slices*
of consecutive rows: windows run within a slice, and one partial aggregate row per slice propagates
results across slices. The slice ID can be any column named ``slice`` that is non-decreasing in each
key's sort order.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tapetalk.operators.distribution import broadcast_if_small
from tapetalk.settings import SLICE_ROWS
from tapetalk.workspace import materialize

MAX_INLINE_CUTS = 32_768


def with_slices(
    df: DataFrame,
    sort_key: Sequence[str],
    like: DataFrame | None = None,
    slice_rows: int | None = None,
) -> DataFrame:
    """Add a ``slice`` column with the ID of the ``sort_key`` range that each row falls in.

    Range boundaries are sampled, so each slice holds about ``slice_rows`` rows (default:
    ``spark.tapetalk.sliceRows``) regardless of key or timestamp skew, provided that the full ``sort_key``
    is unique per row. The boundaries are fixed, so slicing is deterministic across task retries.
    If there are too many to inline in the query plan, a subset is inlined and the rest are joined from a
    table. ``like`` is a cheaper DataFrame with the same distribution to take the sample from.
    """
    slice_rows = slice_rows or SLICE_ROWS.of(df.sparkSession)
    population = df if like is None else like
    row_count = population.count()
    if row_count <= slice_rows:
        return df.withColumn("slice", F.lit(0))

    dtypes = dict(df.dtypes)
    sort_struct = F.struct(
        *(
            F.unix_micros(name).alias(name) if dtypes[name] == "timestamp" else name
            for name in sort_key
        )
    )
    sorted_boundaries = F.sort_array(F.collect_set(sort_struct)).alias("cuts")
    key_hash = F.xxhash64(*sort_key)
    sample = population.filter(key_hash % slice_rows == 0)
    downsample_factor = math.ceil(row_count / slice_rows / MAX_INLINE_CUTS)
    inline_df = sample.filter(key_hash % (slice_rows * downsample_factor) == 0).select(
        sorted_boundaries
    )
    boundaries = inline_df.select(
        F.transform("cuts", lambda boundary: F.to_json(boundary))
    ).first()[0]

    def slice_by_inline_boundaries(input_df: DataFrame) -> DataFrame:
        """Assign slices by binary search, using one projection per step to stay within Spark codegen."""
        input_df = input_df.withColumn("slice", F.lit(0))
        for bit in reversed(range(len(boundaries).bit_length())):
            midpoints = F.from_json(
                F.lit(f"[{','.join(boundaries[2**bit - 1 :: 2 * 2**bit])}]"),
                inline_df.schema[0].dataType,
            )
            input_df = input_df.withColumn(
                "slice",
                2 * F.col("slice")
                + _past_boundary_flag(F.get(midpoints, F.col("slice")), sort_struct),
            )
        return input_df

    if downsample_factor == 1:
        return slice_by_inline_boundaries(df)
    boundary_lookup = materialize(
        slice_by_inline_boundaries(sample).groupBy("slice").agg(sorted_boundaries)
    )
    num_bits = (
        boundary_lookup.select(F.zeroifnull(F.max(F.size("cuts"))))
        .first()[0]
        .bit_length()
    )
    sliced = (
        slice_by_inline_boundaries(df)
        .join(broadcast_if_small(boundary_lookup), "slice", "left")
        .withColumn("passed", F.lit(0))
    )
    for bit in reversed(range(num_bits)):
        midpoint = F.get("cuts", F.col("passed") + 2**bit - 1)
        sliced = sliced.withColumn(
            "passed",
            F.col("passed") + 2**bit * _past_boundary_flag(midpoint, sort_struct),
        )
    return sliced.select(
        *df.drop("slice").columns,
        (F.col("slice") * 2**num_bits + F.col("passed")).alias("slice"),
    )


def _past_boundary_flag(boundary: Column, place: Column) -> Column:
    return F.coalesce(boundary <= place, F.lit(False)).cast("int")


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over preceding rows, with a function to merge two partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def running_max(value: Column | str) -> RunningAggregate:
    """Define a running maximum of ``value``, which is null if there are no preceding non-null values."""
    return RunningAggregate(value, F.max, F.greatest)


def running_min(value: Column | str) -> RunningAggregate:
    """Define a running minimum of ``value``, which is null if there are no preceding non-null values."""
    return RunningAggregate(value, F.min, F.least)


def running_sum(value: Column | str) -> RunningAggregate:
    """Define a running sum of ``value``, which is 0 if there are no preceding non-null values."""
    return RunningAggregate(
        value, F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
    )


def with_running_aggregates(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    aggregates: dict[str, RunningAggregate],
    reverse: bool = False,
) -> DataFrame:
    """Add per-key running aggregates to a sliced DataFrame, excluding the current row."""
    direction = F.desc if reverse else F.asc

    def build_preceding_window(
        partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> WindowSpec:
        window = Window.partitionBy(*partition_cols).orderBy(
            *map(direction, order_cols)
        )
        return window.rowsBetween(Window.unboundedPreceding, -1)

    slice_window = build_preceding_window([*key, "slice"], order)
    cross_slice_window = build_preceding_window(key, ["slice"])
    slice_aggs = {name: spec.aggregate(spec.value) for name, spec in aggregates.items()}
    prior_slice_totals = (
        df.groupBy(*key, "slice")
        .agg(*(agg_expr.alias(name) for name, agg_expr in slice_aggs.items()))
        .withColumns(
            {
                name: spec.aggregate(name).over(cross_slice_window)
                for name, spec in aggregates.items()
            }
        )
        .dropna("all", subset=list(aggregates))
    )
    return df.join(prior_slice_totals, [*key, "slice"], "left").withColumns(
        {
            name: spec.combine(F.col(name), slice_aggs[name].over(slice_window))
            for name, spec in aggregates.items()
        }
    )


def asof_join(
    probes: DataFrame,
    events: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    name: str,
    *,
    forward: bool = False,
    slice_by: Column | None = None,
) -> DataFrame:
    """Join each probe row to the latest event with the same key at or before it, as struct column ``name``.

    With ``forward``, match the earliest event at or after it. The struct holds the event's columns other
    than ``key``, and is null if there is no match. Both sides are unioned into one timeline to avoid a
    many-to-many join. Pass ``slice_by`` to skip sampling when each time bucket is known to hold few rows.
    """
    payload_cols = [column for column in events.columns if column not in (*key, *order)]
    tagged_events = events.dropna(subset=list(key)).select(
        *key,
        *order,
        F.lit(1 if forward else -1).alias("side"),
        F.struct(*order, *payload_cols).alias("event"),
    )
    timeline = probes.withColumn("side", F.lit(0)).unionByName(
        tagged_events, allowMissingColumns=True
    )
    if slice_by is None:
        timeline = with_slices(
            timeline.withColumn("tie", F.xxhash64(*probes.columns)),
            [*key, *order, "side", "tie"],
        )
    else:
        timeline = timeline.withColumn("slice", slice_by)
    nearest_event = running_min("event") if forward else running_max("event")
    joined = with_running_aggregates(
        timeline, key, [*order, "side"], {name: nearest_event}, reverse=forward
    )
    return joined.filter("side = 0").select(*probes.columns, name)
