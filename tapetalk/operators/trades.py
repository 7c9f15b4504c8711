"""Build the price table (one row per symbol and second) and the tape (one row per trade) from trade records."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapetalk.functions.time import (
    HOUR,
    MAX_MILLIS,
    floor_time,
    period_number,
    is_in_timestamp_range,
)
from tapetalk.operators.delivery import (
    DELIVERY_ORDER,
    POSITION_COLUMNS,
    WRITE_ORDER,
    with_position,
)
from tapetalk.operators.distribution import broadcast_if_small
from tapetalk.operators.ranking import first_per_key, last_per_key
from tapetalk.workspace import materialize

HAS_VALID_TIMESTAMP = f"t BETWEEN -{MAX_MILLIS} AND {MAX_MILLIS}"
IS_VALID_TRADE = f"p > 0 AND v > 0 AND {HAS_VALID_TIMESTAMP}"

# Trades have no ID, so these columns form the deduplication key.
TRADE_KEY = ("trade_time", "symbol", "price", "volume")
TAPE_ORDER = ("trade_time", "seq")


def price_writes(records: DataFrame) -> DataFrame:
    """Convert trade records to price table writes, truncating timestamps to the second."""
    return (
        with_position(records)
        .filter(is_in_timestamp_range("t"))
        .selectExpr(
            "s AS symbol",
            "timestamp_millis(t - pmod(t, 1000)) AS timestamp",
            "p AS price",
            "v AS volume",
            "c AS conditions",
            "received_at AS written_at",
            *POSITION_COLUMNS,
        )
    )


def deduplicate_price_writes(writes: DataFrame) -> DataFrame:
    """Keep the last delivered write for each symbol and second."""
    return last_per_key(writes, ["timestamp", "symbol"], WRITE_ORDER)


def build_price_rows(records: DataFrame) -> DataFrame:
    """Build the deduplicated price table from trade records."""
    return deduplicate_price_writes(price_writes(records))


def get_latest_price_rows(records: DataFrame, limit: int = 1) -> DataFrame:
    """Return the latest ``limit`` price rows for each symbol.

    Each task shuffles only the writes for its latest ``limit`` distinct seconds per symbol.
    """
    if limit == 1:
        return last_per_key(
            price_writes(records), ["symbol"], ["timestamp", *WRITE_ORDER]
        )
    recency_rank = F.dense_rank().over(
        Window.partitionBy("symbol").orderBy(F.desc("timestamp"))
    )
    return deduplicate_price_writes(
        price_writes(records)
        .withColumn("age", recency_rank)
        .filter(F.col("age") <= limit)
        .drop("age")
    )


def build_tape_writes(records: DataFrame) -> DataFrame:
    """Map records with a positive price and volume and a valid timestamp to the tape schema."""
    return records.filter(IS_VALID_TRADE).selectExpr(
        "seq",
        "s AS symbol",
        "timestamp_millis(t) AS trade_time",
        "p AS price",
        "v AS volume",
        "c AS conditions",
        "received_at",
    )


def build_tape_rows(records: DataFrame) -> DataFrame:
    """Build the deduplicated tape, keeping the first delivery of each trade."""
    return first_per_key(build_tape_writes(records), TRADE_KEY, DELIVERY_ORDER)


def get_boundary_trades(records: DataFrame, period_seconds: int) -> DataFrame:
    """Return the deduplicated trades at each symbol's first and last trade time in each period.

    Open and close prices depend only on these trades, so the rest are filtered out before the shuffle.
    """
    writes = build_tape_writes(records)
    by_period = writes.groupBy(period_number("trade_time", period_seconds), "symbol")
    period_bounds = by_period.agg(
        F.array(F.min("trade_time"), F.max("trade_time")).alias("ends")
    )
    boundary_times = materialize(
        period_bounds.select(F.explode("ends").alias("trade_time"), "symbol")
    )
    boundary_writes = writes.join(
        broadcast_if_small(boundary_times), boundary_times.columns, "left_semi"
    )
    return first_per_key(boundary_writes, TRADE_KEY, DELIVERY_ORDER)


def get_distinct_trades(records: DataFrame) -> DataFrame:
    """Return the time, symbol, price and volume of each distinct trade; selecting only the key avoids a sort."""
    return build_tape_writes(records).select(*TRADE_KEY).distinct()


def bar_aggregates() -> list[Column]:
    """Return the aggregate expressions for a bar over tape rows: OHLC prices, trade count, volume and VWAP."""
    order = F.struct(*TAPE_ORDER)
    return [
        F.min_by("price", order).alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max_by("price", order).alias("close_price"),
        F.count("*").alias("trades"),
        F.sum("volume").alias("volume"),
        F.expr("sum(price * volume) / sum(volume)").alias("vwap"),
    ]


def build_bars(tape: DataFrame, period_seconds: int, name: str) -> DataFrame:
    """Build one bar per symbol and period with trades; column ``name`` holds the period's start time."""
    return tape.groupBy(
        floor_time("trade_time", period_seconds).alias(name), "symbol"
    ).agg(*bar_aggregates())


def build_hourly_bars(tape: DataFrame) -> DataFrame:
    """Build one bar per symbol and ``hour``, with its open-to-close ``hour_return``."""
    return build_bars(tape, HOUR, "hour").withColumn(
        "hour_return", F.col("close_price") / F.col("open_price") - 1
    )
