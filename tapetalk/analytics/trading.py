"""Analyses of the trade tape and the price table."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tapetalk.functions.numbers import approximate_quantiles, decimal_difference
from tapetalk.functions.sharing import evaluate_once
from tapetalk.functions.time import MINUTE, utc_day, utc_hour_of_day
from tapetalk.operators.delivery import WRITE_ORDER
from tapetalk.operators.ordered import with_slices
from tapetalk.operators.trades import (
    TAPE_ORDER,
    bar_aggregates,
    build_tape_rows,
    build_tape_writes,
)

GRID_SECONDS = 5 * MINUTE
NEIGHBOURS_EACH_SIDE = 5
MIN_NEIGHBOURS = 4
MIN_PRICE_RATIO = 0.8
MAX_PRICE_RATIO = 1.2
HOURS_OF_DAY = range(24)


def bucket_trades_by_time(records: DataFrame) -> DataFrame:
    """Build the trade tape with UTC ``day`` and ``slice`` (range bucket) columns for ordered processing per symbol."""
    trades = build_tape_rows(records).withColumn("day", utc_day("trade_time"))
    return with_slices(trades, ["symbol", *TAPE_ORDER], like=build_tape_writes(records))


def build_daily_summary(sliced_trades: DataFrame) -> DataFrame:
    """Compute the OHLCV bar, realized volatility and maximum drawdown per symbol and day.

    Log returns and drawdowns are first aggregated within each slice. Merging the slices then accounts for the
    return from one slice's close to the next one's open, and the drawdown from an earlier high to a slice's low.
    """
    slice_window = Window.partitionBy("slice", "symbol", "day").orderBy(*TAPE_ORDER)
    prior_slices = (
        Window.partitionBy("symbol", "day")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sliced_trades.withColumn(
            "move", F.ln(F.col("price") / F.lag("price").over(slice_window))
        )
        .withColumn("fall", 1 - F.col("price") / F.max("price").over(slice_window))
        .groupBy("slice", "symbol", "day")
        .agg(
            *bar_aggregates(),
            F.sum(F.col("move") ** 2).alias("squares"),
            F.max("fall").alias("fall"),
        )
        .withColumn(
            "first_move",
            F.ln(F.col("open_price") / F.last("close_price").over(prior_slices)),
        )
        .withColumn(
            "long_fall", 1 - F.col("low_price") / F.max("high_price").over(prior_slices)
        )
        .groupBy("symbol", "day")
        .agg(
            F.min_by("open_price", "slice").alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            F.max_by("close_price", "slice").alias("close_price"),
            F.sum("trades").alias("trades"),
            F.sum("volume").alias("volume"),
            F.expr("sum(vwap * volume) / sum(volume)").alias("vwap"),
            F.sqrt(
                F.sum(F.zeroifnull("squares") + F.zeroifnull("first_move") ** 2)
            ).alias("realized_volatility"),
            F.max(F.greatest("fall", "long_fall")).alias("max_drawdown"),
        )
    )


def find_bad_ticks(sliced_trades: DataFrame) -> DataFrame:
    """Find trades priced more than 20% from the median of the five preceding and five following trades that day.

    Most trades have all their neighbours in the same slice. The few near a slice boundary are regrouped with
    their neighbours by symbol and day, and evaluated in a second window.
    """
    radius = NEIGHBOURS_EACH_SIDE
    price = F.col("price")
    slice_window = Window.partitionBy("slice", "symbol", "day").orderBy(*TAPE_ORDER)
    edge_window = Window.partitionBy(
        "symbol", "day", F.when(~F.col("on_seam"), F.col("slice"))
    ).orderBy(*TAPE_ORDER)

    def get_neighbours(window: WindowSpec) -> Column:
        return F.array(
            *(
                shift(price, n + 1).over(window)
                for shift in (F.lag, F.lead)
                for n in range(radius)
            )
        )

    def is_near_edge(offset: int) -> Column:
        return (
            F.lag(price, offset).over(slice_window).isNull()
            | F.lead(price, offset).over(slice_window).isNull()
        )

    # The median lies between the min and max, so this cheap pre-filter rules out nearly all trades.
    is_candidate = (price / F.array_max("near") < MIN_PRICE_RATIO) | (
        price / F.array_min("near") > MAX_PRICE_RATIO
    )
    return (
        sliced_trades.withColumns(
            {
                "near": get_neighbours(slice_window),
                "at_end": is_near_edge(radius),
                "on_seam": is_near_edge(2 * radius),
            }
        )
        .filter(F.col("on_seam") | is_candidate)
        .withColumn(
            "near",
            F.when(F.col("at_end"), get_neighbours(edge_window)).otherwise(
                F.col("near")
            ),
        )
        .filter(is_candidate)
        .withColumn("sorted", evaluate_once(F.sort_array(F.array_compact("near"))))
        .filter(F.size("sorted") >= MIN_NEIGHBOURS)
        .selectExpr(
            "*",
            "(sorted[(size(sorted) - 1) div 2] + sorted[size(sorted) div 2]) / 2 AS local_median",
        )
        .selectExpr(
            "seq",
            "symbol",
            "trade_time",
            "price",
            "local_median",
            "price / local_median AS ratio",
        )
        .filter(~F.col("ratio").between(MIN_PRICE_RATIO, MAX_PRICE_RATIO))
    )


def summarize_trade_conditions(trades: DataFrame) -> DataFrame:
    """Compute the trade count and volume share per symbol and condition code, using '' for trades with no code."""
    # Every trade gets one extra null code, so the null group holds the symbol's total volume.
    total_volume = F.max(F.when(F.isnull("code"), F.col("volume"))).over(
        Window.partitionBy("symbol")
    )
    return (
        trades.selectExpr(
            "symbol", "volume", "array_except(conditions, array('', NULL)) AS codes"
        )
        .selectExpr(
            "symbol",
            "volume",
            "explode(array_append(if(size(codes) > 0, codes, array('')), NULL)) AS code",
        )
        .groupBy("symbol", "code")
        .agg(F.count("*").alias("trades"), F.sum("volume").alias("volume"))
        .withColumn("volume_share", F.col("volume") / total_volume)
        .filter("code IS NOT NULL")
    )


def compute_overwritten_volume(trades: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute the share of trade volume retained in the price table (one row per second), per symbol and day."""

    def aggregate_daily(
        df: DataFrame, time_col: str, count_alias: str, volume_alias: str
    ) -> DataFrame:
        grouped = df.groupBy("symbol", utc_day(time_col).alias("day"))
        return grouped.agg(
            F.count("*").alias(count_alias), F.sum("volume").alias(volume_alias)
        )

    stored = aggregate_daily(
        prices.filter("price > 0 AND volume > 0"),
        "timestamp",
        "stored_rows",
        "stored_volume",
    )
    return (
        aggregate_daily(trades, "trade_time", "tape_trades", "tape_volume")
        .join(stored, ["symbol", "day"], "left")
        .fillna(0, ["stored_rows", "stored_volume"])
        .withColumn(
            "kept_share",
            F.least(F.col("stored_volume") / F.col("tape_volume"), F.lit(1.0)),
        )
    )


def hourly_change_matrix(prices: DataFrame) -> DataFrame:
    """Pivot hourly price changes (last minus first) into columns ``h00`` to ``h23``, per symbol and day."""
    epoch_seconds = F.unix_seconds("timestamp")
    return (
        prices.groupBy(
            utc_day("timestamp").alias("day"),
            utc_hour_of_day("timestamp").alias("hour"),
            "symbol",
        )
        .agg(
            _latest_price(epoch_seconds).alias("newest"),
            _latest_price(-epoch_seconds).alias("oldest"),
        )
        .withColumn("change", decimal_difference("newest", "oldest", 4))
        .groupBy("symbol", "day")
        .pivot("hour", list(HOURS_OF_DAY))
        .agg(F.first("change"))
        .toDF("symbol", "day", *(f"h{hour:02d}" for hour in HOURS_OF_DAY))
    )


def step_grid(prices: DataFrame, seconds: int = GRID_SECONDS) -> DataFrame:
    """Resample prices to a fixed interval with forward fill, between each symbol's first and last price of the day."""
    first_tick = (F.ceil(F.unix_seconds("timestamp") / seconds) * seconds).alias(
        "first_tick"
    )
    next_tick = F.lead("first_tick").over(
        Window.partitionBy("symbol", "day").orderBy("first_tick")
    )
    return (
        prices.groupBy(first_tick, "symbol", utc_day("timestamp").alias("day"))
        .agg(
            F.unix_seconds(F.max("timestamp")).alias("seen"),
            _latest_price("timestamp").alias("price"),
        )
        .withColumn("held_until", F.coalesce(next_tick - 1, "seen"))
        .filter("first_tick <= held_until")
        .withColumn(
            "second", F.explode(F.sequence("first_tick", "held_until", F.lit(seconds)))
        )
        .selectExpr(
            "symbol",
            "timestamp_seconds(second) AS tick",
            "price",
            "second - seen AS age_seconds",
        )
    )


def _latest_price(time_col: Column | str) -> Column:
    """Return an aggregate for the last-written price at the maximum ``time_col``, so no deduplication is needed."""
    return F.max_by("price", F.struct(time_col, *WRITE_ORDER))


def estimate_size_quantiles(records: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 trade sizes per symbol using mergeable sketches."""
    return (
        records.filter("p > 0 AND v > 0")
        .groupBy("s")
        .agg(
            F.count("*").alias("records"),
            approximate_quantiles("v", (0.5, 0.9, 0.99)).alias("q"),
        )
        .selectExpr(
            "s AS symbol", "records", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
        )
    )
