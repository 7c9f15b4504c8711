"""Market impact of discussion: price and volume changes around each post."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapetalk.functions.time import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    ceil_time,
    floor_time,
    period_number,
    shift_time,
)
from tapetalk.operators.distribution import join_lookup
from tapetalk.operators.ordered import asof_join
from tapetalk.operators.trades import TAPE_ORDER, get_boundary_trades, build_hourly_bars
from tapetalk.session import run_concurrently
from tapetalk.storage.keyed_table import TableSpec
from tapetalk.workspace import materialize

RETURN_MINUTES = (30, 120)
VOLUME_WINDOW_SECONDS = 30 * MINUTE
POST_TIME_KEY = ("ticker", "created_utc")

HOURLY_FACTS = TableSpec(
    name="hourly_facts",
    columns={
        "ticker": "string",
        "hour": "timestamp",
        "trades": "bigint",
        "volume": "double",
        "open_price": "double",
        "close_price": "double",
        "hour_return": "double",
        "comments": "bigint",
        "mean_sentiment": "double",
    },
    key=("ticker", "hour"),
)


def hourly_facts(tape: DataFrame, comments: DataFrame) -> DataFrame:
    """Join trading and comment metrics for each ticker and hour with a trade or a comment."""
    bars = build_hourly_bars(tape).withColumnRenamed("symbol", "ticker")
    comment_stats = comments.groupBy(
        floor_time("created_utc", HOUR).alias("hour"), "ticker"
    ).agg(
        F.count("*").alias("comments"),
        F.avg("body_sentiment_score").alias("mean_sentiment"),
    )
    facts = bars.join(comment_stats, ["hour", "ticker"], "full").fillna(
        0, ["trades", "volume", "comments"]
    )
    return facts.select(*HOURLY_FACTS.columns)


def compute_hourly_return_facts(records: DataFrame, comments: DataFrame) -> DataFrame:
    """Compute hourly facts from trade records, omitting ``trades`` and ``volume`` for a much cheaper query."""
    return hourly_facts(get_boundary_trades(records, HOUR), comments).drop(
        "trades", "volume"
    )


def price_impact(
    comments: DataFrame, tape: DataFrame, minutes: tuple[int, ...] = RETURN_MINUTES
) -> DataFrame:
    """Add the as-of ``price``, its ``price_time`` and a forward ``return_<n>m`` per horizon to each comment.

    A return is null if no trade occurred within its horizon. Comment timestamps have second precision, so
    the as-of join needs only the last trade per second and the distinct comment timestamps. This bounds
    the size of each ticker-day slice regardless of the ticker's activity.
    """

    def trade_asof(field: str, horizon: int) -> Column:
        return F.max(F.when(F.col("minutes") == horizon, F.col("trade")[field]))

    def forward_return(horizon: int) -> Column:
        change = trade_asof("price", horizon) / trade_asof("price", 0) - 1
        return F.when(trade_asof("time", horizon) > F.col("created_utc"), change).alias(
            f"return_{horizon}m"
        )

    last_trades = tape.groupBy(
        ceil_time("trade_time", SECOND).alias("at"), F.col("symbol").alias("ticker")
    ).agg(
        F.max("trade_time").alias("time"),
        F.max_by("price", F.struct(*TAPE_ORDER)).alias("price"),
    )
    posts, trades = run_concurrently(
        tape.sparkSession,
        lambda: materialize(comments),
        lambda: materialize(last_trades),
    )
    lookup_times = (
        posts.select(*POST_TIME_KEY)
        .distinct()
        .withColumn("minutes", F.explode(F.lit([0, *minutes])))
        .withColumn("at", shift_time("created_utc", F.col("minutes") * MINUTE))
    )
    prices = (
        asof_join(
            lookup_times,
            trades,
            ["ticker"],
            ["at"],
            "trade",
            slice_by=period_number("at", DAY),
        )
        .groupBy(*POST_TIME_KEY)
        .agg(
            trade_asof("price", 0).alias("price"),
            trade_asof("time", 0).alias("price_time"),
            *map(forward_return, minutes),
        )
    )
    return join_lookup(posts, prices, POST_TIME_KEY, "left")


def volume_impact(submissions: DataFrame, trades: DataFrame) -> DataFrame:
    """Add the ticker's trade count and volume for the 30 minutes before and after each submission.

    Time is split into 30-minute buckets, so each interval is a suffix (``tail``) of one bucket plus a prefix
    (``head``) of the next. Both are cumulative sums over at most 1,800 seconds, which avoids a range join of
    trades to submissions. Nothing is subtracted, so an empty interval sums to exactly zero.
    """

    def sum_interval(measure: str, first_step: int) -> Column:
        step = F.col("step") - first_step
        partial_sum = F.when(step == 0, F.col(f"tail_{measure}")).when(
            step == 1, F.col(f"head_{measure}")
        )
        return F.zeroifnull(F.sum(partial_sum))

    submissions = materialize(submissions)
    trades_per_second = trades.groupBy(
        F.col("symbol").alias("ticker"), F.unix_seconds("trade_time").alias("second")
    ).agg(F.count("*").alias("trades"), F.sum("volume").alias("volume"))
    boundaries = (
        submissions.select(*POST_TIME_KEY)
        .distinct()
        .withColumn("step", F.explode(F.lit([-1, 0, 1])))
        .withColumn(
            "second",
            F.unix_seconds("created_utc") + F.col("step") * VOLUME_WINDOW_SECONDS,
        )
    )
    # Intervals are half-open: trades in a boundary second belong to the interval that starts there.
    bucket_window = Window.partitionBy(
        "ticker", F.floor(F.col("second") / VOLUME_WINDOW_SECONDS)
    )
    prefix_window = bucket_window.orderBy("second", F.asc_nulls_last("step"))
    suffix_window = bucket_window.orderBy(F.desc("second"), F.asc_nulls_first("step"))
    measures = ("trades", "volume")
    interval_totals = (
        boundaries.unionByName(trades_per_second, allowMissingColumns=True)
        .select(
            "*",
            *(
                F.sum(measure).over(prefix_window).alias(f"head_{measure}")
                for measure in measures
            ),
            *(
                F.sum(measure).over(suffix_window).alias(f"tail_{measure}")
                for measure in measures
            ),
        )
        .filter("step IS NOT NULL")
        .groupBy(*POST_TIME_KEY)
        .agg(
            *(
                sum_interval(measure, -1).alias(f"{measure}_before")
                for measure in measures
            ),
            *(
                sum_interval(measure, 0).alias(f"{measure}_after")
                for measure in measures
            ),
        )
        .withColumn("volume_ratio", F.try_divide("volume_after", "volume_before"))
    )
    return join_lookup(submissions, interval_totals, POST_TIME_KEY, "left")
