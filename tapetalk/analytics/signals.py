"""Four analyses of the relationship between forum sentiment and price movements."""

from calendar import SATURDAY

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapetalk.functions.numbers import all_non_constant
from tapetalk.functions.time import (
    DAY,
    HOUR,
    MINUTE,
    period_number,
    shift_time,
    utc_day,
    utc_second_of_day,
)
from tapetalk.operators.delivery import WRITE_ORDER
from tapetalk.operators.ordered import running_sum, with_running_aggregates, with_slices
from tapetalk.operators.ranking import last_per_key
from tapetalk.operators.trades import bar_aggregates
from tapetalk.workspace import materialize

MAX_LAG_HOURS = 3
MIN_CORRELATION_PAIRS = 3
DECILES = 10
# Regular trading hours in seconds since UTC midnight, and the z-score for a 95% confidence interval.
TRADING_SESSION = (14 * HOUR + 30 * MINUTE, 21 * HOUR)
CONFIDENCE_Z = 1.96


def compute_lead_lag_correlation(hourly_facts: DataFrame) -> DataFrame:
    """Correlate hourly sentiment with the return ``lag_hours`` later, per ticker and lag."""
    lag_window = (
        Window.partitionBy("ticker")
        .orderBy("clock")
        .rangeBetween(-MAX_LAG_HOURS, MAX_LAG_HOURS)
    )
    corr_cols = ("mean_sentiment", "later_return")
    pearson = F.try_divide(
        F.covar_pop(*corr_cols), F.stddev_pop(corr_cols[0]) * F.stddev_pop(corr_cols[1])
    )
    return (
        hourly_facts.withColumn("clock", period_number("hour", HOUR))
        .withColumn(
            "hours", F.collect_list(F.struct("clock", "hour_return")).over(lag_window)
        )
        .select(
            "ticker",
            "clock",
            "mean_sentiment",
            F.inline("hours").alias("later", "later_return"),
        )
        .dropna(subset=list(corr_cols))
        .groupBy(
            "ticker", (F.col("later") - F.col("clock")).cast("int").alias("lag_hours")
        )
        .agg(
            F.count("*").alias("pairs"),
            F.when(
                (F.count("*") >= MIN_CORRELATION_PAIRS) & all_non_constant(*corr_cols),
                pearson,
            ).alias("correlation"),
        )
    )


def compute_returns_by_decile(price_impact: DataFrame) -> DataFrame:
    """Compute the exact median 30-minute return and the share of positive returns per sentiment decile.

    Scores have four decimal places, so their histogram has at most 20,001 rows and can be ranked in a
    single task and broadcast. Medians are derived from cumulative counts over range slices of the returns.
    """

    def get_return_at_rank(rank: Column) -> Column:
        return F.max(F.when(F.col("below") <= F.floor(rank), F.col("return_30m")))

    histogram = materialize(
        price_impact.filter("return_30m IS NOT NULL")
        .groupBy(F.round("body_sentiment_score", 4).alias("mood"), "return_30m")
        .agg(F.count("*").alias("n"))
    )
    deciles = (
        histogram.groupBy("mood")
        .agg(F.sum("n").alias("n"))
        .selectExpr(
            "*",
            f"int(1 + {DECILES} * (sum(n) OVER (ORDER BY mood) - n) div sum(n) OVER ()) AS decile",
        )
        .selectExpr("mood", "decile", "sum(n) OVER (PARTITION BY decile) AS size")
    )
    order_cols = ["return_30m", "mood"]
    decile_size = F.col("size")
    sliced_histogram = with_slices(histogram, order_cols).join(
        F.broadcast(deciles), "mood"
    )
    return (
        with_running_aggregates(
            sliced_histogram, ["decile"], order_cols, {"below": running_sum("n")}
        )
        .groupBy("decile")
        .agg(
            F.sum("n").alias("comments"),
            F.min("mood").alias("min_score"),
            F.max("mood").alias("max_score"),
            (
                (
                    get_return_at_rank((decile_size - 1) / 2)
                    + get_return_at_rank(decile_size / 2)
                )
                / 2
            ).alias("median_return"),
            F.expr("sum(if(return_30m > 0, n, 0)) / sum(n)").alias("up_share"),
        )
    )


def forum_hit_rates(price_impact: DataFrame) -> DataFrame:
    """Rank forums by how often comment sentiment predicted the direction of the next 30-minute return.

    Each comment counts as one prediction in ``calls``, regardless of how many tickers it has. The score of its
    latest version is compared with the mean return of its tickers, and it is excluded if either is zero.
    ``place`` ranks by ``lower_bound``, the lower bound of the Wilson score interval for the hit rate, so a
    forum with a small sample does not rank first by chance.
    """
    versions = price_impact.groupBy(
        "id", *WRITE_ORDER, F.lower("subreddit").alias("forum"), "body_sentiment_score"
    )
    latest_comments = last_per_key(
        versions.agg(F.avg("return_30m").alias("move")), ["id"], WRITE_ORDER
    )
    sign_agreement = F.signum("body_sentiment_score") * F.signum(F.round("move", 12))
    calls = F.col("calls")
    hits = F.col("hits")
    z_squared = CONFIDENCE_Z**2
    margin = CONFIDENCE_Z * F.sqrt(hits * (1 - hits / calls) + z_squared / 4)
    return (
        latest_comments.filter(sign_agreement != 0)
        .groupBy("forum")
        .agg(F.count("*").alias("calls"), F.count_if(sign_agreement > 0).alias("hits"))
        .withColumns(
            {
                "hit_rate": hits / calls,
                "lower_bound": (hits + z_squared / 2 - margin) / (calls + z_squared),
            }
        )
        .withColumn(
            "place", F.rank().over(Window.orderBy(F.round("lower_bound", 12).desc()))
        )
        .orderBy("place", "forum")
    )


def compute_overnight_gaps(
    trades: DataFrame, comments: DataFrame, session: tuple[int, int] = TRADING_SESSION
) -> DataFrame:
    """Compute the opening gap and off-hours comment statistics per ticker and session, excluding its first session.

    A ticker has a session on each weekday on which it trades during session hours. The gap is the session's
    open price divided by the previous session's close, minus 1. All comments between the two sessions are
    included, so weekend and holiday comments are attributed to the next session.
    """
    session_open, session_close = session

    def is_in_session(time_col: str) -> Column:
        return utc_second_of_day(time_col).between(session_open, session_close - 1)

    session_bars = (
        trades.filter(
            is_in_session("trade_time")
            & (F.weekday(utc_day("trade_time")) < int(SATURDAY))
        )
        .groupBy(F.col("symbol").alias("ticker"), utc_day("trade_time").alias("day"))
        .agg(*bar_aggregates())
    )
    score = F.col("body_sentiment_score")
    overnight_score = F.when(~is_in_session("created_utc"), score)
    comment_stats = comments.groupBy(
        "ticker", utc_day(shift_time("created_utc", DAY - session_close)).alias("day")
    ).agg(
        F.struct(F.count(score).alias("comments"), F.sum(score).alias("mood")).alias(
            "all_day"
        ),
        F.struct(
            F.count(overnight_score).alias("comments"),
            F.sum(overnight_score).alias("mood"),
        ).alias("night"),
    )
    prior_days = (
        Window.partitionBy("ticker")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        session_bars.join(comment_stats, ["ticker", "day"], "full")
        .withColumn(
            "closed",
            F.when(F.isnull("open_price"), F.col("all_day")).otherwise(F.col("night")),
        )
        .select("*", "closed.*")
        .withColumn("sessions_before", F.count("close_price").over(prior_days))
        .withColumn(
            "previous_close", F.last("close_price", ignorenulls=True).over(prior_days)
        )
        .groupBy("ticker", "sessions_before")
        .agg(
            F.max("day").alias("day"),
            F.max("previous_close").alias("previous_close"),
            F.max("open_price").alias("open_price"),
            (F.max("open_price") / F.max("previous_close") - 1).alias("gap"),
            F.zeroifnull(F.sum("comments")).alias("comments"),
            (F.sum("mood") / F.sum("comments")).alias("mean_sentiment"),
        )
        .filter("gap IS NOT NULL")
        .drop("sessions_before")
    )
