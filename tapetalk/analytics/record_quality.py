"""Data quality and freshness metrics for incoming records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapetalk.functions.numbers import approximate_quantiles
from tapetalk.functions.time import HOUR, floor_time, utc_day


def build_quality_report(
    trades: DataFrame, submissions: DataFrame, comments: DataFrame
) -> DataFrame:
    """Count duplicates, future event times, null text and out-of-range values per source and arrival day."""
    is_future_post = "created_utc > unix_seconds(received_at)"
    has_invalid_metrics = "num_comments < 0 OR upvote_ratio NOT BETWEEN 0 AND 1"
    return (
        _count_quality_issues(
            trades,
            "trades",
            ["t", "s", "p", "v"],
            "t > unix_millis(received_at)",
            "p <= 0 OR v <= 0",
        )
        .union(
            _count_quality_issues(
                submissions, "submissions", ["id"], is_future_post, has_invalid_metrics
            )
        )
        .union(
            _count_quality_issues(comments, "comments", ["id"], is_future_post, "false")
        )
    )


def _count_quality_issues(
    records: DataFrame, source: str, keys: list[str], is_future: str, is_invalid: str
) -> DataFrame:
    """Count one source's daily issues. Duplicates are total records minus first deliveries, which avoids a sort."""
    records = records.withColumn("day", utc_day("received_at"))
    has_null_text = " OR ".join(
        f"{name} IS NULL" for name, dtype in records.dtypes if dtype == "string"
    )
    checks = {
        "future_times": is_future,
        "null_texts": has_null_text,
        "bad_numbers": is_invalid,
    }
    first_deliveries = (
        records.groupBy(*keys)
        .agg(F.min("day").alias("day"))
        .groupBy("day")
        .agg(F.count("*").alias("firsts"))
    )
    return (
        records.groupBy("day")
        .agg(
            F.count("*").alias("records"),
            *(F.count_if(F.expr(check)).alias(name) for name, check in checks.items()),
        )
        .join(first_deliveries, "day", "left")
        .selectExpr(
            f"'{source}' AS source",
            "day",
            "records",
            "records - zeroifnull(firsts) AS repeats",
            *checks,
        )
    )


def compute_arrival_delay(
    trades: DataFrame, submissions: DataFrame, comments: DataFrame
) -> DataFrame:
    """Compute the maximum and approximate percentiles of delay, in milliseconds, per source and arrival hour."""

    def compute_delays(records: DataFrame, source: str, event_millis: str) -> DataFrame:
        delay = F.try_subtract(F.unix_millis("received_at"), F.expr(event_millis))
        return records.select(
            F.lit(source).alias("source"), "received_at", delay.alias("delay")
        )

    return (
        compute_delays(trades, "trades", "t")
        .union(compute_delays(submissions, "submissions", "1000L * created_utc"))
        .union(compute_delays(comments, "comments", "1000L * created_utc"))
        .groupBy("source", floor_time("received_at", HOUR).alias("hour"))
        .agg(
            F.count("*").alias("records"),
            F.max("delay").alias("max_ms"),
            approximate_quantiles("delay", (0.5, 0.95, 0.99)).alias("q"),
        )
        .selectExpr(
            "source",
            "hour",
            "records",
            "max_ms",
            "q[0] AS p50_ms",
            "q[1] AS p95_ms",
            "q[2] AS p99_ms",
        )
    )
