"""Detect market feed outages: long gaps in which no frames arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapetalk.functions.time import DAY, MICROS, MINUTE, floor_time, period_number
from tapetalk.operators.ordered import running_max, with_running_aggregates
from tapetalk.storage.keyed_table import KeyedTable, TableSpec
from tapetalk.storage.sync import synchronise
from tapetalk.streaming.job import LiveView

OUTAGE_THRESHOLD_SECONDS = 5 * MINUTE

FEED_ACTIVITY = TableSpec(
    name="feed_activity",
    columns={
        "period": "timestamp",
        "batch": "string",
        "first_at": "timestamp",
        "last_at": "timestamp",
        "frames": "bigint",
    },
    key=("period", "batch"),
)

OUTAGES = TableSpec(
    name="outages",
    columns={
        "silent_from": "timestamp",
        "silent_to": "timestamp",
        "seconds": "double",
        "frames_at_return": "bigint",
    },
    key=("silent_from",),
)


def _merge_spans_by_period(spans_df: DataFrame) -> DataFrame:
    """Merge activity spans per period. ``frames`` counts the frames that arrived exactly at ``first_at``."""
    return (
        spans_df.groupBy("first_at")
        .agg(F.max("last_at").alias("last_at"), F.sum("frames").alias("frames"))
        .groupBy(floor_time("first_at", OUTAGE_THRESHOLD_SECONDS).alias("period"))
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.min_by("frames", "first_at").alias("frames"),
        )
    )


class FeedOutageDetector(LiveView):
    """Detects gaps in the feed, treating every frame as a heartbeat regardless of its payload.

    An outage lasts over five minutes, so only the first and last arrival of each five-minute period are stored.
    """

    input_columns = ("received_at",)

    def __init__(self, spark: SparkSession, root: str):
        self.activity = KeyedTable(spark, root, FEED_ACTIVITY)
        self.table = KeyedTable(spark, root, OUTAGES)

    def write_batch(self, df: DataFrame, batch_id: str) -> None:
        arrivals_df = df.selectExpr(
            "received_at AS first_at", "received_at AS last_at", "1L AS frames"
        )
        self.activity.upsert(
            _merge_spans_by_period(arrivals_df).withColumn("batch", F.lit(batch_id))
        )
        periods_df = _merge_spans_by_period(self.activity.read()).withColumn(
            "slice", period_number("period", DAY)
        )
        gaps_df = with_running_aggregates(
            periods_df, [], ["period"], {"silent_from": running_max("last_at")}
        ).selectExpr(
            "silent_from",
            "first_at AS silent_to",
            f"(unix_micros(first_at) - unix_micros(silent_from)) / {MICROS} AS seconds",
            "frames AS frames_at_return",
        )
        synchronise(
            self.table,
            self.table.read(),
            gaps_df.filter(F.col("seconds") > OUTAGE_THRESHOLD_SECONDS),
        )
