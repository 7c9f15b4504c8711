"""Trade arrival delay metrics by symbol and event-time hour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapetalk.functions.time import HOUR, floor_time
from tapetalk.operators.trades import HAS_VALID_TIMESTAMP
from tapetalk.storage.keyed_table import KeyedTable, TableSpec
from tapetalk.streaming.job import LiveView

REFRESH_MILLIS = 5_000
CHART_MILLIS = 120 * 60_000

LATENESS = TableSpec(
    name="lateness",
    columns={
        "symbol": "string",
        "hour": "timestamp",
        "records": "bigint",
        "late_records": "bigint",
        "missed_chart": "bigint",
        "max_delay_ms": "bigint",
    },
    key=("symbol", "hour"),
)


class TradeLateness(LiveView):
    """Counts records delayed beyond the dashboard refresh interval and beyond the chart window.

    The aggregation has no watermark, so no records are dropped; its state is one row per symbol and hour.
    Records with invalid timestamps have a null hour and are reported by :meth:`untimed`.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, root: str):
        self.table = KeyedTable(spark, root, LATENESS)

    def prepare(self, stream: DataFrame, checkpoint_dir: str) -> DataFrame:
        delay_ms = F.unix_millis("received_at") - F.col("t")
        return (
            stream.withColumn("t", F.when(F.expr(HAS_VALID_TIMESTAMP), F.col("t")))
            .groupBy(
                F.col("s").alias("symbol"),
                floor_time(F.timestamp_millis("t"), HOUR).alias("hour"),
            )
            .agg(
                F.count("*").alias("records"),
                F.count_if(delay_ms > REFRESH_MILLIS).alias("late_records"),
                F.count_if(delay_ms > CHART_MILLIS).alias("missed_chart"),
                F.max(delay_ms).alias("max_delay_ms"),
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_id: str) -> None:
        self.table.upsert(batch_df)

    def result(self) -> DataFrame:
        """Return one row per symbol and hour."""
        return self.table.read().filter("hour IS NOT NULL")

    def untimed(self) -> DataFrame:
        """Return the number of records with invalid timestamps per symbol."""
        return self.table.read().filter("hour IS NULL").select("symbol", "records")
