"""Sessionize each thread's comments into bursts of activity separated by an inactivity gap.

Comments are pre-aggregated per thread into periods as long as the session gap, so a session boundary
never falls within a period's comments. Bursts are built from these aggregates, which are bounded at
48 per thread per day regardless of comment volume.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapetalk.functions.time import MINUTE, floor_time, period_number
from tapetalk.operators.delivery import DELIVERY_ORDER
from tapetalk.operators.sentiment import Scorer
from tapetalk.storage.keyed_table import KeyedTable, TableSpec
from tapetalk.streaming.incremental import (
    Cells,
    CellTable,
    upsert_and_get_changed_cells,
)
from tapetalk.streaming.job import LiveView
from tapetalk.workspace import cached

SESSION_GAP_SECONDS = 30 * MINUTE

# A comment has one row per (thread, creation time) it was delivered with; only the latest has a score.
THREAD_COMMENTS = TableSpec(
    name="thread_comments",
    columns={
        "submissionid": "string",
        "created_utc": "timestamp",
        "id": "string",
        "counted_score": "double",
    },
    key=("submissionid", "created_utc", "id"),
    time="created_utc",
)

THREAD_PERIODS = TableSpec(
    name="thread_periods",
    columns={
        "submissionid": "string",
        "period": "timestamp",
        "first_at": "timestamp",
        "last_at": "timestamp",
        "comments": "bigint",
        "total": "decimal(30, 12)",
        "burst_start": "timestamp",
        "burst_end": "timestamp",
    },
    key=("submissionid", "period"),
    time="period",
)

# When a burst's start changes, its old key is overwritten with a tombstone (null ``comments``).
BURSTS = TableSpec(
    name="bursts",
    columns={
        "submissionid": "string",
        "burst_start": "timestamp",
        "burst_end": "timestamp",
        "comments": "bigint",
        "mean_sentiment": "double",
    },
    key=("submissionid", "burst_start"),
    time="burst_start",
)


def aggregate_thread_periods(comments: DataFrame) -> DataFrame:
    """Compute the time range, count and total score of comments with a ``counted_score`` per thread and period."""
    scored_comment_time = F.when(F.isnotnull("counted_score"), F.col("created_utc"))
    return comments.groupBy(
        "submissionid", floor_time("created_utc", SESSION_GAP_SECONDS).alias("period")
    ).agg(
        F.min(scored_comment_time).alias("first_at"),
        F.max(scored_comment_time).alias("last_at"),
        F.count("counted_score").alias("comments"),
        F.sum(F.col("counted_score").cast("decimal(20, 12)")).alias("total"),
    )


def with_bursts(periods: DataFrame) -> DataFrame:
    """Sessionize periods, adding ``burst_start`` and ``burst_end``; both are null for empty periods."""
    is_empty = F.col("comments") == 0
    thread_window = Window.partitionBy("submissionid", is_empty).orderBy("period")
    burst_window = Window.partitionBy("submissionid", is_empty, "burst")
    return (
        periods.repartition("submissionid")
        .withColumn(
            "pause",
            F.unix_seconds("first_at")
            - F.unix_seconds(F.lag("last_at").over(thread_window)),
        )
        .withColumn(
            "burst",
            F.count_if(F.col("pause") > SESSION_GAP_SECONDS).over(thread_window),
        )
        .withColumns(
            {
                "burst_start": F.min("first_at").over(burst_window),
                "burst_end": F.max("last_at").over(burst_window),
            }
        )
    )


def aggregate_bursts(periods: DataFrame) -> DataFrame:
    """Aggregate non-empty periods into one row per burst."""
    return (
        periods.filter("comments > 0")
        .groupBy("submissionid", "burst_start", "burst_end")
        .agg(
            F.sum("comments").alias("comments"),
            (F.sum("total").cast("double") / F.sum("comments")).alias("mean_sentiment"),
        )
    )


class DiscussionBursts(LiveView):
    """Re-aggregates the periods affected by each batch and recomputes the adjacent bursts.

    A late comment can merge two bursts, and one redelivered with a different thread or time can split a burst.
    The state store tracks previous threads and times by comment id, which avoids scanning a table for ids.
    """

    output_mode = "update"
    default_settings = {
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }

    def __init__(self, spark: SparkSession, root: str, scorer: Scorer):
        self.scorer = scorer
        self.comments = CellTable(spark, root, THREAD_COMMENTS, SESSION_GAP_SECONDS)
        self.periods = CellTable(spark, root, THREAD_PERIODS, SESSION_GAP_SECONDS)
        self.table = KeyedTable(spark, root, BURSTS)

    def prepare(self, stream: DataFrame, checkpoint_dir: str) -> DataFrame:
        thread_time = F.struct(
            "submissionid", F.timestamp_seconds("created_utc").alias("created_utc")
        )
        latest = F.max(
            F.struct(*DELIVERY_ORDER, thread_time.alias("last_place"), "body")
        )
        return stream.groupBy("id").agg(
            F.collect_set(thread_time).alias("places"), latest.alias("last")
        )

    def write_batch(self, batch_df: DataFrame, batch_id: str) -> None:
        with cached(
            batch_df.select("id", "places", "last.last_place", "last.body")
        ) as comments:
            exploded = self.scorer.with_scores(comments, ["body"]).withColumn(
                "at", F.explode("places")
            )
            score = F.when(
                F.col("at") == F.col("last_place"), F.col("body_sentiment_score")
            )
            changed = upsert_and_get_changed_cells(
                {
                    self.comments: exploded.select(
                        "id", "at.*", score.alias("counted_score")
                    )
                }
            )

        recomputed = aggregate_thread_periods(self.comments.read_cells(changed))
        with cached(self._periods_of_bursts_around(changed)) as stored_periods:
            unchanged = stored_periods.join(
                recomputed, list(THREAD_PERIODS.key), "left_anti"
            ).select(*recomputed.columns)
            with cached(with_bursts(recomputed.union(unchanged))) as periods:
                bursts = aggregate_bursts(periods)
                key_cols = list(BURSTS.key)
                tombstones = (
                    stored_periods.select(*key_cols)
                    .dropna()
                    .distinct()
                    .join(bursts, key_cols, "left_anti")
                )
                self.table.upsert(
                    bursts.unionByName(tombstones, allowMissingColumns=True)
                )
                # Upsert periods last so that a batch retried before this write sees the same previous bursts.
                self.periods.upsert(periods)

    def result(self) -> DataFrame:
        """Return one row per burst, excluding tombstones."""
        return self.table.read().filter("comments IS NOT NULL")

    def _periods_of_bursts_around(self, changed_cells: Cells) -> DataFrame:
        adjacent_periods = self.periods.read_cells(changed_cells.widened(1, 1))
        bursts = adjacent_periods.select(
            F.col("submissionid").alias("cell_owner"), "burst_start", "burst_end"
        ).distinct()
        span = F.sequence(
            period_number("burst_start", SESSION_GAP_SECONDS),
            period_number("burst_end", SESSION_GAP_SECONDS),
        )
        return self.periods.read_cells(
            Cells(
                SESSION_GAP_SECONDS,
                bursts.select("cell_owner", F.explode(span).alias("cell")),
            )
        )
