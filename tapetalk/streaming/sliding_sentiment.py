"""Compute each ticker's sliding-window comment sentiment at every gauge refresh."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapetalk.functions.time import MINUTE, ceil_time, shift_time
from tapetalk.operators.delivery import WRITE_ORDER
from tapetalk.operators.posts import PostAnalyzer
from tapetalk.storage.keyed_table import KeyedTable, TableSpec
from tapetalk.storage.store import WRITE_COLUMNS
from tapetalk.streaming.incremental import CellTable, upsert_and_get_changed_cells
from tapetalk.streaming.job import LiveView

SLIDE_SECONDS = 30
WINDOW_SECONDS = 30 * MINUTE

PANE_COMMENTS = TableSpec(
    name="pane_comments",
    columns={
        "ticker": "string",
        "pane": "timestamp",
        "created_utc": "timestamp",
        "id": "string",
        "body_sentiment_score": "double",
        **WRITE_COLUMNS,
    },
    key=("ticker", "pane", "created_utc", "id"),
    time="pane",
    version=WRITE_ORDER,
)

PANES = TableSpec(
    name="panes",
    columns={
        "ticker": "string",
        "pane": "timestamp",
        "comments": "bigint",
        "total": "double",
    },
    key=("ticker", "pane"),
    time="pane",
)

SLIDING_SENTIMENT = TableSpec(
    name="sliding_sentiment",
    columns={
        "ticker": "string",
        "tick": "timestamp",
        "comments": "bigint",
        "mean_sentiment": "double",
    },
    key=("ticker", "tick"),
    time="tick",
)


class SlidingSentiment(LiveView):
    """Computes mean body sentiment over the 30-minute window ending at each 30-second tick, inclusive.

    Comments are pre-aggregated into *panes*, keyed by the first tick whose window contains them. Only panes are
    exploded to their 60 ticks, so the cost scales with the time range rather than the number of comments.
    """

    def __init__(self, spark: SparkSession, root: str, analyzer: PostAnalyzer):
        self.analyzer = analyzer
        self.comments = CellTable(spark, root, PANE_COMMENTS, SLIDE_SECONDS)
        self.panes = CellTable(spark, root, PANES, WINDOW_SECONDS)
        self.table = KeyedTable(spark, root, SLIDING_SENTIMENT)

    def write_batch(self, df: DataFrame, batch_id: str) -> None:
        comments_df = self.analyzer.comment_writes(df)
        pane_comments_df = comments_df.withColumn(
            "pane", ceil_time("created_utc", SLIDE_SECONDS)
        )
        panes_df = (
            self.comments.read_cells(
                upsert_and_get_changed_cells({self.comments: pane_comments_df})
            )
            .groupBy("ticker", "pane")
            .agg(
                F.count("*").alias("comments"),
                F.sum("body_sentiment_score").alias("total"),
            )
        )
        # A pane affects ticks up to one window later, and recomputing those requires panes up to one window earlier.
        changed_cells = upsert_and_get_changed_cells({self.panes: panes_df})
        ticks_df = (
            self.panes.read_cells(changed_cells.widened(1, 1))
            .withColumn(
                "age",
                F.explode(
                    F.sequence(
                        F.lit(0), F.lit(WINDOW_SECONDS - 1), F.lit(SLIDE_SECONDS)
                    )
                ),
            )
            .groupBy("ticker", shift_time("pane", F.col("age")).alias("tick"))
            .agg(
                F.sum("comments").alias("comments"),
                (F.sum("total") / F.sum("comments")).alias("mean_sentiment"),
            )
        )
        self.table.upsert(
            changed_cells.widened(0, 1).select(ticks_df, SLIDING_SENTIMENT)
        )
