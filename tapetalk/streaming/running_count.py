"""Count comments per ticker, deduplicating redeliveries no matter how late they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapetalk.functions.time import MINUTE
from tapetalk.operators.delivery import DELIVERY_ORDER
from tapetalk.operators.posts import POST_KEY, THREAD_COLUMNS, comment_mentions
from tapetalk.operators.tickers import TickerDictionary
from tapetalk.storage.keyed_table import KeyedTable, TableSpec
from tapetalk.streaming.incremental import CellTable
from tapetalk.streaming.job import LiveView
from tapetalk.workspace import cached

COUNTED_COMMENTS = TableSpec(
    name="counted_comments",
    columns={"ticker": "string", "created_utc": "timestamp", "id": "string"},
    key=POST_KEY,
    time="created_utc",
)

COMMENT_COUNTS = TableSpec(
    name="comment_counts",
    columns={
        "ticker": "string",
        "cnt": "bigint",
        "last_created": "timestamp",
        "batch": "string",
    },
    key=("ticker",),
)


class RunningCount(LiveView):
    """Increments each ticker's count by the number of previously unseen comments.

    Each count stores the ID of the last batch that incremented it, and is written before the comments are
    marked as counted. Retries are therefore idempotent: a batch is applied exactly once, wherever it failed.
    """

    input_columns = (*DELIVERY_ORDER, "id", "created_utc", *THREAD_COLUMNS)

    def __init__(self, spark: SparkSession, root: str, dictionary: TickerDictionary):
        self.dictionary = dictionary
        self.counted = CellTable(spark, root, COUNTED_COMMENTS, MINUTE)
        self.table = KeyedTable(spark, root, COMMENT_COUNTS)

    def write_batch(self, df: DataFrame, batch_id: str) -> None:
        with cached(
            comment_mentions(df, self.dictionary).select(*POST_KEY).distinct()
        ) as comments_df:
            if not self.counted.is_empty():
                counted_df = self.counted.read_cells(self.counted.cells_of(comments_df))
                comments_df = comments_df.join(counted_df, list(POST_KEY), "left_anti")
            self.table.upsert(self._raised_by(comments_df, batch_id))
            self.counted.upsert(comments_df)

    def result(self) -> DataFrame:
        """Return one row per ticker with its comment count and latest comment timestamp."""
        return self.table.read().drop("batch")

    def _raised_by(self, comments_df: DataFrame, batch_id: str) -> DataFrame:
        return (
            comments_df.groupBy("ticker")
            .agg(F.count("*").alias("added"), F.max("created_utc").alias("newest"))
            .join(self.table.read(), "ticker", "left")
            .filter(~F.col("batch").eqNullSafe(batch_id))
            .selectExpr(
                "ticker",
                "zeroifnull(cnt) + added AS cnt",
                "greatest(last_created, newest) AS last_created",
            )
            .withColumn("batch", F.lit(batch_id))
        )
