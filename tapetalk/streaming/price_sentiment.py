"""Join price movement with comment sentiment over five-minute tumbling windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapetalk.functions.time import MINUTE, floor_time
from tapetalk.operators.delivery import WRITE_ORDER
from tapetalk.operators.posts import POST_KEY, PostAnalyzer
from tapetalk.operators.trades import build_bars, build_tape_writes
from tapetalk.storage.keyed_table import KeyedTable, TableSpec
from tapetalk.storage.store import TAPE_SPEC, WRITE_COLUMNS
from tapetalk.streaming.incremental import CellTable, upsert_and_get_changed_cells
from tapetalk.streaming.job import LiveView

WINDOW_SECONDS = 5 * MINUTE

COMMENT_SCORES = TableSpec(
    name="comment_scores",
    columns={
        "ticker": "string",
        "created_utc": "timestamp",
        "id": "string",
        "body_sentiment_score": "double",
        **WRITE_COLUMNS,
    },
    key=POST_KEY,
    time="created_utc",
    version=WRITE_ORDER,
)

PRICE_SENTIMENT = TableSpec(
    name="price_sentiment",
    columns={
        "ticker": "string",
        "window_start": "timestamp",
        "open_price": "double",
        "close_price": "double",
        "volume": "double",
        "comments": "bigint",
        "mean_sentiment": "double",
    },
    key=("ticker", "window_start"),
    time="window_start",
)


def union_streams(trades_df: DataFrame, comments_df: DataFrame) -> DataFrame:
    """Union the trade and comment streams so that they share a single query and checkpoint."""
    tagged_trades_df = trades_df.withColumn("is_trade", F.lit(True))
    return tagged_trades_df.unionByName(
        comments_df.withColumn("is_trade", F.lit(False)), allowMissingColumns=True
    )


class PriceSentimentWindows(LiveView):
    """Aggregates the output of :func:`union_streams`, recomputing a window when either stream has late data."""

    def __init__(self, spark: SparkSession, root: str, analyzer: PostAnalyzer):
        self.analyzer = analyzer
        self.tape = CellTable(spark, root, TAPE_SPEC, WINDOW_SECONDS)
        self.comments = CellTable(spark, root, COMMENT_SCORES, WINDOW_SECONDS)
        self.table = KeyedTable(spark, root, PRICE_SENTIMENT)

    def write_batch(self, df: DataFrame, batch_id: str) -> None:
        writes_by_table = {
            self.tape: build_tape_writes(df.filter("is_trade")),
            self.comments: self.analyzer.comment_writes(df.filter("NOT is_trade")),
        }
        changed_cells = upsert_and_get_changed_cells(
            writes_by_table, uncached=[self.tape]
        )
        bars_df = build_bars(
            self.tape.read_cells(changed_cells), WINDOW_SECONDS, "window_start"
        )
        sentiment_df = (
            self.comments.read_cells(changed_cells)
            .groupBy(
                floor_time("created_utc", WINDOW_SECONDS).alias("window_start"),
                "ticker",
            )
            .agg(
                F.count("*").alias("comments"),
                F.avg("body_sentiment_score").alias("mean_sentiment"),
            )
        )
        self.table.upsert(
            bars_df.withColumnRenamed("symbol", "ticker").join(
                sentiment_df, ["window_start", "ticker"]
            )
        )
