"""Declared schemas of the input tables, and batch and streaming readers for them."""

from pyspark.sql import DataFrame, SparkSession

from tapetalk.codecs.records import COMMENT, SUBMISSION, TRADE
from tapetalk.settings import BATCH_BYTES_PER_CORE
from tapetalk.storage.files import Folder

DELIVERY_SCHEMA = "seq bigint, received_at timestamp"
LOG_SCHEMA = "topic string, msg_partition int, msg_offset bigint, received_at timestamp, msg_key binary, msg_value binary"

SCHEMAS = {
    "trade_records": f"{DELIVERY_SCHEMA}, {TRADE.spark_schema}",
    "submission_records": f"{DELIVERY_SCHEMA}, {SUBMISSION.spark_schema}",
    "comment_records": f"{DELIVERY_SCHEMA}, {COMMENT.spark_schema}",
    "trade_feed": f"{DELIVERY_SCHEMA}, payload string",
    "forum_polls": f"""{DELIVERY_SCHEMA}, feed string, id string, subreddit string, created_utc double, score int,
        name string, title string, selftext string, upvote_ratio double, num_comments int,
        body string, submissionid string""",
    "broker_log": LOG_SCHEMA,
    "avro_log": LOG_SCHEMA,
    "tickers": "line_no bigint, name string, ticker string",
    "lexicon": "word string, valence decimal(10, 4)",
    "word_modifiers": "word string, effect string",
    "followed_forums": "subreddit string",
    "forum_colours": "subreddit string, legend_index int, colour string",
}


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet file or directory with an explicit schema."""
    return spark.read.schema(schema).parquet(path)


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the input size limit per micro-batch, in bytes. A batch always includes at least one file."""
    return spark.sparkContext.defaultParallelism * BATCH_BYTES_PER_CORE.of(spark)


def stream_table(
    spark: SparkSession,
    path: str,
    schema: str,
    in_order: bool = False,
    ignore_missing_files: bool = False,
) -> DataFrame:
    """Stream a Parquet file or growing directory in size-limited micro-batches.

    Files discovered together may not be in delivery order, so ``in_order`` disables the size limit: all
    available files are read in one batch, which an ``OrderedJob`` then splits by time. With
    ``ignore_missing_files``, files deleted between listing and reading are skipped.
    """
    Folder(spark, path).require()
    # With the default maxFileAge, Spark silently skips copied-in files last modified over a week ago.
    reader = spark.readStream.schema(schema).options(
        maxFileAge="36500d",
        ignoreMissingFiles=ignore_missing_files,
        recursiveFileLookup=True,
    )
    if not in_order:
        reader = reader.option("maxBytesPerTrigger", get_max_batch_bytes(spark))
    # The file source requires a literal path to be a directory; a glob can also match a single file.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{name}}}")
