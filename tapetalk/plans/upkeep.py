"""Table maintenance queries: retention, purging, compaction and rescoring."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tapetalk.codecs.json_format import JsonCodec
from tapetalk.functions.time import utc_day
from tapetalk.operators.delivery import get_arrival_range
from tapetalk.operators.trades import price_writes
from tapetalk.session import run_concurrently
from tapetalk.sources.capture import Capture
from tapetalk.storage import upkeep
from tapetalk.storage.keyed_table import KeyedTable
from tapetalk.storage.purge import purge_withdrawn
from tapetalk.storage.store import PRICES_SPEC, Store
from tapetalk.storage.sweeper import RetentionPolicy
from tapetalk.streaming.loaders import load_comments, load_prices, load_submissions
from tapetalk.streaming.processor import run_processor
from tapetalk.workspace import new_scratch_path


def expire_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the price, submission and comment tables, then expire rows as of the latest arrival time."""
    capture = Capture(spark, data_dir)
    store = Store(spark, new_scratch_path(spark, "expire"))
    load_actions = (
        partial(loader, capture, store.root)
        for loader in (load_prices, load_submissions, load_comments)
    )
    arrivals, *_ = run_concurrently(
        spark, lambda: get_arrival_range(*capture.record_tables()), *load_actions
    )
    return upkeep.expire(store, arrivals.last)


def stream_retention(
    spark: SparkSession, data_dir: str, retention: RetentionPolicy = RetentionPolicy()
) -> DataFrame:
    """Run the processor on the JSON log with daily cleanup of expired rows and return the cleanup log."""
    capture = Capture(spark, data_dir)
    root = new_scratch_path(spark, "retention")
    paths = {
        "source": capture.path("broker_log"),
        "store": root,
        "progress": f"{root}/progress",
    }
    processor = run_processor(
        spark, capture.analyzer(), JsonCodec(), retention=retention, **paths
    )
    return processor.sweeper.log.read().select(utc_day("swept_at").alias("day"), "*")


def purge_deleted_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the submission and comment tables, purge text deleted from the forum and report each removal."""
    capture = Capture(spark, data_dir)
    root = new_scratch_path(spark, "purge")
    tables = run_concurrently(
        spark,
        *(
            partial(loader, capture, root)
            for loader in (load_submissions, load_comments)
        ),
    )
    return purge_withdrawn(
        *tables, capture.table("submission_records"), capture.table("comment_records")
    )


def compact_price_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append trade records to a price table in daily batches without merging, then compact the table."""
    table = KeyedTable(spark, new_scratch_path(spark, "compact"), PRICES_SPEC)
    upkeep.append_daily(
        table, price_writes(Capture(spark, data_dir).table("trade_records"))
    )
    return upkeep.compact_prices(table)


def rescore_comment_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the comment table with the plain scorer, then rescore it with the context scorer."""
    table = load_comments(Capture(spark, data_dir), new_scratch_path(spark, "rescore"))
    return upkeep.rescore_comments(
        table, Capture(spark, data_dir, rules="context").scorer()
    )
