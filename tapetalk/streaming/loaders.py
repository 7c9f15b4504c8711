"""Streaming jobs that load already decoded records into a single table."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapetalk.codecs.messages import BAD_TIME
from tapetalk.functions.time import is_in_timestamp_range
from tapetalk.operators.trades import (
    HAS_VALID_TIMESTAMP,
    IS_VALID_TRADE,
    price_writes,
    build_tape_writes,
)
from tapetalk.session import run_concurrently
from tapetalk.sources.capture import Capture
from tapetalk.storage.keyed_table import KeyedTable, TableSpec
from tapetalk.storage.store import (
    COMMENTS_SPEC,
    PRICES_SPEC,
    SUBMISSIONS_SPEC,
    TAPE_SPEC,
)
from tapetalk.streaming.job import StreamJob

OFF_TAPE = TableSpec(
    name="off_tape",
    columns={
        "seq": "bigint",
        "received_at": "timestamp",
        "c": "array<string>",
        "p": "double",
        "s": "string",
        "t": "bigint",
        "v": "double",
        "reason": "string",
    },
    key=("seq",),
    version=("received_at",),
)
UNTIMED_TRADES = replace(OFF_TAPE, name="untimed_trades")


def set_aside_untimed(table: KeyedTable, records: DataFrame) -> None:
    """Quarantine trades with invalid timestamps in ``untimed_trades``. Most batches have none and skip the write."""
    if records.count():
        table.upsert(records.withColumn("reason", F.lit(BAD_TIME)))


class TableLoader(StreamJob):
    """Applies ``transform`` to each batch and upserts the result, keeping the last delivered record per key."""

    def __init__(self, table: KeyedTable, transform: Callable[[DataFrame], DataFrame]):
        self.table, self.writes_of = table, transform

    def write_batch(self, batch_df: DataFrame, batch_id: str) -> None:
        self.table.upsert(self.writes_of(batch_df))


class PriceLoader(TableLoader):
    """Upserts trade records into ``prices``; those with out-of-range timestamps go to ``untimed_trades``."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(KeyedTable(spark, root, PRICES_SPEC), price_writes)
        self.rejected = KeyedTable(spark, root, UNTIMED_TRADES)

    def write_batch(self, batch_df: DataFrame, batch_id: str) -> None:
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.table.upsert(self.writes_of(batch_df), cache=False),
            lambda: set_aside_untimed(
                self.rejected, batch_df.filter(~is_in_timestamp_range("t"))
            ),
        )


class TapeLoader(StreamJob):
    """Upserts trades with a valid timestamp and positive price and volume into ``tape``; the rest go to ``off_tape``."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = KeyedTable(spark, root, TAPE_SPEC)
        self.rejected = KeyedTable(spark, root, OFF_TAPE)

    def write_batch(self, batch_df: DataFrame, batch_id: str) -> None:
        reason = F.when(F.expr(HAS_VALID_TIMESTAMP), "not_positive").otherwise(BAD_TIME)
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.table.upsert(build_tape_writes(batch_df), cache=False),
            lambda: self.rejected.upsert(
                batch_df.filter(f"NOT ({IS_VALID_TRADE})").withColumn("reason", reason)
            ),
        )


def load_prices(capture: Capture, root: str, live: bool = False) -> KeyedTable:
    """Incrementally load the capture's trade records into the price table under ``root``."""
    return _run_loader(
        PriceLoader(capture.spark, root), capture.stream("trade_records"), root, live
    )


def load_submissions(capture: Capture, root: str, live: bool = False) -> KeyedTable:
    """Incrementally load the capture's submission records into the submission table under ``root``."""
    loader = TableLoader(
        KeyedTable(capture.spark, root, SUBMISSIONS_SPEC),
        capture.analyzer().submission_writes,
    )
    return _run_loader(loader, capture.stream("submission_records"), root, live)


def load_comments(capture: Capture, root: str, live: bool = False) -> KeyedTable:
    """Incrementally load the capture's comment records into the comment table under ``root``."""
    loader = TableLoader(
        KeyedTable(capture.spark, root, COMMENTS_SPEC),
        capture.analyzer().comment_writes,
    )
    return _run_loader(loader, capture.stream("comment_records"), root, live)


def load_tape(capture: Capture, root: str, live: bool = False) -> KeyedTable:
    """Incrementally load the capture's trade records into the tape table under ``root``."""
    return _run_loader(
        TapeLoader(capture.spark, root), capture.stream("trade_records"), root, live
    )


LOADERS = {
    "prices": load_prices,
    "submissions": load_submissions,
    "comments": load_comments,
    "tape": load_tape,
}


def _run_loader(
    loader: TableLoader | TapeLoader, stream: DataFrame, root: str, live: bool
) -> KeyedTable:
    loader.run(stream, f"{root}/progress/{loader.table.spec.name}", live)
    return loader.table
