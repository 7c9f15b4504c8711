"""Consume messages from all topics and upsert them into the price, submission and comment tables."""

from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapetalk.codecs.messages import (
    BAD_TIME,
    MESSAGE_ID,
    Codec,
    deduplicate_messages,
    is_topic,
    get_valid_records,
)
from tapetalk.codecs.records import COMMENT, SUBMISSION, TRADE, RecordType
from tapetalk.functions.time import period_number, unix_second
from tapetalk.operators.delivery import get_arrival_range
from tapetalk.operators.distribution import repartition_if_small
from tapetalk.operators.posts import PostAnalyzer
from tapetalk.operators.trades import price_writes
from tapetalk.session import run_concurrently
from tapetalk.sources.tables import LOG_SCHEMA
from tapetalk.sources.topics import stream_messages
from tapetalk.storage.batch_folder import BatchFolder
from tapetalk.storage.keyed_table import KeyedTable, TableSpec
from tapetalk.storage.mirror import MirrorSink
from tapetalk.storage.store import Store
from tapetalk.storage.sweeper import RetentionPolicy, RetentionSweeper
from tapetalk.streaming.job import StreamJob, resolve_initial_start
from tapetalk.streaming.ordered_job import OrderedJob
from tapetalk.workspace import cached

REJECTED_MESSAGES = TableSpec(
    name="rejected_messages",
    columns={
        "topic": "string",
        "msg_partition": "bigint",
        "msg_offset": "bigint",
        "received_at": "timestamp",
        "msg_key": "binary",
        "msg_value": "binary",
        "reason": "string",
    },
    key=MESSAGE_ID,
)

# The offsets consumed by each batch, stored as one bitmap per block of 64 consecutive offsets.
INTAKE_OFFSETS = TableSpec(
    name="intake_offsets",
    columns={
        "run": "string",
        "batch": "string",
        "topic": "string",
        "msg_partition": "bigint",
        "block": "bigint",
        "messages": "bigint",
        "rejected": "bigint",
        "received_at": "timestamp",
    },
    key=("batch", "topic", "msg_partition", "block"),
)
BLOCK_BITS = 6


class TopicRoute(NamedTuple):
    """Maps a topic's record type to its transformation and target table."""

    record: RecordType
    writes_of: Callable[[DataFrame], DataFrame]
    table: KeyedTable


class TopicProcessor(StreamJob):
    """Decodes each batch, adds sentiment scores and tickers, and upserts it into the store and optional ``mirror``.

    Invalid messages are written to ``rejected_messages`` without affecting valid ones. ``intake_offsets``
    records the messages each batch consumed, tagged with ``run_name``. Messages received at or before
    ``after`` are skipped as backlog; a restart reuses the initial run's ``after``.
    """

    def __init__(
        self,
        store: Store,
        analyzer: PostAnalyzer,
        codec: Codec,
        *,
        after: datetime | None = None,
        run_name: str = "",
        mirror: MirrorSink | None = None,
    ):
        self.store = store
        self.codec = codec
        self.after = after
        self.run_name = run_name
        self.mirror = mirror
        self.rejected = KeyedTable(store.spark, store.root, REJECTED_MESSAGES)
        self.intake = KeyedTable(store.spark, store.root, INTAKE_OFFSETS)
        self.routes = (
            TopicRoute(TRADE, price_writes, store.prices),
            TopicRoute(SUBMISSION, analyzer.submission_writes, store.submissions),
            TopicRoute(COMMENT, analyzer.comment_writes, store.comments),
        )

    def prepare(self, stream_df: DataFrame, progress: str) -> DataFrame:
        after = resolve_initial_start(stream_df.sparkSession, progress, self.after)
        return (
            stream_df
            if after is None
            else stream_df.filter(F.col("received_at") > after)
        )

    def write_batch(self, df: DataFrame, batch_id: str) -> None:
        rejected_payload = F.when(F.isnotnull("reason"), F.col("msg_value"))
        with cached(
            self.codec.decode_for_store(repartition_if_small(df)).withColumn(
                "msg_value", rejected_payload
            )
        ) as decoded_df:
            run_concurrently(
                df.sparkSession,
                lambda: self._record_intake(decoded_df, batch_id),
                lambda: self.rejected.upsert(
                    deduplicate_messages(decoded_df.filter("reason IS NOT NULL"))
                ),
                *(partial(self._store, decoded_df, route) for route in self.routes),
            )

    def run_report(self) -> DataFrame:
        """Return, for each table, this run's consumed and rejected message counts and the current row count.

        A message is counted once, even if it appeared in several of the run's batches.
        """
        grouped_blocks = (
            self.intake.read()
            .filter(F.col("run") == self.run_name)
            .groupBy("topic", "msg_partition", "block")
        )
        block_counts_df = grouped_blocks.agg(
            *(
                F.bit_count(F.bit_or(name)).alias(name)
                for name in ("messages", "rejected")
            )
        )

        def get_route_counts(route: TopicRoute) -> DataFrame:
            consumed_df = block_counts_df.filter(is_topic(route.record)).selectExpr(
                "messages", "rejected", "0 AS stored_rows"
            )
            stored_df = route.table.read().selectExpr("0", "0", "count(*)")
            return consumed_df.union(stored_df).withColumns(
                {"run": F.lit(self.run_name), "store": F.lit(route.table.spec.name)}
            )

        sum_exprs = (
            F.sum(name).alias(name) for name in ("messages", "rejected", "stored_rows")
        )
        return (
            reduce(DataFrame.union, map(get_route_counts, self.routes))
            .groupBy("run", "store")
            .agg(*sum_exprs)
        )

    def _store(self, decoded_df: DataFrame, route: TopicRoute) -> None:
        written_df = route.table.upsert(
            route.writes_of(get_valid_records(decoded_df, route.record))
        )
        if self.mirror:
            self.mirror.write(written_df, route.table.spec.name, route.record.topic)

    def _record_intake(self, decoded_df: DataFrame, batch_id: str) -> None:
        offset_mask = F.expr(f"shiftleft(1L, int(pmod(msg_offset, {1 << BLOCK_BITS})))")
        bitmaps_df = decoded_df.groupBy(
            "topic",
            "msg_partition",
            F.shiftright("msg_offset", BLOCK_BITS).alias("block"),
        ).agg(
            F.bit_or(offset_mask).alias("messages"),
            F.bit_or(
                F.when(F.col("reason") != BAD_TIME, offset_mask).otherwise(0)
            ).alias("rejected"),
            F.max("received_at").alias("received_at"),
        )
        self.intake.upsert(
            bitmaps_df.withColumns(
                {"batch": F.lit(batch_id), "run": F.lit(self.run_name)}
            )
        )


class RetentionProcessor(OrderedJob, TopicProcessor):
    """A processor that also enforces ``retention``, using the latest consumed arrival time as the current time.

    Expired rows are purged before the first message of each new interval and at the end of the run. A backlog
    is processed one interval at a time, so the tables never hold much more than the retention period.
    """

    order = ("received_at", *MESSAGE_ID)

    def __init__(
        self,
        store: Store,
        analyzer: PostAnalyzer,
        codec: Codec,
        *,
        retention: RetentionPolicy,
        **options,
    ):
        super().__init__(store, analyzer, codec, **options)
        self.sweeper = RetentionSweeper(store, retention.period)
        self._seconds = retention.interval // timedelta(seconds=1)
        self._now = (
            None
            if self.intake.is_empty()
            else get_arrival_range(self.intake.read_versions()).last
        )

    def step(self) -> Column:
        return period_number("received_at", self._seconds)

    def write_batch(self, df: DataFrame, batch_id: str) -> None:
        if df.isEmpty():
            return
        last_arrival = get_arrival_range(df).last
        if (
            self._now
            and unix_second(last_arrival) // self._seconds
            > unix_second(self._now) // self._seconds
        ):
            self.sweeper.sweep(self._now)
        super().write_batch(df, batch_id)
        self._now = max(last_arrival, self._now or last_arrival)

    def run(self, stream_df: DataFrame, progress: str, live: bool = False) -> None:
        super().run(stream_df, progress, live)
        if self._now:
            self.sweeper.sweep(self._now)
        self.sweeper.close()


def run_processor(
    spark: SparkSession,
    analyzer: PostAnalyzer,
    codec: Codec,
    *,
    source: str,
    store: str,
    progress: str,
    after: datetime | None = None,
    starting_offsets: str = "latest",
    mirror: MirrorSink | None = None,
    retention: RetentionPolicy | None = None,
    run_name: str | None = None,
    live: bool = False,
) -> TopicProcessor:
    """Ingest messages from ``source`` into the tables under ``store``, resuming from the ``progress`` checkpoint.

    ``run_name`` defaults to the run's start timestamp.
    """
    processor_factory = (
        partial(RetentionProcessor, retention=retention)
        if retention
        else TopicProcessor
    )
    run_name = run_name or datetime.now(UTC).isoformat()
    processor = processor_factory(
        Store(spark, store),
        analyzer,
        codec,
        after=after,
        run_name=run_name,
        mirror=mirror,
    )
    processor.run(
        stream_messages(spark, source, starting_offsets, in_order=bool(retention)),
        progress,
        live,
    )
    return processor


class MessageValidator(StreamJob):
    """Splits a message log into ``rejected_messages`` and ``valid_messages`` without storing the decoded records."""

    def __init__(self, spark: SparkSession, root: str, codec: Codec):
        self.codec = codec
        self.rejected = KeyedTable(spark, root, REJECTED_MESSAGES)
        self.valid = BatchFolder(spark, f"{root}/valid_messages", LOG_SCHEMA)

    def write_batch(self, df: DataFrame, batch_id: str) -> None:
        with cached(
            self.codec.decode(deduplicate_messages(df)).select(*df.columns, "reason")
        ) as validated_df:
            run_concurrently(
                df.sparkSession,
                lambda: self.rejected.upsert(validated_df.filter("reason IS NOT NULL")),
                lambda: self.valid.append(
                    validated_df.filter("reason IS NULL").drop("reason"), batch_id
                ),
            )
