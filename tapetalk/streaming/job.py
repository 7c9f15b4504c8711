"""Base classes for streaming jobs, handling triggers, checkpoints and batch ids."""

import logging
import time
from abc import ABC, abstractmethod
from contextlib import ExitStack
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tapetalk.session import SESSION_ISOLATION, session_setting
from tapetalk.storage.files import Folder
from tapetalk.storage.keyed_table import KeyedTable
from tapetalk.streaming.incremental import IN_FILTER_PUSHDOWN_CONF

LIVE_TRIGGER_INTERVAL = "5 seconds"

logger = logging.getLogger(__name__)


class StreamJob(ABC):
    """Base class for jobs that write a stream in micro-batches.

    A failed write stops the query, and the batch is retried on restart. :meth:`write_batch` must
    therefore be idempotent, even after a partial write.
    """

    output_mode = "append"
    # Spark does not prune columns across foreachBatch, so jobs that need only a few list them here.
    input_columns: tuple[str, ...] = ("*",)
    # Spark config defaults applied at query start; values set on the session take precedence.
    default_settings: dict[str, str] = {}

    def prepare(self, stream: DataFrame, checkpoint_dir: str) -> DataFrame:
        """Apply the transformations that run in the streaming query, before ``foreachBatch``."""
        return stream.select(*self.input_columns)

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: str) -> None:
        """Write one batch. ``batch_id`` is unique to the batch and stable across retries."""

    def write_input(
        self, batch_df: DataFrame, batch_id: str, checkpoint_dir: str
    ) -> None:
        """Write the input of one ``foreachBatch`` call, as a single batch by default."""
        self.write_batch(batch_df, batch_id)

    def start(
        self, stream: DataFrame, checkpoint_dir: str, live: bool = False
    ) -> StreamingQuery:
        """Start or resume from ``checkpoint_dir``. Run indefinitely if ``live``, otherwise until caught up."""
        spark = stream.sparkSession
        trigger = (
            {"processingTime": LIVE_TRIGGER_INTERVAL}
            if live
            else {"availableNow": True}
        )
        writer = (
            self.prepare(stream, checkpoint_dir)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .foreachBatch(partial(self._on_batch, spark, checkpoint_dir))
        )
        with session_setting(spark, SESSION_ISOLATION, "false"), ExitStack() as stack:
            for name, value in self.default_settings.items():
                stack.enter_context(
                    session_setting(spark, name, spark.conf.get(name, value))
                )
            return writer.start()

    def run(self, stream: DataFrame, checkpoint_dir: str, live: bool = False) -> None:
        """Start the job and block until it terminates, raising any query failure."""
        self.start(stream, checkpoint_dir, live).awaitTermination()

    def _on_batch(
        self,
        parent_session: SparkSession,
        checkpoint_dir: str,
        batch_df: DataFrame,
        epoch_id: int,
    ) -> None:
        spark = batch_df.sparkSession
        start_time = time.monotonic()
        # Let small batches be cached in fewer partitions. This only affects the stream's cloned session.
        spark.conf.set(
            "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true"
        )
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with session_setting(parent_session, *IN_FILTER_PUSHDOWN_CONF):
            self.write_input(batch_df, f"{query_id}-{epoch_id:010d}", checkpoint_dir)
        logger.info(
            "%s wrote batch %d in %.1f s",
            type(self).__name__,
            epoch_id,
            time.monotonic() - start_time,
        )


class LiveView(StreamJob):
    """A job that maintains a materialized view in ``table``, updated after every batch."""

    table: KeyedTable

    def result(self) -> DataFrame:
        """Return the view as of the last completed batch."""
        return self.table.read()


def resolve_initial_start(
    spark: SparkSession, checkpoint_dir: str, start: datetime | None
) -> datetime | None:
    """Return the start position saved on the job's first run, so a restart never skips additional records."""
    saved_start = Folder(spark, checkpoint_dir).first_text(
        "first-start/position.txt", start.isoformat() if start else ""
    )
    return datetime.fromisoformat(saved_start) if saved_start else None
