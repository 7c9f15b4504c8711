"""Dashboard snapshots computed while data is being ingested."""

import time
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapetalk.dashboard.overview import (
    DASHBOARD_METRIC_TYPES,
    compute_dashboard_metrics,
)
from tapetalk.operators.delivery import get_arrival_range
from tapetalk.operators.posts import PostAnalyzer
from tapetalk.session import run_concurrently
from tapetalk.storage.batch_folder import BatchFolder
from tapetalk.storage.files import Folder
from tapetalk.storage.keyed_table import KeyedTable
from tapetalk.storage.store import COMMENTS_SPEC
from tapetalk.streaming.loaders import PriceLoader, TableLoader
from tapetalk.streaming.ordered_job import OrderedJob

BOARD_COLUMNS = {
    "refresh": "int",
    "ticker": "string",
    "refreshed_at": "timestamp",
} | DASHBOARD_METRIC_TYPES


class LiveBoard(OrderedJob):
    """Upserts interleaved trades and comments, and refreshes all panels at each of the ascending ``refresh_times``.

    Each refresh reads the two tables when they contain exactly the records received by its refresh time.
    The snapshot is written once, so later records and restarts do not change it.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        analyzer: PostAnalyzer,
        refresh_times: Sequence[datetime],
    ):
        self.moments = refresh_times
        self.prices = PriceLoader(spark, root)
        self.comments = TableLoader(
            KeyedTable(spark, root, COMMENTS_SPEC), analyzer.comment_writes
        )
        self.boards = BatchFolder(
            spark,
            f"{root}/boards",
            ", ".join(f"{name} {dtype}" for name, dtype in BOARD_COLUMNS.items()),
        )
        self._durations = Folder(spark, f"{root}/refresh_seconds")

    def step(self) -> Column:
        return sum(
            (
                (F.col("received_at") > refresh_time).cast("int")
                for refresh_time in self.moments
            ),
            F.lit(0),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: str) -> None:
        self._refresh(before=get_arrival_range(batch_df).first)
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.prices.write_batch(batch_df.filter("is_trade"), batch_id),
            lambda: self.comments.write_batch(
                batch_df.filter("NOT is_trade"), batch_id
            ),
        )

    def run(self, stream: DataFrame, checkpoint_dir: str, live: bool = False) -> None:
        super().run(stream, checkpoint_dir, live)
        self._refresh()

    def durations(self) -> dict[int, float]:
        """Return the duration in seconds of each completed refresh, keyed by its 1-based id."""
        completed = filter(str.isdigit, self._durations.names())
        return {
            int(name): float(self._durations.read_text(f"{name}/seconds.txt"))
            for name in completed
        }

    def _refresh(self, before: datetime | None = None) -> None:
        completed = set(self._durations.names())
        tables = (self.prices.table, self.comments.table)
        for refresh_id, refresh_time in enumerate(self.moments, 1):
            if str(refresh_id) in completed or (before and refresh_time >= before):
                continue
            start_time = time.monotonic()
            if not all(table.is_empty() for table in tables):
                metrics_df = compute_dashboard_metrics(
                    *(table.read_versions() for table in tables), refresh_time
                )
                snapshot_df = metrics_df.withColumns(
                    {"refresh": F.lit(refresh_id), "refreshed_at": F.lit(refresh_time)}
                )
                self.boards.append(snapshot_df.select(*BOARD_COLUMNS), str(refresh_id))
            self._durations.first_text(
                f"{refresh_id}/seconds.txt", f"{time.monotonic() - start_time:.3f}"
            )
