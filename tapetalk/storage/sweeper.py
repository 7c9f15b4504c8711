"""Enforce retention and reclaim storage from within a running job."""

from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapetalk.session import run_concurrently
from tapetalk.storage.keyed_table import KeyedTable, TableSpec
from tapetalk.storage.store import RETENTION, Store

# Versioned by expired_rows: a rerun for the same timestamp expires nothing and must not overwrite the original entry.
SWEEPS_SPEC = TableSpec(
    name="sweeps",
    columns={
        "store": "string",
        "swept_at": "timestamp",
        "expired_rows": "bigint",
        "kept_rows": "bigint",
        "oldest_kept_write": "timestamp",
    },
    key=("store", "swept_at"),
    version=("expired_rows",),
)


@dataclass(frozen=True)
class RetentionPolicy:
    """Retain each row for ``period`` after its last write, and sweep once per ``interval`` (in whole seconds)."""

    period: timedelta = RETENTION
    interval: timedelta = timedelta(days=1)

    def __post_init__(self):
        if self.interval < timedelta(seconds=1) or self.period <= timedelta(0):
            raise ValueError(
                "retention needs a positive period, and an interval of at least a second"
            )


class RetentionSweeper:
    """Removes expired and superseded rows from the store's tables, and records each sweep in ``log``.

    Replaced files are retained until the next sweep so that in-flight reads can finish. Only files
    written through the same ``store`` instance are ever deleted; ``unused`` lists any others.
    """

    def __init__(self, store: Store, period: timedelta = RETENTION):
        self.store, self.period = store, period
        self.log = KeyedTable(store.spark, store.root, SWEEPS_SPEC)
        self._replaced = {table: set() for table in store.tables}

    def sweep(self, now: datetime) -> None:
        """Compact to one row per key and delete rows last written at or before ``now - period``."""
        reports = run_concurrently(
            self.store.spark,
            *(partial(self._sweep, table, now) for table in self.store.tables)
        )
        self.log.upsert(reduce(DataFrame.union, reports))
        for table in self.store.tables:
            table.free(self._replaced[table])
            self._replaced[table] = table.replaced_folders()

    def close(self) -> None:
        """Delete replaced files without waiting for the next sweep."""
        for table in self.store.tables:
            table.free(table.replaced_folders())

    def _sweep(self, table: KeyedTable, now: datetime) -> DataFrame:
        pre_sweep_df = table.read().select(
            F.lit(None).cast("timestamp").alias("written_at")
        )
        table.compact(dropping=F.col("written_at") <= now - self.period)
        return pre_sweep_df.union(table.read().select("written_at")).select(
            F.lit(table.spec.name).alias("store"),
            F.lit(now).alias("swept_at"),
            (F.count_if(F.isnull("written_at")) - F.count("written_at")).alias(
                "expired_rows"
            ),
            F.count("written_at").alias("kept_rows"),
            F.min("written_at").alias("oldest_kept_write"),
        )
