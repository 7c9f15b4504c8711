"""Incremental aggregation that stays exact with duplicates, updates and arbitrarily late data.

A watermark would drop late rows, and streaming aggregates cannot retract an updated row. Instead, a job
upserts its rows into a table and recomputes only the (owner, period) cells affected by the batch.

The table is sorted by cell and written with small Parquet pages, so filtering by cell skips unrelated
pages. A late row then requires reading one page rather than a full day, regardless of history size.
"""

import itertools
import math
from collections.abc import Container, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapetalk.functions.time import DAY, HOUR, period_number
from tapetalk.session import run_concurrently
from tapetalk.storage.keyed_table import KeyedTable, TableSpec

MAX_LISTED_CELLS = 2_048
MAX_TIME_RANGES = 64
OWNER_BITS = 24
SMALL_PAGE_OPTIONS = {
    "parquet.page.row.count.limit": 64,
    "parquet.enable.dictionary#slot": False,
}
# Parquet only skips pages by individual value for IN lists up to this size; jobs run with this setting.
MAX_IN_LIST_SIZE = 256
IN_FILTER_PUSHDOWN_CONF = (
    "spark.sql.parquet.pushdown.inFilterThreshold",
    str(MAX_IN_LIST_SIZE),
)

Span = tuple[int, int]


class CellTable(KeyedTable):
    """A job's state table with spec ``rows``, split into cells of ``seconds``, or one cell per owner if None."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        rows: TableSpec,
        seconds: int | None = None,
    ):
        self.rows, self.seconds = rows, seconds
        spec_with_slot = replace(
            rows, columns=rows.columns | {"slot": "bigint"}, key=("slot", *rows.key)
        )
        super().__init__(spark, root, spec_with_slot, SMALL_PAGE_OPTIONS)

    def upsert(self, rows: DataFrame, cache: bool = True) -> DataFrame:
        slot = _slot_id(F.col(self.rows.owner), _cell_id(self.rows, self.seconds))
        return super().upsert(rows.withColumn("slot", slot), cache).drop("slot")

    def cells_of(self, rows: DataFrame) -> "Cells":
        """Return the distinct cells of ``rows``, which must have this table's owner and time columns."""
        owner = F.col(self.rows.owner).alias("cell_owner")
        cell = _cell_id(self.rows, self.seconds).alias("cell")
        return Cells(self.seconds, rows.select(owner, cell).distinct())

    def read_cells(
        self, cells: "Cells", days: Container[int] | None = None
    ) -> DataFrame:
        """Read the rows in the given cells. Hours with many requested cells use a range scan."""
        if cells.listed is None or self.is_empty():
            return self.read(days).drop("slot")
        slots, spans = _locate(cells)
        if self.seconds:
            day_ranges = [
                [(bound >> OWNER_BITS) * self.seconds // DAY for bound in span]
                for span in spans
            ]
            days = {
                part.day
                for part in self.parts()
                if any(start <= part.day <= end for start, end in day_ranges)
            }
            days |= {(slot >> OWNER_BITS) * self.seconds // DAY for slot in slots}
        return cells.select(
            self.read(days).filter(_build_slot_filter(slots, spans)), self.rows
        ).drop("slot")


@dataclass(frozen=True)
class Cells:
    """A set of time buckets as ``(cell_owner, cell)`` rows, or None for all. ``seconds`` must divide an hour."""

    seconds: int | None
    listed: DataFrame | None

    def widened(self, before: int, after: int) -> "Cells":
        """Expand each cell to include ``before`` preceding and ``after`` following cells."""
        if self.listed is None:
            return self
        neighbours = F.explode(
            F.sequence(F.col("cell") - before, F.col("cell") + after)
        )
        return Cells(
            self.seconds, self.listed.withColumn("cell", neighbours).distinct()
        )

    def select(self, rows: DataFrame, spec: TableSpec) -> DataFrame:
        """Filter ``rows`` to these cells, using the owner and time columns from ``spec``."""
        if self.listed is None:
            return rows
        join_condition = [
            F.col(spec.owner) == F.col("cell_owner"),
            _cell_id(spec, self.seconds) == F.col("cell"),
        ]
        return rows.join(self.listed.hint("rebalance"), join_condition, "left_semi")


def upsert_and_get_changed_cells(
    writes: dict[CellTable, DataFrame], uncached: Container[CellTable] = ()
) -> Cells:
    """Upsert into tables with the same cell layout and return the changed cells (all if the tables were empty).

    List tables whose input is read directly from files in ``uncached``: a cache is several times the file size.
    """
    tables = list(writes)
    were_empty = all(table.is_empty() for table in tables)
    upserts = (
        partial(table.upsert, df, table not in uncached) for table, df in writes.items()
    )
    upserted_dfs = run_concurrently(tables[0].spark, *upserts)
    changed_cells = (
        table.cells_of(df).listed
        for table, df in zip(tables, upserted_dfs, strict=True)
    )
    return Cells(
        tables[0].seconds,
        None if were_empty else reduce(DataFrame.union, changed_cells),
    )


def _cell_id(spec: TableSpec, seconds: int | None) -> Column:
    return period_number(spec.time, seconds) if seconds else F.lit(0).cast("bigint")


def _slot_id(owner: Column, cell: Column) -> Column:
    """Build a time-ordered sort key for a cell. Owner hashes can collide, so it is only a pre-filter."""
    return F.shiftleft(cell, OWNER_BITS) + F.pmod(
        F.xxhash64(owner), F.lit(1 << OWNER_BITS)
    )


def _locate(cells: Cells) -> tuple[list[int], list[Span]]:
    """Return bounded lists of slot ids and slot ranges that together cover all the cells."""
    slots = cells.listed.select(
        _slot_id(F.col("cell_owner"), F.col("cell")).alias("slot")
    ).distinct()
    slot_rows = slots.orderBy("slot").limit(MAX_LISTED_CELLS + 1).collect()
    if len(slot_rows) <= MAX_LISTED_CELLS:
        return [slot for (slot,) in slot_rows], []

    hour = F.floor(
        F.shiftright("slot", OWNER_BITS) * (cells.seconds or 0) / HOUR
    ).alias("hour")
    hourly_stats = sorted(
        slots.groupBy(hour)
        .agg(F.count("*"), F.min("slot"), F.max("slot"))
        .drop("hour")
        .collect()
    )
    running_totals = itertools.accumulate(count for count, _, _ in hourly_stats)
    dense_spans = sorted(
        row[1:]
        for row, total in zip(hourly_stats, running_totals, strict=True)
        if total > MAX_LISTED_CELLS
    )
    spans = [
        (chunk[0][0], chunk[-1][1])
        for chunk in _split_into_chunks(
            dense_spans, math.ceil(len(dense_spans) / MAX_TIME_RANGES)
        )
    ]
    return (
        sorted(
            slot for (slot,) in slots.filter(~_build_slot_filter([], spans)).collect()
        ),
        spans,
    )


def _build_slot_filter(slots: Sequence[int], spans: Sequence[Span]) -> Column:
    in_filters = (
        f"slot IN ({', '.join(f'{slot}L' for slot in chunk)})"
        for chunk in _split_into_chunks(slots, MAX_IN_LIST_SIZE)
    )
    range_filters = (f"slot >= {start}L AND slot <= {end}L" for start, end in spans)
    return F.expr(" OR ".join(["false", *range_filters, *in_filters]))


def _split_into_chunks(values: Sequence, size: int) -> list[Sequence]:
    return [values[start : start + size] for start in range(0, len(values), size)]
