"""Merge-on-read upserts for plain Parquet, which Spark's built-in catalog does not support.

An upsert only appends files, so its cost scales with the batch rather than the table. When a day partition
has files from several writes, reads deduplicate by key; compaction persists the deduplicated result.
"""

import json
import math
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Container, Sequence
from contextlib import nullcontext
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapetalk.functions.time import DAY, period_number
from tapetalk.operators.distribution import join_lookup
from tapetalk.operators.ranking import first_per_key
from tapetalk.session import session_setting
from tapetalk.settings import SLICE_ROWS
from tapetalk.storage.files import Folder
from tapetalk.storage.manifest import Manifests, Part
from tapetalk.workspace import cached

DEFINITION_PATH = "definition/table.json"
PARTS_PER_MERGE = 8
MAX_LISTED_KEYS = 1_000
SAMPLES_PER_CROWD = 20
# A bigint literal would be inlined in the generated code, forcing recompilation for every batch.
WRITE_NUMBER_TYPE = "decimal(18, 0)"


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, primary key and deduplication rule.

    ``time`` is a key column whose UTC day partitions the files; each partition is sorted by ``key``.
    The row with the highest ``version`` wins (the lowest with ``first_wins``), and ties go to the
    latest write. Without a version, keys must be unique within each write.
    """

    name: str
    columns: dict[str, str]
    key: tuple[str, ...]
    time: str | None = None
    version: tuple[str, ...] = ()
    first_wins: bool = False

    @property
    def owner(self) -> str:
        """The leading key column, which identifies a row's company or thread."""
        return self.key[0]


class KeyedTable:
    """The table ``spec.name`` under ``root``. Opening it creates it if missing and preserves existing rows."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        spec: TableSpec,
        parquet_options: dict | None = None,
    ):
        self.spark = spark
        self.spec = spec
        self._parquet_options = parquet_options or {}
        self._folder = Folder(spark, f"{root}/{spec.name}")
        self._manifests = Manifests(self._folder)
        self._own_folders: set[str] = set()
        definition = json.dumps(asdict(spec), indent=1)
        if self._folder.first_text(DEFINITION_PATH, definition) != definition:
            raise ValueError(
                f"{self._folder.path} holds a table with another definition"
            )

    def parts(self, days: Container[int] | None = None) -> list[Part]:
        """List the parts in the current manifest, optionally filtered to ``days`` (days since the Unix epoch)."""
        return [
            part
            for part in self._manifests.current()[1]
            if days is None or part.day in days
        ]

    def is_empty(self) -> bool:
        """Return whether the table is empty, using metadata only."""
        return not self.parts()

    def read(self, days: Container[int] | None = None) -> DataFrame:
        """Read the current row for each key. Filters and semi-joins on key columns are pushed down to the scan."""
        return self._standing(self.parts(days)).drop("_write")

    def read_versions(self) -> DataFrame:
        """Read all stored row versions, including superseded ones, without a shuffle."""
        return self._scan(self.parts()).drop("_write")

    def read_for(self, keys_df: DataFrame) -> DataFrame:
        """Read the rows whose leading key value appears in the same-named column of ``keys_df``.

        Small key sets use an IN filter, which lets Parquet skip most files; larger ones use a semi-join.
        """
        if self.is_empty():
            return self.read()
        distinct_keys_df = keys_df.select(self.spec.owner).dropna().distinct()
        key_values = [value for (value,) in distinct_keys_df.take(MAX_LISTED_KEYS + 1)]
        if len(key_values) <= MAX_LISTED_KEYS:
            return self.read().filter(F.col(self.spec.owner).isin(key_values))
        return join_lookup(
            self.read(), distinct_keys_df, [self.spec.owner], "left_semi"
        )

    def upsert(self, df: DataFrame, cache: bool = True) -> DataFrame:
        """Upsert ``df``, matching columns by name, and return the written rows read back from the new files.

        For tables with version and time columns, the input is sampled before writing. Disable ``cache``
        for input read directly from files, where rescanning is faster than caching.
        """
        df = self._stamped(df)
        if self.spec.version and self.spec.time:
            with cached(df) if cache else nullcontext():
                new_parts = self._write(
                    self._resolve(df) if self._has_crowded_key(df) else df,
                    resolving=True,
                )
        else:
            new_parts = self._write(self._resolve(df) if self.spec.version else df)
        self._merge_similar_parts()
        return self._scan(new_parts).drop("_write")

    def append(self, df: DataFrame) -> None:
        """Append ``df``, matching columns by name and deferring deduplication to reads and compaction."""
        self._write(self._stamped(df), unique=False)

    def compact(self, dropping: Column | None = None) -> None:
        """Compact each day that needs it into one deduplicated part, removing versions that match ``dropping``."""
        days = {part.day for part in _find_overlapping_parts(self.parts())}
        if dropping is not None:
            days |= self.days_of(self.read_versions().filter(dropping))
        # Spark's default open cost weights small files so heavily that all large files end up in one task.
        with session_setting(self.spark, "spark.sql.files.openCostInBytes", "128k"):
            self._merge(self.parts(days), dropping)

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        days: Container[int] | None = None,
    ) -> None:
        """Overwrite the given days (all by default) with ``transform(df)``, which must keep keys unique."""
        write_number, parts = self._manifests.current()
        parts = [part for part in parts if days is None or part.day in days]
        self._write(
            self._stamped(
                transform(self._standing(parts).drop("_write")), write_number
            ),
            replacing=parts,
        )

    def replace_keys(self, keys_df: DataFrame, new_df: DataFrame | None = None) -> None:
        """Delete the rows matching ``keys_df`` and insert ``new_df`` if given, regardless of version."""

        def replace_rows(existing_df: DataFrame) -> DataFrame:
            retained_df = existing_df.join(keys_df, list(self.spec.key), "left_anti")
            return (
                retained_df
                if new_df is None
                else retained_df.unionByName(new_df.select(*self.spec.columns))
            )

        if days := self.days_of(keys_df):
            self.rewrite(replace_rows, days)

    def delete_versions(self, condition: Column) -> None:
        """Delete the row versions matching ``condition``, rewriting only the affected day partitions."""
        self._merge(
            self.parts(self.days_of(self.read_versions().filter(condition))), condition
        )

    def days_of(self, df: DataFrame) -> set[int]:
        """Return the day partitions covered by ``df``, based on this table's time column."""
        return {day for (day,) in df.select(self._day()).distinct().collect()}

    def replaced_folders(self) -> set[str]:
        """Return the data directories written by this instance that the table no longer references."""
        return self._own_folders.copy() - {part.path for part in self.parts()}

    def free(self, paths: set[str]) -> None:
        """Delete the ``paths`` that are in ``replaced_folders``. Reads that still depend on them will fail."""
        for path in self.replaced_folders() & paths:
            self._folder.remove(path)
            self._own_folders.remove(path)

    def unused_folders(self, since: datetime) -> list[str]:
        """List the data directories that can be deleted without affecting reads or writes started after ``since``."""
        referenced = {part.path for part in self._manifests.used_since(since)}
        paths = (
            path
            for write_id in self._folder.names("data")
            for path in self._day_folders(f"data/{write_id}")
        )
        return [
            self._folder / path
            for path in paths
            if path not in referenced and self._folder.modified(path) < since
        ]

    def _day(self) -> Column:
        return period_number(self.spec.time, DAY) if self.spec.time else F.lit(0)

    def _day_folders(self, write_dir: str) -> list[str]:
        return [
            f"{write_dir}/{name}"
            for name in self._folder.names(write_dir)
            if name.startswith("epoch_day=")
        ]

    def _stamped(self, df: DataFrame, write_number: int | None = None) -> DataFrame:
        write_number = (
            self._manifests.current()[0] + 1 if write_number is None else write_number
        )
        columns = (
            f"cast(`{name}` AS {dtype}) AS `{name}`"
            for name, dtype in self.spec.columns.items()
        )
        return df.selectExpr(
            *columns, f"cast({write_number} AS {WRITE_NUMBER_TYPE}) AS _write"
        )

    def _scan(self, parts: Sequence[Part]) -> DataFrame:
        schema = ", ".join(
            f"`{name}` {dtype}"
            for name, dtype in (
                self.spec.columns | {"_write": WRITE_NUMBER_TYPE}
            ).items()
        )
        df = self.spark.read.schema(schema).parquet(
            *(self._folder / part.path for part in parts)
        )
        return df if parts else df.filter("false")

    def _precedence(self) -> list[Column]:
        return [
            *map(F.asc if self.spec.first_wins else F.desc, self.spec.version),
            F.desc("_write"),
        ]

    def _resolve(self, df: DataFrame) -> DataFrame:
        # Spark sorts fastest when the leading column has high cardinality, so put the time column first.
        key_columns = sorted(self.spec.key, key=lambda column: column != self.spec.time)
        return first_per_key(df, key_columns, self._precedence())

    def _has_crowded_key(self, df: DataFrame) -> bool:
        """Check a sample for hot keys with too many versions for one task; these need deduplicating pre-shuffle."""
        sample_df = df.sample(
            min(SAMPLES_PER_CROWD / SLICE_ROWS.of(self.spark), 1.0), seed=0
        )
        return (
            not sample_df.groupBy(*self.spec.key)
            .count()
            .filter(F.col("count") >= SAMPLES_PER_CROWD)
            .isEmpty()
        )

    def _standing(
        self, parts: Sequence[Part], predicate: Column | str = "true"
    ) -> DataFrame:
        overlapping = _find_overlapping_parts(parts)
        unique_df = self._scan(
            [part for part in parts if part not in overlapping]
        ).filter(predicate)
        return (
            unique_df.union(self._resolve(self._scan(overlapping).filter(predicate)))
            if overlapping
            else unique_df
        )

    def _merge(self, parts: Sequence[Part], dropping: Column | None = None) -> None:
        predicate = (
            F.lit(True) if dropping is None else ~F.coalesce(dropping, F.lit(False))
        )
        if parts and self.spec.time and all(part.unique for part in parts):
            self._write(
                self._scan(parts).filter(predicate), replacing=parts, resolving=True
            )
        elif parts:
            self._write(self._standing(parts, predicate), replacing=parts)

    def _write(
        self,
        df: DataFrame,
        replacing: Sequence[Part] = (),
        unique: bool = True,
        resolving: bool = False,
    ) -> list[Part]:
        """Write and commit new parts. With ``resolving``, reuse the repartitioning shuffle to deduplicate by key."""
        df = df.withColumn("epoch_day", self._day())
        sort_columns = ["epoch_day", *self.spec.key]
        if unique:
            # Range partitioning on the full key colocates a symbol's rows for a day but splits hot symbols evenly.
            shuffled_df = (
                df.repartitionByRange(*sort_columns)
                if self.spec.time
                else df.hint("rebalance", *self.spec.key)
            )
            shuffled_df = (
                first_per_key(shuffled_df, sort_columns, self._precedence())
                if resolving
                else shuffled_df
            )
            df = shuffled_df.sortWithinPartitions(*sort_columns)
        write_dir = f"data/{uuid.uuid4().hex}"
        # Spark's default timestamp encoding has no statistics, which prevents data skipping on time filters.
        with session_setting(
            df.sparkSession, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"
        ):
            df.write.options(**self._parquet_options).partitionBy("epoch_day").parquet(
                self._folder / write_dir
            )
        new_parts = [
            Part(path, int(path.rpartition("=")[2]), self._folder.size(path), unique)
            for path in self._day_folders(write_dir)
        ]
        if new_parts or replacing:
            self._manifests.commit(new_parts, replacing)
        self._own_folders.update(part.path for part in new_parts)
        return new_parts

    def _merge_similar_parts(self) -> None:
        """Run size-tiered compaction within each day partition to limit write amplification."""
        tiers = defaultdict(list)
        for part in self.parts():
            tiers[part.day, int(math.log(part.size, PARTS_PER_MERGE))].append(part)
        self._merge(
            [
                part
                for tier in tiers.values()
                if len(tier) >= PARTS_PER_MERGE
                for part in tier
            ]
        )


def list_tables(spark: SparkSession, root: str) -> list[KeyedTable]:
    """Open every table under ``root`` using its stored definition."""
    folder = Folder(spark, root)
    definition_paths = (f"{name}/{DEFINITION_PATH}" for name in folder.names())
    specs = (
        TableSpec(**json.loads(folder.read_text(path)))
        for path in definition_paths
        if folder.exists(path)
    )
    return [KeyedTable(spark, root, spec) for spec in specs]


def _find_overlapping_parts(parts: Sequence[Part]) -> list[Part]:
    """Return the parts that may contain superseded rows and so need deduplication."""
    parts_per_day = Counter(part.day for part in parts)
    return [part for part in parts if parts_per_day[part.day] > 1 or not part.unique]
