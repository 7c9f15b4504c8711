"""Normalized view of a document table, shared by all operators so they handle edge cases consistently.

A document table has an integer ``doc_id``, a string ``text`` and any other columns.

- A null text is treated as empty. Invalid UTF-8 bytes are replaced with U+FFFD.
- A null ``doc_id`` stays null in results and sorts after every other id.
- Rows that share a ``doc_id`` are separate documents that tie in document order.
- Other columns may have any names: they are nested in a struct, so they never collide with operator columns.
- An empty table produces an empty result with the usual schema.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapetalk.operators.distribution import broadcast_if_small, repartition_if_small
from tapetalk.session import session_setting
from tapetalk.workspace import materialize

NULLS_LAST_ID = 2**63 - 1
ROW_KEY = ["place", "variant"]
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to a valid UTF-8 string, replacing nulls with the empty string."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition a small table if it has too few input files to use all cores."""
    return (
        repartition_if_small(df)
        if len(df.inputFiles()) < df.sparkSession.sparkContext.defaultParallelism
        else df
    )


def saved(df: DataFrame) -> DataFrame:
    """Materialize an intermediate result to shared storage and let Spark clean up its upstream shuffle files."""
    with session_setting(df.sparkSession, SHUFFLE_CLEANUP, "true"):
        return materialize(df)


class Corpus:
    """A document table with a compact join key for attaching operator results to its rows.

    ``place`` is the ``doc_id`` with nulls last, and ``variant`` distinguishes different texts with the same id.
    """

    def __init__(self, docs: DataFrame):
        self.docs = docs
        self.texts = repartition_if_needed(docs).select(
            F.col("doc_id").cast("bigint").alias("doc_id"),
            sanitize_text().alias("text"),
            F.struct("*").alias("original"),
        )

    @cached_property
    def has_unique_ids(self) -> bool:
        """Whether ``doc_id`` is unique. Only that column is scanned."""
        return self.docs.groupBy("doc_id").count().filter("count > 1").count() == 0

    @cached_property
    def rows(self) -> DataFrame:
        """Rows of ``doc_id, text, original, place, variant``. With unique ids, ``variant`` is 0 and takes no space."""
        variant = F.lit(0).cast("bigint") if self.has_unique_ids else F.xxhash64("text")
        return self.texts.withColumns(
            {"place": F.coalesce("doc_id", F.lit(NULLS_LAST_ID)), "variant": variant}
        )

    def beside(self, results: DataFrame, source: DataFrame | None = None) -> DataFrame:
        """Left join ``rows`` with ``results``, which must have at most one row per key.

        Broadcasts ``results`` to avoid shuffling the texts if it, or the ``source`` it was aggregated from, is small.
        """
        return self.rows.join(broadcast_if_small(results, source), ROW_KEY, "left")

    def without(self, keys: DataFrame) -> DataFrame:
        """Return the original rows and columns, excluding documents that match ``keys``."""
        return self._remaining(keys).select("original.*")

    def distinct_without(self, keys: DataFrame) -> DataFrame:
        """Exclude documents that match ``keys``, as ``without`` does, and deduplicate the rest by id and text."""
        if self.has_unique_ids:
            return self.without(keys)
        row_num = F.row_number().over(
            Window.partitionBy(*ROW_KEY).orderBy(F.col("original").cast("string"))
        )
        return (
            self._remaining(keys)
            .select("original", row_num.alias("copy"))
            .filter("copy = 1")
            .select("original.*")
        )

    def _remaining(self, keys: DataFrame) -> DataFrame:
        return self.rows.join(
            broadcast_if_small(saved(keys.select(*ROW_KEY))), ROW_KEY, "left_anti"
        )
