"""Incremental exact deduplication.

Each batch is written as a snapshot, and duplicates within it are grouped. Its digests are then checked against
the filters of every earlier snapshot, and the few candidates are verified against that snapshot's texts.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapetalk.llm.corpus import ROW_KEY, Corpus, saved
from tapetalk.llm.snapshots import Snapshot
from tapetalk.workspace import new_scratch_path

NUM_BATCHES = 2


def group_exact_duplicates(
    docs: DataFrame, num_batches: int = NUM_BATCHES
) -> DataFrame:
    """Group exact duplicates and return ``doc_id, keep_id, group_size, kept, text_sha256`` for every row.

    Texts are duplicates if they are identical after removing ASCII whitespace. Null, empty and blank texts all
    match each other, and long texts are compared in full. Each group keeps the text with the most code points,
    breaking ties by smallest id; only one of any repeated rows is kept. See ``tapetalk.llm.corpus`` for other
    edge cases. The table is ingested as ``num_batches`` snapshots, which does not affect the result.
    """
    return group_snapshots(_write_snapshots(Corpus(docs), num_batches)).drop(*ROW_KEY)


def drop_exact_duplicates(docs: DataFrame, num_batches: int = NUM_BATCHES) -> DataFrame:
    """Return the rows of ``docs`` that ``group_exact_duplicates`` keeps, unchanged."""
    corpus = Corpus(docs)
    duplicates = _with_groups(_write_snapshots(corpus, num_batches)).filter(
        "place != best.place OR variant != best.variant"
    )
    return corpus.distinct_without(duplicates)


def group_snapshots(snapshots: Sequence[Snapshot]) -> DataFrame:
    """Group exact duplicates across ``snapshots``, which are ordered oldest first.

    Returns the columns of ``group_exact_duplicates`` plus the row key.
    """
    is_canonical = F.struct(-F.col("n_chars"), *ROW_KEY) == F.struct(
        "best.shortness", "best.place", "best.variant"
    )
    row_num = F.row_number().over(
        Window.partitionBy(*ROW_KEY, "n_chars", "text_sha256").orderBy("batch")
    )
    return _with_groups(snapshots).select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (is_canonical & (row_num == 1)).alias("kept"),
        "text_sha256",
        *ROW_KEY,
    )


def find_first_occurrences(
    incoming: Snapshot, history: Sequence[Snapshot]
) -> DataFrame:
    """Return ``text_sha256, copies, best, origin`` for each distinct text in a batch.

    ``best.doc_id`` identifies the canonical row within the batch. ``origin`` is the index of the first
    snapshot in ``history`` that contains the text, or ``len(history)`` if the text is new.
    """
    canonical = F.min(
        F.struct((-F.col("n_chars")).alias("shortness"), *ROW_KEY, "doc_id")
    )
    groups = (
        incoming.members()
        .groupBy("text_sha256")
        .agg(F.count("*").alias("copies"), canonical.alias("best"))
    )
    if not history:
        return groups.withColumn("origin", F.lit(0))
    matches = (
        snapshot.shared_with(incoming).withColumn("origin", F.lit(i))
        for i, snapshot in enumerate(history)
    )
    origins = (
        reduce(DataFrame.unionByName, matches)
        .groupBy("text_sha256")
        .agg(F.min("origin").alias("origin"))
    )
    return groups.join(origins, "text_sha256", "left").fillna({"origin": len(history)})


def _write_snapshots(corpus: Corpus, num_batches: int) -> list[Snapshot]:
    batch_id = F.pmod(F.xxhash64(*ROW_KEY), F.lit(num_batches))
    spark = corpus.docs.sparkSession
    return [
        Snapshot.write(corpus, new_scratch_path(spark, "snapshot"), batch_id == i)
        for i in range(num_batches)
    ]


def _with_groups(snapshots: Sequence[Snapshot]) -> DataFrame:
    """Return all members with their ``group_size`` and canonical row (``best``) across all snapshots."""

    def union_batches(dfs: Sequence[DataFrame]) -> DataFrame:
        return reduce(
            DataFrame.unionByName,
            (df.withColumn("batch", F.lit(i)) for i, df in enumerate(dfs)),
        )

    group_window = Window.partitionBy("origin", "text_sha256")
    groups = union_batches(
        [
            find_first_occurrences(snapshot, snapshots[:i])
            for i, snapshot in enumerate(snapshots)
        ]
    ).select(
        "batch",
        "text_sha256",
        F.sum("copies").over(group_window).alias("group_size"),
        F.min("best").over(group_window).alias("best"),
    )
    return union_batches([snapshot.members() for snapshot in snapshots]).join(
        saved(groups), ["batch", "text_sha256"]
    )
