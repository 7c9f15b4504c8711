"""Bipartite document-word graph for models with one value per word."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapetalk.functions.text import extract_distinct_lowercase_words
from tapetalk.operators.distribution import estimate_size_bytes
from tapetalk.settings import MAX_BROADCAST_BYTES, MAX_INLINE_WORDS
from tapetalk.workspace import cached, materialize

MAX_WORD_BYTES = 256


@contextmanager
def word_occurrences(documents: DataFrame) -> Iterator[DataFrame]:
    """Yield a cached DataFrame with one row per ``document`` and distinct ``word`` in its ``body``.

    Other columns are preserved. Rows are partitioned by document, so a pass over them needs no shuffle
    until it aggregates by word.
    """
    exploded = documents.repartition("document").withColumn(
        "word", F.explode(F.expr(extract_distinct_lowercase_words("body")))
    )
    with cached(exploded.drop("body").sortWithinPartitions("document")) as occurrences:
        yield occurrences


def propagate_through_documents(
    occurrences: DataFrame,
    values: DataFrame,
    frequency_col: str,
    document_agg: Column,
    word_agg: Column,
) -> DataFrame:
    """Propagate values from words to documents and back, returning ``values`` with the result in ``passed``.

    ``document_agg`` aggregates each document's words into ``held``, and ``word_agg`` aggregates ``held``
    over each word's documents. Words missing from ``values`` are ignored.

    If ``values`` is too large to broadcast, only the top words by ``frequency_col`` are broadcast.
    The shuffle join then handles only the rarer words, which avoids skew from hot keys.
    """
    spark = values.sparkSession
    if estimate_size_bytes(values) <= MAX_BROADCAST_BYTES.of(spark):
        joined = occurrences.join(F.broadcast(values), "word")
        with_doc_values = joined.withColumn(
            "held", document_agg.over(Window.partitionBy("document"))
        )
        return with_doc_values.groupBy(*values.columns).agg(word_agg.alias("passed"))

    short_words = values.filter(F.octet_length("word") <= MAX_WORD_BYTES)
    hot_words = F.broadcast(
        materialize(
            short_words.orderBy(F.desc(frequency_col), "word").limit(
                MAX_INLINE_WORDS.of(spark)
            )
        )
    )
    edges = occurrences.select("document", "word")
    joined = edges.join(hot_words, "word").unionByName(
        edges.join(hot_words, "word", "left_anti").join(values, "word")
    )
    with_doc_values = occurrences.join(
        joined.groupBy("document").agg(document_agg.alias("held")), "document"
    )
    return values.join(
        with_doc_values.groupBy("word").agg(word_agg.alias("passed")), "word"
    )
