"""Look up the words of each text in a table, such as the lexicon or the company dictionary."""

import json
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType

from tapetalk.functions.text import digest
from tapetalk.operators.distribution import broadcast_if_small, join_lookup
from tapetalk.settings import MAX_INLINE_WORDS

MAX_INLINE_BYTES = 4 << 20
WORDS_PER_MAP = 4


def lookup_sql(table: str, word: str) -> str:
    """Return SQL that looks up a word's value in an attached table; null if the word is not found.

    Spark map lookups are linear scans, so the table is an array of small maps bucketed by word hash.
    """
    return f"{table}[pmod(hash({word}), size({table}))][{word}]"


class WordLookupTable:
    """A two-column lookup table that maps unique words to values.

    A table within the size limits is inlined in the query plan as a literal, so lookups run map-side
    without a shuffle. A larger table is joined to the exploded words of each text. The threshold is
    set by ``spark.tapetalk.maxInlineWords``; both strategies give the same results.
    """

    def __init__(self, entries: DataFrame):
        self.entries = entries.toDF("word", "value")

    def attach(self, df: DataFrame, words: str, name: str) -> DataFrame:
        """Add a temporary column ``name`` that :func:`lookup_sql` can query for any word in the ``words`` array.

        Use the column in the next projection and drop it. Any other operation would copy it into every row.
        """
        if self._constant is not None:
            return df.withColumn(name, self._constant)
        keyed_df = df.selectExpr("*", f"array_distinct({words}) AS _words")
        keyed_df = keyed_df.withColumn("_text", F.expr(digest(["to_json(_words)"])))
        entries_by_text = (
            keyed_df.select("_text", F.explode_outer("_words").alias("word"))
            .join(broadcast_if_small(self.entries), "word")
            .groupBy("_text")
            .agg(
                F.array(
                    F.map_from_entries(F.collect_set(F.struct("word", "value")))
                ).alias(name)
            )
        )
        return join_lookup(keyed_df, entries_by_text, ["_text"], "left").select(
            *df.columns, name
        )

    @cached_property
    def _constant(self) -> Column | None:
        """The whole table as a literal column, or None if it exceeds the word or byte limit for inlining."""
        max_words = MAX_INLINE_WORDS.of(self.entries.sparkSession)
        entries = self.entries.selectExpr(
            "hash(word)", "word", "to_json(array(value))"
        ).take(max_words + 1)
        buckets = [{} for _ in range(len(entries) // WORDS_PER_MAP + 1)]
        for word_hash, word, value_json in entries:
            buckets[word_hash % len(buckets)][word] = json.loads(value_json)[0]
        table_json = json.dumps(buckets)
        if len(entries) > max_words or len(table_json) > MAX_INLINE_BYTES:
            return None
        return F.from_json(
            F.lit(table_json),
            ArrayType(MapType(StringType(), self.entries.schema["value"].dataType)),
        )
