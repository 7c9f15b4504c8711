"""Score text sentiment from -1 to 1 using word valences.

The model is that of Hutto and Gilbert, "VADER: A Parsimonious Rule-based Model for Sentiment
Analysis of Social Media Text" (ICWSM 2014). The lexicon and the modifiers are input tables.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapetalk.functions.sharing import let
from tapetalk.functions.text import extract_lowercase_words
from tapetalk.operators.word_table import WordLookupTable, lookup_sql

# VADER's published constant for normalising a sum of valences to the range -1 to 1.
NORMALISATION_ALPHA = 15

# Valences have at most twelve decimal places after the context rules, so opposites cancel exactly in a decimal sum.
EXACT_DECIMAL_TYPE = "decimal(30, 12)"


def score_column(field: str) -> str:
    """Return the name of the sentiment score column for a text column."""
    return f"{field}_sentiment_score"


def valences_sql(words: str) -> str:
    """Return SQL that maps each word to its valence in the attached lexicon, or null if it is not found."""
    return f"transform({words}, word -> {lookup_sql('_lexicon', 'word')})"


def compound_score_sql(valences: str, emphasis: str = "0") -> str:
    """Return SQL for ``s / sqrt(s * s + 15)``, rounded to four decimal places.

    ``s`` is the sum of the valences, shifted away from zero by ``emphasis``.
    """
    adjusted_sum = f"""
        aggregate({valences}, cast(0 AS {EXACT_DECIMAL_TYPE}),
                  (total, part) -> if(part IS NULL, total, cast(total + cast(part AS {EXACT_DECIMAL_TYPE}) AS {EXACT_DECIMAL_TYPE})),
                  total -> double(total) + sign(total) * ({emphasis}))"""
    return let(f"round(s / sqrt(s * s + {NORMALISATION_ALPHA}), 4)", s=adjusted_sum)


class Scorer(Protocol):
    """Interface for adding sentiment scores for text columns."""

    def with_scores(self, df: DataFrame, fields: Sequence[str]) -> DataFrame:
        """Add ``<field>_sentiment_score`` for each of ``fields``."""


@dataclass(frozen=True)
class FunctionScorer:
    """Wraps a custom model: any function from a text column to a score, such as a pandas UDF."""

    score: Callable[[Column], Column]

    def with_scores(self, df: DataFrame, fields: Sequence[str]) -> DataFrame:
        """Add ``<field>_sentiment_score`` for each of ``fields``; null text is passed as an empty string."""
        return df.withColumns(
            {
                score_column(field): self.score(F.coalesce(field, F.lit("")))
                for field in fields
            }
        )


class LexiconScorer:
    """Scores text by looking up each word in a ``(word, valence)`` lexicon, ignoring context."""

    def __init__(self, lexicon: DataFrame):
        self.lexicon = WordLookupTable(lexicon.selectExpr("word", "double(valence)"))

    def with_scores(self, df: DataFrame, fields: Sequence[str]) -> DataFrame:
        """Add ``<field>_sentiment_score`` for each of ``fields``; text with no lexicon matches scores 0."""
        texts_sql = f"array({', '.join(fields)})"
        return (
            self._with_tables(df, f"array_join({texts_sql}, ' ')")
            .withColumn(
                "_scores",
                F.expr(f"transform({texts_sql}, text -> {self._score_of_text()})"),
            )
            .withColumns(
                {
                    score_column(field): F.expr(f"_scores[{index}]")
                    for index, field in enumerate(fields)
                }
            )
            .drop("_lexicon", "_modifiers", "_scores")
        )

    def with_word_counts(self, df: DataFrame, field: str) -> DataFrame:
        """Add the ``words`` and ``matched_words`` counts and a lexicon-only ``sentiment_score`` for ``field``."""
        return (
            self.lexicon.attach(df, extract_lowercase_words(field), "_lexicon")
            .withColumn(
                "_valences", F.expr(valences_sql(extract_lowercase_words(field)))
            )
            .selectExpr(
                "* EXCEPT (_lexicon, _valences)",
                "bigint(size(_valences)) AS words",
                "bigint(size(array_compact(_valences))) AS matched_words",
                f"{compound_score_sql('_valences')} AS sentiment_score",
            )
        )

    def _with_tables(self, df: DataFrame, all_text: str) -> DataFrame:
        return self.lexicon.attach(df, extract_lowercase_words(all_text), "_lexicon")

    def _score_of_text(self) -> str:
        return compound_score_sql(valences_sql(extract_lowercase_words("text")))
