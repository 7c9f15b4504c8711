"""Extract ticker mentions from text by looking up its words in the company dictionary."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapetalk.functions.sharing import let, evaluate_once
from tapetalk.functions.text import (
    WORD_PATTERN,
    WORD_BOUNDARY_MARKER,
    mark_phrase_boundaries,
    find_all,
    mark_word_boundaries,
)
from tapetalk.operators.distribution import broadcast_if_small, single_partition_if_tiny
from tapetalk.operators.word_table import WordLookupTable, lookup_sql

MAX_SYMBOL_LENGTH = 4
FORUM_TRIGRAM_PATTERN = "(?s)..."

# SQL for searching one `field`, a struct of (name, is_forum, text). `lowered` is its lowercased text.
TRIGRAMS_SQL = find_all("lowered", f"(?=({FORUM_TRIGRAM_PATTERN}))", 1)
LOOKUP_KEYS_SQL = f"array_union(if(field.is_forum, {TRIGRAMS_SQL}, split(lowered, {WORD_BOUNDARY_MARKER})), array(''))"
MATCHES_SQL = f"""
    transform(
        filter(flatten(array_compact(transform({LOOKUP_KEYS_SQL}, anchor -> {lookup_sql("_terms", "anchor")}))),
               term -> field.is_forum = (term.rule = 'forum')
                       AND contains(if(term.rule = 'symbol', field.text, lowered), term.phrase)),
        term -> named_struct('field', field.name, 'rule', term.rule, 'term', term.term, 'ticker', term.ticker))"""


class TickerDictionary:
    """The company dictionary, built from rows of ``(line_no, name, ticker)``.

    Tickers are matched by three rules:

    ``symbol``
        a word of one to ``max_symbol_length`` letters A-Z equals the ticker;
    ``name``
        the company name matches case-insensitively on word boundaries;
    ``forum``
        the company name is a case-insensitive substring of the forum name.

    Rows without a ticker are ignored. For duplicate names, the row with the highest ``line_no`` is used.

    Terms are indexed by an *anchor*, a lookup key present in every match: the term's first word, its
    first trigram for forum names, or the empty string as a fallback. Only terms whose anchor occurs in
    a text are checked in full, so the cost per text does not grow with the dictionary.
    """

    def __init__(self, entries: DataFrame, max_symbol_length: int = MAX_SYMBOL_LENGTH):
        self.max_symbol_length = max_symbol_length
        self.lines = single_partition_if_tiny(entries).filter("ticker != ''")

    def symbols(self) -> DataFrame:
        """Return the distinct tickers, with a broadcast hint if the result is small."""
        return broadcast_if_small(self.lines.select("ticker").distinct())

    def with_tickers(
        self,
        df: DataFrame,
        text_columns: Sequence[str],
        forum: str | None = "subreddit",
        name: str = "submission_tickers",
    ) -> DataFrame:
        """Add a sorted array of the distinct tickers matched in ``text_columns`` and ``forum``; empty if none."""
        tickers = F.expr("sort_array(array_distinct(_matches.ticker))")
        return (
            self._with_matches(df, text_columns, forum)
            .withColumn(name, tickers)
            .drop("_matches")
        )

    def evidence(
        self,
        df: DataFrame,
        text_columns: Sequence[str],
        forum: str | None = "subreddit",
    ) -> DataFrame:
        """Explode each row into one row per field and matched term, adding ``field, rule, term, ticker``."""
        return self._with_matches(df, text_columns, forum).selectExpr(
            "* EXCEPT (_matches)", "inline(_matches)"
        )

    def _with_matches(
        self, df: DataFrame, text_columns: Sequence[str], forum: str | None
    ) -> DataFrame:
        return (
            self._terms.attach(
                df, _search_fields_sql(text_columns, forum, LOOKUP_KEYS_SQL), "_terms"
            )
            .selectExpr(
                "* EXCEPT (_terms)",
                f"{_search_fields_sql(text_columns, forum, MATCHES_SQL)} AS _matches",
            )
            .withColumn("_matches", evaluate_once(F.col("_matches")))
        )

    @cached_property
    def _terms(self) -> WordLookupTable:
        """Lookup table from anchor to terms, each with the ``phrase`` that a field must contain to match."""
        name_rules_sql = f"""
            stack(2, 'name', lower(regexp_extract(name, r'{WORD_PATTERN}', 0)), lower({mark_phrase_boundaries("name")}),
                     'forum', regexp_extract(lower(name), '{FORUM_TRIGRAM_PATTERN}', 0), lower(name))"""
        name_terms = (
            self.lines.filter("name != ''")
            .groupBy("name")
            .agg(F.expr("max_by(ticker, line_no) AS ticker"))
            .selectExpr(
                "name AS term", "ticker", f"{name_rules_sql} AS (rule, anchor, phrase)"
            )
        )
        symbol_terms = self.lines.filter(
            rf"ticker RLIKE r'\A[A-Z]{{1,{self.max_symbol_length}}}\z'"
        ).selectExpr(
            "ticker AS term",
            "ticker",
            "'symbol'",
            "lower(ticker)",
            mark_phrase_boundaries("ticker"),
        )
        terms_agg = F.expr("collect_set(struct(rule, term, ticker, phrase))")
        return WordLookupTable(
            name_terms.union(symbol_terms).groupBy("anchor").agg(terms_agg)
        )


def _search_fields_sql(
    text_columns: Sequence[str], forum: str | None, search_sql: str
) -> str:
    """Return SQL collecting ``search_sql`` results from the text columns (word boundaries marked) and ``forum``."""
    fields = [
        f"named_struct('name', '{column}', 'is_forum', false, 'text', {mark_word_boundaries(column)})"
        for column in text_columns
    ]
    if forum:
        fields.append(
            f"named_struct('name', '{forum}', 'is_forum', true, 'text', coalesce({forum}, ''))"
        )
    return f"flatten(transform(array({', '.join(fields)}), field -> {let(search_sql, lowered='lower(field.text)')}))"
