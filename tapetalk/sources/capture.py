"""Read a capture: a directory with one ``<name>.parquet`` file or subdirectory per input table."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tapetalk.operators.posts import (
    PostAnalyzer,
    comment_mentions,
    deduplicate_post_writes,
    submission_mentions,
)
from tapetalk.operators.sentiment import LexiconScorer
from tapetalk.operators.sentiment_context import ContextScorer
from tapetalk.operators.sentiment_rules import FullRuleScorer
from tapetalk.operators.tickers import TickerDictionary
from tapetalk.operators.trades import build_price_rows, build_tape_rows
from tapetalk.sources.tables import SCHEMAS, read_table, stream_table
from tapetalk.sources.ticker_csv import read_ticker_csv

RULE_SCORERS = {"context": ContextScorer, "full": FullRuleScorer}


@dataclass(frozen=True)
class Capture:
    """Reads a capture's input tables and derives the equivalent of the stored tables from them.

    ``paths`` overrides the location of individual tables. ``rules`` selects the scorer: ``plain``, ``context``
    or ``full``. With ``tolerate_loss``, streams ignore files that are deleted before they are read.
    """

    spark: SparkSession
    folder: str | None
    paths: dict[str, str] = field(default_factory=dict)
    rules: str = "plain"
    tolerate_loss: bool = False

    def path(self, name: str) -> str:
        """Return the path of an input table."""
        if name not in self.paths and self.folder is None:
            raise ValueError(f"no location is given for the table {name}")
        return self.paths.get(name) or f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read an input table with its declared schema. The ticker dictionary may also be a CSV file."""
        if name == "tickers" and self.path(name).lower().endswith(".csv"):
            return read_ticker_csv(self.spark, self.path(name))
        return read_table(self.spark, self.path(name), SCHEMAS[name])

    def stream(self, name: str, in_order: bool = False) -> DataFrame:
        """Read an input table as a stream; see :func:`stream_table`."""
        return stream_table(
            self.spark, self.path(name), SCHEMAS[name], in_order, self.tolerate_loss
        )

    def record_tables(self) -> list[DataFrame]:
        """Read the trade, submission and comment record tables."""
        return [
            self.table(name)
            for name in ("trade_records", "submission_records", "comment_records")
        ]

    def dictionary(self) -> TickerDictionary:
        """Load the ticker dictionary."""
        return TickerDictionary(self.table("tickers"))

    def scorer(self) -> LexiconScorer:
        """Build the sentiment scorer selected by ``rules``."""
        if self.rules == "plain":
            return LexiconScorer(self.table("lexicon"))
        return RULE_SCORERS[self.rules](
            self.table("lexicon"), self.table("word_modifiers")
        )

    def analyzer(self) -> PostAnalyzer:
        """Build a post analyzer from the ticker dictionary and sentiment scorer."""
        return PostAnalyzer(self.dictionary(), self.scorer())

    def prices(self) -> DataFrame:
        """Build the price table rows from the trade records."""
        return build_price_rows(self.table("trade_records"))

    def tape(self) -> DataFrame:
        """Build the trade tape rows from the trade records."""
        return build_tape_rows(self.table("trade_records"))

    def submissions(self) -> DataFrame:
        """Build the deduplicated submission table rows."""
        return deduplicate_post_writes(
            self.analyzer().submission_writes(self.table("submission_records"))
        )

    def comments(self) -> DataFrame:
        """Build the deduplicated comment table rows."""
        return deduplicate_post_writes(
            self.analyzer().comment_writes(self.table("comment_records"))
        )

    def submission_mentions(self) -> DataFrame:
        """Return one unscored row per submission record and ticker."""
        return submission_mentions(self.table("submission_records"), self.dictionary())

    def comment_mentions(self) -> DataFrame:
        """Return one unscored row per comment record and ticker."""
        return comment_mentions(self.table("comment_records"), self.dictionary())
