"""Text analysis queries for posts: ticker extraction and sentiment scoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapetalk.analytics import attribution, vocabulary
from tapetalk.operators.distribution import repartition_if_small
from tapetalk.operators.posts import (
    COMMENT_TEXT_COLUMNS,
    SUBMISSION_TEXT_COLUMNS,
    deduplicate_post_writes,
    with_comment_scores,
)
from tapetalk.operators.sentiment import score_column
from tapetalk.sources.capture import Capture


def extract_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract tickers from each submission record by matching symbols, company names and forum names."""
    capture = Capture(spark, data_dir)
    tagged = capture.dictionary().with_tickers(
        repartition_if_small(capture.table("submission_records")),
        SUBMISSION_TEXT_COLUMNS,
    )
    return tagged.select("seq", "id", "submission_tickers")


def ticker_match_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the term, field and rule for each ticker match in the submission records."""
    capture = Capture(spark, data_dir)
    matches = capture.dictionary().evidence(
        repartition_if_small(capture.table("submission_records")),
        SUBMISSION_TEXT_COLUMNS,
    )
    return matches.select("seq", "field", "rule", "term", "ticker", "id")


def comment_own_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ticker attribution from a comment's parent thread with attribution from its own text."""
    capture = Capture(spark, data_dir)
    return attribution.count_comments_by_attribution(
        capture.table("comment_records"), capture.analyzer()
    )


def unknown_symbol_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unknown cashtags that are candidates for the ticker dictionary."""
    capture = Capture(spark, data_dir)
    _, submissions, comments = capture.record_tables()
    return attribution.find_unknown_symbols(submissions, comments, capture.dictionary())


def ambiguous_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbols that are also common words and therefore match unrelated threads."""
    capture = Capture(spark, data_dir)
    return attribution.ambiguous_symbols(
        capture.table("submission_records"), capture.dictionary()
    )


def score_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plain sentiment score and lexicon match count for each comment record."""
    capture = Capture(spark, data_dir)
    scored = capture.scorer().with_word_counts(
        repartition_if_small(capture.table("comment_records")), "body"
    )
    return scored.select("seq", "id", "matched_words", "sentiment_score")


def score_sentiment_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each comment record with the context rules: capitalization, boosters, negation, "but" and exclamation marks."""
    capture = Capture(spark, data_dir, rules="context")
    scored = capture.scorer().with_scores(
        repartition_if_small(capture.table("comment_records")), ["body"]
    )
    return scored.selectExpr("seq", "id", "body_sentiment_score AS sentiment_score")


def score_sentiment_full_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every text field of each post record with the full rule set.

    Rows are ``source, seq, id, field, sentiment_score``: two per submission and three per comment.
    """
    capture = Capture(spark, data_dir, rules="full")
    scorer = capture.scorer()

    def unpivot_scores(
        scored: DataFrame, source: str, fields: tuple[str, ...]
    ) -> DataFrame:
        score_columns = [F.col(score_column(field)).alias(field) for field in fields]
        return scored.unpivot(
            [F.lit(source).alias("source"), "seq", "id"],
            score_columns,
            "field",
            "sentiment_score",
        )

    submissions = scorer.with_scores(
        repartition_if_small(capture.table("submission_records")),
        SUBMISSION_TEXT_COLUMNS,
    )
    comments = with_comment_scores(capture.table("comment_records"), scorer)
    submission_scores = unpivot_scores(
        submissions, "submissions", SUBMISSION_TEXT_COLUMNS
    )
    return submission_scores.union(
        unpivot_scores(comments, "comments", COMMENT_TEXT_COLUMNS)
    )


def sentiment_word_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten words that contribute most to each ticker's comment sentiment."""
    capture = Capture(spark, data_dir)
    return vocabulary.get_top_sentiment_words(
        deduplicate_post_writes(capture.comment_mentions()), capture.table("lexicon")
    )


def ticker_distinctive_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most distinctive words in each ticker's comments."""
    return vocabulary.distinctive_words(
        deduplicate_post_writes(Capture(spark, data_dir).comment_mentions())
    )


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lexicon's coverage of comment text per forum and day."""
    capture = Capture(spark, data_dir)
    return vocabulary.compute_lexicon_coverage(
        capture.table("comment_records"), capture.scorer()
    )
