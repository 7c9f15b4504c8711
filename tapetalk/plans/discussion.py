"""Forum discussion queries: ticker metrics, thread metrics and the co-mention graph."""

from pyspark.sql import DataFrame, SparkSession

from tapetalk.analytics import discussion, network, threads
from tapetalk.operators.posts import POST_KEY
from tapetalk.sources.capture import Capture
from tapetalk.storage.keyed_table import KeyedTable
from tapetalk.workspace import new_scratch_path


def ticker_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mention counts and mean sentiment per ticker, unweighted and vote-weighted."""
    capture = Capture(spark, data_dir)
    return discussion.sentiment_summary(capture.submissions(), capture.comments())


def forum_sentiment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily comment counts and sentiment by ticker and forum, with subtotals."""
    capture = Capture(spark, data_dir)
    return discussion.build_forum_rollup(
        capture.table("comment_records"), capture.analyzer()
    )


def trending_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most discussed tickers per day."""
    return discussion.trending(Capture(spark, data_dir).comments())


def mention_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hourly spikes in a ticker's mentions relative to the preceding day."""
    return discussion.mention_spikes(
        Capture(spark, data_dir).comment_mentions().select(*POST_KEY).distinct()
    )


def decayed_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an hourly time-decayed sentiment index per ticker."""
    return discussion.decayed_sentiment(Capture(spark, data_dir).comments())


def extreme_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most positive and most negative comments per ticker and day."""
    return discussion.extreme_comments(Capture(spark, data_dir).comments())


def approx_ticker_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each ticker's distinct thread count per day and over the trailing week."""
    return discussion.estimate_thread_reach(Capture(spark, data_dir).comment_mentions())


def thread_reception(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize comment engagement and sentiment for each thread."""
    capture = Capture(spark, data_dir)
    return threads.summarize_thread_engagement(
        capture.table("submission_records"),
        capture.table("comment_records"),
        capture.scorer(),
    )


def thread_text_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each thread's edit history from its comment records, upsert it and return the table."""
    capture = Capture(spark, data_dir)
    table = KeyedTable(
        spark, new_scratch_path(spark, "history"), threads.THREAD_HISTORY
    )
    return table.upsert(
        threads.build_thread_history(
            capture.table("comment_records"), capture.dictionary()
        )
    )


def approx_hot_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find threads that account for a large share of each day's comment traffic."""
    return threads.find_hot_threads(Capture(spark, data_dir).table("comment_records"))


def ticker_co_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticker pairs that are mentioned in the same threads."""
    return network.co_mentions(Capture(spark, data_dir).submission_mentions())


def ticker_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's PageRank in the co-mention graph."""
    return network.compute_ticker_pagerank(
        Capture(spark, data_dir).submission_mentions()
    )


def ticker_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the ticker co-mention graph."""
    return network.groups(Capture(spark, data_dir).submission_mentions())
