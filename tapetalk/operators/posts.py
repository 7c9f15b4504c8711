"""Transform submission and comment records into table rows, one per post and ticker.

A *write* is an upsert produced by one record, and a *mention* is a write without sentiment scores.
The table's *rows* are the writes left after last-write-wins deduplication by key, in delivery order.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapetalk.functions.text import digest
from tapetalk.operators.delivery import WRITE_ORDER, with_position
from tapetalk.operators.distribution import broadcast_if_small, repartition_if_small
from tapetalk.operators.ranking import last_per_key
from tapetalk.operators.sentiment import Scorer
from tapetalk.operators.tickers import TickerDictionary

POST_KEY = ("ticker", "created_utc", "id")
SUBMISSION_TEXT_COLUMNS = ("title", "selftext")
THREAD_TEXT_COLUMNS = ("submissiontitle", "submissionselftext")
COMMENT_TEXT_COLUMNS = ("body", *THREAD_TEXT_COLUMNS)
THREAD_COLUMNS = (*THREAD_TEXT_COLUMNS, "subreddit")

Transform = Callable[[DataFrame], DataFrame]


def transform_by_thread(
    records: DataFrame,
    thread_transform: Transform,
    comment_transform: Transform | None = None,
) -> DataFrame:
    """Split comment records into distinct thread versions and comments, transform each side, and rejoin them.

    Every comment repeats its thread's text and forum. These are processed once per thread version, and
    a hash is shuffled in their place as the join key. Adaptive query execution handles skewed threads.
    """
    thread_key = F.expr(digest(THREAD_COLUMNS))
    comments = records.withColumn("thread", thread_key).drop(*THREAD_COLUMNS)
    threads = thread_transform(
        repartition_if_small(records.select(*THREAD_COLUMNS).distinct()).withColumn(
            "thread", thread_key
        )
    )
    comments = comment_transform(comments) if comment_transform else comments
    return comments.join(broadcast_if_small(threads, source=records), "thread").drop(
        "thread"
    )


def explode_tickers(posts: DataFrame) -> DataFrame:
    """Explode ``submission_tickers`` into one write per ticker, dropping records with no tickers."""
    return (
        with_position(posts)
        .withColumns(
            {
                "created_utc": F.timestamp_seconds("created_utc"),
                "ticker": F.explode("submission_tickers"),
            }
        )
        .withColumnRenamed("received_at", "written_at")
    )


def deduplicate_post_writes(writes: DataFrame) -> DataFrame:
    """Keep the last delivered write for each ticker and post."""
    return last_per_key(writes, ["created_utc", "id", "ticker"], WRITE_ORDER)


def with_thread_tickers(records: DataFrame, dictionary: TickerDictionary) -> DataFrame:
    """Add ``submission_tickers`` to comment records; each comment inherits its thread's tickers."""
    return transform_by_thread(
        records, lambda threads: dictionary.with_tickers(threads, THREAD_TEXT_COLUMNS)
    )


def with_comment_scores(records: DataFrame, scorer: Scorer) -> DataFrame:
    """Add sentiment scores for each comment's body and its thread's title and selftext."""
    return transform_by_thread(
        records,
        lambda threads: scorer.with_scores(threads, THREAD_TEXT_COLUMNS),
        lambda comments: scorer.with_scores(repartition_if_small(comments), ["body"]),
    )


def submission_mentions(records: DataFrame, dictionary: TickerDictionary) -> DataFrame:
    """Return one unscored write per submission record and ticker."""
    return explode_tickers(
        dictionary.with_tickers(repartition_if_small(records), SUBMISSION_TEXT_COLUMNS)
    )


def comment_mentions(records: DataFrame, dictionary: TickerDictionary) -> DataFrame:
    """Return one unscored write per comment record and ticker."""
    return explode_tickers(with_thread_tickers(records, dictionary))


@dataclass(frozen=True)
class PostAnalyzer:
    """Tags posts with tickers and scores their sentiment. Spark prunes score columns that a query does not use."""

    dictionary: TickerDictionary
    scorer: Scorer

    def submissions(self, records: DataFrame) -> DataFrame:
        """Add ``submission_tickers`` and the title and selftext scores to each submission record."""
        return self._named_and_scored(
            repartition_if_small(records), SUBMISSION_TEXT_COLUMNS
        )

    def comments(self, records: DataFrame) -> DataFrame:
        """Add the thread's ``submission_tickers`` and the body, title and selftext scores to each comment record."""
        return transform_by_thread(
            records,
            lambda threads: self._named_and_scored(threads, THREAD_TEXT_COLUMNS),
            lambda comments: self.scorer.with_scores(
                repartition_if_small(comments), ["body"]
            ),
        )

    def submission_writes(self, records: DataFrame) -> DataFrame:
        """Return writes with every column of the submission table."""
        return explode_tickers(self.submissions(records))

    def comment_writes(self, records: DataFrame) -> DataFrame:
        """Return writes with every column of the comment table."""
        return explode_tickers(self.comments(records))

    def _named_and_scored(
        self, threads: DataFrame, text_columns: Sequence[str]
    ) -> DataFrame:
        return self.scorer.with_scores(
            self.dictionary.with_tickers(threads, text_columns), text_columns
        )
