"""Validate records polled from the forum site and enrich comments with their thread's text."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapetalk.codecs.records import SUBMISSION
from tapetalk.operators.delivery import DELIVERY_ORDER
from tapetalk.operators.distribution import broadcast_if_small, join_lookup
from tapetalk.operators.ordered import asof_join
from tapetalk.operators.ranking import first_per_key

INT_LIMIT = 2**31

# Rejection reasons for polls that are intentionally filtered out rather than invalid.
SKIP_REASONS = ("empty_poll", "backlog", "not_followed")
HAS_THREAD_TEXT = "title IS NOT NULL AND selftext IS NOT NULL"


def with_rejection_reason(
    polls: DataFrame, followed_forums: DataFrame, since: datetime
) -> DataFrame:
    """Add the ``reason`` a poll is not published; null for a complete post from a followed forum.

    Posts created before ``since`` are backlog. Forum names are matched case-insensitively.
    """
    followed = broadcast_if_small(
        followed_forums.select(F.lower("subreddit").alias("followed")).distinct()
    )
    reason_sql = f"""
        CASE WHEN id IS NULL THEN 'empty_poll'
             WHEN created_utc < {since.timestamp()!r}D THEN 'backlog'
             WHEN subreddit IS NOT NULL AND followed IS NULL THEN 'not_followed'
             WHEN feed NOT IN ('submission', 'comment') THEN 'unknown_feed'
             WHEN subreddit IS NULL OR created_utc IS NULL OR score IS NULL THEN 'missing_field'
             WHEN feed = 'submission' AND NOT ({SUBMISSION.is_complete}) THEN 'missing_field'
             WHEN feed = 'comment' AND (body IS NULL OR submissionid IS NULL) THEN 'missing_field'
             WHEN created_utc >= {INT_LIMIT} OR created_utc <= -{INT_LIMIT + 1} THEN 'bad_time' END"""
    joined = polls.join(followed, F.lower("subreddit") == F.col("followed"), "left")
    return joined.select(*polls.columns, F.expr(reason_sql).alias("reason"))


def get_thread_versions(polls: DataFrame) -> DataFrame:
    """Return one version of a thread's text for each submission poll."""
    submissions = polls.filter("feed = 'submission' AND id IS NOT NULL")
    return submissions.select(
        F.col("id").alias("submissionid"), *DELIVERY_ORDER, "title", "selftext"
    )


def with_thread_text(comments: DataFrame, threads: DataFrame) -> DataFrame:
    """Add the latest thread text as of each comment, falling back to the first version seen after it."""
    first_versions = first_per_key(threads, ["submissionid"], DELIVERY_ORDER).select(
        "submissionid", F.struct("title", "selftext").alias("first_seen")
    )
    enriched_comments = asof_join(
        comments, threads, ["submissionid"], DELIVERY_ORDER, "last_seen"
    )
    return join_lookup(
        enriched_comments, first_versions, ["submissionid"], "left"
    ).select(
        *comments.columns,
        F.coalesce("last_seen.title", "first_seen.title").alias("submissiontitle"),
        F.coalesce("last_seen.selftext", "first_seen.selftext").alias(
            "submissionselftext"
        ),
    )
