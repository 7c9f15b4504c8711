"""Producer audits: outcomes of raw frames and polls, and archive reconciliation."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapetalk.codecs.frames import unpack_frames
from tapetalk.codecs.records import TRADE
from tapetalk.functions.time import utc_day
from tapetalk.operators.distribution import repartition_if_small
from tapetalk.operators.polls import (
    HAS_THREAD_TEXT,
    with_rejection_reason,
    get_thread_versions,
)
from tapetalk.operators.tickers import TickerDictionary


def frame_accounting(frames: DataFrame, dictionary: TickerDictionary) -> DataFrame:
    """Count market frames and their elements by arrival day and outcome.

    Frame-level outcomes are ``unreadable_frame``, ``other_type``, ``no_trade_list`` and ``no_trades``.
    Element-level outcomes are ``invalid_trade``, ``unsubscribed`` and ``published``.
    """
    return (
        unpack_frames(repartition_if_small(frames))
        .join(dictionary.symbols(), F.col("s") == F.col("ticker"), "left")
        .withColumn(
            "outcome",
            F.coalesce(
                "reason",
                F.when(F.isnull("ticker"), "unsubscribed").otherwise("published"),
            ),
        )
        .groupBy(utc_day("received_at").alias("day"), "outcome")
        .agg(F.count_distinct("seq").alias("frames"), F.count("item").alias("elements"))
    )


def poll_accounting(
    polls: DataFrame, followed_forums: DataFrame, since: datetime
) -> DataFrame:
    """Count polls by arrival day, feed and outcome (``published`` or the rejection reason)."""
    threads = (
        get_thread_versions(polls)
        .filter(HAS_THREAD_TEXT)
        .selectExpr("submissionid", "true AS has_parent")
        .distinct()
    )
    is_orphan = (F.col("feed") == "comment") & F.isnull("has_parent")
    return (
        with_rejection_reason(polls, followed_forums, since)
        .groupBy("submissionid", utc_day("received_at").alias("day"), "feed", "reason")
        .count()
        .join(threads, "submissionid", "left")
        .withColumn(
            "outcome",
            F.coalesce(
                "reason", F.when(is_orphan, "missing_parent").otherwise("published")
            ),
        )
        .groupBy("day", "feed", "outcome")
        .agg(F.sum("count").alias("polls"))
    )


def reconcile_archive(published: DataFrame, archived: DataFrame) -> DataFrame:
    """Count published and archived trades per symbol, and the trades missing from either side.

    The topic and archive are written independently, so this verifies that the archive could replace the topic.
    Trades are compared on all fields, and duplicate counts must match.
    """
    topic_trades = published.selectExpr(
        *TRADE.columns, "1 AS published", "0 AS archived"
    )
    count_diff = F.col("published") - F.col("archived")
    totals = (
        F.sum("published").alias("published"),
        F.sum("archived").alias("archived"),
    )
    return (
        topic_trades.union(archived.selectExpr(*TRADE.columns, "0", "1"))
        .groupBy(*TRADE.columns)
        .agg(*totals)
        .groupBy(F.col("s").alias("symbol"))
        .agg(
            *totals,
            F.sum(F.greatest(count_diff, F.lit(0))).alias("not_archived"),
            F.sum(F.greatest(-count_diff, F.lit(0))).alias("not_published"),
        )
    )
