"""Thread-level analytics. The data can be skewed: one long-running thread may hold a large share of all comments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapetalk.functions.text import digest
from tapetalk.functions.time import utc_day
from tapetalk.operators.delivery import DELIVERY_ORDER, get_latest_posts
from tapetalk.operators.distribution import join_lookup, repartition_if_small
from tapetalk.operators.ordered import (
    running_max,
    running_min,
    running_sum,
    with_running_aggregates,
    with_slices,
)
from tapetalk.operators.posts import THREAD_COLUMNS, THREAD_TEXT_COLUMNS
from tapetalk.operators.sentiment import Scorer
from tapetalk.operators.tickers import TickerDictionary
from tapetalk.storage.keyed_table import TableSpec
from tapetalk.workspace import materialize

# Threads with a share of at least 1% are always reported, and those below 0.5% never are. A sketch tracking
# 4,096 items has an error below 0.1% of the daily record count, so the threshold is set at the midpoint.
HOT_THREAD_MIN_SHARE = 0.0075
MAX_TRACKED_THREADS = 4_096

THREAD_HISTORY = TableSpec(
    name="thread_history",
    columns={
        "submissionid": "string",
        "version": "int",
        "title": "string",
        "selftext": "string",
        "valid_from": "timestamp",
        "valid_to": "timestamp",
        "deliveries": "bigint",
        "submission_tickers": "array<string>",
    },
    key=("submissionid", "version"),
)


def summarize_thread_engagement(
    submissions: DataFrame, comments: DataFrame, scorer: Scorer
) -> DataFrame:
    """Summarize each thread's title sentiment, comment counts, sentiment mean and range, and time to first reply."""
    sentiment = F.col("body_sentiment_score")
    title_scores = get_latest_posts(
        scorer.with_scores(submissions, ["title"])
    ).selectExpr(
        "id AS submissionid",
        "title_sentiment_score AS title_sentiment",
        "created_utc AS opened",
    )
    comment_stats = (
        get_latest_posts(scorer.with_scores(repartition_if_small(comments), ["body"]))
        .groupBy("submissionid")
        .agg(
            F.count("*").alias("comments"),
            F.avg(sentiment).alias("mean_sentiment"),
            (F.max(sentiment) - F.min(sentiment)).alias("sentiment_range"),
            F.count_if(sentiment > 0).alias("positive_comments"),
            F.count_if(sentiment < 0).alias("negative_comments"),
            F.min("created_utc").cast("bigint").alias("answered"),
        )
    )
    return (
        title_scores.join(comment_stats, "submissionid", "full")
        .fillna(0, ["comments", "positive_comments", "negative_comments"])
        .withColumn("first_reply_seconds", F.col("answered") - F.col("opened"))
        .drop("opened", "answered")
    )


def build_thread_history(
    comments: DataFrame, dictionary: TickerDictionary
) -> DataFrame:
    """Build an SCD Type 2 edit history, with one row per run of consecutive comment records with the same thread text.

    Only text hashes are sorted; the full text is joined back for the first record of each version.
    """
    keys = ["submissionid"]
    row_count = running_sum(F.lit(1))
    digests = comments.selectExpr(
        *keys, *DELIVERY_ORDER, f"{digest(THREAD_TEXT_COLUMNS)} AS text"
    )
    lookback_aggs = {
        "passed": row_count,
        "previous": running_max(F.struct(*DELIVERY_ORDER, "text")),
    }
    change_rows = materialize(
        with_running_aggregates(
            with_slices(digests, [*keys, *DELIVERY_ORDER]),
            keys,
            DELIVERY_ORDER,
            lookback_aggs,
        )
        .filter("NOT previous.text <=> text")
        .drop("text", "previous")
    )
    numbered_changes = with_running_aggregates(
        change_rows, keys, DELIVERY_ORDER, {"earlier": row_count}
    )
    next_change = running_min(F.struct("passed", "received_at"))
    runs = with_running_aggregates(
        numbered_changes, keys, DELIVERY_ORDER, {"next": next_change}, reverse=True
    )
    thread_sizes = comments.groupBy(*keys).agg(F.count("*").alias("thread_size"))
    texts = repartition_if_small(
        comments.select("seq", *THREAD_COLUMNS).join(change_rows, "seq", "left_semi")
    )
    versions = join_lookup(runs, thread_sizes, keys).join(
        dictionary.with_tickers(texts, THREAD_TEXT_COLUMNS), "seq"
    )
    return versions.selectExpr(
        "submissionid",
        "int(earlier + 1) AS version",
        "submissiontitle AS title",
        "submissionselftext AS selftext",
        "received_at AS valid_from",
        "next.received_at AS valid_to",
        "coalesce(next.passed, thread_size) - passed AS deliveries",
        "submission_tickers",
    )


def find_hot_threads(comments: DataFrame) -> DataFrame:
    """Find threads with roughly 1% or more of a day's comment records, using one top-k sketch per day."""
    top_threads = F.expr(
        f"approx_top_k(submissionid, {round(2 / HOT_THREAD_MIN_SHARE)}, {MAX_TRACKED_THREADS})"
    )
    return (
        comments.groupBy(utc_day("received_at").alias("day"))
        .agg(F.count("*").alias("day_records"), top_threads.alias("busiest"))
        .select(
            "day", F.inline("busiest").alias("submissionid", "records"), "day_records"
        )
        .filter(F.col("records") >= HOT_THREAD_MIN_SHARE * F.col("day_records"))
    )
