"""Ticker attribution for posts, and coverage gaps in the ticker dictionary and followed forums."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapetalk.functions.text import WORD_CHARACTER, find_all, words
from tapetalk.operators.delivery import WRITE_ORDER, get_latest_posts
from tapetalk.operators.distribution import broadcast_if_small, repartition_if_small
from tapetalk.operators.posts import (
    POST_KEY,
    SUBMISSION_TEXT_COLUMNS,
    THREAD_TEXT_COLUMNS,
    PostAnalyzer,
    transform_by_thread,
    comment_mentions,
    deduplicate_post_writes,
    submission_mentions,
)
from tapetalk.operators.tickers import TickerDictionary
from tapetalk.workspace import materialize

CASHTAG_PATTERN = rf"\$([A-Z]++)(?!{WORD_CHARACTER})"


def count_comments_by_attribution(
    records: DataFrame, analyzer: PostAnalyzer
) -> DataFrame:
    """Count comments per ticker by where the ticker was matched: ``thread``, ``body`` or ``both``."""

    def enrich_threads(threads: DataFrame) -> DataFrame:
        return analyzer.dictionary.with_tickers(
            threads, THREAD_TEXT_COLUMNS, name="thread_tickers"
        )

    def enrich_comments(comments: DataFrame) -> DataFrame:
        tagged = analyzer.dictionary.with_tickers(
            repartition_if_small(comments), ["body"], forum=None, name="body_tickers"
        )
        return get_latest_posts(analyzer.scorer.with_scores(tagged, ["body"]))

    in_body, in_thread = (
        F.array_contains(name, F.col("ticker"))
        for name in ("body_tickers", "thread_tickers")
    )
    return (
        transform_by_thread(records, enrich_threads, enrich_comments)
        .withColumn(
            "ticker", F.explode(F.array_union("thread_tickers", "body_tickers"))
        )
        .groupBy(
            "ticker",
            F.when(~in_body, "thread")
            .when(in_thread, "both")
            .otherwise("body")
            .alias("basis"),
        )
        .agg(
            F.count("*").alias("comments"),
            F.avg("body_sentiment_score").alias("mean_sentiment"),
        )
    )


def find_unknown_symbols(
    submissions: DataFrame, comments: DataFrame, dictionary: TickerDictionary
) -> DataFrame:
    """Find cashtags such as ``$ABCDE`` that the symbol rule misses, labelled ``unlisted`` or ``too_long``."""

    def extract_cashtags(
        records: DataFrame, text_expr: str, is_comment: bool
    ) -> DataFrame:
        cashtags = records.selectExpr(
            f"explode({find_all(text_expr, CASHTAG_PATTERN, 1)}) AS tag",
            "id",
            "created_utc",
        )
        return cashtags.withColumn("is_comment", F.lit(is_comment))

    reason = F.when(F.isnull("ticker"), "unlisted").when(
        F.length("tag") > dictionary.max_symbol_length, "too_long"
    )
    return (
        extract_cashtags(submissions, "concat_ws(' ', title, selftext)", False)
        .union(extract_cashtags(comments, "body", True))
        .join(dictionary.symbols(), F.col("tag") == F.col("ticker"), "left")
        .withColumn("reason", reason)
        .filter("reason IS NOT NULL")
        .groupBy("tag", "reason", "is_comment", "id")
        .agg(F.min("created_utc").alias("created_utc"))
        .groupBy("tag", "reason")
        .agg(
            F.count_if(~F.col("is_comment")).alias("submissions"),
            F.count_if("is_comment").alias("comments"),
            F.timestamp_seconds(F.min("created_utc")).alias("first_seen"),
        )
    )


def ambiguous_symbols(
    submissions: DataFrame, dictionary: TickerDictionary
) -> DataFrame:
    """Compute per-symbol indicators of false-positive matches on ordinary uppercase words.

    ``symbol_threads`` counts threads matched by the symbol, and ``unconfirmed_threads`` those among them with neither
    a cashtag nor the company name. ``plain_word_threads`` counts all threads that use the same word in lowercase.
    """
    posts = repartition_if_small(submissions).withColumn(
        "text", F.concat_ws(" ", *SUBMISSION_TEXT_COLUMNS)
    )
    is_symbol_match = F.col("rule") == "symbol"
    symbol_counts = (
        dictionary.evidence(
            posts.withColumn("tags", F.expr(find_all("text", CASHTAG_PATTERN, 1))),
            SUBMISSION_TEXT_COLUMNS,
        )
        .groupBy("id", "ticker")
        .agg(
            F.some(is_symbol_match).alias("by_symbol"),
            F.every(is_symbol_match & ~F.array_contains("tags", F.col("ticker"))).alias(
                "unconfirmed"
            ),
        )
        .filter("by_symbol")
        .groupBy("ticker")
        .agg(
            F.count("*").alias("symbol_threads"),
            F.count_if("unconfirmed").alias("unconfirmed_threads"),
        )
    )
    lowercase_counts = (
        posts.selectExpr("id", f"explode(array_distinct({words('text')})) AS word")
        .join(dictionary.symbols(), F.col("word") == F.lower("ticker"))
        .groupBy("ticker")
        .agg(F.count_distinct("id").alias("plain_word_threads"))
    )
    return symbol_counts.join(lowercase_counts, "ticker", "left").fillna(
        0, "plain_word_threads"
    )


def compute_dictionary_coverage(
    trades: DataFrame, submissions: DataFrame, dictionary: TickerDictionary
) -> DataFrame:
    """Return the trade record count, thread count and coverage status of every listed or traded symbol."""
    mentions = submission_mentions(submissions, dictionary)
    trade_counts = trades.groupBy(F.col("s").alias("ticker")).agg(
        F.count("*").alias("trade_rows")
    )
    thread_counts = mentions.groupBy("ticker").agg(
        F.count_distinct("id").alias("threads")
    )
    status = """
        CASE WHEN NOT listed THEN 'unlisted'
             WHEN trade_rows > 0 THEN if(threads > 0, 'active', 'traded_only')
             ELSE if(threads > 0, 'discussed_only', 'silent') END"""
    return (
        dictionary.lines.selectExpr("ticker", "true AS listed")
        .unionByName(trade_counts, allowMissingColumns=True)
        .unionByName(thread_counts, allowMissingColumns=True)
        .groupBy(F.col("ticker").alias("symbol"))
        .agg(*(F.max(name).alias(name) for name in ("listed", "trade_rows", "threads")))
        .fillna({"listed": False, "trade_rows": 0, "threads": 0})
        .withColumn("status", F.expr(status))
    )


def get_forum_subscriptions(
    submissions: DataFrame, followed_forums: DataFrame
) -> DataFrame:
    """List the forums of each ticker's stored submissions, and the unfollowed subset, as ``+``-delimited strings."""

    def concat_forums(forums: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_list(forums)), "+")

    followed = broadcast_if_small(
        followed_forums.selectExpr(
            "lower(subreddit) AS forum", "1 AS followed"
        ).distinct()
    )
    is_unfollowed = F.isnull("followed")
    return (
        submissions.groupBy("ticker", F.lower("subreddit").alias("forum"))
        .agg(F.count("*").alias("posts"))
        .join(followed, "forum", "left")
        .groupBy("ticker")
        .agg(
            concat_forums(F.col("forum")).alias("subscription"),
            concat_forums(F.when(is_unfollowed, F.col("forum"))).alias("unfollowed"),
            F.sum("posts").alias("submissions"),
            F.sum(F.when(is_unfollowed, F.col("posts")).otherwise(0)).alias(
                "missed_submissions"
            ),
        )
    )


def find_stale_rows(
    submissions: DataFrame, comments: DataFrame, dictionary: TickerDictionary
) -> DataFrame:
    """Count, per table and ticker, stored rows whose ticker is missing from the latest version of the post.

    Upserts never delete keys. When an edit removes a company from a thread, the rows for its
    ticker remain, and the dashboard panels keep counting them until they expire.
    """

    def count_stale_rows(
        table_name: str, records: DataFrame, extract_mentions: Callable[..., DataFrame]
    ) -> DataFrame:
        mentions = materialize(
            extract_mentions(records, dictionary).select(*POST_KEY, *WRITE_ORDER, "seq")
        )
        latest_mentions = mentions.join(get_latest_posts(records).select("seq"), "seq")
        is_stale = F.isnull("newest_seq")
        return (
            deduplicate_post_writes(mentions)
            .join(
                latest_mentions.selectExpr("id", "ticker", "seq AS newest_seq"),
                ["id", "ticker"],
                "left",
            )
            .groupBy(F.lit(table_name).alias("store"), "ticker")
            .agg(
                F.count("*").alias("stored_rows"),
                F.count_if(is_stale).alias("stale_rows"),
                F.max(F.when(is_stale, F.col("written_at"))).alias("last_stale_write"),
            )
        )

    submission_counts = count_stale_rows(
        "submissions", submissions, submission_mentions
    )
    return submission_counts.union(
        count_stale_rows("comments", comments, comment_mentions)
    )
