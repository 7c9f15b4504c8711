"""Word-level analytics: sentiment contribution, lift and lexicon coverage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapetalk.functions.text import (
    extract_distinct_lowercase_words,
    extract_lowercase_words,
)
from tapetalk.functions.time import utc_day
from tapetalk.operators.delivery import get_latest_posts
from tapetalk.operators.distribution import broadcast_if_small, repartition_if_small
from tapetalk.operators.ranking import top_per_key
from tapetalk.operators.sentiment import LexiconScorer
from tapetalk.workspace import materialize

TOP_WORDS = 10
MIN_COMMENTS = 5


def get_top_sentiment_words(comments: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return the top ten lexicon words in each ticker's stored comments, ranked by absolute total valence."""
    word_totals = (
        comments.selectExpr(
            "ticker", f"explode({extract_lowercase_words('body')}) AS word"
        )
        .join(broadcast_if_small(lexicon), "word")
        .groupBy("ticker", "word")
        .agg(F.count("*").alias("occurrences"), F.sum("valence").alias("total"))
    )
    ranked = top_per_key(
        word_totals, ["ticker"], [F.abs("total").desc(), "word"], TOP_WORDS
    )
    return ranked.selectExpr(
        "ticker", "word", "place", "occurrences", "double(total) AS total_valence"
    )


def distinctive_words(comments: DataFrame) -> DataFrame:
    """Return each ticker's top ten words by lift: their share of its stored comments over their overall share."""
    # Append an empty-string sentinel to every comment; its counts provide the per-ticker and overall denominators.
    counts = materialize(
        comments.selectExpr(
            "ticker",
            f"explode(array_append({extract_distinct_lowercase_words('body')}, '')) AS word",
        )
        .groupBy("ticker", "word")
        .agg(F.count("*").alias("comments"))
        .withColumn("anywhere", F.sum("comments").over(Window.partitionBy("word")))
        .filter(F.col("comments") >= MIN_COMMENTS)
    )
    comment_totals = counts.filter("word = ''").selectExpr(
        "ticker", "comments AS ticker_rows", "anywhere AS all_rows"
    )
    # Within a ticker, this ratio sorts the same way as lift; 24 decimal places distinguish any two distinct ratios.
    ratio = F.col("comments").cast("decimal(13, 0)") / F.col("anywhere").cast(
        "decimal(23, 0)"
    )
    ranked = top_per_key(
        counts.filter("word != ''"),
        ["ticker"],
        [ratio.desc(), F.desc("comments"), "word"],
        TOP_WORDS,
    )
    return ranked.join(comment_totals, "ticker").selectExpr(
        "ticker",
        "word",
        "place",
        "comments",
        "(comments / ticker_rows) / (anywhere / all_rows) AS lift",
    )


def compute_lexicon_coverage(records: DataFrame, scorer: LexiconScorer) -> DataFrame:
    """Compute the share of words found in the lexicon and the number of comments with no match, per forum and day."""
    return (
        get_latest_posts(scorer.with_word_counts(repartition_if_small(records), "body"))
        .groupBy(
            F.lower("subreddit").alias("forum"),
            utc_day(F.timestamp_seconds("created_utc")).alias("day"),
        )
        .agg(
            F.count("*").alias("comments"),
            F.count_if(F.col("matched_words") == 0).alias("unscored_comments"),
            F.sum("words").alias("words"),
            F.sum("matched_words").alias("matched_words"),
        )
        .withColumn("coverage", F.try_divide("matched_words", "words"))
    )
