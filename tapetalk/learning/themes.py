"""Topic modeling of posts with latent Dirichlet allocation (LDA)."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapetalk.functions.text import WORD_CHARACTER, lowercase_tokens, find_all
from tapetalk.learning.dirichlet import fit_topic_model
from tapetalk.operators.delivery import get_latest_posts
from tapetalk.operators.distribution import repartition_if_small
from tapetalk.operators.posts import SUBMISSION_TEXT_COLUMNS, PostAnalyzer
from tapetalk.operators.ranking import top_per_key
from tapetalk.workspace import materialize

WORD_WITH_LETTER = rf"(?<![\p{{N}}_])[\p{{N}}_]*+\p{{L}}{WORD_CHARACTER}*"

NUM_TOPICS = 8
# Feature hashing keeps the model size fixed without dropping any words.
WORD_BUCKETS = 1 << 15
# Words are weighted by IDF. A word that appears in every post still gets this minimum weight.
MIN_WEIGHT = 0.05
LABEL_WORDS = 8
TRAINING_PASSES = 10
SEED = 7

TOPIC_MIX_SCHEMA = "ticker string, topic int, top_words array<string>, posts bigint, share double, mean_sentiment double"


def score_posts(
    submissions: DataFrame, comments: DataFrame, analyzer: PostAnalyzer
) -> DataFrame:
    """Return ``words, submission_tickers, mood`` for the latest version of each submission and comment."""
    enriched = analyzer.dictionary.with_tickers(
        repartition_if_small(submissions), SUBMISSION_TEXT_COLUMNS
    )
    enriched = analyzer.scorer.with_scores(
        enriched.withColumn("body", F.concat_ws(" ", *SUBMISSION_TEXT_COLUMNS)),
        ["body"],
    )

    def extract_features(posts: DataFrame) -> DataFrame:
        words = F.expr(
            f"array_distinct({lowercase_tokens(find_all('body', WORD_WITH_LETTER))})"
        )
        latest = get_latest_posts(posts.withColumn("words", words))
        return latest.selectExpr(
            "words", "submission_tickers", "body_sentiment_score AS mood"
        )

    return extract_features(enriched).union(
        extract_features(analyzer.comments(comments))
    )


def compute_ticker_topics(
    posts: DataFrame, themes: int = NUM_TOPICS, word_buckets: int = WORD_BUCKETS
) -> DataFrame:
    """Return the top words, post count, share and weighted mean sentiment per ticker and topic.

    Each training pass uses all words of all posts, including posts without a ticker. Every ticker with a post
    appears in the output, and its shares sum to 1. The post count covers posts where the topic is dominant;
    a post without words is weighted equally across topics and has no dominant topic.
    """
    posts = materialize(posts)
    empty_result = posts.sparkSession.createDataFrame([], TOPIC_MIX_SCHEMA)
    if posts.isEmpty():
        return empty_result
    buckets = F.transform(
        "words", lambda word: F.pmod(F.hash(word), F.lit(word_buckets))
    )
    hashed = repartition_if_small(posts).withColumn("buckets", buckets)
    documents = materialize(hashed.select("buckets"))
    model = fit_topic_model(
        documents,
        _compute_idf(documents, word_buckets) + MIN_WEIGHT,
        themes,
        TRAINING_PASSES,
        SEED,
    )
    post_topics = materialize(model.with_mix(hashed))
    labels = F.lit(_get_topic_labels(post_topics, themes)).cast("array<array<string>>")
    return (
        _aggregate_topic_mix(post_topics, themes)
        .withColumn("top_words", labels[F.col("topic")])
        .select(*empty_result.columns)
    )


def _compute_idf(documents: DataFrame, word_buckets: int) -> np.ndarray:
    """Compute the inverse document frequency of each hash bucket."""
    counts = (
        documents.select(F.explode(F.array_distinct("buckets")).alias("bucket"))
        .groupBy("bucket")
        .count()
    )
    arrow_counts = counts.toArrow()
    doc_freq = np.zeros(word_buckets)
    doc_freq[arrow_counts["bucket"].to_numpy()] = arrow_counts["count"].to_numpy()
    return np.log((documents.count() + 1) / (doc_freq + 1))


def _get_topic_labels(posts: DataFrame, themes: int) -> list[list[str]]:
    """Return each topic's most distinctive words: frequent in its posts and rare in the others."""
    topic_counts = F.array(
        *(F.sum(F.col("mix")[topic]) for topic in range(themes))
    ).alias("parts")
    words = materialize(
        posts.select(F.explode("words").alias("word"), "mix")
        .groupBy("word")
        .agg(topic_counts, F.count("*"))
    )
    totals = words.select(
        *(F.zeroifnull(F.sum(F.col("parts")[topic])) for topic in range(themes))
    ).first()
    prob_in_topic = F.try_divide("part", F.lit(list(totals))[F.col("topic")])
    prob_overall = F.try_divide("posts", F.lit(sum(totals)))
    per_topic = words.toDF("word", "parts", "posts").select(
        "*", F.posexplode("parts").alias("topic", "part")
    )
    scores = per_topic.select(
        "topic",
        "word",
        (prob_in_topic * F.log(prob_in_topic / prob_overall)).alias("weight"),
    )
    top_words = (
        top_per_key(scores, ["topic"], [F.desc("weight"), "word"], LABEL_WORDS)
        .orderBy("place")
        .collect()
    )
    return [
        [row.word for row in top_words if row.topic == topic] for topic in range(themes)
    ]


def _aggregate_topic_mix(posts: DataFrame, themes: int) -> DataFrame:
    return (
        posts.select(
            "*",
            F.array_max("mix").alias("top"),
            F.posexplode("mix").alias("topic", "part"),
        )
        .withColumn(
            "weight", F.when(F.col("top") > 0, F.col("part")).otherwise(1 / themes)
        )
        .withColumn("ticker", F.explode("submission_tickers"))
        .groupBy("ticker", "topic")
        .agg(
            F.expr("count_if(top > 0 AND part = top)").alias("posts"),
            F.avg("weight").alias("share"),
            F.expr("try_divide(sum(weight * mood), sum(weight))").alias(
                "mean_sentiment"
            ),
        )
    )
