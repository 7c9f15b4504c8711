"""Queries that train models on captured data."""

from pyspark.sql import DataFrame, SparkSession

from tapetalk.analytics.impact import compute_hourly_return_facts, price_impact
from tapetalk.learning import hourly_models, lexicons, themes, trading_profiles, votes
from tapetalk.operators.posts import deduplicate_post_writes
from tapetalk.operators.trades import get_distinct_trades
from tapetalk.sources.capture import Capture


def lexicon_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate valences to out-of-vocabulary slang through word co-occurrence in comments."""
    capture = Capture(spark, data_dir)
    return lexicons.propagate_valences(
        capture.table("comment_records"), capture.table("lexicon")
    )


def learn_market_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a weight for each word from the forward returns of the comments that contain it."""
    capture = Capture(spark, data_dir)
    comments = deduplicate_post_writes(capture.comment_mentions()).selectExpr(
        "ticker", "created_utc", "source_offset AS seq"
    )
    forward_returns = price_impact(comments, capture.tape(), minutes=(30,))
    return lexicons.fit_market_lexicon(
        forward_returns, capture.table("comment_records")
    )


def learn_sentiment_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the beta of next-hour returns to hourly sentiment for each ticker."""
    capture = Capture(spark, data_dir)
    return hourly_models.compute_sentiment_beta(
        compute_hourly_return_facts(capture.table("trade_records"), capture.comments())
    )


def learn_price_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a ticker's price rises in the next hour, using a model trained on earlier hours."""
    capture = Capture(spark, data_dir)
    return hourly_models.predict_price_direction(
        compute_hourly_return_facts(capture.table("trade_records"), capture.comments())
    )


def learn_comment_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each comment's votes from its text, using a model trained on earlier comments."""
    capture = Capture(spark, data_dir)
    return votes.predict_votes(capture.table("comment_records"), capture.scorer())


def cluster_trading_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into four clusters by intraday trading profile."""
    trades = get_distinct_trades(Capture(spark, data_dir).table("trade_records"))
    return trading_profiles.cluster_profiles(
        trading_profiles.build_hourly_profiles(trades)
    )


def discussion_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's topic distribution and sentiment per topic."""
    capture = Capture(spark, data_dir)
    _, submissions, comments = capture.record_tables()
    return themes.compute_ticker_topics(
        themes.score_posts(submissions, comments, capture.analyzer())
    )
