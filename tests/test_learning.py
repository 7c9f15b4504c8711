"""Test the models against NumPy reference solutions and on held-out data with a synthetic signal."""

import random
import re
from collections import Counter
from datetime import timedelta
from pathlib import Path
from statistics import fmean

import numpy as np
import pytest

from tapetalk.functions.time import HOUR
from tapetalk.learning import hourly_models, themes, trading_profiles, votes
from tapetalk.plans import models
from tapetalk.plans.statements import get_query_sql
from tests.support.compare import assert_same_rows, run_sql
from tests.support.market import START, TABLES, VALENCES, at, make_df

FACTS_SCHEMA = "ticker string, hour timestamp, hour_return double, comments bigint, mean_sentiment double"


def extract_words(text):
    return {word.lower() for word in re.findall(r"\w+", text or "")}


@pytest.fixture(scope="module")
def hours(market_dir):
    """Return the hourly ticker facts with the next hour's return as ``target``."""
    facts = run_sql(get_query_sql("hourly_ticker_facts"), market_dir).to_pandas()
    next_hour = facts.assign(
        hour=facts.hour - timedelta(hours=1), target=facts.hour_return
    )
    return facts.merge(next_hour[["ticker", "hour", "target"]]).dropna(subset="target")


def test_propagated_valences_match_five_reference_iterations(spark, market_dir):
    latest = {
        row["id"]: extract_words(row["body"]) for row in TABLES["comment_records"]
    }
    comments = [words for words in latest.values() if words]
    counts = Counter(
        word for words in comments for word in words if word not in VALENCES
    )
    valences = dict.fromkeys(counts, 0.0) | VALENCES
    for _ in range(5):
        means = [(words, fmean(valences[word] for word in words)) for words in comments]
        valences |= {
            word: fmean(mean for words, mean in means if word in words)
            for word in counts
        }
    expected = [
        (word, count, valences[word]) for word, count in counts.items() if count >= 5
    ]
    assert_same_rows(models.lexicon_propagation(spark, market_dir), expected)


def test_sentiment_beta_is_null_for_constant_or_collinear_predictors(spark):
    returns = [(hour, (hour * 7 % 11) / 100) for hour in range(11)]
    rows = [
        ("FLAT", at(hour * HOUR), hour_return, 1, 0.5) for hour, hour_return in returns
    ]
    rows += [
        ("SAME", at(hour * HOUR), hour_return, 1, -2 * hour_return)
        for hour, hour_return in returns
    ]
    fitted = hourly_models.compute_sentiment_beta(make_df(spark, rows, FACTS_SCHEMA))
    assert_same_rows(
        fitted, [(ticker, 10, None, None, None, None) for ticker in ("FLAT", "SAME")]
    )


def test_price_direction_requires_both_classes_in_training_data(spark):
    rows = [
        ("A", at(hour * HOUR), 0.01 if hour < 50 else -0.01, 1, 0.0)
        for hour in (0, 1, 99, 100)
    ]
    scored = hourly_models.predict_price_direction(make_df(spark, rows, FACTS_SCHEMA))
    assert_same_rows(
        scored.select("split", "rose", "probability"),
        [("train", True, None), ("test", False, None)],
    )


def test_vote_model_beats_mean_baseline_on_held_out_comments(market):
    rng = random.Random(4)
    weights = {"insightful": 30, "source": 8, "spam": -40, "dip": 0, "株": 0}

    def make_comment(seq):
        words = rng.sample(sorted(weights), rng.randint(0, 3))
        post = {
            "id": str(seq),
            "body": " ".join(words) or None,
            "created_utc": START + seq * 200,
        }
        return post | {
            "seq": seq,
            "received_at": at(0),
            "score": sum(map(weights.get, words)) + rng.randint(0, 4),
        }

    records = make_df(
        market.spark, [make_comment(seq) for seq in range(4000)], "comment_records"
    )
    scored = (
        votes.predict_votes(records, market.scorer())
        .join(records.select("id", "body"), "id")
        .toPandas()
    )
    train, test = (scored[scored.split == split] for split in ("train", "test"))
    assert len(test) == 48 * HOUR // 200
    assert np.mean((test.prediction - test.target) ** 2) < 0.5 * np.mean(
        (train.target.mean() - test.target) ** 2
    )
    assert scored.groupby("body", dropna=False).prediction.nunique().max() == 1


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_vote_model_beats_mean_baseline_on_larger_samples(spark, sample_dir, size):
    scored = models.learn_comment_votes(
        spark, str(Path(sample_dir).with_name(size))
    ).toPandas()
    train, test = (scored[scored.split == split] for split in ("train", "test"))
    assert np.mean((test.prediction - test.target) ** 2) < 0.95 * np.mean(
        (train.target.mean() - test.target) ** 2
    )


def test_vote_model_is_no_worse_than_mean_baseline_on_edge_cases(spark, market_dir):
    scored = models.learn_comment_votes(spark, market_dir).toPandas()
    train = scored[scored.split == "train"]
    assert sorted(scored.id) == sorted({row["id"] for row in TABLES["comment_records"]})
    assert np.isfinite(scored.prediction).all()
    assert np.mean((train.prediction - train.target) ** 2) <= np.var(train.target)


def test_profiles_are_assigned_to_nearest_centroid(spark, market_dir):
    tape = {
        (row["s"], row["t"], row["p"], row["v"])
        for row in TABLES["trade_records"]
        if min(row["p"], row["v"]) > 0
    }
    hourly_counts = Counter(
        (symbol, millis // (1000 * HOUR) % 24) for symbol, millis, _, _ in tape
    )
    actual = models.cluster_trading_profiles(spark, market_dir).toPandas()
    counts = np.array(
        [
            [hourly_counts[symbol, hour] for hour in range(24)]
            for symbol in actual.symbol
        ]
    )
    profiles = counts / counts.sum(axis=1, keepdims=True)
    labels = sorted(set(actual.cluster))
    centroids = np.array(
        [profiles[actual.cluster == label].mean(axis=0) for label in labels]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert actual.trades.tolist() == counts.sum(
        axis=1
    ).tolist() and actual.trades.sum() == len(tape)
    assert (
        actual.groupby("cluster").symbol.min().tolist() == labels and len(labels) == 4
    )
    assert [
        labels[nearest] for nearest in distances.argmin(axis=1)
    ] == actual.cluster.tolist()
    assert np.allclose(actual.distance, distances.min(axis=1))


@pytest.mark.parametrize(("hour_of_c", "cluster_of_c"), [(0, "A"), (1, "C")])
def test_cluster_count_does_not_exceed_distinct_profiles(
    spark, hour_of_c, cluster_of_c
):
    rows = [("A", at(0)), ("B", at(1)), ("C", at(hour_of_c * HOUR))]
    trades = make_df(spark, rows, "symbol string, trade_time timestamp")
    actual = trading_profiles.cluster_profiles(
        trading_profiles.build_hourly_profiles(trades)
    )
    assert_same_rows(
        actual, [("A", 1, "A", 0.0), ("B", 1, "A", 0.0), ("C", 1, cluster_of_c, 0.0)]
    )


POSTS_SCHEMA = "words array<string>, submission_tickers array<string>, mood double"


@pytest.mark.parametrize("options", [{}, {"themes": 2}])
def test_recovers_synthetic_topics(spark, options):
    rng = random.Random(6)
    num_topics = options.get("themes", 8)
    topics = {
        "AIR": (0.5, [f"wing{n}" for n in range(12)]),
        "BANK": (-0.5, [f"loan{n}" for n in range(12)]),
    }
    rows = [
        (["the", *rng.sample(words, 5)], [name], sentiment)
        for name, (sentiment, words) in 500 * [*topics.items()]
    ]
    rows += [([], ["MUTE"], 0.0), (["wing1"], [], 0.0)]
    actual = themes.compute_ticker_topics(
        make_df(spark, rows, POSTS_SCHEMA), **options
    ).toPandas()
    assert np.allclose(actual.groupby("ticker").share.sum(), 1)
    assert actual[actual.ticker == "MUTE"].share.tolist() == num_topics * [
        1 / num_topics
    ]
    for ticker, (sentiment, words) in topics.items():
        matched_topics = actual[
            (actual.ticker == ticker) & actual.top_words.map(set(words).issuperset)
        ]
        assert matched_topics.share.sum() > 0.8 and matched_topics.posts.sum() == 500
        assert np.allclose(matched_topics.mean_sentiment, sentiment)


@pytest.mark.parametrize("words", [lambda n: ["zorv", f"once{n}"], lambda n: []])
def test_computes_topics_for_ticker_with_few_posts(spark, words):
    actual = themes.compute_ticker_topics(
        make_df(spark, [(words(n), ["ZORV"], 0.25) for n in range(49)], POSTS_SCHEMA)
    ).toPandas()
    assert len(actual) == 8 and actual.share.sum() == pytest.approx(1)
    assert any(
        word.startswith("once") for top_words in actual.top_words for word in top_words
    ) == bool(words(0))


def test_topic_shares_sum_to_one_for_each_discussed_ticker(spark, market_dir):
    actual = models.discussion_topics(spark, market_dir).toPandas()
    assert {"ZORV", "ACME", "NEV"} <= set(actual.ticker)
    assert np.allclose(actual.groupby("ticker").share.sum(), 1)
    assert actual.mean_sentiment.between(-1, 1).all()
