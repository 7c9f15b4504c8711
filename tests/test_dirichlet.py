"""Test the LDA topic model against MLlib and check its internal invariants."""

import random
from collections import Counter
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import Vectors

from tapetalk.learning import dirichlet, themes
from tapetalk.learning.dirichlet import ThemeModel, fit_topic_model
from tests.support.market import make_df

WEIGHTS = np.linspace(0.5, 3, 30)
rng = random.Random(4)
DOCUMENTS = [
    rng.choices(range(n % 2 * 12, n % 2 * 12 + 18), k=rng.choice([0, 9, 20, 300]))
    for n in range(120)
]


def test_topic_distributions_match_mllib_with_and_without_acceleration(spark):
    documents = [words for words in DOCUMENTS if words]
    weighted = (
        {word: count * WEIGHTS[word] for word, count in Counter(words).items()}
        for words in documents
    )
    vectors = spark.createDataFrame(
        [(Vectors.sparse(30, words),) for words in weighted], ["features"]
    ).coalesce(1)
    mllib_lda = LDA(
        k=2, maxIter=4, subsamplingRate=1.0, learningOffset=0.01, seed=1
    ).fit(vectors)
    expected = [
        row.topicDistribution.toArray()
        for row in mllib_lda.transform(vectors).collect()
    ]
    model = ThemeModel(
        mllib_lda.topicsMatrix().toArray().T,
        mllib_lda.estimatedDocConcentration().toArray(),
        WEIGHTS,
    )
    actual = model.with_mix(
        make_df(spark, [(words,) for words in documents], "buckets array<int>")
    ).collect()
    assert np.allclose([row.mix for row in actual], expected, atol=1e-3)
    with patch.multiple(dirichlet, QUICK_CHECKS=0, BLOCK_WORDS=100):
        topic_weights = model._settled(
            model._affinity(),
            np.concatenate(documents),
            np.array([*map(len, documents)]),
        )
    assert np.allclose(
        (topic_weights / topic_weights.sum(axis=0)).T, expected, atol=1e-3
    )


def test_training_pass_counts_each_token_once(spark):
    documents = make_df(
        spark, [(words,) for words in [*DOCUMENTS, None]], "buckets array<int>"
    )
    model = fit_topic_model(documents, WEIGHTS, themes=3, passes=1, seed=1).improved(
        documents, rate=1
    )
    word_counts = np.bincount([word for words in DOCUMENTS for word in words])
    assert np.allclose(model.words.sum(axis=0), word_counts * WEIGHTS + 1)


def test_rebatching_bounds_batch_size_and_preserves_all_rows():
    batches = pa.table({"buckets": DOCUMENTS}).to_batches(1)
    with patch.object(dirichlet, "LOT_WORDS", 1000):
        _, buckets, lengths = zip(
            *dirichlet._rebatch_by_word_count(iter(batches)), strict=True
        )
    assert max(map(len, buckets)) < 1300
    assert np.concatenate(buckets).tolist() == [
        word for words in DOCUMENTS for word in words
    ]
    assert np.concatenate(lengths).tolist() == [*map(len, DOCUMENTS)]


def test_topics_are_independent_of_partitioning(spark):
    rows = [
        ([f"w{word}" for word in set(words)], [f"T{n % 3}"], 0.5)
        for n, words in enumerate(DOCUMENTS)
    ]
    posts = make_df(
        spark,
        rows,
        "words array<string>, submission_tickers array<string>, mood double",
    )
    single_partition_shares, multi_partition_shares = (
        [
            row.share
            for row in themes.compute_ticker_topics(
                posts.repartition(partitions), 8, 64
            )
            .sort("ticker", "topic")
            .collect()
        ]
        for partitions in (1, 3)
    )
    assert multi_partition_shares == pytest.approx(single_partition_shares, abs=1e-4)
