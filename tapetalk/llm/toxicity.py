"""Toxicity detection with a linear classifier on character n-grams, scaled by their naive Bayes log-count ratios.

Follows Wang and Manning, *Baselines and Bigrams* (ACL 2012), with logistic loss. Both n-gram counting
and training are distributed and use every labelled row.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tapetalk.llm.corpus import Corpus, saved
from tapetalk.llm.kernels.arrays import lengths_to_offsets, find_runs
from tapetalk.operators.distribution import broadcast_if_small, estimate_size_bytes

THRESHOLD = 0.3
NGRAM_LENGTHS = (3, 4, 5, 6)
HASH_BITS = 22
GOLDEN_RATIO = np.uint32(0x9E3779B1)
STRETCH_CHARS = 1 << 20
MAX_FEATURES = 100_000
# Select an n-gram if it is at least twice as likely in one class and its G-test is significant at the 0.1% level.
MIN_LOG_RATIO, MIN_EVIDENCE = math.log(2), 10.83
PRIOR_COUNT = 2.0
# The offset bounds the length normalization factor for very short texts.
LENGTH_OFFSET, TYPICAL_LENGTH = 300, 2000
MIN_FIT_BYTES, MAX_FIT_BYTES = 4 << 20, 32 << 20

EXAMPLE_SCHEMA = StructType(
    [StructField("label", IntegerType()), StructField("features", VectorUDT())]
)


@dataclass(frozen=True)
class NgramFeatures:
    """Hashes of the discriminative n-grams, with their log-count ratios."""

    hashes: np.ndarray
    ratios: np.ndarray

    def vectors(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's sparse feature indices and values, normalized by the square root of its length."""
        is_feature = np.zeros(1 << HASH_BITS, bool)
        is_feature[self.hashes] = True
        for text in map(pa.StringScalar.as_py, texts):
            matched_hashes = _unique_values(
                [hashes[is_feature[hashes]] for hashes in _hash_ngrams(text)]
            )
            indices = np.searchsorted(self.hashes, matched_hashes).astype(np.int32)
            yield indices, self.ratios[indices] * math.sqrt(
                TYPICAL_LENGTH / (len(text) + LENGTH_OFFSET)
            )


@dataclass(frozen=True)
class ToxicityModel:
    """A trained, picklable classifier with at most ``max_features`` weights."""

    features: NgramFeatures
    weights: np.ndarray
    intercept: float

    def score(self, text: Column) -> Column:
        """Return the probability that a non-null text is toxic, based solely on its full content."""

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            margins = np.array(
                [
                    self.weights[indices] @ values
                    for indices, values in self.features.vectors(texts)
                ]
            )
            return pa.array(0.5 + 0.5 * np.tanh((margins + self.intercept) / 2))

        return toxicity(text)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_features: int = MAX_FEATURES,
    l2_penalty: float = 3.0,
    max_iter: int = 40,
) -> ToxicityModel:
    """Train a classifier on the documents labelled 0 or 1 in ``labels`` (``doc_id, toxic``).

    Null and other labels are ignored, and a document with conflicting labels counts as toxic. If a class has
    no examples or no n-gram is discriminative, the model predicts the smoothed fraction of toxic examples,
    which is 0.1 for an empty training set. ``l2_penalty`` is the L2 regularization strength.
    """
    valid_labels = labels.select(
        "doc_id", F.col("toxic").cast("int").alias("label")
    ).filter("label IN (0, 1)")
    valid_labels = broadcast_if_small(
        saved(valid_labels.groupBy("doc_id").agg(F.max("label").alias("label")))
    )
    examples = Corpus(docs).texts.join(valid_labels, "doc_id").select("text", "label")
    num_examples, num_toxic = examples.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    features = (
        _select_features(examples, max_features)
        if 0 < num_toxic < num_examples
        else None
    )
    if features is None:
        empty_features = NgramFeatures(np.zeros(0, np.int64), np.zeros(0))
        return ToxicityModel(
            empty_features,
            np.zeros(0),
            math.log((num_toxic + 0.1) / (num_examples - num_toxic + 0.9)),
        )

    vectors = saved(
        examples.mapInArrow(
            lambda batches: (_to_sparse_vectors(features, b) for b in batches),
            EXAMPLE_SCHEMA,
        )
    )
    classifier = LogisticRegression(
        regParam=l2_penalty / num_examples,
        standardization=False,
        maxIter=max_iter,
        tol=1e-4,
    )
    model = classifier.fit(_limit_partitions(vectors))
    return ToxicityModel(features, model.coefficients.toArray(), model.intercept)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id, score, predicted`` for every row; ``predicted`` is 1 if ``score >= threshold``, else 0.

    Null or empty texts get the same score as a text with no matching features. Long texts are processed in
    full, in chunks. See ``tapetalk.llm.corpus`` for other edge cases.
    """
    scored = Corpus(docs).texts.select(
        "doc_id", model.score(F.col("text")).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, unchanged."""
    return (
        Corpus(docs)
        .texts.filter(model.score(F.col("text")) < threshold)
        .select("original.*")
    )


def _select_features(examples: DataFrame, max_features: int) -> NgramFeatures | None:
    counts = examples.mapInArrow(_count_ngrams, "hash long, clean long, toxic long")
    counts = saved(
        counts.groupBy("hash").agg(
            F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
        )
    )
    totals = counts.agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    ).first()
    if not all(totals):
        return None
    priors = {name: total / sum(totals) for name, total in totals.asDict().items()}
    log_rate = {
        name: F.log(F.col(name) / priors[name] + PRIOR_COUNT) for name in priors
    }
    doc_freq = F.col("clean") + F.col("toxic")
    g_statistic = 2 * sum(
        F.zeroifnull(F.col(name) * F.log(F.col(name) / (doc_freq * priors[name])))
        for name in priors
    )
    selected = (
        counts.select(
            "hash",
            (log_rate["toxic"] - log_rate["clean"]).alias("ratio"),
            g_statistic.alias("evidence"),
        )
        .filter((F.abs("ratio") >= MIN_LOG_RATIO) & (F.col("evidence") >= MIN_EVIDENCE))
        .orderBy(F.desc("evidence"), "hash")
        .limit(max_features)
        .toArrow()
        .sort_by("hash")
    )
    return (
        NgramFeatures(selected["hash"].to_numpy(), selected["ratio"].to_numpy())
        if len(selected)
        else None
    )


def _limit_partitions(vectors: DataFrame) -> DataFrame:
    """Cap partitions at one per core unless they get too large, since each sends a dense gradient per iteration."""
    size_bytes = estimate_size_bytes(vectors)
    num_cores = vectors.sparkSession.sparkContext.defaultParallelism
    return vectors.coalesce(
        max(
            min(1 + size_bytes // MIN_FIT_BYTES, num_cores),
            math.ceil(size_bytes / MAX_FIT_BYTES),
        )
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute the per-class document frequency of each n-gram within a partition."""
    counts = np.zeros((2, 1 << HASH_BITS), np.int32)
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"].to_pylist(), strict=True):
            counts[label][_unique_values(list(_hash_ngrams(text.as_py())))] += 1
    seen_hashes = np.flatnonzero(counts[0] | counts[1])
    yield pa.record_batch(
        [seen_hashes, *counts[:, seen_hashes].astype(np.int64)],
        ["hash", "clean", "toxic"],
    )


def _to_sparse_vectors(
    features: NgramFeatures, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Convert a batch of examples to MLlib's sparse vector layout."""
    indices, values = zip(*features.vectors(batch["text"]), strict=True)
    offsets = lengths_to_offsets(
        [len(feature_indices) for feature_indices in indices]
    ).astype(np.int32)
    fields = {
        "type": np.zeros(len(batch), np.int8),
        "size": np.full(len(batch), len(features.hashes), np.int32),
        "indices": pa.ListArray.from_arrays(offsets, np.concatenate(indices)),
        "values": pa.ListArray.from_arrays(offsets, np.concatenate(values)),
    }
    return pa.record_batch(
        {"label": batch["label"], "features": pa.record_batch(fields).to_struct_array()}
    )


def _hash_ngrams(text: str) -> Iterator[np.ndarray]:
    """Yield n-gram hashes for each chunk of a text, after lowercasing and mapping control characters to spaces."""
    text = f" {text.lower()} "
    max_length = max(NGRAM_LENGTHS)
    for chunk_start in range(0, len(text), STRETCH_CHARS):
        chunk = text[chunk_start : chunk_start + STRETCH_CHARS + max_length - 1]
        code_points = np.maximum(
            np.frombuffer(chunk.encode("utf-32-le"), "<u4"), ord(" ")
        )
        state = code_points * GOLDEN_RATIO
        ngram_hashes = []
        for length in range(2, max_length + 1):
            state = (
                (state ^ (state >> 15))[:-1] + code_points[length - 1 :]
            ) * GOLDEN_RATIO
            if length in NGRAM_LENGTHS:
                ngram_hashes.append(state)
        hashes = np.concatenate(ngram_hashes) >> (32 - HASH_BITS)
        yield _unique_values([hashes]) if len(text) > STRETCH_CHARS else hashes


def _unique_values(arrays: list[np.ndarray]) -> np.ndarray:
    values = np.sort(np.concatenate(arrays))
    return values[find_runs(values)[0]]
