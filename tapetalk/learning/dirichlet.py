"""Latent Dirichlet allocation (LDA) using variational Bayes, with one scan and one small aggregation per pass.

Follows Hoffman, Blei and Bach, "Online Learning for Latent Dirichlet Allocation" (NIPS 2010), using the
full corpus in every update. Runtime is dominated by the E-step, which infers each document's topic distribution.
MLlib runs it one document at a time; here each task vectorizes it across thousands of documents.

A document is a row whose ``buckets`` array holds the feature index of each token. The API calls topics "themes".
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEARNING_OFFSET = 0.01
LEARNING_DECAY = 0.51
INIT_GAMMA_SHAPE = 100
# A document has converged when the mean absolute change in its topic parameters per step is at most this.
TOLERANCE = 1e-3
STEPS_PER_CHECK = 18
# Single-precision updates with momentum converge fastest for most documents, but may not converge for all.
# After this many convergence checks, the remaining documents fall back to double precision without momentum.
QUICK_CHECKS = 24
MOMENTUM = 0.9
# Each task buffers a chunk of about LOT_WORDS tokens and processes it in blocks that fit in the CPU cache.
LOT_WORDS = 1 << 20
BLOCK_WORDS = 1 << 14


@dataclass(frozen=True)
class ThemeModel:
    """An LDA model: topic-word Dirichlet parameters (``words``), document-topic ``prior`` and bucket ``weights``."""

    words: np.ndarray
    prior: np.ndarray
    weights: np.ndarray

    def with_mix(self, documents: DataFrame) -> DataFrame:
        """Replace ``buckets`` with the topic distribution ``mix``, which is all zeros for an empty document."""

        def infer_topic_distributions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            affinity = self._affinity()
            for chunk, buckets, lengths in _rebatch_by_word_count(batches):
                gamma = self._settled(affinity, buckets, lengths)
                proportions = (gamma / gamma.sum(axis=0) * (lengths > 0)).T.ravel()
                distributions = pa.ListArray.from_arrays(
                    np.arange(len(chunk) + 1) * len(gamma), proportions
                )
                yield from chunk.drop_columns("buckets").append_column(
                    "mix", distributions
                ).to_batches()

        template_df = documents.drop("buckets").withColumn(
            "mix", F.lit(None).cast("array<double>")
        )
        return documents.mapInArrow(infer_topic_distributions, template_df.schema)

    def improved(self, documents: DataFrame, rate: float) -> "ThemeModel":
        """Return the model after one variational EM pass over all documents with learning rate ``rate``."""
        num_topics, num_buckets = self.words.shape
        topic_columns = [f"theme_{topic}" for topic in range(num_topics)]

        def compute_sufficient_stats(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            """Sum bucket weights per topic. Two extra rows hold the summed log proportions and the document count."""
            affinity = self._affinity()
            stats = np.zeros((num_topics, num_buckets + 2))
            for _, buckets, lengths in _rebatch_by_word_count(batches):
                lengths = lengths[lengths > 0]
                log_proportions = _dirichlet_expectation(
                    self._settled(affinity, buckets, lengths)
                )
                responsibilities = np.repeat(np.exp(log_proportions), lengths, axis=1)
                for topic in range(num_topics):
                    responsibilities[topic] *= affinity[topic].take(buckets)
                responsibilities *= self.weights.take(buckets) / responsibilities.sum(
                    axis=0
                )
                stats[:, :num_buckets] += [
                    np.bincount(buckets, token_weights, num_buckets)
                    for token_weights in responsibilities
                ]
                stats[:, num_buckets] += log_proportions.sum(axis=1)
                stats[:, num_buckets + 1] += len(lengths)
            yield pa.record_batch(
                [np.arange(num_buckets + 2), *stats], ["place", *topic_columns]
            ).filter(pa.array(stats.any(axis=0)))

        schema = ", ".join(
            ["place bigint", *(f"{name} double" for name in topic_columns)]
        )
        stats_df = (
            documents.select("buckets")
            .mapInArrow(compute_sufficient_stats, schema)
            .groupBy("place")
            .sum(*topic_columns)
        )
        indices, *topic_sums = (
            column.to_numpy() for column in stats_df.toArrow().columns
        )
        if not len(indices):
            return self
        totals = np.zeros((num_topics, num_buckets + 2))
        totals[:, indices] = topic_sums
        topic_word_params = (1 - rate) * self.words + rate * (
            totals[:, :num_buckets] + 1 / num_topics
        )
        return ThemeModel(
            topic_word_params,
            _update_prior(
                self.prior, totals[:, num_buckets] / totals[:, num_buckets + 1], rate
            ),
            self.weights,
        )

    def _affinity(self) -> np.ndarray:
        """Return the topic-word weights ``exp(E[log beta])``, scaled so that each bucket's maximum is 1."""
        expected_log_beta = _dirichlet_expectation(self.words.T).T
        return np.exp(expected_log_beta - expected_log_beta.max(axis=0)).astype(
            np.float32, order="C"
        )

    def _settled(
        self, affinity: np.ndarray, buckets: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Infer Dirichlet parameters ``gamma`` (topics x documents) in padded blocks of similar-length documents."""
        gamma = np.ones((len(self.prior), len(lengths)))
        doc_offsets = np.cumsum(lengths) - lengths
        active_docs = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
        mean_change = np.zeros(len(lengths))
        affinity_by_bucket = affinity.T.copy()
        num_checks = 0
        while len(active_docs):
            dtype, momentum = (
                (np.float32, MOMENTUM)
                if num_checks < QUICK_CHECKS
                else (np.float64, 0.0)
            )
            block_start, num_checks = 0, num_checks + 1
            while block_start < len(active_docs):
                positions = np.arange(lengths[active_docs[block_start]])[:, None]
                block = active_docs[
                    block_start : block_start + max(BLOCK_WORDS // len(positions), 1)
                ]
                token_ids = buckets.take(doc_offsets[block] + positions, mode="clip")
                weights = self.weights.take(token_ids) * (positions < lengths[block])
                token_affinity = affinity_by_bucket.take(token_ids, axis=0).transpose(
                    2, 0, 1
                )
                inputs = (gamma[:, block], token_affinity, weights, self.prior[:, None])
                gamma[:, block], mean_change[block] = _update_block_parameters(
                    *(array.astype(dtype, "C") for array in inputs), momentum
                )
                block_start += len(block)
            active_docs = active_docs[mean_change[active_docs] > TOLERANCE]
        return gamma


def fit_topic_model(
    documents: DataFrame, weights: np.ndarray, themes: int, passes: int, seed: int
) -> ThemeModel:
    """Fit an LDA model in ``passes`` full passes over the documents, weighting each token by its bucket's weight."""
    topic_word_params = np.random.default_rng(seed).gamma(
        INIT_GAMMA_SHAPE, 1 / INIT_GAMMA_SHAPE, (themes, len(weights))
    )
    model = ThemeModel(topic_word_params, np.full(themes, 1 / themes), weights)
    for iteration in range(1, passes + 1):
        model = model.improved(
            documents, (LEARNING_OFFSET + iteration) ** -LEARNING_DECAY
        )
    return model


def _rebatch_by_word_count(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Yield tables of about ``LOT_WORDS`` tokens, each with its flattened buckets and document lengths."""
    batches = iter(batches)
    for first_batch in batches:
        buffer = [first_batch]
        while (
            sum(len(batch) + len(batch["buckets"].values) for batch in buffer)
            < LOT_WORDS
        ):
            if (next_batch := next(batches, None)) is None:
                break
            buffer.append(next_batch)
        chunk = pa.Table.from_batches(buffer)
        buckets = pc.list_flatten(chunk["buckets"])
        lengths = pc.list_value_length(chunk["buckets"]).fill_null(0)
        yield chunk, buckets.to_numpy().astype(np.intp), lengths.to_numpy()


def _update_block_parameters(
    gamma: np.ndarray,
    token_affinity: np.ndarray,
    weights: np.ndarray,
    prior: np.ndarray,
    momentum: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's updated ``gamma`` and each document's mean absolute change in the final, momentum-free step."""

    def update_gamma(current_gamma: np.ndarray) -> np.ndarray:
        topic_weights = _exp_digamma(current_gamma)
        return prior + topic_weights * np.einsum(
            "twd,wd->td",
            token_affinity,
            weights / np.einsum("twd,td->wd", token_affinity, topic_weights),
        )

    lookahead = gamma
    for _ in range(STEPS_PER_CHECK - 2):
        prev_gamma, gamma = gamma, update_gamma(lookahead)
        lookahead = np.maximum(gamma + momentum * (gamma - prev_gamma), gamma / 2)
    prev_gamma = update_gamma(gamma)
    gamma = update_gamma(prev_gamma)
    return gamma, np.abs(gamma - prev_gamma).mean(axis=0)


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Approximate ``exp(digamma(x))`` to five digits, clamped to avoid slow subnormal arithmetic and underflow."""
    shifted = x + 2.5
    series = shifted + 1 / (24 * shifted + 3.5 / shifted)
    return series * np.exp(np.maximum(-1 / x - 1 / (x + 1) - 1 / (x + 2), -40))


def _digamma(x: np.ndarray) -> np.ndarray:
    shifted = x + 12
    return (
        np.log(shifted)
        - 1 / (2 * shifted)
        - 1 / (12 * shifted**2)
        + 1 / (120 * shifted**4)
        - sum(1 / (x + n) for n in range(12))
    )


def _trigamma(x: np.ndarray) -> np.ndarray:
    shifted = x + 12
    return (
        1 / shifted
        + 1 / (2 * shifted**2)
        + 1 / (6 * shifted**3)
        - 1 / (30 * shifted**5)
        + sum(1 / (x + n) ** 2 for n in range(12))
    )


def _dirichlet_expectation(alpha: np.ndarray) -> np.ndarray:
    """Compute ``E[log theta]`` for ``theta ~ Dirichlet(alpha)``, with parameters along the first axis."""
    return _digamma(alpha) - _digamma(alpha.sum(axis=0))


def _update_prior(
    prior: np.ndarray, mean_log_proportions: np.ndarray, rate: float
) -> np.ndarray:
    """Take a damped Newton step towards the maximum-likelihood prior, only if all parameters stay positive."""
    gradient = mean_log_proportions - _dirichlet_expectation(prior)
    hessian_diag = -_trigamma(prior)
    correction = (gradient / hessian_diag).sum() / (
        1 / _trigamma(prior.sum()) + (1 / hessian_diag).sum()
    )
    updated_prior = prior - rate * (gradient - correction) / hessian_diag
    return updated_prior if (updated_prior > 0).all() else prior
