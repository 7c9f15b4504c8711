"""Tests for sequence packing: lossless token ID round trips, and source mixing against simulated deficit round-robin."""

from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tapetalk.llm.kernels.round_robin import WeightedRoundRobin
from tapetalk.llm.kernels.word_encoder import WordEncoder
from tapetalk.llm.packing import assemble_sequences, pack_documents
from tapetalk.llm.tokens import Vocabulary
from tests.llm import plain
from tests.support.compare import assert_same_rows
from tests.support.parallel import parametrize_concurrently

SOURCES = ["web"] * 5 + ["books", "books", "code", "news", None]
MIXED_SOURCE_DOCS = [
    (n, plain.generate_text(n, n * 7 % 90), SOURCES[n % 10]) for n in range(300)
]
EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\n\n",
    "\t",
    "\xa0",
    " ",
    "\x85",
    "\x1f",
    "a",
    "It",
    "é",
    "語",
    "😀",
    "7",
    "'s",
    "'",
]
EDGE_CASE_FRAGMENTS += [".", "!?", "<", "|>", "<|endoftext|>"]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return WordEncoder(vocabulary.definition, vocabulary.dtype)


CASES = {
    "odd_rows": ([(*doc, None) for doc in plain.make_edge_case_docs()], {}),
    "no_rows": ([], {}),
    "sources_run_dry": (
        MIXED_SOURCE_DOCS,
        {"sequence_tokens": 100, "targets": {"code": 0.5, "news": 0.2, "absent": 0.1}},
    ),
    "small_sources_share_a_queue": (
        MIXED_SOURCE_DOCS,
        {"sequence_tokens": 64, "max_queues": 2},
    ),
    "more_sources_than_tokens": (MIXED_SOURCE_DOCS[:40], {"sequence_tokens": 3}),
}


@parametrize_concurrently(CASES)
def test_packs_every_token_exactly_once_without_gaps(name, spark, vocabulary):
    docs, options = CASES[name]
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    seq_len = options.get("sequence_tokens", 2048)
    encoded_docs = [
        (n, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for n, text, _ in docs
    ]
    expected = Counter(
        (n, len(ids), *indexed_token)
        for n, ids in encoded_docs
        for indexed_token in enumerate(ids)
    )

    segments = pack_documents(
        plain.table(spark, docs, clashing=True), vocabulary, **options
    ).collect()
    actual, position = Counter(), 0
    for segment in sorted(
        segments, key=lambda segment: (segment.sequence_id, segment.offset)
    ):
        ids = np.frombuffer(segment.ids, "<u4").tolist()
        assert (segment.sequence_id, segment.offset) == divmod(position, seq_len)
        assert 0 < segment.length == len(ids) <= seq_len - segment.offset
        actual.update(
            (segment.doc_id, segment.doc_tokens, *indexed_token)
            for indexed_token in enumerate(ids, segment.start)
        )
        position += segment.length
    assert actual == expected


def test_sequences_match_target_mixture_regardless_of_partitioning(
    spark, vocabulary, monkeypatch
):
    monkeypatch.setattr("tapetalk.llm.packing.SLICE_TOKENS", 2000)
    docs_df = plain.table(spark, MIXED_SOURCE_DOCS)
    targets = {"code": 0.25, "web": 0.4}
    segments = pack_documents(docs_df, vocabulary, 200, targets).toArrow()
    assert_same_rows(
        pack_documents(docs_df.repartition(3), vocabulary, 200, targets), segments
    )
    token_counts = defaultdict(Counter)
    for segment in segments.to_pylist():
        token_counts[segment["source"]][segment["sequence_id"]] += segment["length"]
    assert (sequences_before_exhaustion := max(token_counts["code"]) - 1) > 50
    for source, share in targets.items():
        counts = np.array(
            [
                token_counts[source][sequence_id]
                for sequence_id in range(sequences_before_exhaustion)
            ]
        )
        assert np.abs(np.cumsum(counts - 200 * share)).max() <= 5


def test_preserves_proportions_across_many_sources(spark, vocabulary):
    docs = [(n, plain.generate_text(n, 20 + n % 30), f"site {n}") for n in range(100)]
    segments = pack_documents(plain.table(spark, docs), vocabulary, 256).collect()
    token_counts = np.zeros(
        (len(docs), max(segment.sequence_id for segment in segments) + 1)
    )
    for segment in segments:
        token_counts[segment.doc_id, segment.sequence_id] += segment.length
    expected_counts = (
        np.outer(token_counts.sum(axis=1), token_counts.sum(axis=0))
        / token_counts.sum()
    )
    # A sequence may end mid-round, so a source can lag by at most its deficit or lead by at most one quantum.
    drift = np.cumsum(token_counts - expected_counts, axis=1)
    quantum = expected_counts[:, :1]
    assert np.all((-1 <= drift) & (drift <= quantum))


def test_pads_sequences_unless_length_is_power_of_two(spark, vocabulary):
    def build_sequences(seq_len):
        segments_df = pack_documents(
            plain.table(spark, [(1, "a" + " a" * 8)]), vocabulary, seq_len
        )
        sequences = (
            assemble_sequences(segments_df, seq_len, pad_id=9)
            .orderBy("sequence_id")
            .collect()
        )
        return [np.frombuffer(row.ids, "<u4").tolist() for row in sequences]

    assert build_sequences(6) == [[64, 257, 257, 257, 257, 257], [257, 257, 257, 1]]
    assert build_sequences(7) == [
        [64, 257, 257, 257, 257, 257, 257],
        [257, 257, 1, 9, 9, 9, 9],
    ]


def test_schedule_matches_deficit_round_robin():
    token_counts = np.array([41, 17, 5, 1]) * 20
    tokens_per_round = 10
    deficits = [Fraction(0)] * len(token_counts)
    expected = []
    for _ in range(token_counts.sum() // tokens_per_round):
        for queue, count in enumerate(token_counts.tolist()):
            num_emitted, deficits[queue] = divmod(
                deficits[queue]
                + Fraction(tokens_per_round * count, int(token_counts.sum())),
                1,
            )
            expected += [queue] * num_emitted
    segments = WeightedRoundRobin(
        token_counts, token_counts / token_counts.sum(), tokens_per_round
    ).pieces(np.arange(4), np.zeros(4, int), token_counts)
    queue, _, length, position = segments
    assert (
        np.repeat(queue[np.argsort(position)], length[np.argsort(position)]).tolist()
        == expected
    )


def test_schedules_low_weight_queues_in_batches(monkeypatch):
    monkeypatch.setattr("tapetalk.llm.kernels.round_robin.TURNS_AT_ONCE", 500)
    token_counts = np.array([3796, *[1, 2, 3] * 50])
    schedule = WeightedRoundRobin(token_counts, token_counts / token_counts.sum(), 16)
    queues = np.arange(len(token_counts))
    tokens_per_turn = np.diff(np.arange(257)[:, None] * token_counts // 256, axis=0)
    expected = np.repeat(np.tile(queues, 256), tokens_per_turn.ravel())
    queue, _, length, position = schedule.pieces(
        queues, np.zeros_like(token_counts), token_counts
    )
    assert np.array_equal(
        np.repeat(queue[np.argsort(position)], length[np.argsort(position)]), expected
    )


def test_deficits_stay_within_one_token_after_billions_of_rounds():
    token_counts = np.array([10**13, 3 * 10**12 + 1, 7 * 10**9])
    schedule = WeightedRoundRobin(token_counts, token_counts / token_counts.sum(), 2048)
    tokens_per_turn = np.diff(
        schedule.sent(np.arange(6 * 10**9, 6 * 10**9 + 5000)[:, None]), axis=0
    )
    assert (
        np.abs(np.cumsum(tokens_per_turn - 2048 * schedule.weights, axis=0)).max()
        < 1.01
    )


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_word_encoder_matches_full_text_tokenization(encoder, texts):
    ((_, ids, offsets),) = encoder.encode(pa.array(texts))
    actual = [part.tolist() for part in np.split(ids, offsets[1:-1])]
    assert actual == [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
