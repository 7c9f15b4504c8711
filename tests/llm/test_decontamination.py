"""Tests for benchmark decontamination, checked against brute-force pairwise containment."""

import random

import pyarrow.parquet as pq

from tapetalk.llm import queries
from tapetalk.llm.decontamination import (
    drop_contaminated,
    find_benchmark_items,
    mark_contaminated,
)
from tests.llm import plain
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.parallel import parametrize_concurrently

BENCHMARK_ITEMS = [
    (n, plain.generate_text(100 + n, num_words))
    for n, num_words in enumerate([5, 6, 9, 14, 19, 20, 21, 37, 70, 300])
]
EDGE_CASE_ITEMS = [(1, plain.generate_text(1, 20))] * 2 + [
    (None, plain.generate_text(3, 9)),
    (3, None),
    (4, ""),
    (5, "?!"),
    (6, "ka"),
]


def make_contaminated_docs() -> list:
    """Build documents that embed benchmark items, randomly truncated and split to vary their shingle containment."""
    rng, docs = random.Random(2), []
    for doc_id in range(300):
        words = rng.choice(BENCHMARK_ITEMS)[1].split()
        words = words[: len(words) - rng.randrange(1 + len(words) // 4)]
        split_index = rng.choice([0, rng.randrange(len(words))])
        parts = (
            " ".join(words[:split_index]),
            rng.choice([" ", ",\n", " — "]).join(words[split_index:]).upper(),
        )
        docs.append(
            (
                doc_id,
                f"{parts[0]} {plain.generate_text(doc_id, rng.choice([3, 2000]))} “{parts[1]}”",
            )
        )
    return docs


CASES = {
    "around_the_threshold": (make_contaminated_docs(), BENCHMARK_ITEMS, {}),
    "in_several_blocks": (
        make_contaminated_docs(),
        BENCHMARK_ITEMS,
        {"block_bytes": 1500},
    ),
    "odd_rows": ([*plain.make_edge_case_docs(), (8, "Ka!")], EDGE_CASE_ITEMS, {}),
    "no_documents": ([], BENCHMARK_ITEMS, {}),
    "no_items": (plain.make_edge_case_docs(), [], {}),
}


def make_items_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").coalesce(1)


@parametrize_concurrently(CASES)
def test_detected_items_match_brute_force(name, spark):
    docs, items, options = CASES[name]
    result_df = find_benchmark_items(
        plain.table(spark, docs, clashing=True), make_items_df(spark, items), **options
    )
    assert_same_rows(result_df, plain.find_contained_items(docs, items))


def test_marks_and_drops_docs_at_80_percent_containment(strained):
    words = BENCHMARK_ITEMS[4][1].split()
    rows = [
        (1, " ".join(words[:16])),
        (1, " ".join(words[:15])),
        (None, None),
        (2, BENCHMARK_ITEMS[4][1]),
        (2, BENCHMARK_ITEMS[4][1]),
    ]
    docs_df = plain.table(strained, rows, clashing=True)
    items_df = make_items_df(strained, BENCHMARK_ITEMS)
    expected = [
        (1, True, 0.8, [4]),
        (1, False, 0.0, []),
        (None, False, 0.0, []),
        *[(2, True, 1.0, [4])] * 2,
    ]
    assert_same_rows(mark_contaminated(docs_df, items_df), expected)
    assert_same_rows(
        drop_contaminated(docs_df, items_df),
        plain.table(strained, rows[1:3], clashing=True),
    )


def test_query_finds_benchmark_leaks_in_sample_data(spark, sample_dir):
    docs = collect_rows(
        pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    )
    expected = plain.find_contained_items(
        docs, collect_rows(pq.read_table(f"{sample_dir}/benchmark.parquet"))
    )
    result_df = queries.benchmark_leaks(spark, sample_dir).selectExpr(
        "doc_id", "explode(item_ids)"
    )
    assert_same_rows(result_df, [match[:2] for match in expected])
