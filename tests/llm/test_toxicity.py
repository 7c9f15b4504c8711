"""Tests for the toxicity classifier on held-out rows. The insults are synthetic words."""

import random

import pytest

from tapetalk.llm import queries, toxicity
from tapetalk.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.llm import plain
from tests.support.compare import assert_same_rows
from tests.support.parallel import parametrize_concurrently

INSULTS = ["grubwix", "Blorfhead", "WYZZBAG", "pfümpf"]
TRAINING_ROWS = 600


def made_up_text(doc_id: int) -> str:
    rng = random.Random(doc_id)
    words = plain.generate_text(doc_id, rng.randint(20, 200)).split()
    for insult in rng.choices(INSULTS, k=2) if doc_id % 5 == 0 else ():
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int").coalesce(1)


@pytest.fixture(scope="module")
def docs(spark):
    return plain.table(
        spark, [(doc_id, made_up_text(doc_id)) for doc_id in range(800)], clashing=True
    )


@pytest.fixture(scope="module")
def model(spark, docs):
    edge_case_labels = [(None, 1), (1, None), (2, 7), (0, 0), (10_000, 1)]
    return train_toxicity(
        docs,
        make_labels_df(
            spark,
            [(n, int(n % 5 == 0)) for n in range(TRAINING_ROWS)] + edge_case_labels,
        ),
    )


def test_classifies_held_out_rows_correctly(docs, model):
    held_out_df = (
        score_toxicity(docs, model)
        .filter(f"doc_id >= {TRAINING_ROWS}")
        .select("doc_id", "predicted")
    )
    assert_same_rows(
        held_out_df, [(n, int(n % 5 == 0)) for n in range(TRAINING_ROWS, 800)]
    )


def test_drop_toxic_preserves_non_toxic_rows(docs, model):
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns
    assert_same_rows(filtered_df, docs.filter("doc_id % 5 != 0"))


def test_scores_every_edge_case_document(spark, model):
    scored_rows = score_toxicity(
        plain.table(spark, plain.make_edge_case_docs(), clashing=True), model
    ).collect()
    assert_same_rows(
        [(row.doc_id, row.predicted) for row in scored_rows],
        [(n, 0) for n, _ in plain.make_edge_case_docs()],
    )
    assert all(0 <= row.score < 0.3 for row in scored_rows)
    assert len({row.score for row in scored_rows if row.doc_id in (4, 5)}) == 1
    assert score_toxicity(plain.table(spark, []), model).collect() == []


def test_scores_full_text_regardless_of_chunk_size(spark, model, monkeypatch):
    docs_df = plain.table(
        spark,
        [
            (1, plain.generate_text(1, 300)),
            (2, " ".join([plain.generate_text(1, 300), *INSULTS])),
        ],
    )
    baseline = score_toxicity(docs_df, model).toArrow()
    assert baseline["predicted"].to_pylist() == [0, 1]
    monkeypatch.setattr(toxicity, "STRETCH_CHARS", 7)
    assert_same_rows(score_toxicity(docs_df, model), baseline)


UNINFORMATIVE_CASES = {
    "no_labels": ([], 0.1),
    "one_class": ([(4, 0), (5, 0)], 0.1 / 3),
    "no_ngrams": ([(4, 0), (5, 1)], 1.1 / 3),
}


@parametrize_concurrently(UNINFORMATIVE_CASES)
def test_uninformative_training_data_falls_back_to_prior(name, spark):
    (labels, prior), docs_df = UNINFORMATIVE_CASES[name], plain.table(
        spark, [(4, None), (5, ""), (6, "some words")]
    )
    scored_df = score_toxicity(
        docs_df, train_toxicity(docs_df, make_labels_df(spark, labels))
    )
    assert_same_rows(scored_df.select("score"), [(prior,)] * 3)


def test_held_out_labels_do_not_leak_into_training(spark, docs, tmp_path):
    labels_df = make_labels_df(spark, [(n, int(n % 5 == 0)) for n in range(800)])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels_df.filter(queries.is_held_out()).write.parquet(f"{tmp_path}/labels.parquet")
    scored_df = queries.toxicity_scores(spark, str(tmp_path))
    assert_same_rows(
        scored_df.drop("doc_id").distinct(), [(False, 0.1, 0), (True, 0.1, 0)]
    )
