"""End-to-end pipeline test on a synthetic corpus with one kind of document for each filtering stage to remove."""

import corpus_pipeline
from tests.llm import plain
from tests.llm.test_toxicity import made_up_text

BENCHMARK_ITEM = plain.generate_text(7000, 30)
LONG_TEXT = plain.generate_text(8000, 4000)


def test_pipeline_filters_expected_docs_per_stage_and_packs_the_rest(
    spark, tmp_path, monkeypatch
):
    rows = [(n, made_up_text(n)) for n in range(300)] + [
        (300, LONG_TEXT),
        (None, None),
        (1, made_up_text(1)),
    ]
    rows += [
        (301, LONG_TEXT.replace(" ", "")),
        (302, f"{LONG_TEXT} more"),
        (303, f"{plain.generate_text(9000, 200)} {BENCHMARK_ITEM}"),
    ]
    docs_df = plain.table(spark, rows, clashing=True)
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    spark.range(300).selectExpr(
        "id AS doc_id", "int(id % 5 = 0) AS toxic"
    ).write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")

    stage_input_ids = []

    def spy_on_stage(stage):
        def wrapper(session, input_df, data_dir):
            assert input_df.dtypes == docs_df.dtypes
            stage_input_ids.append(
                [row.doc_id for row in input_df.select("doc_id").collect()]
            )
            return stage(session, input_df, data_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on_stage(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    packed_ids = [
        row.doc_id
        for row in corpus_pipeline.run(spark, str(tmp_path))
        .filter("start = 0")
        .collect()
    ]
    removed_ids = [
        set(before) - set(after)
        for before, after in zip(
            stage_input_ids, [*stage_input_ids[1:], packed_ids], strict=True
        )
    ]
    assert removed_ids == [set(range(0, 300, 5)), {301}, {302}, {303}, set()]
    assert len(packed_ids) == len(set(packed_ids))
