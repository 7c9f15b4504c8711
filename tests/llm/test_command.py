"""Tests for the corpus query CLI."""

import pyarrow.parquet as pq

from tapetalk.llm.__main__ import main


def test_runs_query_by_name_and_writes_output(spark, sample_dir, tmp_path):
    main(["page-texts", "--data", sample_dir, "--output", f"{tmp_path}/texts"])
    assert len(pq.read_table(f"{tmp_path}/texts")) == len(
        pq.read_table(f"{sample_dir}/pages.parquet")
    )
