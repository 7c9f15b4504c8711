"""Tests for cross-site boilerplate removal, checked against hand-computed rows and reference SQL."""

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F

from tapetalk.llm import queries
from tapetalk.llm.boilerplate_lines import (
    merge_sketches,
    remove_boilerplate_lines,
    build_site_sketches,
    find_boilerplate_lines,
)
from tests.llm import plain
from tests.support.compare import assert_same_rows
from tests.support.parallel import parametrize_concurrently


def test_removes_lines_by_distinct_site_count_not_frequency(spark):
    docs = [
        (1, "own\nbanner\n\nhouse rule", "a"),
        (2, " banner\r\nhouse rule\nhouse rule\n", "b"),
        (3, "banner\n\nBanner\nbanner", None),
        (4, "house rule\n", "a"),
        (5, "banner", "a"),
    ]
    expected = [
        (1, 4, 1, "own\n\nhouse rule"),
        (2, 4, 1, "house rule\nhouse rule\n"),
        (3, 4, 2, "\nBanner"),
        (4, 2, 0, "house rule\n"),
        (5, 1, 1, ""),
    ]
    assert_same_rows(
        remove_boilerplate_lines(plain.table(spark, docs), min_sites=3), expected
    )


DOCS_WITH_BANNERS = [
    (doc_id, text and f"banner\n{text}\n" * 2, f"s{n}")
    for n, (doc_id, text) in enumerate(plain.make_edge_case_docs())
]
CASES = {
    "odd_rows": 2 * DOCS_WITH_BANNERS + [(9, "banner\nown\n" * 20_000, None)],
    "no_rows": [],
}


@parametrize_concurrently(CASES)
def test_edge_cases_match_reference_sql(name, strained):
    docs_df = plain.table(strained, CASES[name], clashing=True)
    with duckdb.connect() as connection:
        connection.register(
            "documents", docs_df.select("doc_id", "text", "source").toArrow()
        )
        assert_same_rows(
            remove_boilerplate_lines(docs_df),
            pa.table(connection.sql(queries.CROSS_SITE_LINES_SQL).arrow()),
        )


def test_query_matches_reference_sql_without_python_udfs(spark, sample_dir):
    result_df = queries.cross_site_lines(spark, sample_dir)
    expected = duckdb.read_parquet(f"{sample_dir}/documents.parquet").query(
        "documents", queries.CROSS_SITE_LINES_SQL
    )
    assert_same_rows(result_df, pa.table(expected.arrow()))
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_uses_exact_site_counts_near_threshold(spark):
    site_counts = [100, *range(2990, 3010), 6000]
    docs = [
        (
            site,
            "\n".join(
                f"on {site_count}" for site_count in site_counts if site < site_count
            ),
            str(site),
        )
        for site in range(6000)
    ]
    rows = find_boilerplate_lines(plain.table(spark, docs), min_sites=3000).collect()
    assert sorted(row.sites for row in rows if row.is_exact) == list(range(3000, 3010))
    assert [round(row.sites, -3) for row in rows if not row.is_exact] == [6000]


def test_merges_sketches_from_two_tables(spark):
    sketch_dfs = (
        build_site_sketches(plain.table(spark, [(1, "line", site) for site in sites]))
        for sites in ("abc", "bcde")
    )
    assert_same_rows(
        merge_sketches(*sketch_dfs).select(F.hll_sketch_estimate("sketch")), [(5,)]
    )
