"""End-to-end CLI tests that run commands in sequence on the synthetic market dataset, as an operator would."""

import shlex
import uuid

import pyarrow.parquet as pq
import pytest

from tapetalk.cli.commands import PANELS
from tapetalk.cli.main import main
from tapetalk.functions.time import DAY
from tapetalk.plans.statements import get_query_sql
from tapetalk.streaming.loaders import LOADERS
from tests.support.compare import assert_same_rows, run_sql
from tests.support.market import TABLES, at

FIRST_POLL_TIME = TABLES["forum_polls"][0]["received_at"].isoformat()
END = at(10 * DAY).isoformat()
REPORT_STATEMENTS = {
    "summary": "ticker_sentiment_summary",
    "trending": "trending_tickers",
    "spikes": "mention_spikes",
    "sentiment-index": "decayed_sentiment",
    "extreme-comments": "extreme_comments",
    "distinctive-words": "ticker_distinctive_words",
    "co-mentions": "ticker_co_mentions",
    "groups": "ticker_groups",
    "change-matrix": "price_change_matrix",
    "price-grid": "price_step_grid",
    "hourly-facts": "hourly_ticker_facts",
    "price-impact": "comment_price_impact",
    "volume-impact": "submission_volume_impact",
}


@pytest.fixture(scope="module")
def run(spark, market_dir, tmp_path_factory):
    results_dir = tmp_path_factory.mktemp("results")

    def run_command(command_line):
        output_path = results_dir / uuid.uuid4().hex
        main(
            [
                *shlex.split(command_line),
                "--data",
                market_dir,
                "--output",
                str(output_path),
            ]
        )
        return pq.read_table(output_path) if output_path.exists() else None

    return run_command


@pytest.fixture(scope="module")
def store(run, market_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("jobs")
    path_args = f"--topics {root}/topics --root {root}"
    run(
        f"publish-trades --feed {market_dir}/trade_feed.parquet --archive {root}/archive {path_args}"
    )
    run(
        f"publish-posts --polls {market_dir}/forum_polls.parquet --since {FIRST_POLL_TIME} {path_args}"
    )
    run(
        f"process --source {root}/topics --store {root}/store --progress {root}/progress/process"
    )
    return f"{root}/store"


def test_separate_publish_and_process_jobs_populate_dashboard(run, store, market_dir):
    assert_same_rows(
        run(f"board --store {store} --now {END}"),
        run_sql(get_query_sql("feeds_to_dashboard"), market_dir),
    )


def test_run_command_populates_dashboard_with_json_wire_format(
    run, market_dir, tmp_path
):
    run(f"run --store {tmp_path} --since {FIRST_POLL_TIME} --wire-format json")
    assert_same_rows(
        run(f"board --store {tmp_path} --now {END}"),
        run_sql(get_query_sql("feeds_to_dashboard"), market_dir),
    )


@pytest.mark.parametrize("panel", PANELS)
def test_panel_filters_by_ticker(run, store, panel):
    assert set(
        run(f"panel {panel} --store {store} --ticker ZORV --now {END}")[0].to_pylist()
    ) == {"ZORV"}


def test_sql_reads_tables_by_name(run, store):
    sql = "SELECT DISTINCT symbol FROM prices WHERE symbol = :chosen"
    assert_same_rows(
        run(f"sql '{sql}' --store {store} --bind chosen=ACME"), [("ACME",)]
    )


@pytest.fixture(scope="module")
def loaded(run, tmp_path_factory):
    root = tmp_path_factory.mktemp("loaded")
    for table in LOADERS:
        run(f"load {table} --store {root}")
    return root


def test_maintenance_commands_on_loaded_store(run, tmp_path, capsys):
    companies_csv = tmp_path / "companies.csv"
    store_arg = f"--store {tmp_path}/store"
    companies_csv.write_text("name,ticker\nZorvex,ZORV\n")
    run(f"load comments {store_arg} --input tickers={companies_csv}")
    assert "insert" in run(f"backfill {store_arg}")["action"].to_pylist()
    assert sum(run(f"rescore {store_arg} --rules full")["changed_rows"].to_pylist()) > 0
    stored_count = sum(run(f"compact {store_arg}")["rows_after"].to_pylist())
    assert (
        sum(run(f"expire {store_arg}")["expired_rows"].to_pylist()) == stored_count > 0
    )
    run(f"unused --root {tmp_path}/store --hours 0")
    assert f"{tmp_path}/store/comments/data/" in capsys.readouterr().out


def test_views_and_queries_run_by_name(run, market_dir, tmp_path, capsys):
    assert_same_rows(
        run(f"view outages --root {tmp_path}"),
        run_sql(get_query_sql("stream_feed_silences"), market_dir),
    )
    main(["query", "topic_inventory", "--data", market_dir])
    assert "stockprices" in capsys.readouterr().out


def test_missing_path_arguments_raise_usage_error(capsys):
    with pytest.raises(SystemExit):
        main(["process", "--store", "somewhere"])
    assert "--source, --progress" in capsys.readouterr().err


@pytest.mark.parametrize(
    "command", ["board", "panel latest-price", "report trending", "expire"]
)
def test_nonexistent_store_raises_and_is_not_created(run, tmp_path, command):
    with pytest.raises(FileNotFoundError):
        run(f"{command} --store {tmp_path}/typo")
    assert not list(tmp_path.iterdir())
