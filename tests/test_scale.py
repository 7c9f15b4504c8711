"""Test scalability properties of query plans that results on small datasets cannot reveal."""

import re
from unittest.mock import Mock, patch

import pytest
from pyspark.sql import functions as F

from tapetalk.dashboard import panels
from tapetalk.functions.time import DAY
from tapetalk.learning.lexicons import propagate_valences
from tapetalk.learning.word_graph import propagate_through_documents, word_occurrences
from tapetalk.operators.distribution import broadcast_if_small, join_lookup
from tapetalk.operators.trades import build_bars, get_boundary_trades, price_writes
from tapetalk.plans import dashboard, live, text
from tapetalk.settings import MAX_BROADCAST_BYTES, MAX_INLINE_WORDS
from tapetalk.sources.capture import Capture
from tapetalk.storage.store import Store
from tapetalk.storage.upkeep import append_daily
from tapetalk.workspace import cached, materialize, get_shared_dir
from tests.support.compare import assert_same_rows
from tests.support.events import recorded_work
from tests.support.market import TABLES, at, make_df, write_capture


def get_query_plan(df):
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@pytest.fixture
def touchy(spark):
    """Return a session with broadcast joins disabled and a 2 KB skewed partition threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(MAX_BROADCAST_BYTES.name, -1)
    session.conf.set("spark.sql.shuffle.partitions", 32)
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 2)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "2k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "2k")
    return session


@pytest.mark.parametrize(
    "query", [text.extract_tickers, text.score_sentiment, text.score_sentiment_context]
)
def test_text_analysis_avoids_shuffles_python_udfs_and_per_row_lookup_tables(
    spark, market_dir, query
):
    assert not re.search(
        r"Exchange|Python|AS _(terms|lexicon|modifiers)#",
        get_query_plan(query(spark, market_dir)),
    )


@pytest.mark.parametrize(
    "query", [text.ticker_match_evidence, dashboard.panel_comment_count]
)
def test_filters_do_not_reevaluate_ticker_search(spark, market_dir, query):
    assert (
        len(
            [
                line
                for line in get_query_plan(query(spark, market_dir)).splitlines()
                if "regexp_replace" in line
            ]
        )
        == 1
    )


def test_comment_count_prunes_body_column(spark, market_dir):
    assert not re.search(
        r"ReadSchema: .*body",
        get_query_plan(dashboard.panel_comment_count(spark, market_dir)),
    )


def test_duplicates_are_dropped_before_shuffle(market):
    assert "row_number(), 1, Partial" in get_query_plan(market.tape())


def test_open_and_close_prices_need_only_boundary_trades(market):
    boundary_trades = get_boundary_trades(market.table("trade_records"), DAY)
    cols = ("symbol", "day", "open_price", "close_price")
    assert_same_rows(
        build_bars(boundary_trades, DAY, "day").select(*cols),
        build_bars(market.tape(), DAY, "day").select(*cols),
    )
    assert boundary_trades.count() < market.tape().count() / 10


def test_panel_filters_are_pushed_down_to_file_scan(market, tmp_path):
    table = Store(market.spark, str(tmp_path)).prices
    table.upsert(market.prices())
    plan = get_query_plan(
        panels.price_series(table.read().filter("symbol = 'ZORV'"), at(0))
    )
    assert "EqualTo(symbol,ZORV)" in plan and "GreaterThanOrEqual(timestamp" in plan
    assert "Exchange" not in plan and "conditions" not in plan


def test_broadcast_respects_size_threshold(spark, touchy, market_dir):
    for session, is_broadcast in ((spark, True), (touchy, False)):
        lexicon = Capture(session, market_dir).table("lexicon")
        assert (
            "Broadcast"
            in get_query_plan(lexicon.join(broadcast_if_small(lexicon), "word"))
        ) == is_broadcast


def test_join_to_aggregate_splits_skewed_key(touchy):
    df = touchy.range(0, 30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 500) AS key", "rand(1) AS noise"
    )
    joined = join_lookup(df, df.groupBy("key").agg(F.count("*")), ["key"])
    assert len(joined.collect()) == 30_000
    assert "skew=true" in get_query_plan(joined)


def test_ticker_join_splits_skewed_thread(touchy, market_dir, tmp_path):
    for file in range(6):
        posts = [
            {"id": f"{file}-{n}", "submissiontitle": f"ZORV {n % 300 if n % 3 else 0}"}
            for n in range(3000)
        ]
        write_capture(tmp_path, {"comment_records": posts})
    capture = Capture(
        touchy, market_dir, {"comment_records": f"{tmp_path}/comment_records.parquet"}
    )
    mentions = capture.comment_mentions().select("id", "ticker")
    assert len(mentions.collect()) == 18_000
    assert "skew=true" in get_query_plan(mentions)


@pytest.mark.parametrize(
    "query", [dashboard.panel_price_change, dashboard.price_stat_fields]
)
def test_only_latest_two_timestamps_per_symbol_are_shuffled(spark, market_dir, query):
    plan_sections = re.split(
        r"\n\(\d+\) Exchange", get_query_plan(query(spark, market_dir))
    )
    assert len(plan_sections) == 2 and re.search(
        r"dense_rank\(.*\), 2, Partial", plan_sections[0]
    )


def test_append_daily_scans_history_once(market, tmp_path):
    table = Store(market.spark, str(tmp_path)).prices
    with recorded_work(market.spark, tmp_path) as metrics:
        append_daily(table, price_writes(market.table("trade_records")))
    assert (
        metrics.rows_read == 2 * len(TABLES["trade_records"])
        and metrics.rows_shuffled == 0
    )


@pytest.mark.parametrize("cache", [True, False])
def test_upsert_shuffles_once_and_deduplicates_skewed_key_before_shuffle(
    spark, strained, tmp_path, cache
):
    def count_shuffled_rows(session, name, millis):
        records = make_df(
            session,
            [(n, at(n), None, 1.0, "A", millis(n), 1.0) for n in range(3000)],
            "trade_records",
        )
        table = Store(session, str(tmp_path / name)).prices
        with recorded_work(session, tmp_path) as metrics:
            table.upsert(price_writes(records), cache)
        assert table.read().count() == len(set(map(millis, range(3000))))
        return metrics.rows_shuffled

    assert 3000 <= count_shuffled_rows(spark, "even", lambda n: n // 2 * 1000) < 3050
    assert count_shuffled_rows(strained, "crowded", lambda n: 0) < 50


def test_price_windows_cache_scored_comments_but_not_trades(spark, market_dir):
    with patch("tapetalk.storage.keyed_table.cached", wraps=cached) as cache_spy:
        assert not live.stream_price_sentiment_windows(spark, market_dir).isEmpty()
    assert [
        "body_sentiment_score" in call.args[0].columns
        for call in cache_spy.call_args_list
    ] == [True]


def test_frequent_word_does_not_skew_shuffle_with_large_vocabulary(
    spark, touchy, market_dir, tmp_path
):
    touchy.conf.set(MAX_INLINE_WORDS.name, 3)
    touchy.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    bodies = [
        f"the {'good' if n % 7 else 'bad'} rare{n % 500} word{n % 131}"
        for n in range(3000)
    ]
    with word_occurrences(
        make_df(touchy, list(enumerate(bodies)), "document bigint, body string")
    ) as occurrences:
        word_counts = materialize(
            occurrences.groupBy("word").agg(F.count("*").alias("uses"))
        )
        with recorded_work(touchy, tmp_path) as metrics:
            propagate_through_documents(
                occurrences, word_counts, "uses", F.sum("uses"), F.sum("held")
            ).collect()
    assert metrics.most_shuffled_to_a_task < len(bodies) / 3

    touchy.conf.set("spark.sql.shuffle.partitions", 2)
    records = [{"seq": n, "id": str(n), "body": body} for n, body in enumerate(bodies)]
    actual, expected = (
        propagate_valences(
            make_df(session, records, "comment_records"),
            Capture(session, market_dir).table("lexicon"),
        )
        for session in (touchy, spark)
    )
    assert_same_rows(actual, expected)


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)
