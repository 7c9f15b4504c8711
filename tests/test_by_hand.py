"""Query tests on small synthetic inputs with hand-computed expected results. The first day is a Friday."""

import json
from datetime import date

import pytest

from tapetalk.functions.time import DAY, HOUR, MAX_SECONDS, MINUTE
from tapetalk.plans.catalog import QUERIES
from tapetalk.sources.capture import Capture
from tapetalk.storage.keyed_table import list_tables
from tapetalk.streaming.loaders import load_prices
from tapetalk.streaming.views import build_view
from tests.support.compare import assert_same_rows
from tests.support.market import START, TABLES, at, write_capture

STATIC_TABLES = (
    "tickers",
    "lexicon",
    "word_modifiers",
    "followed_forums",
    "forum_colours",
)
FRIDAY = date(2024, 3, 1)
MONDAY = date(2024, 3, 4)
GOOD, BAD = 0.4404, -0.5423
ZORV_TRADE = {"p": 1.0, "s": "ZORV", "t": 1000, "v": 1.0}


@pytest.fixture
def capture(spark, tmp_path):
    def make_capture(**tables):
        sequenced_tables = {
            name: [
                {"seq": seq, "received_at": at(seq)} | row
                for seq, row in enumerate(tables.get(name, []))
            ]
            for name in TABLES
        }
        return Capture(
            spark,
            write_capture(
                tmp_path,
                sequenced_tables | {name: TABLES[name] for name in STATIC_TABLES},
            ),
        )

    return make_capture


def run(query_name, capture):
    return QUERIES[query_name](capture.spark, capture.folder)


def trade(symbol, offset_seconds, price):
    return {"s": symbol, "t": 1000 * (START + offset_seconds), "p": price, "v": 1.0}


def make_comment(name, offset_seconds, body, submission_title="ZORV", forum="stocks"):
    return {
        "id": name,
        "created_utc": START + offset_seconds,
        "body": body,
        "submissiontitle": submission_title,
        "subreddit": forum,
    }


def make_feed_frame(*trades):
    return {"payload": json.dumps({"type": "trade", "data": trades})}


def test_monday_overnight_gap_includes_weekend_comments(capture):
    trades = [
        (15 * HOUR, 90.0),
        (20 * HOUR, 100.0),
        (DAY + 15 * HOUR, 7.0),
        (3 * DAY + 15 * HOUR, 110.0),
    ]
    comments = [
        make_comment("in Friday's session", 21 * HOUR - 1, "bad"),
        make_comment("at the close", 21 * HOUR, "bad"),
        make_comment("Saturday 16:00", DAY + 16 * HOUR, "good"),
        make_comment("Sunday 18:00", 2 * DAY + 18 * HOUR, "good"),
        make_comment("at the open", 3 * DAY + 14 * HOUR + 30 * MINUTE, "bad"),
    ]
    source = capture(
        trade_records=[trade("ZORV", *row) for row in trades], comment_records=comments
    )
    expected = ("ZORV", MONDAY, 100.0, 110.0, 0.1, 3, (2 * GOOD + BAD) / 3)
    assert_same_rows(run("overnight_sentiment_gap", source), [expected])


def test_row_is_stale_only_if_latest_version_lacks_its_ticker(capture):
    comments = [
        make_comment("moved", 0, "", "ZORV ACME"),
        make_comment("moved", 5, "", "ZORV"),
    ]
    submissions = [
        {"id": "s", "created_utc": START, "title": title}
        for title in ("NEV", "nothing")
    ]
    expected = [("comments", "ZORV", 2, 0, None), ("comments", "ACME", 1, 1, at(0))]
    actual_df = run(
        "stale_ticker_rows",
        capture(comment_records=comments, submission_records=submissions),
    )
    assert_same_rows(actual_df, [*expected, ("submissions", "NEV", 1, 1, at(0))])


def test_multi_ticker_comment_counts_as_one_prediction(capture):
    final_prices = {"ZORV": 104.0, "ACME": 99.0, "NEV": 99.0}
    trades = [
        trade(symbol, *tick)
        for symbol, price in final_prices.items()
        for tick in ((0, 100.0), (10 * MINUTE, price))
    ]
    comments = [
        make_comment("three", 1, "good", "ZORV ACME NEV", "lucky"),
        make_comment("mute", 1, "flat", forum="lucky"),
    ]
    comments += [
        make_comment(f"c{n}", 1, "good" if n else "bad", forum="Steady")
        for n in range(4)
    ]
    actual_df = run(
        "forum_hit_rates", capture(trade_records=trades, comment_records=comments)
    )
    assert_same_rows(
        actual_df,
        [("steady", 4, 3, 0.75, 0.3006, 1), ("lucky", 1, 1, 1.0, 0.2065, 2)],
        tolerance=1e-4,
    )


def test_backtest_uses_first_deliveries_from_previous_hour(capture):
    comments = [
        make_comment("a", 0, "good"),
        make_comment("a", 0, "bad"),
        make_comment("b", 0, "awful", "ACME"),
    ]
    comments += [make_comment("c", 0, "bad") | {"received_at": at(HOUR)}]
    prices = [
        (HOUR, 100.0),
        (HOUR + 9, 110.0),
        (2 * HOUR, 100.0),
        (2 * HOUR + 9, 120.0),
    ]
    source = capture(
        trade_records=[trade("ZORV", *row) for row in prices], comment_records=comments
    )
    expected = [
        (at(HOUR), 1, 1, 1, 0.05, 0.05, 0.0),
        (at(2 * HOUR), 0, 1, 1, -0.2, -0.15, 0.2),
    ]
    assert_same_rows(run("backtest_sentiment_portfolio", source), expected)


def test_symbol_is_unconfirmed_without_cashtag_or_company_name(capture):
    titles = ["A great day", "buy $A now", "a dull day", "ZORV, that is Zorvex"]
    actual_df = run(
        "ambiguous_symbols",
        capture(submission_records=[{"id": title, "title": title} for title in titles]),
    )
    assert_same_rows(actual_df, [("A", 2, 1, 1), ("ZORV", 1, 0, 0)])


def test_every_frame_and_element_has_one_outcome(capture):
    frames = [
        make_feed_frame(
            ZORV_TRADE, ZORV_TRADE, ZORV_TRADE | {"s": "NOPE"}, ZORV_TRADE | {"p": None}
        ),
        make_feed_frame(),
    ]
    frames += [
        {"payload": payload}
        for payload in ('{"type": "ping"}', '{"type": "trade"}', "{", None)
    ]
    outcomes = [
        ("published", 1, 2),
        ("unsubscribed", 1, 1),
        ("invalid_trade", 1, 1),
        ("no_trades", 1, 0),
    ]
    outcomes += [
        ("other_type", 1, 0),
        ("no_trade_list", 1, 0),
        ("unreadable_frame", 2, 0),
    ]
    assert_same_rows(
        run("frame_accounting", capture(trade_feed=frames)),
        [(FRIDAY, *row) for row in outcomes],
    )


def test_archive_and_topic_trade_counts_match(capture):
    frames = [
        make_feed_frame(ZORV_TRADE, ZORV_TRADE | {"s": "NOPE"}),
        make_feed_frame(ZORV_TRADE, ZORV_TRADE | {"s": "ACME"}),
    ]
    actual_df = run("archive_reconciliation", capture(trade_feed=frames))
    assert_same_rows(actual_df, [("ZORV", 2, 2, 0, 0), ("ACME", 1, 1, 0, 0)])


def test_every_poll_has_one_outcome(capture):
    poll = make_comment("c", 0, "text") | {
        "feed": "comment",
        "score": 1,
        "submissionid": "s",
    }
    overrides_by_outcome = {
        "published": {},
        "empty_poll": {"id": None},
        "backlog": {"created_utc": START - 1},
        "not_followed": {"subreddit": "other"},
        "missing_field": {"body": None},
        "missing_parent": {"submissionid": "unknown"},
    }
    submission = poll | {"feed": "submission", "id": "s", "title": "", "selftext": ""}
    actual_df = run(
        "poll_accounting",
        capture(
            forum_polls=[
                *(poll | override for override in overrides_by_outcome.values()),
                submission,
            ]
        ),
    )
    expected = [(FRIDAY, "comment", outcome, 1) for outcome in overrides_by_outcome]
    assert_same_rows(actual_df, [*expected, (FRIDAY, "submission", "missing_field", 1)])


def test_valid_trade_with_out_of_range_timestamp_is_not_counted_as_rejected(capture):
    values = [
        json.dumps(ZORV_TRADE | override).encode()
        for override in ({}, {"t": 10**18}, {"t": None})
    ]
    messages = [
        {"topic": "stockprices", "msg_partition": 0, "msg_offset": n, "msg_value": v}
        for n, v in enumerate(values)
    ]
    outcomes_df = run(
        "message_accounting", source := capture(broker_log=messages)
    ).select("outcome", "messages")
    assert_same_rows(outcomes_df, [("stored", 1), ("overwritten", 1), ("rejected", 1)])
    assert run("quarantine_messages", source).count() == 1


def test_quarantines_trades_with_out_of_range_timestamps(capture, tmp_path):
    limit_ms = 1000 * MAX_SECONDS
    source = capture(
        trade_records=[
            ZORV_TRADE | {"t": t}
            for t in (-limit_ms - 1, -limit_ms, limit_ms + 999, limit_ms + 1000, 0)
        ]
    )

    def get_quarantined_seqs(root):
        (table,) = (
            table
            for table in list_tables(source.spark, root)
            if table.spec.name == "untimed_trades"
        )
        return sorted(
            row.seq for row in table.read().filter("reason = 'bad_time'").collect()
        )

    stored_df = (
        load_prices(source, f"{tmp_path}/prices")
        .read()
        .selectExpr("unix_seconds(timestamp)")
    )
    assert_same_rows(stored_df, [(-MAX_SECONDS,), (0,), (MAX_SECONDS,)])
    assert get_quarantined_seqs(f"{tmp_path}/prices") == [0, 3]
    for name in ("alerts", "lateness"):
        view, stream = build_view(name, source, f"{tmp_path}/{name}")
        view.run(stream, f"{tmp_path}/{name}/progress")
    assert get_quarantined_seqs(f"{tmp_path}/alerts") == [0, 1, 2, 3]
    assert_same_rows(view.untimed(), [("ZORV", 4)])
