"""Dashboard panel edge cases: window bounds, rounding ties and colour band thresholds."""

from datetime import timedelta

from tapetalk.dashboard import board, panels
from tapetalk.functions.time import MINUTE, WEEK
from tests.support.compare import assert_same_rows
from tests.support.market import at, make_df

NOW = at(0)
PRICES_SCHEMA = "symbol string, timestamp timestamp, price double, volume double, written_at timestamp"
COMMENTS_SCHEMA = """ticker string, created_utc timestamp, id string, body_sentiment_score double, written_at timestamp,
    body string, subreddit string"""


def prices(spark, *rows):
    return make_df(
        spark,
        [(symbol, at(second), price, -2.5, NOW) for symbol, second, price in rows],
        PRICES_SCHEMA,
    )


def comments(spark, *rows, written=NOW):
    data = [
        (ticker, at(second), f"c{n:03d}", score, written, "", "")
        for n, (ticker, second, score) in enumerate(rows)
    ]
    return make_df(spark, data, COMMENTS_SCHEMA)


def test_gauge_excludes_window_start_and_includes_future_rows(spark):
    df = comments(
        spark,
        ("A", -30 * MINUTE, -0.5),
        ("A", 60, 0.1),
        ("A", 60, 0.7),
        ("B", -480 * MINUTE, 0.4),
    )
    expected = [
        ("A", 0.7, 0.4, 0.1, 0.1, 0.1, "red"),
        ("B", 0.4, None, None, None, None, "orange"),
    ]
    assert_same_rows(panels.sentiment_gauge(df, NOW), expected)


def test_series_include_window_start_and_round_half_away_from_zero(spark):
    df = prices(spark, ("A", -120 * MINUTE - 1, 9.0), ("A", -120 * MINUTE, 1.005))
    assert_same_rows(
        panels.price_series(df, NOW), [("A", at(-120 * MINUTE), 1.005, 1.01)]
    )
    assert_same_rows(
        panels.volume_series(df, NOW), [("A", at(-120 * MINUTE), -2.5, -3.0)]
    )


def test_price_change_uses_decimal_difference_and_assigns_band(spark):
    pairs = {
        "UP": (1.0, 1.00005),
        "DOWN": (100.00005, 100.0),
        "FLAT": (1.00004, 1.0),
        "HUGE": (0.0, 1e300),
    }
    rows = [
        (symbol, second, price)
        for symbol, pair in pairs.items()
        for second, price in enumerate(pair)
    ]
    assert_same_rows(
        panels.price_change(prices(spark, *rows, ("ONE", 0, 1.0)), NOW),
        [
            ("UP", 0.0001, "green"),
            ("DOWN", -0.0001, "red"),
            ("FLAT", 0.0, "blue"),
            ("HUGE", 1e300, "green"),
            ("ONE", None, None),
        ],
    )


def test_comment_count_ranks_ties_equally_and_excludes_expired_rows(spark):
    df = comments(spark, *[("A", 0, 0.0)] * 80, ("B", 0, 0.0), ("C", -2 * WEEK, 0.0))
    df = df.union(comments(spark, ("D", 0, 0.0), written=at(-WEEK)))
    expected_recent = [("A", 80, 1, "dark-blue"), ("B", 1, 2, "green")]
    assert_same_rows(
        panels.comment_count(df, NOW), [*expected_recent, ("C", 1, 2, "green")]
    )
    assert_same_rows(
        panels.comment_count(df, NOW, span=timedelta(hours=6)), expected_recent
    )


def test_price_stat_fields_match_pattern_in_any_time_zone(strained):
    df = prices(strained, ("A", -2, 12_345_678.00001), ("A", -1, 12_345_678.0))
    assert_same_rows(
        board.get_price_stat_fields(df, NOW, latest_fields="^(price|as of):$").select(
            "field", "shown"
        ),
        [
            ("price:", "12345678.00"),
            ("as of:", "2024-02-29 23:59:59"),
            ("price change:", "0.0000"),
        ],
    )
    assert board.get_price_stat_fields(df, NOW, "none", "none").isEmpty()


def test_ticker_filter_is_safe_from_sql_injection(spark):
    ticker = "A' OR '1' = '1"
    df = board.build_ticker_dashboard(
        prices(spark, ("A", 0, 1.0), (ticker, 0, 2.0)),
        comments(spark),
        ticker,
        NOW,
        NOW,
    )
    assert_same_rows(
        df.select("panel", "reading"),
        [
            ("latest_price", 2.0),
            ("price_change", None),
            ("price_series", 2.0),
            ("volume_series", -2.5),
        ],
    )
