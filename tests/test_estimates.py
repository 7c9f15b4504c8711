"""Test sketch error bounds against exact results, on edge cases and on inputs that saturate the sketches."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

from tapetalk.analytics.discussion import estimate_thread_reach
from tapetalk.analytics.threads import find_hot_threads
from tapetalk.analytics.trading import estimate_size_quantiles
from tapetalk.functions.time import DAY, EPOCH
from tapetalk.plans.audits import approx_arrival_delay
from tests.support.compare import collect_rows
from tests.support.market import TABLES, at, make_df


def assert_quantiles(values, estimates, probabilities):
    values = sorted(values)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        assert estimate in values
        assert bisect_left(values, estimate) <= (probability + 0.001) * len(values)
        assert bisect_right(values, estimate) >= (probability - 0.001) * len(values)


def test_trade_size_quantiles(spark):
    rng, sizes = random.Random(1), defaultdict(list)
    rows = TABLES["trade_records"] + [
        {"s": "MANY", "p": 1.0, "v": rng.paretovariate(1)} for _ in range(120_000)
    ]
    for row in rows:
        if row["p"] > 0 and row["v"] > 0:
            sizes[row["s"]].append(row["v"])
    actual = collect_rows(
        estimate_size_quantiles(make_df(spark, rows, "trade_records"))
    )
    assert {row[0]: row[1] for row in actual} == {
        symbol: len(values) for symbol, values in sizes.items()
    }
    for symbol, _, *estimates in actual:
        assert_quantiles(sizes[symbol], estimates, (0.5, 0.9, 0.99))


def test_arrival_delay_quantiles(strained, market_dir):
    delays = defaultdict(list)
    for kind in ("trade", "submission", "comment"):
        for row in TABLES[f"{kind}_records"]:
            hour = row["received_at"].replace(
                minute=0, second=0, microsecond=0, tzinfo=None
            )
            event_ms = row["t"] if kind == "trade" else 1000 * row["created_utc"]
            delays[f"{kind}s", hour].append(
                (row["received_at"] - EPOCH) // timedelta(milliseconds=1) - event_ms
            )
    actual = collect_rows(approx_arrival_delay(strained, market_dir))
    assert {row[:2]: row[2:4] for row in actual} == {
        key: (len(values), max(values)) for key, values in delays.items()
    }
    for row in actual:
        assert_quantiles(delays[row[:2]], row[4:], (0.5, 0.95, 0.99))


def test_thread_reach_per_day_and_trailing_week(market):
    rng = random.Random(2)
    rows = [
        ("MANY", at(rng.choice([0, 1, 6, 7, 20]) * DAY), str(rng.randrange(40_000)))
        for _ in range(90_000)
    ]
    mentions = make_df(
        market.spark, rows, "ticker string, created_utc timestamp, submissionid string"
    )
    mentions = mentions.union(market.comment_mentions().select(*mentions.columns))
    threads = defaultdict(set)
    for ticker, created_at, thread in collect_rows(mentions):
        threads[ticker, created_at.date()].add(thread)
    actual = collect_rows(estimate_thread_reach(mentions))
    assert sorted(row[:2] for row in actual) == sorted(threads)
    for ticker, day, *estimates in actual:
        for days, estimate in zip((1, 7), estimates, strict=True):
            exact = len(
                set().union(
                    *(
                        threads[ticker, day - timedelta(offset)]
                        for offset in range(days)
                    )
                )
            )
            assert abs(estimate - exact) <= 0.05 * exact


def test_finds_hot_threads_when_cardinality_exceeds_sketch_capacity(spark):
    sizes = {
        "standing": 20_000,
        "one percent": 600,
        "under a half": 299,
    } | dict.fromkeys(map(str, range(39_101)), 1)
    threads = list(Counter(sizes).elements())
    random.Random(3).shuffle(threads)
    rows = TABLES["comment_records"] + [
        {"received_at": at(30 * DAY), "submissionid": thread} for thread in threads
    ]
    exact = Counter((row["received_at"].date(), row["submissionid"]) for row in rows)
    daily_totals = Counter(row["received_at"].date() for row in rows)
    actual = collect_rows(find_hot_threads(make_df(spark, rows, "comment_records")))
    assert {
        key for key, count in exact.items() if count >= 0.01 * daily_totals[key[0]]
    } <= {row[:2] for row in actual}
    for day, thread, estimate, day_total in actual:
        assert day_total == daily_totals[day]
        assert (
            abs(estimate - exact[day, thread])
            <= 0.005 * day_total
            <= exact[day, thread]
        )
