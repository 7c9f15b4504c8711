"""Test order-dependent operators on a skewed key too large for one task, against window functions and Python loops."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tapetalk.operators import ordered
from tapetalk.operators.ordered import (
    asof_join,
    running_max,
    running_sum,
    with_running_aggregates,
    with_slices,
)
from tapetalk.streaming.alerts import PriceMoveAlerts
from tests.support.compare import assert_same_rows
from tests.support.market import at, make_df

ORDER_COLUMNS = ["time", "seq"]


@pytest.fixture(scope="module")
def crowded(strained):
    """Return a skewed DataFrame: about half of the rows share one key, and half of those share one timestamp."""
    rng = random.Random(3)
    keys = ["hot"] * 4 + ["", "é", "😀", 'a"b']
    times = [at(0)] * 3 + [at(-1e10), at(1e-6), at(5)]
    rows = [
        (rng.choice(keys), rng.choice(times), seq, rng.choice([None, seq % 97]))
        for seq in range(2000)
    ]
    return make_df(strained, rows, "key string, time timestamp, seq bigint, value int")


@pytest.mark.parametrize("inline_cuts", [ordered.MAX_INLINE_CUTS, 4])
def test_slices_preserve_sort_order_and_split_skewed_timestamp(
    crowded, monkeypatch, inline_cuts
):
    monkeypatch.setattr(ordered, "MAX_INLINE_CUTS", inline_cuts)
    sliced = with_slices(crowded, ["key", *ORDER_COLUMNS])
    slice_ids = [
        row.slice
        for row in sliced.orderBy("key", *ORDER_COLUMNS).select("slice").collect()
    ]
    assert slice_ids == sorted(slice_ids)
    assert max(map(slice_ids.count, set(slice_ids))) < len(slice_ids) / 10
    assert 20 < len(slice_ids) / len(set(slice_ids)) < 33


@pytest.mark.parametrize("reverse", [False, True])
def test_running_aggregates_match_window_functions(crowded, reverse):
    aggs = {"total": running_sum("value"), "peak": running_max("value")}
    actual = with_running_aggregates(
        with_slices(crowded, ["key", *ORDER_COLUMNS]),
        ["key"],
        ORDER_COLUMNS,
        aggs,
        reverse,
    )
    window = Window.partitionBy("key").orderBy(
        *map(F.desc if reverse else F.asc, ORDER_COLUMNS)
    )
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    expected = crowded.select(
        "seq",
        F.zeroifnull(F.sum("value").over(preceding)),
        F.max("value").over(preceding),
    )
    assert_same_rows(actual.select("seq", *aggs), expected)


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join_finds_nearest_event(strained, forward):
    rng = random.Random(5)
    probes = [
        (rng.choice(["a", "a", "b", "lonely", None]), rng.randrange(300))
        for _ in range(500)
    ]
    events = [
        (key, time, f"{key}{time}")
        for key in ("a", "b", None)
        for time in rng.sample(range(300), 12)
    ]

    def find_nearest(key, time):
        key_events = [event for event in events if key is not None and event[0] == key]
        candidates = [
            event
            for event in key_events
            if (event[1] >= time if forward else event[1] <= time)
        ]
        return (min if forward else max)(candidates)[2] if candidates else None

    schema = "key string, time int"
    join_inputs = make_df(strained, probes, schema), make_df(
        strained, events, f"{schema}, name string"
    )
    joined = asof_join(*join_inputs, ["key"], ["time"], "nearest", forward=forward)
    assert_same_rows(
        joined.select("key", "time", "nearest.name"),
        [(*probe, find_nearest(*probe)) for probe in probes],
    )


@pytest.mark.parametrize("step", [0.0005, 0.02])
def test_alerts_across_slices_match_sequential_scan(strained, tmp_path, step):
    rng, prices = random.Random(7), [100.0, 101.0]
    for _ in range(3000):
        prices.append(round(prices[-1] * (1 + rng.gauss(0, step)), 2))
    expected, anchor_price = [], prices[0]
    for seq, price in enumerate(prices):
        if abs(price - anchor_price) >= 0.01 * anchor_price:
            expected.append((seq, price, anchor_price))
            anchor_price = price

    alerts = PriceMoveAlerts(strained, str(tmp_path))
    records = [
        (seq, at(0), None, price, "A", seq, 1.0) for seq, price in enumerate(prices)
    ]
    alerts.write_batch(make_df(strained, records, "trade_records"), "only")
    assert_same_rows(alerts.result().select("seq", "price", "anchor_price"), expected)
