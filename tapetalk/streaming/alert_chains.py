"""Price alert detection on slices of a symbol's trades. These functions run inside Spark tasks.

The anchor is the reference price that moves are measured against. Each alert resets it to that trade's price.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def reaches_threshold(
    price: np.ndarray, anchor: np.ndarray | float, threshold: float
) -> np.ndarray:
    """Return whether each price differs from the anchor by at least ``threshold * anchor``; False for NaN."""
    return np.abs(price - anchor) >= threshold * anchor


def find_next_alerts(prices: np.ndarray, threshold: float) -> np.ndarray:
    """Return the index of the next alert for each price used as the anchor, or ``len(prices)`` if none.

    The search is vectorised over all anchors. It skips aligned blocks whose min and max are within the
    threshold, first in increasing and then in decreasing block size.
    """
    count = len(prices)
    padded = np.full(1 << count.bit_length(), np.inf)
    padded[:count] = prices
    blocks = [(padded, padded)]
    while len(blocks[-1][0]) > 1:
        lows, highs = blocks[-1]
        blocks.append(
            (lows.reshape(-1, 2).min(axis=1), highs.reshape(-1, 2).max(axis=1))
        )
    indices = np.arange(1, count + 1)
    for ascending, levels in (
        (True, range(len(blocks))),
        (False, reversed(range(len(blocks)))),
    ):
        for level in levels:
            (lows, highs), size, block = blocks[level], 1 << level, indices >> level
            can_skip = ~(
                reaches_threshold(lows[block], prices, threshold)
                | reaches_threshold(highs[block], prices, threshold)
            )
            indices += size * (
                can_skip
                & (indices % (2 * size) == size if ascending else indices % size == 0)
            )
    return indices


def find_first_alert(prices: np.ndarray, anchor: float, threshold: float) -> int:
    """Return the index of the first price that triggers an alert for ``anchor``, or ``len(prices)`` if none."""
    matches = np.flatnonzero(reaches_threshold(prices, anchor, threshold))
    return matches[0] if len(matches) else len(prices)


def summarise_slice(trades: pa.Table, threshold: float) -> pa.Table:
    """Return a one-row summary that maps any starting anchor of the slice to its ending anchor.

    A slice's first alert must be a new running high or low, and all earlier prices must be within the
    threshold of a single anchor. That first alert determines all subsequent alerts.
    """
    trades = trades.sort_by("t")
    prices = trades["price"].to_numpy()
    next_alert = find_next_alerts(prices, threshold)
    last_alert = np.where(next_alert < len(prices), next_alert, np.arange(len(prices)))
    for _ in range(len(prices).bit_length()):
        last_alert = last_alert[last_alert]
    highs = np.maximum.accumulate(prices)
    lows = np.minimum.accumulate(prices)
    is_within_band = highs * (1 - 2 * threshold) < lows * (1 + 2 * threshold)
    is_extreme = np.r_[
        True, is_within_band[:-1] & ((highs[1:] > highs[:-1]) | (lows[1:] < lows[:-1]))
    ]
    last_trade = trades.slice(len(prices) - 1)
    return pa.table(
        {name: last_trade[name] for name in ("symbol", "slice", "saved_anchor", "t")}
        | {
            "extremes": pa.array([prices[is_extreme]]),
            "exits": pa.array([prices[last_alert[is_extreme]]]),
        }
    )


def propagate_anchors(
    summaries: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Propagate each symbol's anchor across its slices. ``summaries`` must be sorted by symbol and slice."""
    current_symbol = anchor = None
    for batch in summaries:
        start_anchors, end_anchors = [], []
        columns = batch.select(["symbol", "saved_anchor", "extremes", "exits"]).columns
        for symbol, saved_anchor, extremes, exits in zip(*columns, strict=True):
            if symbol.as_py() != current_symbol:
                current_symbol = symbol.as_py()
                anchor = (
                    saved_anchor if saved_anchor.is_valid else extremes[0]
                ).as_py()
            start_anchors.append(anchor)
            first_alert = find_first_alert(
                extremes.values.to_numpy(), anchor, threshold
            )
            anchor = exits[first_alert].as_py() if first_alert < len(exits) else anchor
            end_anchors.append(anchor)
        slice_anchors = batch.select(["symbol", "slice", "t"]).append_column(
            "entering", pa.array(start_anchors, "double")
        )
        yield slice_anchors.append_column("leaving", pa.array(end_anchors, "double"))


def find_slice_alerts(trades: pa.Table, threshold: float) -> pa.Table:
    """Return a slice's alerts, given its starting anchor in the ``entering`` column."""
    trades = trades.sort_by("t")
    prices = trades["price"].to_numpy()
    anchor = trades["entering"][0].as_py()
    next_alert = find_next_alerts(prices, threshold)
    alert_indices = []
    index = find_first_alert(prices, anchor, threshold)
    while index < len(prices):
        alert_indices.append(index)
        index = next_alert[index]
    alerts = trades.select(["seq", "symbol", "t", "price"]).take(
        pa.array(alert_indices, "int64")
    )
    return alerts.append_column(
        "anchor_price", pa.array(np.r_[anchor, prices[alert_indices]][:-1])
    )
