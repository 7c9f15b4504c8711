"""Pairwise correlation between two tiles of return series. Runs on Spark executors."""

import numpy as np
import pandas as pd

CORRELATION_SCHEMA = "first string, second string, hours bigint, correlation double"


def correlate_tiles(
    returns: pd.DataFrame, min_hours: int, tolerance: float
) -> pd.DataFrame:
    """Correlate each pair of symbols from tiles ``low`` and ``high`` with at least ``min_hours`` common hours."""
    series = returns.pivot(
        index=["tile", "symbol"], columns="clock", values="hour_return"
    ).sort_index()
    tiles, symbols = (
        series.index.get_level_values(level).to_numpy() for level in ("tile", "symbol")
    )
    values = series.to_numpy()
    traded_mask = series.notna().to_numpy(float)

    common_hours = (traded_mask @ traded_mask.T).astype(np.int64)
    is_eligible = np.outer(
        tiles == returns["low"].iat[0], tiles == returns["high"].iat[0]
    ) & (common_hours >= min_hours)
    rows, cols = np.nonzero(np.triu(is_eligible, 1))
    correlation = np.empty(len(rows))
    for row in np.unique(rows):
        pair_mask = rows == row
        correlation[pair_mask] = _pearson(
            values[row], values[cols[pair_mask]], tolerance
        )
    pair_data = {
        "first": symbols[rows],
        "second": symbols[cols],
        "hours": common_hours[rows, cols],
    }
    return pd.DataFrame(pair_data | {"correlation": correlation})


def _pearson(series: np.ndarray, others: np.ndarray, tolerance: float) -> np.ndarray:
    """Correlate ``series`` with each of ``others`` over common hours; NaN if either is constant within ``tolerance``."""
    aligned = np.where(
        np.isnan(series + others), np.nan, np.stack(np.broadcast_arrays(series, others))
    )
    has_variance = (
        np.nanmax(aligned, axis=2) - np.nanmin(aligned, axis=2) >= tolerance
    ).all(axis=0)
    centred = np.nan_to_num(aligned - np.nanmean(aligned, axis=2, keepdims=True))
    norm_product = np.where(
        has_variance, np.linalg.norm(centred, axis=2).prod(axis=0), np.nan
    )
    return np.clip(centred.prod(axis=0).sum(axis=1) / norm_product, -1, 1)
