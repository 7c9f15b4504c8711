"""Dashboard views: all panels for a single ticker, and formatted fields for the price panels."""

import re
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapetalk.dashboard import panels
from tapetalk.functions.numbers import fixed_point_text
from tapetalk.functions.time import format_utc

DISPLAY_FIELDS_SCHEMA = "array<struct<panel: string, field: string, shown: string>>"


def build_ticker_dashboard(
    prices: DataFrame,
    comments: DataFrame,
    ticker: str,
    prices_now: datetime,
    comments_now: datetime,
) -> DataFrame:
    """Return ``panel, label, event_time, reading`` for every value the seven panels display for ``ticker``.

    The ticker is passed as a literal, never interpolated into SQL, and its filter is pushed down to the file scan.
    """
    prices = prices.filter(F.col("symbol") == ticker)
    comments = comments.filter(F.col("ticker") == ticker)
    gauge_df = panels.sentiment_gauge(comments, comments_now).unpivot(
        [], list(panels.GAUGE_METRICS), "name", "value"
    )
    recent_comments_df = panels.get_recent_comments(comments, comments_now)
    return reduce(
        DataFrame.union,
        [
            _select_panel_metrics("sentiment_gauge", gauge_df, "value", label="name"),
            _select_panel_metrics(
                "latest_price",
                panels.latest_price(prices, prices_now),
                "price",
                "as_of",
            ),
            _select_panel_metrics(
                "price_change", panels.price_change(prices, prices_now), "price_change"
            ),
            _select_panel_metrics(
                "comment_count", panels.comment_count(comments, comments_now), "cnt"
            ),
            _select_panel_metrics(
                "price_series",
                panels.price_series(prices, prices_now),
                "price",
                "timestamp",
            ),
            _select_panel_metrics(
                "volume_series",
                panels.volume_series(prices, prices_now),
                "volume",
                "timestamp",
            ),
            _select_panel_metrics(
                "comment_sentiment",
                recent_comments_df,
                "body_sentiment_score",
                "created_utc",
                "id",
            ),
        ],
    )


def _select_panel_metrics(
    panel: str, df: DataFrame, value_col: str, time_col: str = "NULL", label: str = "''"
) -> DataFrame:
    return df.selectExpr(
        f"'{panel}' AS panel",
        f"{label} AS label",
        f"timestamp({time_col}) AS event_time",
        f"double({value_col}) AS reading",
    )


def get_price_stat_fields(
    prices: DataFrame,
    now: datetime,
    latest_fields: str = ".*",
    change_fields: str = "^price change:$",
) -> DataFrame:
    """Format the fields whose display name matches their panel's regex, as ``symbol, panel, field, shown`` rows."""
    symbol = F.col("symbol")
    latest_columns = {
        "symbol:": symbol,
        "price:": fixed_point_text("price", 2),
        "as of:": format_utc("price_time"),
    }
    change_columns = {
        "symbol": symbol,
        "price change:": fixed_point_text("price_change", 4),
    }
    display_fields = F.array(
        *_select_matching_fields("latest_price", latest_columns, latest_fields),
        *_select_matching_fields("price_change", change_columns, change_fields),
    )
    return panels.get_latest_quotes(prices, now).select(
        symbol, F.inline(display_fields.cast(DISPLAY_FIELDS_SCHEMA))
    )


def _select_matching_fields(
    panel: str, fields: dict[str, Column], pattern: str
) -> list[Column]:
    return [
        F.struct(
            F.lit(panel).alias("panel"),
            F.lit(name).alias("field"),
            display_value.alias("shown"),
        )
        for name, display_value in fields.items()
        if re.search(pattern, name)
    ]
