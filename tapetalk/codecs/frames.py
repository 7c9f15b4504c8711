"""Parse market feed frames: JSON objects with a ``type`` and, for trades, a ``data`` array."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapetalk.codecs.json_format import (
    fits_record,
    object_schema,
    to_typed_record,
    variant_schema,
    with_json_object,
)
from tapetalk.codecs.records import TRADE
from tapetalk.functions.sharing import evaluate_once

FRAME_SCHEMA = object_schema({"type": "string", "data": "array<string>"})

# Pings, error frames and empty trade lists contain no trades but are still valid frames.
IGNORED_ERRORS = ("other_type", "no_trades")
FRAME_ERROR_SQL = """
    CASE WHEN frame IS NULL THEN 'unreadable_frame'
         WHEN NOT frame.type <=> 'trade' THEN 'other_type'
         WHEN frame.data IS NULL THEN 'no_trade_list'
         WHEN size(frame.data) = 0 THEN 'no_trades' END"""

# Read elements as strings so one malformed element does not invalidate the whole array. This unquotes
# JSON strings, so one with escaped quotes could be mistaken for an object; re-quote them to prevent that.
ELEMENTS_SQL = r"""
    if(contains(payload, '\\'),
       zip_with(frame.data, coalesce(from_json(payload, 'data array<variant>').data, array()),
                (text, value) -> if(schema_of_variant(value) = 'STRING', to_json(value), text)),
       frame.data)"""


def unpack_frames(frames: DataFrame) -> DataFrame:
    """Explode trade frames into one row per element, keeping a single row for each frame without trades.

    Returns ``seq``, ``received_at``, the element index ``item``, the trade fields and ``reason``,
    which is null for a valid trade. When ``reason`` is set, ``payload`` holds the raw frame or element.
    """
    elements_df = (
        with_json_object(frames, F.col("payload"), FRAME_SCHEMA, "frame")
        .withColumn("fault", F.expr(FRAME_ERROR_SQL))
        .withColumns(
            {
                "elements": F.when(F.isnull("fault"), F.expr(ELEMENTS_SQL)),
                "payload": F.when(F.isnotnull("fault"), F.col("payload")),
            }
        )
        .select(
            "seq",
            "received_at",
            "fault",
            "payload",
            F.posexplode_outer("elements").alias("item", "element"),
        )
    )
    return (
        with_json_object(
            elements_df, F.col("element"), variant_schema([TRADE]), "parsed"
        )
        .withColumn("trade", evaluate_once(to_typed_record(TRADE)))
        .withColumn(
            "reason", F.coalesce("fault", F.when(~fits_record(TRADE), "invalid_trade"))
        )
        .withColumn(
            "payload", F.when(F.isnotnull("reason"), F.coalesce("payload", "element"))
        )
        .select("seq", "received_at", "item", "trade.*", "reason", "payload")
    )


def filter_invalid_records(unpacked_df: DataFrame) -> DataFrame:
    """Return the malformed frames and invalid trades."""
    return unpacked_df.filter(~F.col("reason").isin(*IGNORED_ERRORS))


def filter_subscribed_trades(unpacked_df: DataFrame, symbols: DataFrame) -> DataFrame:
    """Return the valid trades whose symbol matches a ``ticker`` in ``symbols``."""
    return (
        unpacked_df.filter("reason IS NULL")
        .join(symbols.toDF("s"), "s", "left_semi")
        .drop("reason", "payload")
    )
