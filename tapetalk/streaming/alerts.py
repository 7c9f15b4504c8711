"""Emit an alert when a symbol's relative price change since its last alert reaches a threshold."""

from dataclasses import replace
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapetalk.operators.delivery import DELIVERY_ORDER
from tapetalk.operators.distribution import broadcast_if_small
from tapetalk.operators.ordered import running_max, with_running_aggregates, with_slices
from tapetalk.operators.trades import HAS_VALID_TIMESTAMP
from tapetalk.storage.keyed_table import KeyedTable, TableSpec
from tapetalk.streaming import alert_chains
from tapetalk.streaming.job import LiveView
from tapetalk.streaming.loaders import UNTIMED_TRADES, set_aside_untimed
from tapetalk.streaming.ordered_job import OrderedJob
from tapetalk.workspace import cached

cloudpickle.register_pickle_by_value(alert_chains)

ALERT_THRESHOLD = 0.01

ANCHORS_SPEC = TableSpec(
    name="anchors",
    columns={"symbol": "string", "saved_anchor": "double", "saved_t": "bigint"},
    key=("symbol",),
)

ALERTS_SPEC = TableSpec(
    name="alerts",
    columns={
        "seq": "bigint",
        "symbol": "string",
        "trade_time": "timestamp",
        "price": "double",
        "anchor_price": "double",
        "direction": "string",
    },
    key=("symbol", "trade_time"),
    time="trade_time",
)

SLICE_SUMMARY_SCHEMA = "symbol string, slice int, saved_anchor double, t bigint, extremes array<double>, exits array<double>"
SLICE_ANCHOR_SCHEMA = (
    "symbol string, slice int, t bigint, entering double, leaving double"
)
ALERT_SCHEMA = "seq bigint, symbol string, t bigint, price double, anchor_price double"


class PriceMoveAlerts(OrderedJob, LiveView):
    """Detects price moves in delivery order, ignoring duplicates, late trades and non-positive prices.

    Each alert depends on the previous one. To avoid scanning a whole symbol in one task, its slices are
    summarised in parallel, the anchor is propagated across the summaries, and alerts are then computed
    per slice in parallel. Batches must arrive in delivery order; rows within a batch may be unordered.
    Records with invalid timestamps are quarantined in ``untimed_trades``.
    """

    input_columns = (*DELIVERY_ORDER, "s", "t", "p")

    def __init__(
        self, spark: SparkSession, root: str, threshold: float = ALERT_THRESHOLD
    ):
        self.share = threshold
        self.anchors = KeyedTable(spark, root, ANCHORS_SPEC)
        self.table = KeyedTable(spark, root, ALERTS_SPEC)
        schema = {
            name: UNTIMED_TRADES.columns[name]
            for name in (*self.input_columns, "reason")
        }
        self._set_aside = partial(
            set_aside_untimed,
            KeyedTable(spark, root, replace(UNTIMED_TRADES, columns=schema)),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: str) -> None:
        self._set_aside(batch_df.filter(f"NOT ({HAS_VALID_TIMESTAMP})"))
        with cached(self._advancing_trades(batch_df)) as trades, cached(
            _compute_slice_anchors(trades, self.share)
        ) as anchors:
            with cached(_compute_alerts(trades, anchors, self.share)) as alerts:
                self.table.upsert(alerts)
            # Upsert anchors last for idempotency: a retry finds the same alerts before this write and none after it.
            state_aggs = (
                F.max_by("leaving", "t").alias("saved_anchor"),
                F.max("t").alias("saved_t"),
            )
            self.anchors.upsert(anchors.groupBy("symbol").agg(*state_aggs))

    def _advancing_trades(self, records: DataFrame) -> DataFrame:
        """Assign trades to slices and keep those newer than all previously delivered trades for their symbol."""
        trades = records.filter(f"p > 0 AND {HAS_VALID_TIMESTAMP}").selectExpr(
            "s AS symbol", *DELIVERY_ORDER, "t", "p AS price"
        )
        new_trades = (
            with_slices(trades, ["symbol", *DELIVERY_ORDER])
            .join(broadcast_if_small(self.anchors.read()), "symbol", "left")
            .filter("saved_t IS NULL OR t > saved_t")
        )
        return (
            with_running_aggregates(
                new_trades, ["symbol"], DELIVERY_ORDER, {"newest_t": running_max("t")}
            )
            .filter("newest_t IS NULL OR t > newest_t")
            .select("symbol", "slice", "seq", "t", "price", "saved_anchor")
        )


def _compute_slice_anchors(trades: DataFrame, threshold: float) -> DataFrame:
    """Compute the starting (``entering``) and ending (``leaving``) anchor price of each slice."""
    return (
        trades.groupBy("symbol", "slice")
        .applyInArrow(
            lambda slice_trades: alert_chains.summarise_slice(slice_trades, threshold),
            SLICE_SUMMARY_SCHEMA,
        )
        .repartition("symbol")
        .sortWithinPartitions("symbol", "slice")
        .mapInArrow(
            lambda summaries: alert_chains.propagate_anchors(summaries, threshold),
            SLICE_ANCHOR_SCHEMA,
        )
    )


def _compute_alerts(
    trades: DataFrame, anchors: DataFrame, threshold: float
) -> DataFrame:
    return (
        trades.join(anchors.select("symbol", "slice", "entering"), ["symbol", "slice"])
        .groupBy("symbol", "slice")
        .applyInArrow(
            lambda slice_trades: alert_chains.find_slice_alerts(
                slice_trades, threshold
            ),
            ALERT_SCHEMA,
        )
        .selectExpr(
            "*",
            "timestamp_millis(t) AS trade_time",
            "if(price > anchor_price, 'up', 'down') AS direction",
        )
    )
