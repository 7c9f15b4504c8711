"""One-minute OHLCV bars, recomputed when late trades arrive."""

from pyspark.sql import DataFrame, SparkSession

from tapetalk.functions.time import MINUTE
from tapetalk.operators.trades import build_bars, build_tape_writes
from tapetalk.storage.keyed_table import KeyedTable, TableSpec
from tapetalk.storage.store import TAPE_SPEC
from tapetalk.streaming.incremental import CellTable, upsert_and_get_changed_cells
from tapetalk.streaming.job import LiveView

MINUTE_BARS = TableSpec(
    name="minute_bars",
    columns={
        "symbol": "string",
        "minute": "timestamp",
        "open_price": "double",
        "high_price": "double",
        "low_price": "double",
        "close_price": "double",
        "trades": "bigint",
        "volume": "double",
        "vwap": "double",
    },
    key=("symbol", "minute"),
    time="minute",
)


class MinuteBars(LiveView):
    """Upserts trade records into a tape table and recomputes the bars for the affected minutes."""

    def __init__(self, spark: SparkSession, root: str):
        self.tape = CellTable(spark, root, TAPE_SPEC, MINUTE)
        self.table = KeyedTable(spark, root, MINUTE_BARS)

    def write_batch(self, batch_df: DataFrame, batch_id: str) -> None:
        changed_cells = upsert_and_get_changed_cells(
            {self.tape: build_tape_writes(batch_df)}, uncached=[self.tape]
        )
        self.table.upsert(
            build_bars(self.tape.read_cells(changed_cells), MINUTE, "minute")
        )
