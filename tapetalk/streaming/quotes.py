"""Track each listed symbol's latest price and price change directly from the market feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapetalk.codecs.frames import filter_subscribed_trades, unpack_frames
from tapetalk.functions.numbers import decimal_difference
from tapetalk.operators.delivery import WRITE_ORDER
from tapetalk.operators.distribution import repartition_if_small
from tapetalk.operators.ranking import top_per_key
from tapetalk.operators.tickers import TickerDictionary
from tapetalk.operators.trades import price_writes, deduplicate_price_writes
from tapetalk.storage.keyed_table import KeyedTable, TableSpec
from tapetalk.streaming.job import LiveView

QUOTE_TYPE = "struct<timestamp: timestamp, price: double, written_at: timestamp, source_part: bigint, source_offset: bigint>"

QUOTES = TableSpec(
    name="quotes",
    columns={"symbol": "string", "newest": f"array<{QUOTE_TYPE}>"},
    key=("symbol",),
)


class LatestQuotes(LiveView):
    """Keeps one row per symbol with its two latest per-second prices; older prices cannot affect the result."""

    def __init__(self, spark: SparkSession, root: str, dictionary: TickerDictionary):
        self.dictionary = dictionary
        self.table = KeyedTable(spark, root, QUOTES)

    def write_batch(self, df: DataFrame, batch_id: str) -> None:
        trades_df = filter_subscribed_trades(
            unpack_frames(repartition_if_small(df)), self.dictionary.symbols()
        )
        stored_df = self.table.read().selectExpr("symbol", "inline(newest)")
        updates_df = price_writes(
            trades_df.withColumnsRenamed(
                {"seq": "source_part", "item": "source_offset"}
            )
        )
        deduplicated_df = deduplicate_price_writes(
            stored_df.union(updates_df.select(*stored_df.columns))
        )
        sorted_quotes = F.sort_array(
            F.collect_list(F.struct("timestamp", "price", *WRITE_ORDER)), asc=False
        )
        latest_df = top_per_key(deduplicated_df, ["symbol"], [F.desc("timestamp")], 2)
        self.table.upsert(
            latest_df.groupBy("symbol").agg(sorted_quotes.alias("newest"))
        )

    def result(self) -> DataFrame:
        """Return each symbol's latest and previous prices, their timestamps and the price change."""
        quotes_df = self.table.read().selectExpr(
            "symbol",
            "newest[0].timestamp AS quote_time",
            "newest[0].price AS price",
            "get(newest, 1).timestamp AS previous_time",
            "get(newest, 1).price AS previous_price",
        )
        return quotes_df.withColumn(
            "price_change", decimal_difference("price", "previous_price", 4)
        )
