"""Publish trades from the raw market feed to the trade topic and an archive."""

from pyspark.sql import DataFrame, SparkSession

from tapetalk.codecs.frames import (
    filter_invalid_records,
    filter_subscribed_trades,
    unpack_frames,
)
from tapetalk.codecs.messages import Codec
from tapetalk.codecs.records import TRADE
from tapetalk.operators.distribution import repartition_if_small
from tapetalk.operators.tickers import TickerDictionary
from tapetalk.session import run_concurrently
from tapetalk.sources.tables import SCHEMAS, stream_table
from tapetalk.sources.topics import Topics, open_topics
from tapetalk.storage.batch_folder import AVRO_FORMAT, BatchFolder
from tapetalk.storage.keyed_table import KeyedTable, TableSpec
from tapetalk.streaming.job import StreamJob
from tapetalk.workspace import cached

WHOLE_FRAME_INDEX = -1

REJECTED_TRADES = TableSpec(
    name="rejected_trades",
    columns={
        "seq": "bigint",
        "item": "int",
        "received_at": "timestamp",
        "payload": "string",
        "reason": "string",
    },
    key=("seq", "item"),
)


class TradeProducer(StreamJob):
    """Publishes valid trades for listed symbols and archives them as Avro files under ``archive``.

    Malformed frames and invalid trades are written to the ``rejected_trades`` table under ``root``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        topics: Topics,
        archive: str,
        dictionary: TickerDictionary,
        codec: Codec,
    ):
        self.topics = topics
        self.dictionary = dictionary
        self.codec = codec
        self.archive = BatchFolder(spark, archive, TRADE.spark_schema, AVRO_FORMAT)
        self.rejected = KeyedTable(spark, root, REJECTED_TRADES)

    def write_batch(self, df: DataFrame, batch_id: str) -> None:
        with cached(unpack_frames(repartition_if_small(df))) as unpacked_df:
            trades_df = filter_subscribed_trades(unpacked_df, self.dictionary.symbols())
            run_concurrently(
                df.sparkSession,
                lambda: self.topics.publish(
                    self.codec.encode(trades_df, TRADE), TRADE.topic, batch_id
                ),
                lambda: self.archive.append(
                    trades_df.select(*TRADE.columns),
                    batch_id,
                    avroSchema=TRADE.avro_schema,
                ),
                lambda: self.rejected.upsert(
                    filter_invalid_records(unpacked_df).fillna(
                        WHOLE_FRAME_INDEX, "item"
                    )
                ),
            )


def run_trade_producer(
    spark: SparkSession,
    dictionary: TickerDictionary,
    codec: Codec,
    *,
    feed: str,
    topics: str,
    archive: str,
    root: str,
    live: bool = False,
) -> TradeProducer:
    """Publish the trades in ``feed`` to ``topics`` and ``archive``, resuming from the checkpoint under ``root``."""
    producer = TradeProducer(
        spark, root, open_topics(spark, topics), archive, dictionary, codec
    )
    producer.run(
        stream_table(spark, feed, SCHEMAS["trade_feed"]),
        f"{root}/progress/publish-trades",
        live,
    )
    return producer
