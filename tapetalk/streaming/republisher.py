"""Republish stored records as keyed messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapetalk.codecs.messages import Codec
from tapetalk.codecs.records import RecordType
from tapetalk.session import run_concurrently
from tapetalk.sources.tables import DELIVERY_SCHEMA
from tapetalk.sources.topics import Topics
from tapetalk.storage.batch_folder import BatchFolder
from tapetalk.streaming.job import StreamJob


class RecordPublisher(StreamJob):
    """Publishes the rows of a record table. Rows with a missing field are written to ``incomplete_<record>s``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        topics: Topics,
        record: RecordType,
        codec: Codec,
    ):
        self.topics = topics
        self.record = record
        self.codec = codec
        self.rejected = BatchFolder(
            spark,
            f"{root}/incomplete_{record.name}s",
            f"{DELIVERY_SCHEMA}, {record.spark_schema}",
        )

    def write_batch(self, df: DataFrame, batch_id: str) -> None:
        complete_df = df.filter(self.record.is_complete).withColumn("item", F.lit(0))
        run_concurrently(
            df.sparkSession,
            lambda: self.topics.publish(
                self.codec.encode(complete_df, self.record), self.record.topic, batch_id
            ),
            lambda: self.rejected.append(
                df.filter(f"NOT ({self.record.is_complete})"), batch_id
            ),
        )
