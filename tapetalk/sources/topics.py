"""Topics between the producers and the processor, backed by Kafka or, without a broker, by directories."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession

from tapetalk.codecs.records import RECORD_TYPES
from tapetalk.sources.tables import LOG_SCHEMA, get_max_batch_bytes, stream_table
from tapetalk.storage.batch_folder import BatchFolder

KAFKA_SCHEME = "kafka://"
BATCH_MESSAGES_PER_CORE = 1_000_000

PUBLISHED_COLUMNS = {
    "topic": "string",
    "seq": "bigint",
    "item": "int",
    "received_at": "timestamp",
    "msg_key": "binary",
    "msg_value": "binary",
}
PUBLISHED_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in PUBLISHED_COLUMNS.items()
)


class Topics(ABC):
    """Interface for publishing and consuming keyed messages."""

    @abstractmethod
    def publish(self, messages: DataFrame, topic: str, batch_id: str) -> None:
        """Publish a batch of messages to a topic. ``messages`` must include ``PUBLISHED_COLUMNS``."""

    @abstractmethod
    def stream(self) -> DataFrame:
        """Read all topics as one stream of ``topic, msg_partition, msg_offset, received_at, msg_key, msg_value``."""


class FolderTopics(Topics):
    """Topics stored as one directory each. Publishing is idempotent per batch and preserves source order."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root = spark, root

    def publish(self, messages: DataFrame, topic: str, batch_id: str) -> None:
        self._folder(topic).append(messages.select(*PUBLISHED_COLUMNS), batch_id)

    def stream(self) -> DataFrame:
        reader = self._spark.readStream.schema(PUBLISHED_SCHEMA).option(
            "maxBytesPerTrigger", get_max_batch_bytes(self._spark)
        )
        return _to_log_rows(reader.parquet(f"{self._root}/*/batch-*"))

    def read(self, topic: str) -> DataFrame:
        """Read a topic's current messages, with the same columns as :meth:`stream`."""
        return _to_log_rows(self._folder(topic).read())

    def _folder(self, topic: str) -> BatchFolder:
        return BatchFolder(self._spark, f"{self._root}/{topic}", PUBLISHED_SCHEMA)


class KafkaTopics(Topics):
    """Kafka-backed topics; requires the ``spark-sql-kafka`` package.

    Delivery is at-least-once: a retried batch is resent and deduplicated by the processor's upserts.
    ``starting_offsets`` applies only on the first start, and missing offsets do not fail the stream.
    """

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        starting_offsets: str = "latest",
    ):
        cores = spark.sparkContext.defaultParallelism
        self._spark = spark
        self._connection = {"kafka.bootstrap.servers": bootstrap_servers}
        self.read_options = self._connection | {
            "subscribe": ",".join(RECORD_TYPES),
            "startingOffsets": starting_offsets,
            "failOnDataLoss": "false",
            "minPartitions": str(cores),
            "maxOffsetsPerTrigger": str(cores * BATCH_MESSAGES_PER_CORE),
        }

    def publish(self, messages: DataFrame, topic: str, batch_id: str) -> None:
        to_kafka(messages).write.format("kafka").options(**self._connection).save()

    def stream(self) -> DataFrame:
        return from_kafka(
            self._spark.readStream.format("kafka").options(**self.read_options).load()
        )


def open_topics(
    spark: SparkSession, location: str, starting_offsets: str = "latest"
) -> Topics:
    """Open Kafka topics for a ``kafka://host:port,host:port`` location, or directory-backed topics otherwise."""
    if location.startswith(KAFKA_SCHEME):
        return KafkaTopics(spark, location.removeprefix(KAFKA_SCHEME), starting_offsets)
    return FolderTopics(spark, location)


def stream_messages(
    spark: SparkSession,
    location: str,
    starting_offsets: str = "latest",
    in_order: bool = False,
) -> DataFrame:
    """Stream all messages from a captured log if ``location`` ends in ``.parquet``, or from topics otherwise."""
    if location.rstrip("/").endswith(".parquet"):
        return stream_table(spark, location, LOG_SCHEMA, in_order)
    return open_topics(spark, location, starting_offsets).stream()


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to Spark's Kafka sink schema, sorted by delivery order within each partition."""
    sorted_df = messages.sortWithinPartitions("received_at", "seq", "item")
    return sorted_df.selectExpr("topic", "msg_key AS key", "msg_value AS value")


def from_kafka(df: DataFrame) -> DataFrame:
    """Map Spark's Kafka source columns to the log schema."""
    return df.selectExpr(
        "topic",
        "partition AS msg_partition",
        "offset AS msg_offset",
        "timestamp AS received_at",
        "key AS msg_key",
        "value AS msg_value",
    )


def _to_log_rows(messages: DataFrame) -> DataFrame:
    """Treat each frame or poll as a log partition, and each message's position in it as the offset."""
    return messages.withColumnsRenamed({"seq": "msg_partition", "item": "msg_offset"})
