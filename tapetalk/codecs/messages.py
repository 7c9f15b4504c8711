"""Codec interface and helpers for messages, which have a topic, partition, offset, key and encoded record."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapetalk.codecs.records import RECORD_TYPES, RecordType
from tapetalk.functions.time import is_in_timestamp_range

MESSAGE_ID = ("topic", "msg_partition", "msg_offset")
# Rejection reason for an otherwise valid trade whose timestamp is outside the storable range.
BAD_TIME = "bad_time"


class Codec(ABC):
    """A wire format for the records of all topics."""

    @abstractmethod
    def value(self, record: RecordType) -> Column:
        """Serialize the columns of a complete record to bytes."""

    @abstractmethod
    def decode(self, messages: DataFrame) -> DataFrame:
        """Add ``reason`` (null for a valid message) and the ``trade``, ``submission`` and ``comment`` structs."""

    def encode(self, df: DataFrame, record: RecordType) -> DataFrame:
        """Add ``topic``, ``msg_key`` and ``msg_value`` to complete records."""
        key = F.col(record.key).cast("binary")
        return df.withColumns(
            {
                "topic": F.lit(record.topic),
                "msg_key": key,
                "msg_value": self.value(record),
            }
        )

    def decode_for_store(self, messages: DataFrame) -> DataFrame:
        """Decode the messages and flag trades with out-of-range timestamps as ``bad_time``."""
        timestamp_error = F.when(~is_in_timestamp_range("trade.t"), BAD_TIME)
        return self.decode(messages).withColumn(
            "reason", F.coalesce("reason", timestamp_error)
        )


def is_topic(record: RecordType) -> Column:
    """Check whether a message is on the record type's topic."""
    return F.col("topic") == record.topic


def is_known_topic() -> Column:
    """Check whether a message is on one of the topics in ``RECORD_TYPES``."""
    return F.col("topic").isin(*RECORD_TYPES)


def per_topic(build_expr: Callable[[RecordType], Column]) -> Column:
    """Select the expression built for each message's record type, or null for an unknown topic."""
    return F.coalesce(
        *(
            F.when(is_topic(record), build_expr(record))
            for record in RECORD_TYPES.values()
        )
    )


def envelope_error() -> Column:
    """Return the format-independent rejection reasons as a ``when`` chain that codecs can extend."""
    return F.when(~is_known_topic(), "unknown_topic").when(
        F.isnull("msg_value"), "null_value"
    )


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate redelivered messages by topic, partition and offset."""
    return messages.dropDuplicates(["msg_offset", "msg_partition", "topic"])


def get_valid_records(decoded_df: DataFrame, record: RecordType) -> DataFrame:
    """Return one topic's valid records with their arrival time, source partition and offset."""
    return decoded_df.filter(is_topic(record) & F.isnull("reason")).selectExpr(
        "received_at",
        "bigint(msg_partition) AS source_part",
        "bigint(msg_offset) AS source_offset",
        f"{record.name}.*",
    )
