"""Message log audits: partition summaries, offset gaps, message outcomes and schema drift."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapetalk.codecs.json_format import decode_value_text, with_json_object
from tapetalk.codecs.messages import (
    MESSAGE_ID,
    Codec,
    deduplicate_messages,
    is_known_topic,
    per_topic,
    get_valid_records,
)
from tapetalk.codecs.records import COMMENT, SUBMISSION, TRADE
from tapetalk.functions.time import utc_day
from tapetalk.operators.delivery import POSITION_COLUMNS
from tapetalk.operators.ordered import running_max, with_running_aggregates
from tapetalk.operators.posts import (
    SUBMISSION_TEXT_COLUMNS,
    explode_tickers,
    deduplicate_post_writes,
    with_thread_tickers,
)
from tapetalk.operators.tickers import TickerDictionary
from tapetalk.operators.trades import build_price_rows
from tapetalk.workspace import materialize

OFFSET_BUCKET_BITS = 18
PARTITION_KEY = ("topic", "msg_partition")


def topic_inventory(log: DataFrame) -> DataFrame:
    """Summarize deliveries, distinct messages, offset range, bytes and null keys per topic partition."""
    messages = log.groupBy(*MESSAGE_ID).agg(
        F.count("*").alias("deliveries"),
        F.max(F.zeroifnull(F.length("msg_value"))).alias("value_bytes"),
        F.every(F.isnull("msg_key")).alias("null_key"),
        F.max("received_at").alias("received_at"),
    )
    return messages.groupBy(*PARTITION_KEY).agg(
        F.sum("deliveries").alias("deliveries"),
        F.count("*").alias("messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.sum("value_bytes").alias("value_bytes"),
        F.count_if("null_key").alias("null_keys"),
        F.max("received_at").alias("last_received"),
    )


def find_offset_gaps(log: DataFrame) -> DataFrame:
    """Find missing offset ranges in each topic partition, with the arrival times before and after each gap.

    Partitions are bucketed by offset range, which bounds the size of each slice without sampling.
    """
    offsets = log.select(*MESSAGE_ID, "received_at").distinct()
    bucketed = offsets.withColumn(
        "slice", F.shiftright("msg_offset", OFFSET_BUCKET_BITS)
    )
    previous_message = running_max(F.struct("msg_offset", "received_at"))
    return (
        with_running_aggregates(
            bucketed, PARTITION_KEY, ["msg_offset"], {"before": previous_message}
        )
        .filter("before.msg_offset + 1 < msg_offset")
        .selectExpr(
            *PARTITION_KEY,
            "before.msg_offset + 1 AS first_missing",
            "msg_offset - 1 AS last_missing",
            "msg_offset - 1 - before.msg_offset AS missing",
            "before.received_at AS before_at",
            "received_at AS after_at",
        )
    )


def message_accounting(
    log: DataFrame, codec: Codec, dictionary: TickerDictionary
) -> DataFrame:
    """Count messages by topic, day and outcome: ``rejected``, ``no_ticker``, ``overwritten`` or ``stored``.

    Each message emits a status marker, plus a marker for each of its rows retained after deduplication. A valid
    trade whose time is outside the timestamp range produces no rows, so it counts as overwritten.
    """

    def build_markers(df: DataFrame, topic: str, marker: str) -> DataFrame:
        return df.withColumnRenamed("written_at", "received_at").select(
            F.lit(topic), *POSITION_COLUMNS, "received_at", F.lit(marker)
        )

    def has_marker(marker: str) -> Column:
        return F.bool_or(F.col("mark") == marker)

    decoded = materialize(
        codec.decode(deduplicate_messages(log)).drop("msg_key", "msg_value")
    )
    marker_dfs = [
        decoded.selectExpr(
            *MESSAGE_ID, "received_at", "nvl2(reason, 'rejected', 'valid') AS mark"
        ),
        build_markers(
            build_price_rows(get_valid_records(decoded, TRADE)), TRADE.topic, "stored"
        ),
    ]
    for topic, posts in (
        (
            SUBMISSION.topic,
            dictionary.with_tickers(
                get_valid_records(decoded, SUBMISSION), SUBMISSION_TEXT_COLUMNS
            ),
        ),
        (
            COMMENT.topic,
            with_thread_tickers(get_valid_records(decoded, COMMENT), dictionary),
        ),
    ):
        tagged = materialize(
            posts.select(
                *POSITION_COLUMNS,
                "received_at",
                "created_utc",
                "id",
                "submission_tickers",
            )
        )
        marker_dfs.append(
            build_markers(
                tagged.filter(F.size("submission_tickers") == 0), topic, "no_ticker"
            )
        )
        marker_dfs.append(
            build_markers(
                deduplicate_post_writes(explode_tickers(tagged)), topic, "stored"
            )
        )
    outcome = (
        F.when(has_marker("rejected"), "rejected")
        .when(has_marker("no_ticker"), "no_ticker")
        .when(has_marker("stored"), "stored")
    )
    return (
        reduce(DataFrame.union, marker_dfs)
        .groupBy(*MESSAGE_ID, "received_at")
        .agg(
            outcome.otherwise("overwritten").alias("outcome"),
            F.count_if(F.col("mark") == "stored").alias("won"),
        )
        .groupBy("topic", utc_day("received_at").alias("day"), "outcome")
        .agg(F.count("*").alias("messages"), F.sum("won").alias("stored_rows"))
    )


def detect_schema_drift(log: DataFrame) -> DataFrame:
    """Profile each topic's JSON fields: whether declared, present/null/absent counts and first-seen time.

    Messages are pre-aggregated by ``shape`` (ordered field names and null flags), which has low cardinality.
    """
    shape = F.transform(
        F.map_entries("object"),
        lambda entry: F.struct(
            entry["key"].alias("field"), entry["value"].isNull().alias("is_null")
        ),
    )
    shape_counts = materialize(
        with_json_object(
            deduplicate_messages(log.filter(is_known_topic())),
            decode_value_text(),
            "map<string, string>",
            "object",
        )
        .filter("object IS NOT NULL")
        .groupBy("topic", shape.alias("shape"))
        .agg(F.count("*").alias("messages"), F.min("received_at").alias("first_seen"))
        .withColumn("shape_id", F.sha2(F.to_json("shape"), 256))
    )
    totals = F.broadcast(
        shape_counts.groupBy("topic").agg(F.sum("messages").alias("total"))
    )
    # The parsed map retains duplicate keys, so use the last occurrence of each.
    return (
        shape_counts.select(
            "topic",
            "shape_id",
            "messages",
            "first_seen",
            F.posexplode("shape").alias("at", "entry"),
        )
        .groupBy("topic", "shape_id", "messages", "first_seen", "entry.field")
        .agg(F.max_by("entry.is_null", "at").alias("is_null"))
        .groupBy("topic", "field")
        .agg(
            per_topic(lambda record: F.col("field").isin(*record.fields)).alias(
                "declared"
            ),
            F.sum("messages").alias("present"),
            F.expr("sum(if(is_null, messages, 0))").alias("null_values"),
            F.min("first_seen").alias("first_seen"),
        )
        .join(totals, "topic")
        .selectExpr(
            "topic",
            "field",
            "declared",
            "present",
            "null_values",
            "total - present AS absent",
            "first_seen",
        )
    )
