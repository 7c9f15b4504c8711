"""Tests for the wire format codecs. The malformed messages are synthetic."""

import json
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapetalk.codecs.avro_batches import read_records, write_records
from tapetalk.codecs.avro_format import AvroCodec
from tapetalk.codecs.frames import unpack_frames
from tapetalk.codecs.json_format import JsonCodec
from tapetalk.codecs.records import RECORD_TYPES, TRADE
from tapetalk.plans.ingestion import encode_avro_messages, process_avro_topics
from tapetalk.plans.statements import get_query_sql
from tapetalk.sources.topics import KafkaTopics, from_kafka, open_topics, to_kafka
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.market import TABLES, at, make_df
from tests.support.wire import (
    encode_avro,
    avro_code,
    avro_long,
    avro_string,
    is_complete,
)

GOOD = '{"c": null, "p": 1.5, "s": "A", "t": 7, "v": 2}'
JSON_REJECTION_REASONS = {
    GOOD: None,
    f" {GOOD}\n": None,
    GOOD.replace('"c": null', '"extra": {"p": []}'): None,
    GOOD.replace("null", '["1", null]'): None,
    GOOD.replace("1.5", "15e-1"): None,
    GOOD.replace('"c": null', '"p": "first of two"'): None,
    GOOD.replace("}", ', "p": "last of two"}'): "bad_field",
    GOOD.replace("null", "[1]"): "bad_field",
    GOOD.replace("1.5", '"1.5"'): "bad_field",
    GOOD.replace("1.5", "true"): "bad_field",
    GOOD.replace("1.5", "1e999"): "bad_field",
    GOOD.replace('"A"', "5"): "bad_field",
    GOOD.replace('"s"', '"S"'): "bad_field",
    GOOD.replace("7", "7.0"): "bad_field",
    GOOD.replace("7", str(2**63)): "bad_field",
    GOOD.replace("7", str(2**63 - 1)): "bad_time",
    GOOD.replace("1.5", "NaN"): "malformed",
    GOOD.replace('"', "'"): "malformed",
    GOOD[:-1]: "malformed",
    GOOD + GOOD: "malformed",
    f"{GOOD},{GOOD}": "malformed",
    f"{GOOD}]": "malformed",
    f"[{GOOD}]": "malformed",
    "null": "malformed",
    "stockprices": "malformed",
    "": "malformed",
}

TRADE_STRATEGY = st.fixed_dictionaries(
    {
        "c": st.none() | st.lists(st.none() | st.text(max_size=3), max_size=70),
        "p": st.floats(allow_nan=False),
        "s": st.text(max_size=80),
        "t": st.integers(-(2**63), 2**63 - 1),
        "v": st.floats(allow_nan=False),
    }
)
TRADE_TYPES = {
    "c": pa.list_(pa.string()),
    "p": pa.float64(),
    "s": pa.string(),
    "t": pa.int64(),
    "v": pa.float64(),
}


def decode_messages(spark, codec, values):
    messages_df = make_df(
        spark,
        [(TRADE.topic, value) for value in values],
        "topic string, msg_value binary",
    )
    return {row.msg_value: row for row in codec.decode_for_store(messages_df).collect()}


def test_json_requires_single_object_matching_schema(spark):
    expected = {
        text.encode(): reason for text, reason in JSON_REJECTION_REASONS.items()
    }
    expected |= {None: "null_value", GOOD.encode().replace(b"A", b"\xff"): "malformed"}
    assert {
        value: row.reason
        for value, row in decode_messages(spark, JsonCodec(), expected).items()
    } == expected


def test_avro_requires_exactly_one_record(spark):
    valid = encode_avro({"c": None, "p": 1.5, "s": "Z", "t": 7, "v": 2.0}, TRADE)
    malformed = [valid[:size] for size in range(len(valid))]
    malformed += [
        valid + b"\0",
        valid.replace(b"Z", b"\xff"),
        avro_long(2) + valid[1:],
        b"\xff" * 40,
    ]
    malformed += [
        avro_long(0) + avro_long(2**40) + valid[1:],
        valid.replace(avro_string("Z"), avro_long(-1)),
    ]
    reasons = {
        value: row.reason
        for value, row in decode_messages(
            spark, AvroCodec(), [valid, *malformed]
        ).items()
    }
    assert reasons == dict.fromkeys(malformed, "malformed") | {valid: None}


def test_avro_decodes_multi_block_arrays(spark):
    sized_block = avro_long(-1) + avro_long(len(avro_code("b"))) + avro_code("b")
    codes = (
        avro_long(0)
        + avro_long(2)
        + avro_code("a")
        + avro_code(None)
        + sized_block
        + avro_long(0)
    )
    value = (
        codes
        + struct.pack("<d", 1.5)
        + avro_string("A")
        + avro_long(7)
        + struct.pack("<d", 2)
    )
    assert tuple(decode_messages(spark, AvroCodec(), [value])[value].trade) == (
        ["a", None, "b"],
        1.5,
        "A",
        7,
        2.0,
    )


@settings(deadline=None, database=None)
@given(st.lists(TRADE_STRATEGY, min_size=1, max_size=6))
def test_avro_batch_codec_matches_specification(trades):
    columns = [
        pa.array([trade[name] for trade in trades], arrow_type)
        for name, arrow_type in TRADE_TYPES.items()
    ]
    encoded = write_records(columns, list(TRADE.columns.values()))
    assert encoded.to_pylist() == [encode_avro(trade, TRADE) for trade in trades]
    decoded = read_records(encoded, TRADE.columns).cast(
        pa.struct(TRADE_TYPES | {"ok": pa.bool_()})
    )
    assert decoded.to_pylist() == [trade | {"ok": True} for trade in trades]


@settings(deadline=None, database=None)
@given(st.binary(max_size=40), TRADE_STRATEGY)
def test_arbitrary_bytes_do_not_corrupt_next_message(random_bytes, trade):
    record = read_records(
        pa.array([random_bytes, encode_avro(trade, TRADE)]), TRADE.columns
    )[1].as_py()
    assert (
        record
        == read_records(pa.array([encode_avro(trade, TRADE)]), TRADE.columns)[0].as_py()
    )


@pytest.mark.parametrize("codec", [AvroCodec(), JsonCodec()], ids=["avro", "json"])
@pytest.mark.parametrize("topic", RECORD_TYPES)
def test_round_trip_preserves_records(market, codec, topic):
    record_type = RECORD_TYPES[topic]
    records_df = (
        market.table(f"{record_type.name}_records")
        .filter(record_type.is_complete)
        .select(*record_type.columns)
    )
    decoded_df = codec.decode(
        codec.encode(records_df, record_type).select("topic", "msg_value")
    )
    assert_same_rows(
        decoded_df.filter("reason IS NULL").select(f"{record_type.name}.*"), records_df
    )


def test_republished_records_match_reference_encoding(spark, market_dir):
    expected = [
        (
            topic,
            row["seq"],
            row[record_type.key].encode(),
            encode_avro(row, record_type),
        )
        for topic, record_type in RECORD_TYPES.items()
        for row in TABLES[f"{record_type.name}_records"]
        if is_complete(row, record_type)
    ]
    assert_same_rows(encode_avro_messages(spark, market_dir), expected)


def test_avro_and_json_logs_produce_same_tables(spark, market_dir):
    assert_matches_sql(
        process_avro_topics(spark, market_dir),
        get_query_sql("process_topics"),
        market_dir,
    )


def test_invalid_element_does_not_invalidate_frame(spark):
    payload = (
        f'{{"type": "trade", "data": [{GOOD}, 5, {json.dumps(GOOD)}, null, {GOOD}]}}'
    )
    unpacked_df = unpack_frames(make_df(spark, [(1, at(0), payload)], "trade_feed"))
    invalid_items = [(item, "invalid_trade") for item in (1, 2, 3)]
    assert_same_rows(
        unpacked_df.select("item", "reason"), [(0, None), *invalid_items, (4, None)]
    )


def test_kafka_reads_all_topics_in_one_subscription(spark):
    topics = open_topics(spark, "kafka://one:9092,two:9092")
    assert isinstance(topics, KafkaTopics)
    assert topics.read_options["kafka.bootstrap.servers"] == "one:9092,two:9092"
    assert topics.read_options["subscribe"].split(",") == list(RECORD_TYPES)
    assert (
        topics.read_options["startingOffsets"],
        topics.read_options["failOnDataLoss"],
    ) == ("latest", "false")


def test_messages_map_to_and_from_kafka_connector_schema(market):
    log_df = market.table("avro_log")
    kafka_df = to_kafka(
        log_df.withColumnsRenamed({"msg_partition": "seq", "msg_offset": "item"})
    )
    assert kafka_df.dtypes == [
        ("topic", "string"),
        ("key", "binary"),
        ("value", "binary"),
    ]
    assert_same_rows(
        from_kafka(
            log_df.toDF("topic", "partition", "offset", "timestamp", "key", "value")
        ),
        log_df,
    )
