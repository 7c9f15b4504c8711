"""Codec for headerless Avro records.

``to_avro`` and ``from_avro`` need a package that Spark does not ship, and ``from_avro`` accepts
trailing bytes and invalid UTF-8. Records are instead serialized and parsed in vectorized Arrow UDFs.
"""

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapetalk.codecs import avro_batches
from tapetalk.codecs.messages import Codec, envelope_error, is_topic, per_topic
from tapetalk.codecs.records import CODES, RECORD_TYPES, SPARK_TYPES, RecordType

# Pickle the module by value so the library does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(avro_batches)


class AvroCodec(Codec):
    """Codec for messages holding exactly one Avro binary record, with no header or trailing bytes."""

    def value(self, record: RecordType) -> Column:
        field_types = list(record.columns.values())

        def write_avro(*columns: pa.Array) -> pa.Array:
            return avro_batches.write_records(columns, field_types)

        typed_columns = (
            F.col(column).cast(SPARK_TYPES[field_type])
            for column, field_type in record.columns.items()
        )
        return F.arrow_udf(write_avro, "binary")(*typed_columns)

    def decode(self, messages: DataFrame) -> DataFrame:
        record_types = RECORD_TYPES.values()
        return messages.withColumns(
            {
                _raw_column_name(record): _decode_raw_record(record)
                for record in record_types
            }
        ).select(
            *messages.columns,
            envelope_error()
            .when(~per_topic(_is_valid_record), "malformed")
            .alias("reason"),
            *(
                F.when(is_topic(record), _to_typed_record(record)).alias(record.name)
                for record in record_types
            ),
        )


def _raw_column_name(record: RecordType) -> str:
    return f"raw_{record.name}"


def _decode_raw_record(record: RecordType) -> Column:
    """Decode the topic's messages into a struct of its columns and an ``ok`` flag, leaving strings as binary."""
    columns = record.columns
    fields = (
        f"{column} {SPARK_TYPES[field_type].replace('string', 'binary')}"
        for column, field_type in columns.items()
    )

    def read_avro(values: pa.Array) -> pa.Array:
        return avro_batches.read_records(values, columns)

    return F.arrow_udf(read_avro, f"{', '.join(fields)}, ok boolean")(
        F.when(is_topic(record), F.col("msg_value"))
    )


def _field_sql(record: RecordType, column: str) -> str:
    return f"cast({_raw_column_name(record)}.{column} AS {SPARK_TYPES[record.columns[column]]})"


def _is_valid_record(record: RecordType) -> Column:
    string_exprs = (
        _field_sql(record, column)
        for column, field_type in record.columns.items()
        if field_type in ("string", CODES)
    )
    return F.expr(
        f"{_raw_column_name(record)}.ok AND is_valid_utf8(concat_ws(' ', {', '.join(string_exprs)}))"
    )


def _to_typed_record(record: RecordType) -> Column:
    return F.expr(
        f"struct({', '.join(f'{_field_sql(record, column)} AS {column}' for column in record.columns)})"
    )
