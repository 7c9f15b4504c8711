"""Strict JSON codec that rejects the trailing text and type mismatches Spark's parser accepts.

Fields are parsed as variants, which preserve the JSON type, and then validated individually.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapetalk.codecs.messages import Codec, envelope_error, is_topic, per_topic
from tapetalk.codecs.records import CODES, RECORD_TYPES, SPARK_TYPES, RecordType
from tapetalk.functions.sharing import evaluate_once

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
SENTINEL_FIELD = "_end_of_text"


def decode_value_text() -> Column:
    """Decode the message value as a string, returning null for invalid UTF-8."""
    return F.try_validate_utf8(F.col("msg_value").cast("string"))


def with_json_object(df: DataFrame, text: Column, schema: str, name: str) -> DataFrame:
    """Parse ``text`` with ``schema`` into column ``name``, which is null unless the text is exactly one JSON object.

    To detect trailing content, the text is wrapped in an array and followed by a sentinel containing
    its hash. The sentinel must parse as the second and last element. ``schema`` is a struct from
    :func:`object_schema`, or a map of strings.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped_json = F.concat(
        F.lit("["), text, F.lit(f',{{"{SENTINEL_FIELD}":"'), sentinel, F.lit('"}]')
    )
    parsed_df = df.withColumn(
        "_items",
        evaluate_once(
            F.from_json(wrapped_json, f"array<{schema}>", STRICT_JSON_OPTIONS)
        ),
    )
    is_single_object = (F.size("_items") == 2) & (
        F.get("_items", 1)[SENTINEL_FIELD] == sentinel
    )
    return parsed_df.withColumn(
        name, F.when(is_single_object, F.get("_items", 0))
    ).drop("_items")


def object_schema(fields: dict[str, str]) -> str:
    """Build a struct schema for :func:`with_json_object` from ``fields`` and the sentinel field."""
    return (
        "struct<"
        + ", ".join(
            f"`{name}`: {field_type}"
            for name, field_type in (fields | {SENTINEL_FIELD: "string"}).items()
        )
        + ">"
    )


def variant_schema(record_types: Iterable[RecordType]) -> str:
    """Build a struct schema with every field of the given record types as a variant."""
    return object_schema(
        {field: "variant" for record in record_types for field in record.fields}
    )


def to_typed_record(record: RecordType) -> Column:
    """Cast the variant fields in ``parsed`` to a struct of the record's typed columns."""
    columns = (
        f"try_cast(parsed.{field} AS {SPARK_TYPES[field_type]}) AS {field.lower()}"
        for field, field_type in record.fields.items()
    )
    return F.expr(f"struct({', '.join(columns)})")


def fits_record(record: RecordType) -> Column:
    """Validate each field's JSON type in ``parsed`` and its value range in the ``record.name`` struct."""

    def build_field_predicate(field: str, field_type: str) -> str:
        json_type = f"schema_of_variant(parsed.{field})"
        typed_value = f"{record.name}.{field.lower()}"
        if field_type == CODES:
            return f"coalesce({json_type}, 'VOID') IN ('ARRAY<STRING>', 'ARRAY<VOID>', 'VOID')"
        if field_type == "string":
            return f"{json_type} = 'STRING'"
        if field_type in ("int", "long"):
            return f"{json_type} = 'BIGINT' AND {typed_value} IS NOT NULL"
        return f"{json_type} NOT IN ('STRING', 'BOOLEAN') AND abs({typed_value}) < double('inf')"

    return F.expr(
        " AND ".join(
            f"({build_field_predicate(field, field_type)}) IS TRUE"
            for field, field_type in record.fields.items()
        )
    )


class JsonCodec(Codec):
    """Codec for one UTF-8 JSON object per message. Extra fields are ignored; duplicate keys use the last value."""

    def value(self, record: RecordType) -> Column:
        fields = (
            F.col(field.lower()).cast(SPARK_TYPES[field_type]).alias(field)
            for field, field_type in record.fields.items()
        )
        return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).cast(
            "binary"
        )

    def decode(self, messages: DataFrame) -> DataFrame:
        record_types = RECORD_TYPES.values()
        reason = (
            envelope_error()
            .when(F.isnull("parsed"), "malformed")
            .when(~per_topic(fits_record), "bad_field")
        )
        return (
            with_json_object(
                messages, decode_value_text(), variant_schema(record_types), "parsed"
            )
            .withColumns(
                {
                    record.name: F.when(is_topic(record), to_typed_record(record))
                    for record in record_types
                }
            )
            .withColumn("reason", reason)
            .drop("parsed")
        )
