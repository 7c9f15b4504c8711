"""Reference record encoders that serialize one value at a time. The Avro encoder follows the specification directly."""

import json
import struct

from tapetalk.codecs.records import RecordType


def avro_long(number: int) -> bytes:
    zigzag = 2 * number if number >= 0 else -2 * number - 1
    encoded = b""
    while zigzag > 127:
        zigzag, encoded = zigzag >> 7, encoded + bytes([zigzag & 127 | 128])
    return encoded + bytes([zigzag])


def avro_string(text: str) -> bytes:
    return avro_long(len(text.encode())) + text.encode()


def avro_code(code: str | None) -> bytes:
    return avro_long(0) if code is None else avro_long(1) + avro_string(code)


def avro_codes(codes: list[str | None] | None) -> bytes:
    if codes is None:
        return avro_long(1)
    block = avro_long(len(codes)) + b"".join(map(avro_code, codes)) if codes else b""
    return avro_long(0) + block + avro_long(0)


AVRO_WRITERS = {
    "int": avro_long,
    "long": avro_long,
    "float": struct.Struct("<f").pack,
    "double": struct.Struct("<d").pack,
    "string": avro_string,
    "codes": avro_codes,
}


def encode_avro(row: dict, record_type: RecordType) -> bytes:
    return b"".join(
        AVRO_WRITERS[field_type](row[column])
        for column, field_type in record_type.columns.items()
    )


def to_wire_fields(row: dict, record_type: RecordType) -> dict:
    return {field: row[field.lower()] for field in record_type.fields}


def encode_json(row: dict, record_type: RecordType) -> bytes:
    return json.dumps(to_wire_fields(row, record_type), ensure_ascii=False).encode()


def is_complete(row: dict, record_type: RecordType) -> bool:
    return all(
        row[column] is not None for column in record_type.columns if column != "c"
    )
