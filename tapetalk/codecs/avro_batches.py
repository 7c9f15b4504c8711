"""Vectorized Avro encoding and decoding of Arrow batches, one field at a time. Runs inside Spark tasks."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

FLOAT_LAYOUTS = {"float": "<f4", "double": "<f8"}


def _split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` into a binary array at the given ``offsets``, without copying it."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _constant(value: bytes) -> pa.Scalar:
    return pa.scalar(value, pa.large_binary())


def _concat_bytes(*parts: pa.Array | pa.Scalar) -> pa.Array:
    return pc.binary_join_element_wise(*parts, _constant(b""))


def _encode_varints(numbers: pa.Array) -> pa.Array:
    """Encode integers as minimal-length zigzag varints, with seven data bits per byte."""
    signed = numbers.fill_null(0).to_numpy().astype(np.int64)
    zigzag = ((signed << 1) ^ (signed >> 63)).view(np.uint64)
    shifted = zigzag[:, None] >> np.arange(
        0, int(zigzag.max(initial=1)).bit_length(), 7, dtype=np.uint64
    )
    byte_mask = (shifted > 0) | (np.arange(shifted.shape[1]) == 0)
    varint_bytes = np.where(shifted > 127, shifted | 128, shifted).astype(np.uint8)
    return _split_bytes(
        varint_bytes[byte_mask], np.r_[0, byte_mask.sum(axis=1).cumsum()]
    )


def _encode_column(values: pa.Array, kind: str) -> pa.Array:
    if kind in FLOAT_LAYOUTS:
        numbers = values.to_numpy(zero_copy_only=False).astype(FLOAT_LAYOUTS[kind])
        return _split_bytes(
            numbers.view(np.uint8), np.arange(len(values) + 1) * numbers.itemsize
        )
    if kind == "string":
        return _concat_bytes(
            _encode_varints(pc.binary_length(values)), values.cast(pa.large_binary())
        )
    if kind != "codes":
        return _encode_varints(values)
    varint_zero = _constant(b"\0")
    varint_one = _constant(b"\2")
    counts = values.value_lengths().fill_null(0)
    items = _concat_bytes(
        varint_one, _encode_column(values.flatten(), "string")
    ).fill_null(varint_zero)
    lists = pc.binary_join(
        pa.LargeListArray.from_arrays(np.r_[0, counts.to_numpy().cumsum()], items),
        _constant(b""),
    )
    block = pc.if_else(
        pc.greater(counts, 0),
        _concat_bytes(_encode_varints(counts), lists),
        _constant(b""),
    )
    return pc.if_else(
        values.is_null(), varint_one, _concat_bytes(varint_zero, block, varint_zero)
    )


def write_records(columns: Sequence[pa.Array], field_types: Sequence[str]) -> pa.Array:
    """Encode each row of ``columns`` as one Avro record."""
    return _concat_bytes(*map(_encode_column, columns, field_types))


class BatchCursor:
    """Tracks a read offset for each message. Once a message is found to be malformed, its ``ok`` flag stays false."""

    def __init__(self, values: pa.Array):
        values = values.fill_null(b"").cast(pa.large_binary())
        _, offsets, data = values.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            values.offset : values.offset + len(values) + 1
        ]
        self.data = np.frombuffer(
            data if data is not None and data.size else b"\0", np.uint8
        )
        self.at, self.end = bounds[:-1].copy(), bounds[1:]
        self.ok = self.at < self.end
        self.everyone = np.arange(len(values))

    def take(
        self, rows: np.ndarray, size: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance the given rows by ``size`` bytes and return the start and stop offsets."""
        start = self.at[rows]
        self.ok[rows] &= (size >= 0) & (size <= self.end[rows] - start)
        self.at[rows] += np.where(self.ok[rows], size, 0)
        return start, self.at[rows]

    def integer(self, rows: np.ndarray, max_bits: int = 64) -> np.ndarray:
        """Read a zigzag varint of at most ``max_bits`` bits from each of the given rows."""
        zigzag = np.zeros(len(rows), np.uint64)
        pending = np.flatnonzero(self.ok[rows])
        for shift in range(0, max_bits, 7):
            if not len(pending):
                break
            active_rows = rows[pending]
            byte = self.data.take(self.take(active_rows, 1)[0], mode="clip")
            if max_bits - shift < 7:
                self.ok[active_rows] &= byte < 1 << (max_bits - shift)
            zigzag[pending] |= (byte & 127).astype(np.uint64) << np.uint64(shift)
            pending = pending[(byte > 127) & self.ok[active_rows]]
        return (zigzag >> np.uint64(1)).astype(np.int64) ^ -(
            zigzag & np.uint64(1)
        ).astype(np.int64)

    def branch(self, rows: np.ndarray) -> np.ndarray:
        """Read and validate the branch index of a two-type union."""
        index = self.integer(rows)
        self.ok[rows] &= (index == 0) | (index == 1)
        return index

    def floating(self, dtype: str) -> pa.Array:
        """Read a little-endian floating-point number from each message."""
        width = np.dtype(dtype).itemsize
        start, _ = self.take(self.everyone, width)
        return pa.array(
            self.data.take(start[:, None] + np.arange(width), mode="clip")
            .view(dtype)
            .ravel()
        )

    def spans(
        self, start: np.ndarray, stop: np.ndarray, is_null: np.ndarray | None = None
    ) -> pa.Array:
        """Extract ascending byte ranges by splitting the buffer and taking every second segment to skip the gaps."""
        segments = _split_bytes(
            self.data, np.r_[0, np.column_stack([start, stop]).ravel()]
        )
        return segments.take(pa.array(np.arange(1, len(segments), 2), mask=is_null))

    def codes(self) -> pa.Array:
        """Read a nullable array of nullable strings across any number of blocks, one item per array per iteration."""
        is_null = self.branch(self.everyone) != 0
        rows = np.flatnonzero(~is_null)
        remaining_in_block = np.zeros(len(is_null), np.int64)
        items = [np.empty((4, 0), np.int64)]
        while len(rows):
            new_block_rows = rows[remaining_in_block[rows] == 0]
            count = self.integer(new_block_rows)
            self.integer(new_block_rows[count < 0])
            remaining_in_block[new_block_rows] = np.abs(count)
            rows = rows[(remaining_in_block[rows] != 0) & self.ok[rows]]
            remaining_in_block[rows] -= 1
            is_string = self.branch(rows) == 1
            size = np.zeros(len(rows), np.int64)
            size[is_string] = self.integer(rows[is_string])
            items.append(np.stack([rows, *self.take(rows, size), is_string]))
        all_items = np.hstack(items)
        row_indices, start, stop, is_string = all_items[
            :, np.argsort(all_items[0], kind="stable")
        ]
        offsets = np.searchsorted(row_indices, np.arange(len(is_null) + 1)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            offsets, self.spans(start, stop, is_string == 0), mask=pa.array(is_null)
        )


def read_records(values: pa.Array, columns: dict[str, str]) -> pa.StructArray:
    """Decode ``columns`` (name to type) from each message, setting ``ok`` if it holds exactly one valid record."""
    cursor = BatchCursor(values)
    all_rows = cursor.everyone
    readers = {
        "int": lambda: pa.array(cursor.integer(all_rows, 32).astype(np.int32)),
        "long": lambda: pa.array(cursor.integer(all_rows)),
        "float": lambda: cursor.floating(FLOAT_LAYOUTS["float"]),
        "double": lambda: cursor.floating(FLOAT_LAYOUTS["double"]),
        "string": lambda: cursor.spans(
            *cursor.take(all_rows, cursor.integer(all_rows))
        ),
        "codes": cursor.codes,
    }
    arrays = [readers[kind]() for kind in columns.values()]
    return pa.StructArray.from_arrays(
        [*arrays, pa.array(cursor.ok & (cursor.at == cursor.end))], [*columns, "ok"]
    )
