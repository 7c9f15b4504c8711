"""Exact substring deduplication: remove spans that occur in an earlier document, using a distributed suffix array.

Suffixes are range-partitioned into buckets by their leading bytes, using sampled splitters. Each task sorts
one bucket and compares adjacent suffixes. A splitter may fall among suffixes with the same prefix, which spreads
a very frequent span across tasks. Matches that these buckets cannot resolve locally are resolved across buckets.
"""

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapetalk.llm.corpus import ROW_KEY, Corpus, saved
from tapetalk.llm.kernels.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    hash_uint64,
    zero_pad,
    find_runs,
)
from tapetalk.llm.kernels.suffixes import (
    SUFFIX_DTYPE,
    SuffixBucket,
    WindowLayout,
    pack,
    unpack_suffixes,
)
from tapetalk.operators.distribution import join_lookup

MIN_BYTES = 50
BUCKET_SUFFIXES = 200_000
BUCKETS_PER_PASS = 500_000
SAMPLES_PER_BUCKET = 64
STRETCH_BYTES = 4 << 20

BLOCK_SCHEMA = "bucket int, count long, fields binary, contexts binary"
MATCH_SCHEMA = "place long, variant long, start int, end int, window binary"
RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
SPANS_ARROW_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def remove_repeated_spans(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    bucket_suffixes: int = BUCKET_SUFFIXES,
    buckets_per_pass: int = BUCKETS_PER_PASS,
) -> DataFrame:
    """Return ``doc_id, n_bytes, spans, kept`` for every row, with the removed byte ranges and the remaining bytes.

    A byte is removed if it lies in a ``min_bytes`` window that also occurs in a document with a smaller id.
    Matches are exact, are computed on the original input, and never cross document boundaries. Duplicates
    within a document, or among rows with the same id, are retained, as are null, empty and shorter texts.
    A span boundary may split a multibyte character, so ``kept`` is binary. See ``tapetalk.llm.corpus`` for
    other edge cases.

    The remaining parameters only affect performance. A task holds about ``bucket_suffixes`` suffixes, at roughly
    400 bytes each, and long texts are scanned in chunks. Each pass over the corpus fills at most
    ``buckets_per_pass`` buckets, which limits the number of splitters sent to tasks and the shuffle size.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    corpus = Corpus(docs)
    windows = WindowLayout(min_bytes)
    texts = corpus.rows.select(*ROW_KEY, F.col("text").cast("binary").alias("text"))
    splitters = _sample_splitters(texts, windows, bucket_suffixes)
    matches, *remaining_matches = (
        saved(_find_bucket_matches(texts, windows, bounds))
        for bounds in _iter_pass_bounds(splitters, windows, buckets_per_pass)
    )
    for pass_matches in remaining_matches:
        matches = matches.unionByName(pass_matches)

    unresolved = matches.filter("window IS NOT NULL")
    first_seen = unresolved.groupBy("window").agg(F.min("place").alias("first_place"))
    cross_bucket_matches = (
        join_lookup(unresolved, first_seen, ["window"])
        .filter("place > first_place")
        .select(*matches.columns)
    )
    duplicate_ranges = (
        matches.filter("window IS NULL")
        .unionByName(cross_bucket_matches)
        .groupBy(*ROW_KEY)
        .agg(
            F.collect_list(
                F.shiftleft(F.col("start").cast("bigint"), 32) + F.col("end")
            ).alias("covered")
        )
    )
    # Pre-compressing shrinks the shuffled texts to about 60% of their size under the shuffle codec alone.
    compressed = F.arrow_udf(_compress_texts, "binary")(
        F.col("text").cast("binary")
    ).alias("packed")
    rows = corpus.rows.select(
        "doc_id",
        *ROW_KEY,
        F.octet_length("text").cast("bigint").alias("n_bytes"),
        compressed,
    )
    # A broadcast join would run both Python steps in one task, doubling the Python workers per executor.
    return rows.join(duplicate_ranges.hint("merge"), ROW_KEY, "left").mapInArrow(
        _remove_spans, RESULT_SCHEMA
    )


def _sample_splitters(
    texts: DataFrame, windows: WindowLayout, bucket_suffixes: int
) -> DataFrame:
    """Sample evenly spaced windows and return the sort ``key`` at which each bucket starts."""
    stride = max(bucket_suffixes // SAMPLES_PER_BUCKET, 1)
    first = F.pmod(F.xxhash64(*ROW_KEY), F.lit(stride)).cast("int")
    last = F.length("text") - windows.length
    starts = F.when(first <= last, F.sequence(first, last, F.lit(stride)))
    # Include the byte before each window to detect whether it is the first window of its anchor.
    snippets = F.transform(
        starts,
        lambda start: F.substring(
            "text", start, windows.length + (start > 0).cast("int")
        ),
    )
    sample = texts.select("place", F.posexplode(snippets)).select(
        "col", F.xxhash64("place", "pos")
    )

    def compute_sort_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = get_bytes_and_offsets(batch[0])
            position, _, far = windows.anchors(data, offsets[1:])
            row = np.searchsorted(offsets, position, "right") - 1
            is_new_anchor = position - far + windows.length == offsets[row + 1]
            keys = windows.sort_keys(
                data, position[is_new_anchor], batch[1].to_numpy()[row[is_new_anchor]]
            )
            yield pa.record_batch(
                {
                    "key": to_binary_array(
                        keys.view(np.uint8), keys.itemsize * np.arange(len(keys) + 1)
                    )
                }
            )

    sorted_keys = saved(sample.mapInArrow(compute_sort_keys, "key binary")).orderBy(
        "key"
    )
    indexed_keys = sorted_keys.withColumn("number", F.monotonically_increasing_id())
    return saved(
        indexed_keys.filter(F.col("number") % SAMPLES_PER_BUCKET == 0).select("key")
    )


def _iter_pass_bounds(
    splitters: DataFrame, windows: WindowLayout, buckets: int
) -> Iterator[np.ndarray]:
    """Yield the ascending bucket boundaries for each pass. Together, the passes cover the whole key space."""
    lower_bound = b""
    max_key = b"\xff" * (windows.lead + 9)
    while lower_bound != max_key:
        keys = (
            splitters.filter(F.col("key") > lower_bound)
            .orderBy("key")
            .limit(buckets)
            .toArrow()["key"]
            .to_pylist()
        )
        bounds = (
            [lower_bound, *keys]
            if len(keys) == buckets
            else [lower_bound, *keys, max_key]
        )
        yield np.array(bounds, f"S{len(max_key)}")
        lower_bound = bounds[-1]


def _find_bucket_matches(
    texts: DataFrame, windows: WindowLayout, bounds: np.ndarray
) -> DataFrame:
    """Return confirmed duplicate ranges, plus candidates (with ``window`` set) that need a cross-bucket check."""
    blocks = texts.mapInArrow(
        partial(_partition_suffixes, windows, bounds), BLOCK_SCHEMA
    )
    buckets = blocks.repartitionById(len(bounds) - 1, "bucket")
    return buckets.mapInArrow(partial(_compare_suffixes, windows, bounds), MATCH_SCHEMA)


def _partition_suffixes(
    windows: WindowLayout, bounds: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign suffixes to buckets, emitting one compressed block per text chunk and bucket."""
    for batch in batches:
        text, offsets = get_bytes_and_offsets(batch["text"])
        for chunk_start in range(0, len(text), STRETCH_BYTES):
            data = text[chunk_start : chunk_start + STRETCH_BYTES + windows.length - 1]
            position, near, far = windows.anchors(
                data, np.clip(offsets[1:] - chunk_start, 0, len(data))
            )
            row = np.searchsorted(offsets, chunk_start + position, "right") - 1
            place, variant = (batch[column].to_numpy()[row] for column in ROW_KEY)
            suffixes = np.rec.fromarrays(
                [place, variant, chunk_start + position - offsets[row], near, far],
                SUFFIX_DTYPE,
            )
            salts = hash_uint64(place.view(np.uint64)) + suffixes["position"].astype(
                np.uint64
            )
            bucket = (
                np.searchsorted(
                    bounds, windows.sort_keys(data, position, salts), "right"
                )
                - 1
            )

            order = np.flatnonzero((bucket >= 0) & (bucket < len(bounds) - 1))
            if not len(order):
                continue
            order = order[np.argsort(bucket[order], kind="stable")]
            (starts, counts), data = find_runs(bucket[order]), zero_pad(
                data, 0, windows.reach
            )
            blocks = (
                pack(windows, suffixes[rows], data, position[rows])
                for rows in np.split(order, starts[1:])
            )
            columns = [
                bucket[order[starts]].astype(np.int32),
                counts,
                *map(pa.array, zip(*blocks, strict=True)),
            ]
            yield pa.record_batch(columns, ["bucket", "count", "fields", "contexts"])


def _compare_suffixes(
    windows: WindowLayout, bounds: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the matches in a partition, which holds a single bucket."""
    blocks = [block for batch in batches for block in batch.to_pylist()]
    if not blocks:
        return
    splitters = bounds[blocks[0]["bucket"] :][:2]
    unpacked = (
        unpack_suffixes(windows, block["count"], block["fields"], block["contexts"])
        for block in blocks
    )
    bucket = SuffixBucket(
        windows, *map(np.concatenate, zip(*unpacked, strict=True)), splitters
    )

    def build_match_batch(
        rows: np.ndarray, max_dist: np.ndarray, min_dist: np.ndarray, window: pa.Array
    ) -> pa.RecordBatch:
        place, variant, position = (
            bucket.suffixes[field][rows] for field in (*ROW_KEY, "position")
        )
        start = position - max_dist
        end = position - min_dist + windows.length
        columns = [place, variant, start.astype(np.int32), end.astype(np.int32), window]
        return pa.record_batch(columns, [*ROW_KEY, "start", "end", "window"])

    is_duplicate = np.zeros((windows.reach + 1, len(bucket.suffixes)), bool)
    is_unresolved = is_duplicate.copy()
    for distance, rows, duplicate_mask in bucket.equal_windows():
        is_duplicate[distance, rows] = duplicate_mask
        is_unresolved[distance, rows] = ~duplicate_mask & bucket.on_boundary[rows]

    # Every window of a suffix contains its leading bytes, so its duplicate windows form one contiguous range.
    rows = np.flatnonzero(is_duplicate.any(axis=0))
    min_dist = is_duplicate[:, rows].argmax(axis=0)
    max_dist = windows.reach - is_duplicate[::-1, rows].argmax(axis=0)
    yield build_match_batch(rows, max_dist, min_dist, pa.nulls(len(rows), pa.binary()))
    distances, rows = np.nonzero(is_unresolved)
    content = to_binary_array(
        bucket.window_bytes(rows, distances).ravel(),
        windows.length * np.arange(len(rows) + 1),
    )
    yield build_match_batch(rows, distances, distances, content)


def _compress_texts(texts: pa.Array) -> pa.Array:
    codec = pa.Codec("zstd")
    return pa.array(
        [codec.compress(text.as_buffer(), asbytes=True) for text in texts], pa.binary()
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codec = pa.Codec("zstd")
    for batch in batches:
        spans, deduped_texts = [], []
        for compressed, size, ranges in zip(
            batch["packed"], batch["n_bytes"].to_pylist(), batch["covered"], strict=True
        ):
            text = codec.decompress(compressed.as_buffer(), size, asbytes=True)
            spans.append(
                _merge_ranges(ranges.values.to_numpy()) if ranges.is_valid else []
            )
            offsets = [0, *itertools.chain.from_iterable(spans[-1]), size]
            deduped_texts.append(
                b"".join(
                    text[start:end]
                    for start, end in zip(offsets[::2], offsets[1::2], strict=True)
                )
            )
        columns = [
            batch["doc_id"],
            batch["n_bytes"],
            pa.array(spans, SPANS_ARROW_TYPE),
            pa.array(deduped_texts, pa.binary()),
        ]
        yield pa.record_batch(columns, ["doc_id", "n_bytes", "spans", "kept"])


def _merge_ranges(ranges: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent ranges, each encoded as ``start << 32 | end``."""
    ranges = np.sort(ranges)
    starts = ranges >> 32
    ends = np.maximum.accumulate(ranges & 0xFFFFFFFF)
    is_gap = starts[1:] > ends[:-1]
    return list(
        zip(
            [starts[0], *starts[1:][is_gap]],
            [*ends[:-1][is_gap], ends[-1]],
            strict=True,
        )
    )
