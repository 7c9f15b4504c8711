"""Extract article text from web pages by wrapper induction over all pages of each host.

Each page is parsed into an expression, and duplicate pages count once. Tasks align expressions with the same
shape, then each host's expressions are merged by a tree reduction over hash buckets, so even the largest host
is spread over many tasks and only expressions are shuffled. The alignment order is determined by the page
shapes and is independent of input partitioning.
"""

import itertools
import json
import zlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapetalk.llm.corpus import saved, repartition_if_needed, sanitize_text
from tapetalk.llm.kernels.arrays import get_bytes_and_offsets, iter_chunk_slices
from tapetalk.llm.kernels.main_slots import MainTextExtractor, get_content_marks
from tapetalk.llm.kernels.page_tokens import PageParser
from tapetalk.llm.kernels.wrapper import Term, align, align_all, from_lists, format_term
from tapetalk.operators.distribution import broadcast_if_small

MERGE_BUCKET_COUNTS = (4096, 64, 1)
MAX_TERMS = 2000
MAX_CACHED_HOSTS = 256
BATCH_ROWS = 256
CHUNK_BYTES = 4 << 20
HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:]*)"

EXPRESSIONS_SCHEMA = pa.schema(
    [("host", pa.string()), ("shape", pa.int64()), ("wrapper", pa.binary())]
)
EXPRESSIONS_DDL = "host string, shape long, wrapper binary"
SAMPLES_SCHEMA = EXPRESSIONS_SCHEMA.insert(2, pa.field("digest", pa.binary()))
SAMPLES_DDL = "host string, shape long, digest binary, wrapper binary"


def infer_wrappers(pages: DataFrame, max_terms: int = MAX_TERMS) -> DataFrame:
    """Infer one wrapper per host from the ``url`` and ``html`` of all pages, returning ``host, wrapper``.

    A wrapper stores counts from all its host's pages and has no size limit. ``max_terms`` only controls how the
    work is split: a larger wrapper is built in chunks of about that size, which are then aligned. Pages with
    the same shape whose texts differ at most in boilerplate, such as ads, are deduplicated. Use
    ``describe_wrapper`` to inspect a wrapper.
    """
    samples = (
        _select_pages_with_host(pages)
        .select("host", "html")
        .mapInArrow(_parse_page_expressions, SAMPLES_DDL)
    )
    deduplicated = samples.groupBy("host", "shape", "digest").agg(
        F.min("wrapper").alias("wrapper")
    )
    expressions = deduplicated.sortWithinPartitions("host", "shape").mapInArrow(
        _align_shapes, EXPRESSIONS_DDL
    )
    for num_buckets in MERGE_BUCKET_COUNTS:
        bucketed = expressions.withColumn(
            "lane", F.pmod("shape", F.lit(num_buckets))
        ).repartition("host", "lane")
        sorted_buckets = bucketed.sortWithinPartitions("host", "lane", "shape")
        expressions = sorted_buckets.mapInArrow(
            lambda batches: _align_buckets(batches, max_terms), EXPRESSIONS_DDL
        )
    return expressions.drop("shape")


def describe_wrapper(wrapper: bytes) -> str:
    """Format a wrapper as a regular expression over tags, where ``#slot`` marks text that varies between pages."""
    return format_term(_deserialize_wrapper(wrapper))


def extract_main_text(pages: DataFrame, max_terms: int = MAX_TERMS) -> DataFrame:
    """Return ``page_id, url, text`` for every row, where ``text`` is the headline and article on a single line.

    Menus, headers, footers, sidebars, notices, ads, forms and reader comments are removed, whether the markup
    identifies them or the wrapper shows them to be constant, mostly links or outside the article.
    Character references are decoded, and whitespace and block boundaries are collapsed to single spaces.

    A null or empty page, or one without an article, yields ``""``. Long, deeply nested and malformed pages are
    parsed in full. Pages with a null ``url`` share the host ``""``. Ids are passed through, so they may be
    null or duplicated. Other columns are ignored, and an empty table produces an empty result.
    """
    wrappers = broadcast_if_small(saved(infer_wrappers(pages, max_terms)))
    return (
        _select_pages_with_host(pages)
        .join(wrappers, "host", "left")
        .mapInArrow(_extract_text_batches, "page_id long, url string, text string")
    )


def _select_pages_with_host(pages: DataFrame) -> DataFrame:
    host = F.lower(F.regexp_extract(sanitize_text("url"), HOST_PATTERN, 1)).alias(
        "host"
    )
    return repartition_if_needed(pages).select(
        F.col("page_id").cast("bigint"),
        "url",
        host,
        sanitize_text("html").alias("html"),
    )


def _parse_page_expressions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    parser = PageParser()

    def parse_page(host: str, html: pa.Scalar) -> tuple[tuple, Term]:
        page, texts = parser.read(html.as_py(), marked=True)
        shape_hash = (
            xxhash.xxh64_intdigest(format_term(page, slots=False).encode()) >> 1
        )
        content = "\n".join(texts[mark] for mark in sorted(get_content_marks(page)))
        return (host, shape_hash, xxhash.xxh3_128_digest(content.encode())), page

    for batch in batches:
        yield from _as_batches(
            map(parse_page, batch["host"].to_pylist(), batch["html"]), SAMPLES_SCHEMA
        )


def _align_shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _as_batches(
        _merge_by_shape(row for batch in batches for row in batch.to_pylist())
    )


def _merge_by_shape(rows: Iterator[dict]) -> Iterator[tuple[tuple, Term]]:
    """Merge sorted rows into one expression per host and shape."""
    for key, group in itertools.groupby(rows, lambda row: (row["host"], row["shape"])):
        yield key, reduce(
            align, (_deserialize_wrapper(row["wrapper"]) for row in group)
        )


def _align_buckets(
    batches: Iterator[pa.RecordBatch], max_terms: int
) -> Iterator[pa.RecordBatch]:
    """Merge sorted rows into one expression per host and bucket (``lane``), emitting the bucket id as ``shape``."""
    rows = (row for batch in batches for row in batch.to_pylist())
    buckets = itertools.groupby(rows, lambda row: (row["host"], row["lane"]))
    return _as_batches(
        (key, align_all((term for _, term in _merge_by_shape(bucket)), max_terms))
        for key, bucket in buckets
    )


def _extract_text_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    parser, extractors = PageParser(), {}
    for batch in batches:
        for pages in (
            batch[row_slice]
            for row_slice in iter_chunk_slices(
                get_bytes_and_offsets(batch["html"])[1], CHUNK_BYTES
            )
        ):
            texts = []
            for host, html, wrapper in zip(
                pages["host"].to_pylist(), pages["html"], pages["wrapper"], strict=True
            ):
                if host not in extractors:
                    if len(extractors) >= MAX_CACHED_HOSTS:
                        extractors.clear()
                    extractors[host] = MainTextExtractor(
                        _deserialize_wrapper(wrapper.as_py())
                    )
                texts.append(
                    extractors[host].main_text(*parser.read(html.as_py(), marked=True))
                )
            yield pages.select(["page_id", "url"]).append_column(
                "text", pa.array(texts, pa.string())
            )


def _as_batches(
    expressions: Iterator[tuple[tuple, Term]], schema: pa.Schema = EXPRESSIONS_SCHEMA
) -> Iterator[pa.RecordBatch]:
    rows = (
        (*key, zlib.compress(json.dumps(term).encode(), 1)) for key, term in expressions
    )
    while batch_rows := list(itertools.islice(rows, BATCH_ROWS)):
        yield pa.record_batch(
            list(map(list, zip(*batch_rows, strict=True))), schema=schema
        )


def _deserialize_wrapper(wrapper: bytes) -> Term:
    return from_lists(json.loads(zlib.decompress(wrapper)))
