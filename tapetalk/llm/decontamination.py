"""Detect benchmark contamination in training documents, so a model is not evaluated on its training data.

Benchmark items are indexed in blocks of bounded size. Each block's index is shipped to the executors, which
scan their document partitions in place, so neither texts nor shingles are shuffled.
"""

from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapetalk.llm.corpus import ROW_KEY, Corpus, saved, sanitize_text
from tapetalk.llm.kernels.arrays import get_bytes_and_offsets, iter_chunk_slices
from tapetalk.llm.kernels.containment import ContainmentIndex, normalize_texts
from tapetalk.operators.ordered import running_sum, with_running_aggregates

SHINGLE_WORDS = 5
CONTAINMENT_THRESHOLD = 0.8
BLOCK_BYTES = 16 << 20
# Index overhead per item, excluding its text.
ITEM_BYTES = 64
CHUNK_BYTES = 512 << 10

MATCH_SCHEMA = "doc_id long, place long, variant long, item_id long, shared_shingles long, item_shingles long"


def find_benchmark_items(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = CONTAINMENT_THRESHOLD,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id, item_id, shared_shingles, item_shingles, containment`` for each document-item match.

    ``items`` has ``item_id`` and ``text``. A document matches an item if at least a ``threshold`` fraction of
    the item's distinct shingles occur anywhere in its text. Case and punctuation are ignored. A text shorter
    than ``shingle_words`` is a single shingle, so such an item matches only documents consisting of exactly
    those words. Texts that are null or have no words never match, and items are deduplicated. See
    ``tapetalk.llm.corpus`` for other edge cases.

    The documents are scanned once per ``block_bytes`` of items; the block size does not affect the result.
    """
    return _find_matches(
        Corpus(docs), items, shingle_words, threshold, block_bytes
    ).drop(*ROW_KEY)


def mark_contaminated(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = CONTAINMENT_THRESHOLD,
) -> DataFrame:
    """Return ``doc_id, contaminated, containment, item_ids`` for every row.

    ``containment`` is the maximum over the row's matches, or 0 if it has none.
    """
    corpus = Corpus(docs)
    matches = _find_matches(corpus, items, shingle_words, threshold, BLOCK_BYTES)
    doc_matches = matches.groupBy(*ROW_KEY).agg(
        F.max("containment").alias("best"), F.collect_set("item_id").alias("ids")
    )
    return corpus.beside(doc_matches, matches).select(
        "doc_id",
        F.col("best").isNotNull().alias("contaminated"),
        F.coalesce("best", F.lit(0.0)).alias("containment"),
        F.coalesce(F.sort_array("ids"), F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = CONTAINMENT_THRESHOLD,
) -> DataFrame:
    """Drop the rows of ``docs`` that contain a benchmark item, leaving the rest unchanged."""
    corpus = Corpus(docs)
    return corpus.without(
        _find_matches(corpus, items, shingle_words, threshold, BLOCK_BYTES)
    )


def _find_matches(
    corpus: Corpus,
    items: DataFrame,
    shingle_words: int,
    threshold: float,
    block_bytes: int,
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    texts = corpus.rows.select("doc_id", *ROW_KEY, "text")
    matches = []
    for block in _iter_item_blocks(items, block_bytes):
        index = ContainmentIndex(
            normalize_texts(block["text"]), shingle_words, threshold
        )
        matches.append(
            saved(
                texts.mapInArrow(
                    partial(_search_batches, index, block["item_id"].combine_chunks()),
                    MATCH_SCHEMA,
                )
            )
        )
    return reduce(DataFrame.unionByName, matches).withColumn(
        "containment", F.expr("shared_shingles / item_shingles")
    )


def _iter_item_blocks(items: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Yield the distinct items in one or more blocks, each exceeding ``block_bytes`` by at most one item."""
    items = items.select(
        F.col("item_id").cast("bigint").alias("item_id"), sanitize_text().alias("text")
    )
    item_size = F.octet_length("text") + ITEM_BYTES
    num_blocks = 1 + items.agg(F.zeroifnull(F.sum(item_size))).first()[0] // block_bytes
    items = items.distinct().withColumn("before", F.lit(0))
    if num_blocks > 1:
        bucketed = items.drop("before").withColumn(
            "slice", F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
        )
        items = saved(
            with_running_aggregates(
                bucketed, [], ["item_id", "text"], {"before": running_sum(item_size)}
            )
        )
    for block_id in range(num_blocks):
        yield items.filter(F.floor(F.col("before") / block_bytes) == block_id).toArrow()


def _search_batches(
    index: ContainmentIndex, item_ids: pa.Array, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_chunk_slices(
            get_bytes_and_offsets(batch["text"])[1], CHUNK_BYTES
        ):
            if matches := list(index.search(normalize_texts(batch["text"][row_slice]))):
                doc_idx, item_idx, overlaps, sizes = (
                    pa.array(column, pa.int64())
                    for column in zip(*matches, strict=True)
                )
                keys = {
                    name: batch[name][row_slice].take(doc_idx)
                    for name in ("doc_id", *ROW_KEY)
                }
                counts = {
                    "item_id": item_ids.take(item_idx),
                    "shared_shingles": overlaps,
                    "item_shingles": sizes,
                }
                yield pa.record_batch(keys | counts)
