"""Near-duplicate detection using SimHash (Charikar, 2002) and an exact Hamming distance search.

Fingerprints that differ in few bits agree on some whole bit blocks, so Spark partitions them by those
blocks. Each task searches its partition with a Gray-order index and returns only enough edges to
preserve connectivity. Fingerprints are deduplicated before the search.
"""

import itertools
import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapetalk.llm.corpus import ROW_KEY, Corpus, saved
from tapetalk.llm.kernels.gray_index import GrayIndex
from tapetalk.operators.distribution import broadcast_if_small, join_lookup
from tapetalk.operators.graph import connected_components

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
HASH_SEED = 42
FINGERPRINT_BITS = 64
SHINGLE_BATCH_SIZE = 2**16 - 1
CELL_ROWS = 10_000
# Use more bit blocks per key once more than this many fingerprints would share a key by chance.
COLLISION_GROUP_ROWS = 512
MAX_MASKS = 512


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a non-null text: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, A-Z is lowercased, and repeated shingles count each time.
    A text with fewer words than a shingle is one shingle, and a text without words has fingerprint 0.
    """

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    return fingerprints(text.cast("binary"))


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Group near-duplicate documents, returning ``doc_id, fingerprint, component_id`` for every row.

    Fingerprints are connected if at most ``max_distance`` bits differ, and ``component_id`` is the smallest
    id in the connected component. Null, empty and blank texts have fingerprint 0, which is matched like any
    other; long texts are not truncated. See ``tapetalk.llm.corpus`` for other edge cases.
    """
    grouped = _with_representatives(
        Corpus(docs), shingle_words, max_distance, cell_rows
    )
    return grouped.select(
        "doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Deduplicate ``docs``, keeping the original row with the smallest id per ``group_near_duplicates`` group."""
    corpus = Corpus(docs)
    grouped = _with_representatives(corpus, shingle_words, max_distance, cell_rows)
    return corpus.distinct_without(
        grouped.filter("place != leader.place OR variant != leader.variant")
    )


def build_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Return ``node, other`` edges that connect the distinct ``fingerprint`` values as all matching pairs would.

    A task indexes one cell of about ``cell_rows`` fingerprints at a time. Larger keys are split into slices,
    and every pair of slices is compared in a cell, so no edge is lost however skewed a key is.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BITS - 1}")
    num_fingerprints = fingerprints.count()
    masks = build_block_masks(num_fingerprints, max_distance)
    keyed = fingerprints.select(
        "fingerprint",
        F.explode(F.array(*(F.lit(m).cast("bigint") for m in masks))).alias("mask"),
    )
    keyed = keyed.select(
        "fingerprint", F.expr("xxhash64(mask, fingerprint & mask) AS key")
    )

    skewed_keys = keyed.groupBy("key").count().filter(F.col("count") > cell_rows)
    skewed_keys = saved(
        skewed_keys.withColumn("slices", F.ceil(F.col("count") / cell_rows))
    )
    extra_rows = skewed_keys.selectExpr(
        "zeroifnull(sum(count * (slices - 1)))"
    ).first()[0]
    num_cells = 1 + (num_fingerprints * len(masks) + extra_rows) // cell_rows
    partitioned = (
        keyed.join(broadcast_if_small(skewed_keys), "key", "left")
        .fillna({"slices": 1})
        .selectExpr(
            "*",
            "pmod(xxhash64(fingerprint), slices) AS own",
            "explode(sequence(0, slices - 1)) AS other",
        )
        .selectExpr(
            "fingerprint",
            "xxhash64(key, least(own, other), greatest(own, other)) AS group",
        )
        .withColumn("cell", F.pmod("group", F.lit(num_cells)))
    )

    def find_edges(cell: pa.Table) -> pa.Table:
        index = GrayIndex(
            cell["fingerprint"].to_numpy().view(np.uint64), cell["group"].to_numpy()
        )
        return pa.table(
            [nodes.view(np.int64) for nodes in index.spanning_links(max_distance)],
            ["node", "other"],
        )

    return partitioned.groupBy("cell").applyInArrow(find_edges, "node long, other long")


def build_block_masks(count: int, max_distance: int) -> list[int]:
    """Build signed bit masks such that any two fingerprints within ``max_distance`` agree under at least one."""
    num_blocks = max_distance + 1
    while (
        count
        > COLLISION_GROUP_ROWS
        * 2 ** (FINGERPRINT_BITS * (1 - max_distance / num_blocks))
        and num_blocks < FINGERPRINT_BITS
    ):
        if math.comb(num_blocks + 1, max_distance) > MAX_MASKS:
            break
        num_blocks += 1
    bounds = [
        1 << (FINGERPRINT_BITS * block // num_blocks) for block in range(num_blocks + 1)
    ]
    block_sets = itertools.combinations(
        [high - low for low, high in itertools.pairwise(bounds)],
        num_blocks - max_distance,
    )
    return (
        np.array([sum(block_set) for block_set in block_sets], np.uint64)
        .view(np.int64)
        .tolist()
    )


def _with_representatives(
    corpus: Corpus, shingle_words: int, max_distance: int, cell_rows: int
) -> DataFrame:
    """Return each row's key and fingerprint, with the smallest row key in its component as ``leader``."""
    rows = saved(
        corpus.rows.select(
            "doc_id",
            *ROW_KEY,
            simhash(F.col("text"), shingle_words).alias("fingerprint"),
        )
    )
    fingerprints = saved(
        rows.groupBy("fingerprint").agg(
            F.min(F.struct(*ROW_KEY, "doc_id")).alias("leader")
        )
    )
    edges = build_fingerprint_edges(
        fingerprints.select("fingerprint"), max_distance, cell_rows
    )
    endpoints = edges.select(F.array("node", "other").alias("ends"))
    graph = endpoints.select(F.explode("ends").alias("node"), "ends").select(
        "node", F.explode("ends").alias("other")
    )

    components = connected_components(graph.distinct()).toDF("fingerprint", "component")
    labelled = saved(fingerprints.join(components, "fingerprint", "left"))
    matched = labelled.filter("component IS NOT NULL")
    representatives = matched.groupBy("component").agg(F.min("leader").alias("leader"))
    resolved = join_lookup(
        matched.drop("leader"), representatives, ["component"]
    ).unionByName(labelled.filter("component IS NULL"))
    return rows.join(resolved.drop("component"), "fingerprint")


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            itertools.islice(words, n, None)
            for n in range(min(shingle_words, len(words)))
        ),
        strict=False,
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, shingles), itertools.repeat(HASH_SEED)
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    while len(
        batch := np.fromiter(itertools.islice(hashes, SHINGLE_BATCH_SIZE), "<u8")
    ):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles), "little", signed=True
    )
