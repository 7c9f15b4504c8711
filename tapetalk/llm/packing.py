"""Pack documents into full training sequences, each of which mixes the sources in target proportions.

Each source's documents are queued in a deterministic pseudo-random order, and deficit round-robin merges the
queues into one stream that is split into sequences. A running sum, computed in slices to handle large
sources, gives each document's queue offset. A task needs only that offset to place the document's pieces.
"""

from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapetalk.llm.corpus import Corpus, saved
from tapetalk.llm.kernels.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    iter_chunk_slices,
)
from tapetalk.llm.kernels.round_robin import WeightedRoundRobin
from tapetalk.llm.tokens import Vocabulary
from tapetalk.operators.distribution import broadcast_if_small
from tapetalk.operators.ordered import running_sum, with_running_aggregates

SEQUENCE_TOKENS = 2048
SLICE_TOKENS = 1 << 18
CHUNK_TOKENS = 1 << 19

PIECE_COLUMNS = ["start", "length", "doc_tokens", "sequence_id", "offset"]
PIECE_SCHEMA = (
    f"doc_id long, source string, {' long, '.join(PIECE_COLUMNS)} long, ids binary"
)


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    sequence_tokens: int = SEQUENCE_TOKENS,
    targets: Mapping[str, float] | None = None,
    source: str = "source",
    max_queues: int | None = None,
) -> DataFrame:
    """Return ``doc_id, source, start, length, doc_tokens, sequence_id, offset, ids`` for each document piece.

    ``ids`` holds the piece's token ids as little-endian uint32 values. Every token of every row belongs to
    exactly one piece, and every sequence but the last is full. The result does not depend on how the
    input is partitioned.

    ``targets`` maps sources to their share of each sequence; other sources split the remainder by size.
    Without targets, every sequence follows the corpus distribution. No data is repeated or dropped, so once
    a source is exhausted the others keep their relative proportions. Every source has its own queue and
    deficit, so more sources mean shorter pieces. Set ``max_queues`` for longer pieces: only the sources in
    ``targets`` and that many of the largest others then get their own queue, and the rest share one.

    A null source is treated as ``""``. A null or empty text encodes to just the end-of-text token, a long one
    spans as many sequences as it needs, and duplicate rows are each packed once. See
    ``tapetalk.llm.corpus`` for other edge cases.
    """
    source_col = F.coalesce(F.col("original")[source].cast("string"), F.lit(""))
    encoded = saved(
        vocabulary.encode(
            Corpus(docs).texts.select("doc_id", source_col.alias("source"), "text")
        )
    )
    queued, token_counts, weights = _assign_queues(encoded, targets or {}, max_queues)
    if not len(token_counts):
        return docs.sparkSession.createDataFrame([], PIECE_SCHEMA)

    queued = queued.withColumn("turn", F.xxhash64("doc_id", "doc_tokens"))
    with_offsets = with_running_aggregates(
        queued.withColumn("slice", F.pmod("turn", "slices")).drop("slices"),
        ["queue"],
        ["turn", "source", "ids"],
        {"queue_offset": running_sum("doc_tokens")},
    )
    return with_offsets.mapInArrow(
        partial(
            _split_documents,
            WeightedRoundRobin(token_counts, weights, sequence_tokens),
            vocabulary.dtype,
        ),
        PIECE_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return ``sequence_id, n_tokens, ids, pieces`` for each sequence, with piece positions in ``pieces``.

    ``ids`` is padded to ``sequence_tokens`` unless ``n_tokens`` is a power of two.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "start", "ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("parts")
    )
    ids = F.aggregate(
        "parts", F.lit(b""), lambda acc, piece: F.concat(acc, piece["ids"])
    )
    padded_length = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens"))
        .otherwise(sequence_tokens)
        .cast("int")
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.rpad(ids, 4 * padded_length, F.lit(pad_id.to_bytes(4, "little"))).alias(
            "ids"
        ),
        F.transform("parts", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def _assign_queues(
    encoded: DataFrame, targets: Mapping[str, float], max_queues: int | None
) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Return the rows with their ``queue`` and its number of ``slices``, plus each queue's token count and weight."""
    source_sizes = encoded.groupBy("source").agg(F.sum("doc_tokens").alias("tokens"))
    ranked = source_sizes.orderBy(
        F.col("source").isin(list(targets)).desc(), F.desc("tokens"), "source"
    )
    token_counts = dict(
        (
            ranked if max_queues is None else ranked.limit(len(targets) + max_queues)
        ).collect()
    )
    queue_lookup = pa.table(
        [
            list(token_counts),
            range(len(token_counts)),
            [1 + count // SLICE_TOKENS for count in token_counts.values()],
        ],
        schema=pa.schema(
            [("source", pa.string()), ("queue", pa.int32()), ("slices", pa.int64())]
        ),
    )
    if overflow_tokens := encoded.agg(F.zeroifnull(F.sum("doc_tokens"))).first()[
        0
    ] - sum(token_counts.values()):
        token_counts[None] = overflow_tokens

    untargeted_tokens = sum(
        n for name, n in token_counts.items() if name not in targets
    )
    remaining_share = 1 - sum(targets.values())
    if min(targets.values(), default=1) <= 0 or (
        untargeted_tokens and remaining_share < 1e-9
    ):
        raise ValueError(
            "every source needs a positive share; filter out the sources that should have none"
        )
    weights = [
        targets.get(name) or remaining_share * count / untargeted_tokens
        for name, count in token_counts.items()
    ]
    queued = encoded.join(
        broadcast_if_small(encoded.sparkSession.createDataFrame(queue_lookup)),
        "source",
        "left",
    )
    queued = queued.fillna(
        {"queue": len(queue_lookup), "slices": 1 + overflow_tokens // SLICE_TOKENS}
    )
    return queued, np.array(list(token_counts.values()), np.int64), np.array(weights)


def _split_documents(
    schedule: WeightedRoundRobin, dtype: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in iter_chunk_slices(
            get_bytes_and_offsets(batch["ids"])[1], CHUNK_TOKENS * dtype.itemsize
        ):
            docs = batch[rows]
            queues, offsets, sizes = (
                docs[name].to_numpy()
                for name in ("queue", "queue_offset", "doc_tokens")
            )
            doc_indices, starts, lengths, positions = schedule.pieces(
                queues, offsets, sizes
            )
            ids = to_binary_array(
                get_bytes_and_offsets(docs["ids"])[0].view(dtype).astype("<u4"),
                4 * lengths_to_offsets(lengths),
            )
            piece_columns = [
                starts,
                lengths,
                sizes[doc_indices],
                *np.divmod(positions, schedule.window),
            ]
            columns = [
                docs["doc_id"].take(doc_indices),
                docs["source"].take(doc_indices),
                *piece_columns,
                ids,
            ]
            yield pa.record_batch(columns, ["doc_id", "source", *PIECE_COLUMNS, "ids"])
