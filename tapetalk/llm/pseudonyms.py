"""Replace personally identifiable information (PII) with format-preserving pseudonyms.

A pseudonym depends only on the value and a secret key, so equal values map consistently across documents
and runs, distinct values stay distinct, and no lookup table is built or shuffled.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from tapetalk.llm.corpus import Corpus
from tapetalk.llm.kernels.arrays import get_bytes_and_offsets, iter_chunk_slices
from tapetalk.llm.kernels.feistel import FormatPreservingShifter
from tapetalk.llm.kernels.personal_data import iter_pii_replacements

CHUNK_BYTES = 4 << 20
RESULT_SCHEMA = "doc_id long, text string, replaced array<struct<kind: string, start: long, end: long>>"
REPLACED_ARROW_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """Return ``doc_id, text, replaced`` per row; ``replaced`` lists each pseudonym's kind and code point range.

    Supported kinds are card numbers, IBANs, US social security numbers, phone numbers, IPv4 addresses, dates
    from 1900 to 2099, and the local part of email addresses. Only valid values are replaced, each with
    another valid value with the same separators: a card number passes the Luhn check before and after.
    Different formats of the same number or date get the same pseudonym, each in its original format.

    A null or empty text is returned as an empty string, long texts are not truncated, and duplicate rows
    get the same result. See ``tapetalk.llm.corpus`` for other edge cases.
    """
    return _shift_pii(docs, key, 1)


def depseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """Reverse ``pseudonymize`` using the same key. The output schema is the same."""
    return _shift_pii(docs, key, -1)


def _shift_pii(docs: DataFrame, key: bytes, steps: int) -> DataFrame:
    if not key:
        raise ValueError("the key must not be empty")
    return (
        Corpus(docs)
        .texts.select("doc_id", "text")
        .mapInArrow(
            partial(_rewrite_batches, FormatPreservingShifter(key, steps)),
            RESULT_SCHEMA,
        )
    )


def _rewrite_batches(
    shift: FormatPreservingShifter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in iter_chunk_slices(
            get_bytes_and_offsets(batch["text"])[1], CHUNK_BYTES
        ):
            texts, spans = zip(
                *(
                    _rewrite_text(text, shift)
                    for text in batch["text"][rows].to_pylist()
                ),
                strict=True
            )
            columns = [
                batch["doc_id"][rows],
                pa.array(texts, pa.string()),
                pa.array(spans, REPLACED_ARROW_TYPE),
            ]
            yield pa.record_batch(columns, ["doc_id", "text", "replaced"])


def _rewrite_text(
    text: str, shift: FormatPreservingShifter
) -> tuple[str, list[tuple[str, int, int]]]:
    parts, spans, cursor, length_delta = [], [], 0, 0
    for kind, start, end, replacement in iter_pii_replacements(text, shift):
        parts += [text[cursor:start], replacement]
        spans.append(
            (kind, start + length_delta, start + length_delta + len(replacement))
        )
        cursor = end
        length_delta = length_delta + len(replacement) - (end - start)
    return "".join([*parts, text[cursor:]]), spans
