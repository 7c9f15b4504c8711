"""Encode documents as token ids with a pretrained tokenizer from the ``tokenizers`` library."""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tapetalk.llm.kernels.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    iter_chunk_slices,
)
from tapetalk.llm.kernels.word_encoder import WordEncoder, get_token_id_dtype

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
EOS_TOKEN_ID = 1
# Words are deduplicated per chunk, so larger chunks send fewer words to the tokenizer overall.
CHUNK_BYTES = 36 << 20


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition, which is serialized with the query, and the EOS token id appended to each document."""

    definition: str
    dtype: np.dtype
    end_id: int

    @classmethod
    def load(
        cls, path: str | Path | None = None, end_id: int = EOS_TOKEN_ID
    ) -> "Vocabulary":
        """Load a tokenizer JSON file. Defaults to ``$TOKENIZER_DIR/byte_bpe_50k.json``."""
        definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        ).read_text(encoding="utf-8")
        return cls(
            definition,
            np.promote_types(
                get_token_id_dtype(definition), np.min_scalar_type(end_id)
            ),
            end_id,
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace non-null ``text`` with ``doc_tokens`` and ``ids`` (token ids plus ``end_id``, as ``dtype`` bytes)."""
        schema = (
            StructType(list(df.drop("text").schema))
            .add("doc_tokens", "long")
            .add("ids", "binary")
        )
        return df.mapInArrow(self._encode, schema)

    def _encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer parallelism because Spark allocates one core per task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = None
        for batch in batches:
            encoder = encoder or WordEncoder(self.definition, self.dtype)
            for chunk in (
                batch[rows]
                for rows in iter_chunk_slices(
                    get_bytes_and_offsets(batch["text"])[1], CHUNK_BYTES
                )
            ):
                for rows, ids, offsets in encoder.encode(chunk["text"]):
                    ids = np.insert(ids, offsets[1:], self.end_id)
                    offsets = offsets + np.arange(len(offsets))
                    with_counts = (
                        chunk[rows]
                        .drop_columns("text")
                        .append_column("doc_tokens", np.diff(offsets))
                    )
                    yield with_counts.append_column(
                        "ids", to_binary_array(ids, offsets * self.dtype.itemsize)
                    )
