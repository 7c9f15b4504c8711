"""Library-specific Spark settings. They control how work is distributed and never affect results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer session setting with the config key ``name``."""

    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.name, str(self.default)))


# Input file bytes per core in each micro-batch. A batch always includes at least one file.
BATCH_BYTES_PER_CORE = Setting("spark.tapetalk.batchBytesPerCore", 512 << 20)
# Maximum on-disk table size, in bytes, for a broadcast join.
MAX_BROADCAST_BYTES = Setting("spark.tapetalk.maxBroadcastBytes", 16 << 20)
# Maximum number of entries for a lexicon or dictionary to be inlined in a query.
MAX_INLINE_WORDS = Setting("spark.tapetalk.maxInlineWords", 30_000)
# Approximate number of rows per key that a single task sorts.
SLICE_ROWS = Setting("spark.tapetalk.sliceRows", 100_000)
