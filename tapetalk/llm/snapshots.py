"""Immutable snapshots of previously seen texts, used to detect duplicates in later batches."""

import json
import math
import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapetalk.functions.sharing import evaluate_once
from tapetalk.llm.corpus import ROW_KEY, Corpus, saved
from tapetalk.llm.kernels.binary_fuse import BinaryFuseFilter
from tapetalk.storage.files import Folder

WHITESPACE = " \t\n\v\f\r"
KEYS_PER_TASK = 1 << 20

MEMBER_SCHEMA = "doc_id long, place long, variant long, n_chars int, text_sha256 string"
ENTRY_SCHEMA = "digest long, text_sha256 string, text string"
FILTER_SCHEMA = "shard int, seed long, segment_length long, slots binary"


def remove_whitespace(text: Column) -> Column:
    """Normalize text for comparison by removing ASCII whitespace."""
    for character in WHITESPACE:
        text = F.replace(text, F.lit(character))
    return text


@dataclass(frozen=True)
class Snapshot:
    """A batch of documents stored in an immutable directory.

    ``members`` has one metadata row per document. ``entries`` has the deduplicated texts, bucketed by a
    64-bit digest. ``filters`` has a binary fuse filter for each shard of those digests.
    """

    spark: SparkSession
    path: str
    size: int
    buckets: int
    shards: int

    @classmethod
    def write(
        cls, docs: DataFrame | Corpus, path: str, condition: Column | None = None
    ) -> "Snapshot":
        """Write documents to the new directory ``path``, optionally filtered by a ``condition`` on their key.

        The bucket count equals the session's shuffle partition count. The snapshot cannot be opened
        until the write has completed.
        """
        corpus = docs if isinstance(docs, Corpus) else Corpus(docs)
        spark = corpus.docs.sparkSession
        batch = corpus.rows if condition is None else corpus.rows.filter(condition)
        folder = Folder(spark, path)
        num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        rows = batch.select(
            "doc_id",
            *ROW_KEY,
            F.length("text").alias("n_chars"),
            evaluate_once(remove_whitespace(F.col("text"))).alias("text"),
        ).withColumn("text_sha256", F.sha2("text", 256))
        rows.drop("text").write.parquet(folder / "members")

        deduped = rows.groupBy(cls.digest(F.col("text_sha256")).alias("digest")).agg(
            F.collect_set(F.struct("text_sha256", "text")).alias("texts")
        )
        writer = deduped.select("digest", F.inline("texts")).write.format("parquet")
        table = _generate_table_name()
        writer.bucketBy(num_buckets, "digest").option(
            "path", folder.qualified("entries")
        ).saveAsTable(table)
        spark.sql(f"DROP TABLE {table}")

        digests = (
            spark.read.schema(ENTRY_SCHEMA).parquet(folder / "entries").select("digest")
        )
        size = digests.count()
        layout = {
            "size": size,
            "buckets": num_buckets,
            "shards": max(math.ceil(size / KEYS_PER_TASK), 1),
        }
        snapshot = cls(spark, folder.path, **layout)
        sharded = digests.withColumn("shard", snapshot._shard()).groupBy("shard")
        sharded.applyInArrow(_build_filter, FILTER_SCHEMA).write.parquet(
            folder / "filters"
        )
        folder.first_text("layout/layout.json", json.dumps(layout))
        return snapshot

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Snapshot":
        """Open an existing snapshot at ``path``."""
        folder = Folder(spark, path)
        return cls(
            spark, folder.path, **json.loads(folder.read_text("layout/layout.json"))
        )

    @staticmethod
    def digest(sha256: Column) -> Column:
        """Return the filter and bucketing key. Hash collisions are resolved later by comparing the texts."""
        return F.xxhash64(sha256)

    def members(self) -> DataFrame:
        """Return one row per document, including the length of its original text in code points."""
        return self.spark.read.schema(MEMBER_SCHEMA).parquet(f"{self.path}/members")

    def entries(self) -> DataFrame:
        """Read the distinct texts through a short-lived external table, so that joins can use the bucketing."""
        table = _generate_table_name()
        location = Folder(self.spark, self.path).qualified("entries")
        layout = f"USING parquet CLUSTERED BY (digest) INTO {self.buckets} BUCKETS"
        self.spark.sql(
            f"CREATE TABLE {table} ({ENTRY_SCHEMA}) {layout} LOCATION :location",
            {"location": location},
        )
        try:
            return self.spark.table(table)
        finally:
            self.spark.sql(f"DROP TABLE {table}")

    def screen(self, digests: DataFrame, count: int) -> DataFrame:
        """Filter ``count`` distinct digests down to those that this snapshot may contain.

        Digests are cogrouped with their shard's filter. For large inputs, each filter is replicated across tasks.
        """
        num_salts = max(math.ceil(count / (self.shards * KEYS_PER_TASK)), 1)
        filters = self.spark.read.schema(FILTER_SCHEMA).parquet(f"{self.path}/filters")
        filters = filters.withColumn(
            "lane", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
        )
        probes = digests.withColumns(
            {"shard": self._shard(), "lane": F.pmod(F.hash("digest"), F.lit(num_salts))}
        )
        cogrouped = probes.groupBy("shard", "lane").cogroup(
            filters.groupBy("shard", "lane")
        )
        return cogrouped.applyInArrow(_probe_filter, "digest long")

    def shared_with(self, incoming: "Snapshot") -> DataFrame:
        """Return the ``text_sha256`` of incoming entries that have a byte-for-byte match in this snapshot.

        Only digests that pass the filters are joined to the bucketed entries, and only their texts are compared.
        """
        new_entries = incoming.entries()
        positives = saved(
            self.screen(new_entries.select("digest"), incoming.size)
        ).hint("shuffle_hash")
        existing = (
            self.entries()
            .join(positives, "digest", "left_semi")
            .select("digest", F.col("text").alias("known"))
        )
        existing = existing.groupBy("digest").agg(
            F.collect_list("known").alias("known")
        )
        candidates = new_entries.join(positives, "digest", "left_semi").join(
            existing.hint("merge"), "digest"
        )
        return candidates.filter(F.array_contains("known", F.col("text"))).select(
            "text_sha256"
        )

    def _shard(self) -> Column:
        return F.pmod("digest", F.lit(self.shards)).cast("int")


def _generate_table_name() -> str:
    return f"tapetalk_snapshot_{uuid.uuid4().hex}"


def _build_filter(rows: pa.Table) -> pa.Table:
    fuse_filter = BinaryFuseFilter.build(rows["digest"].to_numpy())
    fields = {
        "seed": [fuse_filter.seed],
        "segment_length": [fuse_filter.segment_length],
        "slots": [fuse_filter.slots.tobytes()],
    }
    return pa.table({"shard": rows["shard"][:1], **fields})


def _probe_filter(probes: pa.Table, filters: pa.Table) -> pa.Table:
    digests = probes["digest"].to_numpy()
    is_candidate = np.zeros(len(digests), bool)
    for row in filters.to_pylist():
        slots = np.frombuffer(row["slots"], np.uint8)
        is_candidate |= BinaryFuseFilter(
            row["seed"], row["segment_length"], slots
        ).may_contain(digests)
    return pa.table({"digest": pa.array(digests[is_candidate], pa.int64())})
