"""Build training sequences from raw documents: toxicity filtering, deduplication, decontamination and packing.

Each stage takes a Spark session, the previous stage's output, and the directory containing the other tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapetalk.llm.corpus import saved
from tapetalk.llm.decontamination import drop_contaminated
from tapetalk.llm.exact_copies import drop_exact_duplicates
from tapetalk.llm.near_copies import drop_near_duplicates
from tapetalk.llm.packing import pack_documents
from tapetalk.llm.queries import read_table, fit_toxicity_model
from tapetalk.llm.tokens import Vocabulary
from tapetalk.llm.toxicity import drop_toxic


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on ``labels``."""
    return drop_toxic(docs, fit_toxicity_model(docs, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of near-duplicates, linked by SimHash distance."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), shingle_words=5, threshold=0.8
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences, returning each segment with its token IDs and their checksum."""
    return pack_documents(docs, Vocabulary.load()).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("toxicity", filter_toxicity),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the shared directory and reading it back."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir))
    return docs
