"""End-to-end queries that run the operators on a folder of Parquet tables (``documents``, ``labels``, etc.)."""

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapetalk.llm.boilerplate_lines import remove_boilerplate_lines
from tapetalk.llm.decontamination import mark_contaminated
from tapetalk.llm.exact_copies import group_exact_duplicates
from tapetalk.llm.html_text import extract_main_text
from tapetalk.llm.near_copies import group_near_duplicates
from tapetalk.llm.packing import pack_documents
from tapetalk.llm.pseudonyms import pseudonymize
from tapetalk.llm.repeated_spans import remove_repeated_spans
from tapetalk.llm.tokens import Vocabulary
from tapetalk.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity

FOLDS, HELD_OUT_FOLD = 4, 2
# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_SETTING = "spark.tapetalk.pseudonymSecret"
TRIAL_KEY = "for trials only"

# Independent reference implementations of two of the queries in DuckDB SQL.
EXACT_DUPLICATES_SQL = r"""
WITH compared AS (
    SELECT doc_id, length(coalesce(text, '')) AS size,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS bare
    FROM documents
)
SELECT doc_id, first(doc_id) OVER preferred AS keep_id, count(*) OVER (PARTITION BY bare) AS group_size,
       row_number() OVER preferred = 1 AS kept, sha256(bare) AS text_sha256
FROM compared
WINDOW preferred AS (PARTITION BY bare ORDER BY size DESC, doc_id NULLS LAST)
"""
CROSS_SITE_LINES_SQL = r"""
WITH numbered AS (
    SELECT doc_id, source, row_number() OVER () AS doc, string_split(coalesce(text, ''), chr(10)) AS lines
    FROM documents
), lines AS (
    SELECT doc_id, source, doc, unnest(lines) AS line, generate_subscripts(lines, 1) AS number FROM numbered
), judged AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS bare,
           bare != '' AND count(DISTINCT [source]) OVER (PARTITION BY bare) >= 10 AS goes
    FROM lines
)
SELECT doc_id, if(max(line) = '' AND count(*) = 1, 0, count(*)) AS n_lines, count(*) FILTER (goes) AS n_removed,
       coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT goes), '') AS text
FROM judged
GROUP BY doc, doc_id
"""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet file or directory at ``{folder}/{name}.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a row is in the toxicity model's holdout set. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(HELD_OUT_FOLD)


def fit_toxicity_model(docs: DataFrame, folder: str) -> ToxicityModel:
    """Train the toxicity model on the folder's ``labels`` table, excluding the holdout set."""
    return train_toxicity(
        docs, read_table(docs.sparkSession, folder, "labels").filter(~is_held_out())
    )


def repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return how much of each document duplicates earlier documents, and a hash of the remaining content."""
    return remove_repeated_spans(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and whether it was held out from training."""
    docs = read_table(spark, folder, "documents")
    scored = score_toxicity(docs, fit_toxicity_model(docs, folder))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace, and the document retained from it."""
    return group_exact_duplicates(read_table(spark, folder, "documents"))


def cross_site_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove boilerplate lines that appear in ten or more sources from every document."""
    return remove_boilerplate_lines(read_table(spark, folder, "documents"))


def pseudonymized_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudonymize the PII in every document using the key in ``spark.tapetalk.pseudonymSecret``."""
    key = spark.conf.get(PSEUDONYM_SETTING, TRIAL_KEY)
    if key == TRIAL_KEY:
        warnings.warn(
            f"{PSEUDONYM_SETTING} is not set, so anyone can undo these pseudonyms",
            stacklevel=2,
        )
    pseudonymized = pseudonymize(read_table(spark, folder, "documents"), key.encode())
    return pseudonymized.select(
        "doc_id",
        F.size("replaced").cast("bigint").alias("n_replaced"),
        "text",
        "replaced",
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``benchmark`` items contained in each document."""
    return mark_contaminated(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in the training sequences and a checksum of its token ids."""
    pieces = pack_documents(read_table(spark, folder, "documents"), Vocabulary.load())
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest document id in its near-duplicate group."""
    groups = group_near_duplicates(read_table(spark, folder, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the main text of every page in ``pages`` and its length in code points."""
    texts = extract_main_text(read_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))
