"""Remove boilerplate lines shared by many sites, such as licence notices and cookie banners.

Lines are scored by distinct site count rather than raw frequency, since one site can repeat its own text
any number of times. Each line gets a HyperLogLog sketch of its sites. Sketches are merged map-side, so even
the most common line shuffles only one small row per task. Only lines whose estimate is near the threshold
are counted exactly. Implemented entirely in Spark SQL.
"""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapetalk.functions.sharing import evaluate_once
from tapetalk.llm.corpus import ROW_KEY, Corpus, saved
from tapetalk.operators.distribution import broadcast_if_small

MIN_SITES = 10
HLL_PRECISION = 10
# Six standard errors of a sketch's estimate.
HLL_ERROR_MARGIN = 6 * 1.04 / math.sqrt(2**HLL_PRECISION)
LINE_WHITESPACE = " \t\v\f\r"


def build_site_sketches(docs: DataFrame, site_col: str = "source") -> DataFrame:
    """Return ``line_hash, sketch`` with an HLL sketch of each line's sites. Sketches can be merged across tables."""
    return _aggregate_sketches(_explode_lines(Corpus(docs), site_col))


def merge_sketches(*sketches: DataFrame) -> DataFrame:
    """Merge the ``build_site_sketches`` results of several tables."""
    return (
        reduce(DataFrame.unionByName, sketches)
        .groupBy("line_hash")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
    )


def find_boilerplate_lines(
    docs: DataFrame, min_sites: int = MIN_SITES, site_col: str = "source"
) -> DataFrame:
    """Return ``line_hash, sites, is_exact`` for lines found on at least ``min_sites`` sites.

    ``line_hash`` is the MD5 of the trimmed line.
    """
    return _find_frequent_lines(
        saved(_explode_lines(Corpus(docs), site_col)), min_sites
    )


def remove_boilerplate_lines(
    docs: DataFrame, min_sites: int = MIN_SITES, site_col: str = "source"
) -> DataFrame:
    """Remove lines found on at least ``min_sites`` sites and return ``doc_id, n_lines, n_removed, text`` per row.

    Lines are split on line feeds and compared after trimming ASCII whitespace. Blank lines are never removed,
    and retained lines are unchanged. A null or empty text has no lines and is returned empty; long texts are
    not truncated. Rows with a null ``site_col`` count as one site, and duplicate rows do not increase the
    count. See ``tapetalk.llm.corpus`` for other edge cases.
    """
    corpus = Corpus(docs)
    lines = saved(_explode_lines(corpus, site_col))
    boilerplate = lines.join(
        broadcast_if_small(saved(_find_frequent_lines(lines, min_sites))),
        "line_hash",
        "left_semi",
    )
    annotated = corpus.beside(
        saved(
            boilerplate.groupBy(*ROW_KEY).agg(F.collect_set("number").alias("removed"))
        )
    )
    with_lines = annotated.select(
        "doc_id", "text", "removed", evaluate_once(F.split("text", "\n")).alias("lines")
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed"
    )
    cleaned_text = F.array_join(
        F.transform(retained_indices, lambda index: F.col("lines")[index]), "\n"
    )
    return with_lines.select(
        "doc_id",
        F.when(F.col("text") == "", 0)
        .otherwise(F.size("lines"))
        .cast("bigint")
        .alias("n_lines"),
        F.zeroifnull(F.array_size("removed")).cast("bigint").alias("n_removed"),
        F.when(F.col("removed").isNull(), F.col("text"))
        .otherwise(cleaned_text)
        .alias("text"),
    )


def _explode_lines(corpus: Corpus, site_col: str) -> DataFrame:
    """Return the row key, ``site``, ``number`` and ``line_hash`` for each non-blank line."""
    site_hash = F.xxhash64(F.col("original")[site_col]).alias("site")
    lines = corpus.rows.select(
        *ROW_KEY, site_hash, F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    trimmed = F.btrim("line", F.lit(LINE_WHITESPACE))
    return lines.filter(trimmed != "").select(
        *ROW_KEY, "site", "number", F.unhex(F.md5(trimmed)).alias("line_hash")
    )


def _aggregate_sketches(lines: DataFrame) -> DataFrame:
    return lines.groupBy("line_hash").agg(
        F.hll_sketch_agg("site", HLL_PRECISION).alias("sketch")
    )


def _find_frequent_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    low = math.floor(min_sites * (1 - HLL_ERROR_MARGIN))
    high = math.ceil(min_sites * (1 + HLL_ERROR_MARGIN))
    estimates = _aggregate_sketches(lines).select(
        "line_hash", F.hll_sketch_estimate("sketch").alias("sites")
    )
    candidates = saved(estimates.filter(F.col("sites") >= low))
    borderline = lines.join(
        broadcast_if_small(candidates.filter(F.col("sites") <= high)),
        "line_hash",
        "left_semi",
    )
    exact_counts = borderline.groupBy("line_hash").agg(
        F.countDistinct("site").alias("sites")
    )
    return (
        exact_counts.filter(F.col("sites") >= min_sites)
        .withColumn("is_exact", F.lit(True))
        .unionByName(
            candidates.filter(F.col("sites") > high).withColumn(
                "is_exact", F.lit(False)
            )
        )
    )
