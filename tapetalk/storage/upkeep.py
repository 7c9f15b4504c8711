"""Table maintenance jobs: retention, compaction, backfill and rescoring.

Each job updates tables in place and returns a report. Data files are immutable, so a DataFrame read
before an update still returns the previous snapshot.
"""

from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapetalk.functions.time import DAY, period_number, utc_day
from tapetalk.operators.delivery import POSITION_COLUMNS, with_position
from tapetalk.operators.posts import (
    COMMENT_TEXT_COLUMNS,
    POST_KEY,
    PostAnalyzer,
    comment_mentions,
    deduplicate_post_writes,
    with_comment_scores,
)
from tapetalk.operators.sentiment import Scorer, score_column
from tapetalk.session import run_concurrently
from tapetalk.storage.files import Folder
from tapetalk.storage.keyed_table import KeyedTable
from tapetalk.storage.store import RETENTION, Store
from tapetalk.storage.sync import diff_rows
from tapetalk.workspace import materialize, new_scratch_path

COMMENT_SCORE_COLUMNS = tuple(map(score_column, COMMENT_TEXT_COLUMNS))


def expire(store: Store, now: datetime, retention: timedelta = RETENTION) -> DataFrame:
    """Delete rows last written at or before ``now - retention`` and return stats per table and ticker."""

    def get_row_stats() -> DataFrame:
        by_ticker = store.listing().groupBy("store", "ticker")
        return by_ticker.agg(
            F.count("*").alias("kept_rows"),
            F.min("written_at").alias("oldest_kept_write"),
        )

    before_df = get_row_stats().selectExpr("store", "ticker", "kept_rows AS all_rows")
    is_expired = F.col("written_at") <= now - retention
    run_concurrently(
        store.spark,
        *(partial(table.delete_versions, is_expired) for table in store.tables),
    )
    return (
        before_df.join(get_row_stats(), ["store", "ticker"], "left")
        .fillna(0, "kept_rows")
        .selectExpr(
            "store",
            "ticker",
            "kept_rows",
            "all_rows - kept_rows AS expired_rows",
            "oldest_kept_write",
        )
    )


def append_daily(table: KeyedTable, writes_df: DataFrame) -> None:
    """Load history without a shuffle, using one append per UTC write date. Compact the table afterwards.

    ``writes_df`` is scanned once and staged in daily partitions, so each append reads only its own rows.
    """
    staging = Folder(table.spark, new_scratch_path(table.spark, "days"))
    writes_df.withColumn("day", period_number("written_at", DAY)).write.partitionBy(
        "day"
    ).parquet(staging.path)
    daily_dfs = (
        table.spark.read.schema(writes_df.schema).parquet(staging / name)
        for name in staging.names()
        if "=" in name
    )
    run_concurrently(
        table.spark, *(partial(table.append, day_df) for day_df in daily_dfs)
    )


def compact_prices(table: KeyedTable) -> DataFrame:
    """Compact to one row per symbol and second, sorted by symbol and time; return stats per symbol and day."""
    group_cols = ["symbol", utc_day("timestamp").alias("day")]
    before_df = (
        table.read_versions()
        .groupBy(*group_cols)
        .agg(F.count("*").alias("appended_rows"))
    )
    table.compact()
    grouped = table.read_versions().groupBy(*group_cols)
    after_df = grouped.agg(
        F.count("*").alias("kept_rows"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        F.sum("volume").alias("kept_volume"),
    )
    return before_df.join(after_df, ["symbol", "day"])


def compact(store: Store) -> DataFrame:
    """Compact all three tables and return each table's physical row count before and after."""

    def compact_table(table: KeyedTable) -> DataFrame:
        before_df = table.read_versions().select(F.lit(False).alias("kept"))
        table.compact()
        return before_df.union(table.read_versions().select(F.lit(True))).select(
            F.lit(table.spec.name).alias("store"),
            F.count_if(~F.col("kept")).alias("rows_before"),
            F.count_if("kept").alias("rows_after"),
        )

    reports = run_concurrently(
        store.spark, *(partial(compact_table, table) for table in store.tables)
    )
    return reduce(DataFrame.union, reports)


def backfill_tickers(
    table: KeyedTable, records: DataFrame, analyzer: PostAnalyzer
) -> DataFrame:
    """Backfill the comment table after a ticker dictionary change and return a row-level diff.

    ``records`` must be the table's complete source data, since comments without a ticker were never
    stored. Rows are first compared by tickers and source record position, which does not need comment
    bodies. Only rows that differ are then scored and compared in full.
    """
    diff_cols = [*POST_KEY, *POSITION_COLUMNS, "submission_tickers"]
    stored_df = table.read()
    expected_df = deduplicate_post_writes(
        comment_mentions(records, analyzer.dictionary)
    )
    diff_df = materialize(
        diff_rows(
            stored_df.select(*diff_cols), expected_df.select(*diff_cols), POST_KEY
        )
    )
    keys = diff_df.select(*POST_KEY)
    positions = diff_df.filter("action != 'delete'").select(
        "ticker", *(f"new.{column}" for column in POSITION_COLUMNS)
    )
    writes_df = analyzer.comment_writes(
        with_position(records).join(positions, list(POSITION_COLUMNS), "left_semi")
    )
    table.replace_keys(keys, writes_df.join(positions, positions.columns, "left_semi"))

    before_df, after_df = (
        df.drop(*POSITION_COLUMNS).join(keys, list(POST_KEY), "left_semi")
        for df in (stored_df, table.read())
    )
    return diff_rows(before_df, after_df, POST_KEY).selectExpr(
        *POST_KEY,
        "action",
        "old.submission_tickers AS old_tickers",
        "new.submission_tickers AS new_tickers",
    )


def rescore_comments(table: KeyedTable, scorer: Scorer) -> DataFrame:
    """Recompute all three scores for every stored comment and summarise the changes per ticker and day."""

    def read_scores(alias: str) -> DataFrame:
        return table.read().select(
            *POST_KEY, F.struct(*COMMENT_SCORE_COLUMNS).alias(alias)
        )

    before_df = read_scores("old")
    table.rewrite(
        lambda df: with_comment_scores(df.drop(*COMMENT_SCORE_COLUMNS), scorer)
    )
    old_body_score = F.col("old.body_sentiment_score")
    new_body_score = F.col("new.body_sentiment_score")
    return (
        before_df.join(read_scores("new"), list(POST_KEY))
        .groupBy("ticker", utc_day("created_utc").alias("day"))
        .agg(
            F.count("*").alias("comments"),
            F.count_if(F.col("old") != F.col("new")).alias("changed_rows"),
            F.count_if(old_body_score * new_body_score < 0).alias("flipped_rows"),
            F.avg(old_body_score).alias("old_mean"),
            F.avg(new_body_score).alias("new_mean"),
        )
    )
