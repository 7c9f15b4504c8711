"""Join each polled comment to its thread's text, even when the submission arrives after the comment."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapetalk.functions.time import DAY, HOUR, WEEK, floor_time, shift_time, unix_second
from tapetalk.operators.delivery import DELIVERY_ORDER, get_arrival_range
from tapetalk.operators.distribution import join_lookup
from tapetalk.operators.ordered import asof_join
from tapetalk.operators.polls import get_thread_versions
from tapetalk.session import run_concurrently
from tapetalk.storage.keyed_table import KeyedTable, TableSpec
from tapetalk.streaming.incremental import SMALL_PAGE_OPTIONS, CellTable
from tapetalk.streaming.job import LiveView
from tapetalk.streaming.post_producer import THREAD_POLLS
from tapetalk.workspace import cached

LOOK_BACK_SECONDS = WEEK
LOOK_AHEAD_SECONDS = HOUR
MIN_SEQ = -(2**63)

# Partitioned by week so that a thread lookup scans two or three partitions instead of one per day.
WEEKLY_POLLS = replace(
    THREAD_POLLS,
    columns=THREAD_POLLS.columns | {"week": "timestamp"},
    key=(*THREAD_POLLS.key, "week"),
    time="week",
)

JOINED_COMMENTS = TableSpec(
    name="joined_comments",
    columns={
        "received_at": "timestamp",
        "seq": "bigint",
        "id": "string",
        "submissionid": "string",
        "parent": "struct<received_at: timestamp, seq: bigint, title: string, selftext: string>",
    },
    key=DELIVERY_ORDER,
    time="received_at",
)


def with_parent(comments_df: DataFrame, threads_df: DataFrame) -> DataFrame:
    """Add ``parent``: the thread's earliest poll between one week before the comment and one hour after it."""
    probe_df = comments_df.select(
        "submissionid",
        F.struct(*DELIVERY_ORDER, "id").alias("comment"),
        shift_time("received_at", -LOOK_BACK_SECONDS).alias("received_at"),
        F.lit(MIN_SEQ).alias("seq"),
    )
    joined_df = asof_join(
        probe_df, threads_df, ["submissionid"], DELIVERY_ORDER, "parent", forward=True
    )
    is_in_window = F.col("parent.received_at") <= shift_time(
        "comment.received_at", LOOK_AHEAD_SECONDS
    )
    return joined_df.select(
        "comment.*",
        "submissionid",
        F.when(is_in_window, F.col("parent")).alias("parent"),
    )


class CommentParentJoin(LiveView):
    """Joins comments to their parent submissions, given the union of both poll streams.

    Each comment poll produces one row immediately, with or without a parent, and a late submission
    updates that row. Spark's stream-stream join would buffer unmatched comments, and would join
    every comment of a busy thread to every poll of that thread in a single task.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.threads = CellTable(spark, root, WEEKLY_POLLS)
        self.table = KeyedTable(spark, root, JOINED_COMMENTS, SMALL_PAGE_OPTIONS)

    def write_batch(self, df: DataFrame, batch_id: str) -> None:
        comments_df = df.filter("feed = 'comment' AND id IS NOT NULL").select(
            *DELIVERY_ORDER, "id", "submissionid"
        )
        new_threads_df = get_thread_versions(df)
        if not self.table.is_empty():
            comments_df = comments_df.union(
                self._reopened(new_threads_df).select(*comments_df.columns)
            ).distinct()
        with cached(comments_df), cached(
            new_threads_df.unionByName(self._stored_threads(comments_df, df))
        ) as threads_df:
            run_concurrently(
                df.sparkSession,
                lambda: self.table.upsert(with_parent(comments_df, threads_df)),
                lambda: self.threads.upsert(
                    new_threads_df.withColumn("week", floor_time("received_at", WEEK))
                ),
            )

    def result(self) -> DataFrame:
        """Return one row per comment poll, with null parent columns for unmatched comments."""
        return self.table.read().selectExpr(
            "seq",
            "id",
            "submissionid",
            "parent.seq AS parent_seq",
            "parent.title AS submissiontitle",
            "parent.selftext AS submissionselftext",
        )

    def _stored_threads(self, comments_df: DataFrame, polls_df: DataFrame) -> DataFrame:
        """Read the stored polls of the comments' threads, pruned to the weeks within join range of ``polls_df``."""
        days = None
        if not self.threads.is_empty():
            first_arrival, last_arrival = map(unix_second, get_arrival_range(polls_df))
            window_seconds = LOOK_BACK_SECONDS + LOOK_AHEAD_SECONDS
            days = range(
                (first_arrival - window_seconds - WEEK) // DAY,
                (last_arrival + window_seconds) // DAY + 1,
            )
        return self.threads.read_cells(self.threads.cells_of(comments_df), days).drop(
            "week"
        )

    def _reopened(self, new_threads_df: DataFrame) -> DataFrame:
        """Return the stored comments to rejoin because a new poll may supply a missing or earlier parent."""
        first_arrival, last_arrival = map(
            unix_second, get_arrival_range(new_threads_df)
        )
        since = first_arrival - LOOK_AHEAD_SECONDS
        until = last_arrival + LOOK_BACK_SECONDS
        stored_df = self.table.read(range(since // DAY, until // DAY + 1))
        candidates_df = stored_df.filter(
            F.col("received_at") >= F.timestamp_seconds(F.lit(since))
        )
        earliest_df = new_threads_df.groupBy("submissionid").agg(
            F.min("received_at").alias("earliest_new")
        )
        affected_df = join_lookup(candidates_df, earliest_df, ["submissionid"])
        return affected_df.filter(
            "parent IS NULL OR earliest_new <= parent.received_at"
        )
