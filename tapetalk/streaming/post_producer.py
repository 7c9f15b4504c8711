"""Publish posts polled from the forum site to the submission and comment topics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapetalk.codecs.messages import Codec
from tapetalk.codecs.records import COMMENT, SUBMISSION, RecordType
from tapetalk.operators.delivery import DELIVERY_ORDER
from tapetalk.operators.polls import (
    HAS_THREAD_TEXT,
    SKIP_REASONS,
    with_rejection_reason,
    get_thread_versions,
    with_thread_text,
)
from tapetalk.session import run_concurrently
from tapetalk.sources.tables import SCHEMAS, stream_table
from tapetalk.sources.topics import Topics, open_topics
from tapetalk.storage.keyed_table import KeyedTable, TableSpec
from tapetalk.streaming.incremental import CellTable
from tapetalk.streaming.job import resolve_initial_start
from tapetalk.streaming.ordered_job import OrderedJob
from tapetalk.workspace import cached

THREAD_POLLS = TableSpec(
    name="thread_polls",
    columns={
        "submissionid": "string",
        "received_at": "timestamp",
        "seq": "bigint",
        "title": "string",
        "selftext": "string",
    },
    key=("submissionid", *DELIVERY_ORDER),
)

SCREENED_POLL_COLUMNS = {
    "seq": "bigint",
    "received_at": "timestamp",
    "feed": "string",
    "id": "string",
    "subreddit": "string",
    "created_utc": "double",
    "score": "int",
    "name": "string",
    "title": "string",
    "selftext": "string",
    "upvote_ratio": "double",
    "num_comments": "int",
    "body": "string",
    "submissionid": "string",
    "reason": "string",
}

REJECTED_POSTS = TableSpec(
    name="rejected_posts", columns=SCREENED_POLL_COLUMNS, key=("seq",)
)

ORPHANED_COMMENTS = TableSpec(
    name="orphaned_comments",
    columns=SCREENED_POLL_COLUMNS,
    key=("submissionid", *DELIVERY_ORDER),
    time="received_at",
)


class PostProducer(OrderedJob):
    """Publishes posts from followed forums that were created at or after the initial run's ``since``.

    Posts with a missing field are written to the ``rejected_posts`` table under ``root``. Comments with an
    unknown thread are buffered in ``orphaned_comments``, then published and deleted once the thread arrives.
    Batches must arrive in delivery order; rows within a batch may be in any order.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        topics: Topics,
        followed_forums: DataFrame,
        since: datetime,
        codec: Codec,
    ):
        self.topics = topics
        self.followed_forums = followed_forums
        self.since = since
        self.codec = codec
        self.threads = CellTable(spark, root, THREAD_POLLS)
        self.rejected = KeyedTable(spark, root, REJECTED_POSTS)
        self.orphans = KeyedTable(spark, root, ORPHANED_COMMENTS)

    def prepare(self, stream_df: DataFrame, progress: str) -> DataFrame:
        self.since = resolve_initial_start(stream_df.sparkSession, progress, self.since)
        return stream_df

    def write_batch(self, df: DataFrame, batch_id: str) -> None:
        polls_df = with_rejection_reason(df, self.followed_forums, self.since)
        valid_df = polls_df.filter("reason IS NULL")
        new_threads_df = get_thread_versions(df).filter(HAS_THREAD_TEXT)
        had_orphans = not self.orphans.is_empty()
        matched_orphans_df = self.orphans.read_for(new_threads_df)
        comments_df = valid_df.filter("feed = 'comment'").unionByName(
            matched_orphans_df
        )
        threads_df = new_threads_df.unionByName(
            self.threads.read_cells(self.threads.cells_of(comments_df))
        )

        with cached(with_thread_text(comments_df, threads_df)) as enriched_df:
            orphans_df = enriched_df.filter("submissiontitle IS NULL").withColumn(
                "reason", F.lit("missing_parent")
            )
            run_concurrently(
                df.sparkSession,
                lambda: self._publish(
                    valid_df.filter("feed = 'submission'"), SUBMISSION, batch_id
                ),
                lambda: self._publish(
                    enriched_df.filter("submissiontitle IS NOT NULL"), COMMENT, batch_id
                ),
                lambda: self.threads.upsert(new_threads_df),
                lambda: self.orphans.upsert(orphans_df),
                lambda: self.rejected.upsert(
                    polls_df.filter(~F.col("reason").isin(*SKIP_REASONS))
                ),
            )
        # Delete matched orphans last, so that a retry still finds them if the batch fails before this point.
        if had_orphans:
            self.orphans.replace_keys(matched_orphans_df)

    def _publish(
        self, posts_df: DataFrame, record_type: RecordType, batch_id: str
    ) -> None:
        records_df = posts_df.withColumns(
            {"created_utc": F.col("created_utc").cast("int"), "item": F.lit(0)}
        )
        self.topics.publish(
            self.codec.encode(records_df, record_type), record_type.topic, batch_id
        )


def run_post_producer(
    spark: SparkSession,
    followed_forums: DataFrame,
    codec: Codec,
    *,
    polls: str,
    topics: str,
    root: str,
    since: datetime,
    live: bool = False,
) -> PostProducer:
    """Publish the posts from both feeds in ``polls`` to ``topics``, resuming from the checkpoint under ``root``."""
    producer = PostProducer(
        spark, root, open_topics(spark, topics), followed_forums, since, codec
    )
    stream_df = stream_table(spark, polls, SCHEMAS["forum_polls"], in_order=True)
    producer.run(stream_df, f"{root}/progress/publish-posts", live)
    return producer
