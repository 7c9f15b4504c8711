"""Redact stored text that was deleted by its author or removed by a moderator on the forum."""

import operator
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapetalk.operators.distribution import broadcast_if_small
from tapetalk.operators.posts import POST_KEY
from tapetalk.operators.sentiment import score_column
from tapetalk.session import run_concurrently
from tapetalk.storage.keyed_table import KeyedTable
from tapetalk.workspace import materialize

# Deletion markers that the forum shows in place of withdrawn text.
DELETED, REMOVED = "[deleted]", "[removed]"


def purge_withdrawn(
    submissions: KeyedTable,
    comments: KeyedTable,
    submission_records: DataFrame,
    comment_records: DataFrame,
) -> DataFrame:
    """Replace withdrawn text with a marker and zero its score; return each redaction with its ``old_score``.

    Text is withdrawn if any record has a deletion marker for it. A submission's text is also redacted from
    comment rows that embed it. Day partitions with any version of the text are rewritten, and the old files are
    deleted if these table instances wrote them. Files from earlier runs are listed by ``unused_folders``.
    """

    def get_withdrawn_ids(
        records: DataFrame, text_column: str, id_column: str
    ) -> DataFrame:
        return records.filter(F.col(text_column).isin(DELETED, REMOVED)).select(
            F.col(id_column).alias("id")
        )

    thread_ids = get_withdrawn_ids(submission_records, "selftext", "id")
    thread_ids = materialize(
        thread_ids.union(
            get_withdrawn_ids(comment_records, "submissionselftext", "submissionid")
        ).distinct()
    )
    comment_ids = materialize(
        get_withdrawn_ids(comment_records, "body", "id").distinct()
    )
    reports = run_concurrently(
        submissions.spark,
        partial(_redact_texts, submissions, {"selftext": thread_ids}),
        partial(
            _redact_texts,
            comments,
            {
                "body": comment_ids,
                "submissionselftext": thread_ids.toDF("submissionid"),
            },
        ),
    )
    return reduce(DataFrame.union, reports)


def _redact_texts(table: KeyedTable, withdrawn: dict[str, DataFrame]) -> DataFrame:
    """Redact one table. ``withdrawn`` maps each text column to the IDs to redact, named after their join key."""
    should_redact = {
        field: F.col(f"erase_{field}") & ~F.col(field).isin("", DELETED, REMOVED)
        for field in withdrawn
    }

    def add_flags(df: DataFrame) -> DataFrame:
        for field, ids in withdrawn.items():
            df = df.join(
                broadcast_if_small(ids.withColumn(f"erase_{field}", F.lit(True))),
                ids.columns,
                "left",
            )
        return df

    def redact(df: DataFrame) -> DataFrame:
        texts = {
            field: F.when(should_redact[field], DELETED).otherwise(F.col(field))
            for field in should_redact
        }
        scores = {
            score_column(field): F.when(should_redact[field], 0.0).otherwise(
                F.col(score_column(field))
            )
            for field in should_redact
        }
        return add_flags(df).withColumns(texts | scores)

    report_entries = (
        F.when(
            should_redact[field],
            F.struct(
                F.lit(field).alias("field"),
                F.col(score_column(field)).alias("old_score"),
            ),
        )
        for field in should_redact
    )
    redactions_df = add_flags(table.read()).select(
        *POST_KEY, F.inline(F.array_compact(F.array(*report_entries)))
    )
    report_df = materialize(redactions_df.select("field", *POST_KEY, "old_score"))
    if days := table.days_of(
        add_flags(table.read_versions()).filter(
            reduce(operator.or_, should_redact.values())
        )
    ):
        table.rewrite(redact, days)
    table.free(table.replaced_folders())
    return report_df
