"""Tests that results are independent of micro-batch size and that per-batch cost does not grow with history."""

from itertools import pairwise
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from tapetalk.codecs.json_format import JsonCodec
from tapetalk.functions.time import HOUR, MINUTE
from tapetalk.settings import BATCH_BYTES_PER_CORE
from tapetalk.sources.capture import Capture
from tapetalk.streaming import incremental
from tapetalk.streaming.incremental import CellTable
from tapetalk.streaming.ordered_job import OrderedJob
from tapetalk.streaming.processor import run_processor
from tapetalk.streaming.running_count import COUNTED_COMMENTS
from tapetalk.streaming.views import run_view
from tests.support.compare import assert_same_rows
from tests.support.events import recorded_work
from tests.support.market import START, TABLES, at, make_df, write_capture

STREAMING_PREFIXES = (
    "stream_",
    "store_",
    "publish_",
    "process_topics",
    "quarantine_",
    "feeds_",
)
GAP_SECONDS = 15
GROWING_VIEWS = (
    "minute-bars",
    "price-sentiment",
    "sliding-sentiment",
    "comment-counts",
    "bursts",
    "comment-parents",
)


@pytest.fixture(scope="module")
def piecemeal(spark):
    """Return a SparkSession whose streams read one file per micro-batch."""
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_PER_CORE.name, 1)
    return session


@pytest.fixture(scope="module")
def scattered_dir(spark, tmp_path_factory):
    """Write the market dataset as three files per table, with rows interleaved and out of order."""
    capture_dir = tmp_path_factory.mktemp("scattered")
    for file_index in range(3):
        write_capture(
            capture_dir,
            {name: rows[file_index::3][::-1] for name, rows in TABLES.items()},
        )
    return str(capture_dir)


def test_deduplicates_messages_across_batches(piecemeal, market_dir, tmp_path):
    def make_message(offset, millis):
        return (
            "stockprices",
            0,
            offset,
            at(0),
            None,
            b'{"p": 1, "s": "A", "t": %s, "v": 1}' % millis,
        )

    valid = make_message(63, b"1000")
    bad_field = make_message(-1, b"null")
    bad_time = make_message(64, b"1700000000000000000")
    for messages in (
        [valid, bad_field, bad_time],
        [bad_time, valid, bad_field, make_message(127, b"2000")],
    ):
        write_capture(tmp_path, {"broker_log": messages})
    paths = {
        "source": f"{tmp_path}/broker_log.parquet",
        "store": f"{tmp_path}/store",
        "progress": f"{tmp_path}/done",
    }
    processor = run_processor(
        piecemeal, Capture(piecemeal, market_dir).analyzer(), JsonCodec(), **paths
    )
    assert processor.intake.read().select("batch").distinct().count() == 2
    assert_same_rows(
        processor.run_report().filter("messages > 0").drop("run"), [("prices", 4, 1, 2)]
    )
    assert_same_rows(
        processor.rejected.read().select("reason"), [("bad_field",), ("bad_time",)]
    )


def test_unordered_backlog_is_batched_in_order_and_resumes_from_checkpoint(
    spark, piecemeal, scattered_dir
):
    batches = []

    class RecordingJob(OrderedJob):
        def write_batch(self, batch_df, batch_id):
            batches.append(
                (batch_id, sorted(batch_df.select("received_at", "seq").collect()))
            )
            if len(batches) == 2:
                raise OSError("made-up write failure")

    with pytest.raises(StreamingQueryException, match="made-up"):
        RecordingJob().run(
            Capture(piecemeal, scattered_dir).stream("trade_records", True),
            f"{scattered_dir}/progress",
        )
    RecordingJob().run(
        Capture(spark, scattered_dir).stream("trade_records", True),
        f"{scattered_dir}/progress",
    )
    assert batches.pop(1) == batches[1]
    batch_rows = [rows for _, rows in batches]
    assert all(earlier[-1] < later[0] for earlier, later in pairwise(batch_rows))
    assert (
        sum(map(len, batch_rows))
        == len(TABLES["trade_records"])
        > 1.7 * max(map(len, batch_rows))
    )


def activity(indices):
    """Generate one trade, one comment and two polls per index, at intervals of ``GAP_SECONDS``."""
    trades, comments, polls = [], [], []
    for n in indices:
        row = {"seq": 2 * n, "received_at": at(GAP_SECONDS * n)}
        epoch_seconds = START + GAP_SECONDS * n
        symbol = ("ZORV", "ACME", "NEV")[n % 3]
        submission_id = f"s{n // 10}"
        trades.append(
            row | {"p": 9.0, "s": symbol, "t": 1000 * epoch_seconds, "v": 1.0}
        )
        comments.append(
            row
            | {
                "id": f"c{n}",
                "created_utc": epoch_seconds,
                "submissionid": submission_id,
                "submissiontitle": symbol,
            }
        )
        polls += [
            comments[-1] | {"feed": "comment"},
            row | {"feed": "submission", "id": submission_id, "seq": 2 * n + 1},
        ]
    return {"trade_records": trades, "comment_records": comments, "forum_polls": polls}


@pytest.mark.parametrize("view", GROWING_VIEWS)
def test_rows_read_for_late_data_stay_bounded_with_20x_history(spark, tmp_path, view):
    capture = Capture(
        spark,
        write_capture(
            tmp_path, {name: TABLES[name] for name in ("tickers", "lexicon")}
        ),
    )

    def measure_rows_read(history):
        write_capture(tmp_path, activity(history))
        run_view(view, capture, f"{tmp_path}/view")
        late_rows = activity(range(7, history.stop, history.stop // 3))
        arrival = {"received_at": at(GAP_SECONDS * history.stop)}
        redeliveries = {
            name: [
                row | arrival | {"seq": -row["seq"] - history.stop}
                for row in late_rows[name]
            ]
            for name in late_rows
        }
        new_rows = activity(range(history.stop, history.stop + 100))
        write_capture(
            tmp_path, {name: new_rows[name] + redeliveries[name] for name in new_rows}
        )
        with recorded_work(spark, tmp_path) as metrics:
            run_view(view, capture, f"{tmp_path}/view")
        return metrics.rows_read

    short_history_reads = measure_rows_read(range(2_000))
    long_history_reads = measure_rows_read(range(2_100, 40_000))
    assert long_history_reads < 1.5 * short_history_reads


@pytest.mark.parametrize(("cells", "ranges"), [(2048, 64), (10, 64), (10, 2), (0, 1)])
def test_read_cells_is_independent_of_cell_and_range_limits(
    spark, tmp_path, cells, ranges
):
    time_offsets = [
        hour * HOUR + minute * MINUTE + 59
        for hour in (-500_000, 0, 1, 30, 31, 99)
        for minute in range(12)
    ]
    rows = [
        (ticker, at(offset_seconds), "c")
        for ticker in "AB"
        for offset_seconds in time_offsets
    ]
    expected = rows[:14] + rows[20::7]
    schema = "ticker string, created_utc timestamp, id string"
    table = CellTable(spark, str(tmp_path), COUNTED_COMMENTS, MINUTE)
    table.upsert(make_df(spark, rows, schema))
    with patch.multiple(incremental, MAX_LISTED_CELLS=cells, MAX_TIME_RANGES=ranges):
        assert_same_rows(
            table.read_cells(table.cells_of(make_df(spark, expected, schema))), expected
        )
