"""Test the shuffle cost of refreshing the dashboard and of splitting a backlog into steps."""

from pyspark.sql import functions as F

from tapetalk.functions.time import DAY, HOUR
from tapetalk.sources.capture import Capture
from tapetalk.streaming.live_board import LiveBoard
from tapetalk.streaming.ordered_job import OrderedJob
from tapetalk.streaming.price_sentiment import union_streams
from tests.support.compare import assert_same_rows
from tests.support.events import recorded_work
from tests.support.market import START, at, make_df, write_capture


def trade(symbol, second, price, received):
    return {
        "seq": second,
        "received_at": at(received),
        "p": price,
        "s": symbol,
        "t": 1000 * (START + second),
        "v": 1.0,
    }


def test_refresh_does_not_shuffle_prices_too_old_to_display(
    spark, market, empty_dir, tmp_path
):
    job = LiveBoard(spark, f"{tmp_path}/board", market.analyzer(), [at(2 * DAY)])
    history = [trade("BUSY", second, 1.0, HOUR) for second in range(0, DAY, 10)]
    history += [
        trade("RARE", 5, 3.0, HOUR),
        trade("RARE", 6, 4.0, HOUR),
        trade("GONE", 0, 9.0, -6 * DAY),
    ]
    updates = [
        trade("BUSY", DAY - 10, 2.0, DAY),
        trade("BUSY", 2 * DAY - 1, 7.0, DAY),
        trade("RARE", 6, 2.5, DAY),
    ]
    for batch_id, records in enumerate((history, updates)):
        job.prices.write_batch(make_df(spark, records, "trade_records"), str(batch_id))
    empty_stream = union_streams(
        *map(Capture(spark, empty_dir).stream, ("trade_records", "comment_records"))
    )
    with recorded_work(spark, tmp_path) as metrics:
        job.run(empty_stream, f"{tmp_path}/progress")
    actual = job.boards.read().select(
        "ticker", "price", "price_change", "series_points"
    )
    assert_same_rows(actual, [("BUSY", 7.0, 5.0, 1), ("RARE", 2.5, -0.5, 0)])
    assert metrics.rows_shuffled < len(history) / 20


def test_batch_is_split_into_steps_without_shuffle(spark, tmp_path):
    step_dfs = []

    class RecordingJob(OrderedJob):
        def step(self):
            return F.floor(F.col("seq") / 1000)

        def write_batch(self, df, batch_id):
            step_dfs.append(df)

    capture = Capture(
        spark,
        write_capture(
            tmp_path, {"trade_records": [trade("A", n, 1.0, n) for n in range(3000)]}
        ),
    )
    with recorded_work(spark, tmp_path) as metrics:
        RecordingJob().run(
            capture.stream("trade_records", in_order=True), f"{tmp_path}/progress"
        )
    actual = [sorted(row.seq for row in step_df.collect()) for step_df in step_dfs]
    assert actual == [[*range(start, start + 1000)] for start in (0, 1000, 2000)]
    assert metrics.rows_shuffled == 0
