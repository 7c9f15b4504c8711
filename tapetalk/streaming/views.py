"""Registry of live views and their input streams."""

from pyspark.sql import DataFrame

from tapetalk.sources.capture import Capture
from tapetalk.streaming.alerts import PriceMoveAlerts
from tapetalk.streaming.bursts import DiscussionBursts
from tapetalk.streaming.job import LiveView
from tapetalk.streaming.lateness import TradeLateness
from tapetalk.streaming.minute_bars import MinuteBars
from tapetalk.streaming.parent_join import CommentParentJoin
from tapetalk.streaming.price_sentiment import PriceSentimentWindows, union_streams
from tapetalk.streaming.quotes import LatestQuotes
from tapetalk.streaming.running_count import RunningCount
from tapetalk.streaming.silences import FeedOutageDetector
from tapetalk.streaming.sliding_sentiment import SlidingSentiment

VIEW_NAMES = (
    "quotes",
    "outages",
    "lateness",
    "minute-bars",
    "alerts",
    "sliding-sentiment",
    "comment-counts",
    "bursts",
    "comment-parents",
    "price-sentiment",
)


def build_view(name: str, capture: Capture, root: str) -> tuple[LiveView, DataFrame]:
    """Build the named view with its tables under ``root``, and return it along with its input stream."""
    spark = capture.spark
    match name:
        case "quotes":
            return LatestQuotes(spark, root, capture.dictionary()), capture.stream(
                "trade_feed"
            )
        case "outages":
            return FeedOutageDetector(spark, root), capture.stream("trade_feed")
        case "lateness":
            return TradeLateness(spark, root), capture.stream("trade_records")
        case "minute-bars":
            return MinuteBars(spark, root), capture.stream("trade_records")
        case "alerts":
            return PriceMoveAlerts(spark, root), capture.stream(
                "trade_records", in_order=True
            )
        case "sliding-sentiment":
            return SlidingSentiment(spark, root, capture.analyzer()), capture.stream(
                "comment_records"
            )
        case "comment-counts":
            return RunningCount(spark, root, capture.dictionary()), capture.stream(
                "comment_records"
            )
        case "bursts":
            return DiscussionBursts(spark, root, capture.scorer()), capture.stream(
                "comment_records"
            )
        case "comment-parents":
            submissions_df = capture.stream("forum_polls").filter("feed = 'submission'")
            comments_df = capture.stream("forum_polls").filter("feed = 'comment'")
            return CommentParentJoin(spark, root), submissions_df.union(comments_df)
        case "price-sentiment":
            combined_df = union_streams(
                capture.stream("trade_records"), capture.stream("comment_records")
            )
            return PriceSentimentWindows(spark, root, capture.analyzer()), combined_df
    raise ValueError(f"there is no view {name!r}; choose from {', '.join(VIEW_NAMES)}")


def run_view(name: str, capture: Capture, root: str, live: bool = False) -> DataFrame:
    """Resume a view from its tables and checkpoint under ``root``, and return its result once it has caught up."""
    view, stream_df = build_view(name, capture, root)
    view.run(stream_df, f"{root}/progress", live)
    return view.result()
