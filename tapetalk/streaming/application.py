"""End-to-end pipeline that runs both producers and the processor under one root directory."""

from datetime import datetime

from pyspark.sql.streaming import StreamingQuery

from tapetalk.codecs.messages import Codec
from tapetalk.sources.capture import Capture
from tapetalk.sources.topics import FolderTopics, Topics
from tapetalk.storage.store import Store
from tapetalk.streaming.post_producer import PostProducer
from tapetalk.streaming.processor import TopicProcessor
from tapetalk.streaming.trade_producer import TradeProducer

POLL_INTERVAL_SECONDS = 1


def run_application(
    capture: Capture,
    root: str,
    since: datetime,
    codec: Codec,
    topics: Topics | None = None,
    live: bool = False,
) -> Store:
    """Stream the capture's two raw feeds through the topics into the tables and return the store.

    The tables, ``archive`` and ``progress`` are stored under ``root``, as are the topics unless ``topics``
    is provided. Posts created before ``since`` are treated as backlog. If any job fails, all three stop.
    """
    spark = capture.spark
    analyzer = capture.analyzer()
    store = Store(spark, root)
    topics = topics or FolderTopics(spark, f"{root}/topics")
    trade_producer = TradeProducer(
        spark, root, topics, f"{root}/archive", analyzer.dictionary, codec
    )
    post_producer = PostProducer(
        spark, root, topics, capture.table("followed_forums"), since, codec
    )
    processor = TopicProcessor(store, analyzer, codec)
    frames = capture.stream("trade_feed")
    polls = capture.stream("forum_polls", in_order=True)
    queries = []
    try:
        queries.append(
            trade_producer.start(frames, f"{root}/progress/publish-trades", live)
        )
        queries.append(
            post_producer.start(polls, f"{root}/progress/publish-posts", live)
        )
        if not live:
            _await_all(queries)
        queries.append(
            processor.start(topics.stream(), f"{root}/progress/process", live)
        )
        _await_all(queries)
    finally:
        for query in queries:
            query.stop()
    return store


def _await_all(queries: list[StreamingQuery]) -> None:
    running = queries
    while running:
        running = [
            query
            for query in running
            if not query.awaitTermination(POLL_INTERVAL_SECONDS)
        ]
