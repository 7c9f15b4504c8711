"""CLI command handlers. Each takes the input tables and its own options, and may return a result to display."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapetalk.analytics import discussion, impact, network, trading, vocabulary
from tapetalk.codecs.avro_format import AvroCodec
from tapetalk.codecs.json_format import JsonCodec
from tapetalk.dashboard import panels
from tapetalk.dashboard.board import build_ticker_dashboard
from tapetalk.dashboard.overview import build_ticker_overview
from tapetalk.operators.delivery import POSITION_COLUMNS
from tapetalk.plans.catalog import QUERIES
from tapetalk.sources.capture import Capture
from tapetalk.sources.topics import open_topics
from tapetalk.storage import upkeep
from tapetalk.storage.files import Folder
from tapetalk.storage.keyed_table import KeyedTable, TableSpec, list_tables
from tapetalk.storage.mirror import MirrorSink
from tapetalk.storage.purge import purge_withdrawn
from tapetalk.storage.store import (
    COMMENTS_SPEC,
    PRICES_SPEC,
    RETENTION,
    SUBMISSIONS_SPEC,
    TAPE_SPEC,
    Store,
)
from tapetalk.storage.sweeper import RetentionPolicy
from tapetalk.streaming.application import run_application
from tapetalk.streaming.loaders import LOADERS
from tapetalk.streaming.post_producer import run_post_producer
from tapetalk.streaming.processor import run_processor
from tapetalk.streaming.trade_producer import run_trade_producer
from tapetalk.streaming.views import run_view

Assignments = Sequence[tuple[str, str]]

CODECS = {"avro": AvroCodec(), "json": JsonCodec()}

PANELS = {
    "sentiment-gauge": (COMMENTS_SPEC, panels.sentiment_gauge),
    "comment-sentiment": (COMMENTS_SPEC, panels.comment_sentiment),
    "comment-count": (COMMENTS_SPEC, panels.comment_count),
    "latest-price": (PRICES_SPEC, panels.latest_price),
    "price-change": (PRICES_SPEC, panels.price_change),
    "price-series": (PRICES_SPEC, panels.price_series),
    "volume-series": (PRICES_SPEC, panels.volume_series),
}

# Maps each report name to its function, followed by the specs of its input tables in argument order.
REPORTS = {
    "summary": (discussion.sentiment_summary, SUBMISSIONS_SPEC, COMMENTS_SPEC),
    "trending": (discussion.trending, COMMENTS_SPEC),
    "spikes": (discussion.mention_spikes, COMMENTS_SPEC),
    "sentiment-index": (discussion.decayed_sentiment, COMMENTS_SPEC),
    "extreme-comments": (discussion.extreme_comments, COMMENTS_SPEC),
    "distinctive-words": (vocabulary.distinctive_words, COMMENTS_SPEC),
    "co-mentions": (network.co_mentions, SUBMISSIONS_SPEC),
    "groups": (network.groups, SUBMISSIONS_SPEC),
    "change-matrix": (trading.hourly_change_matrix, PRICES_SPEC),
    "price-grid": (trading.step_grid, PRICES_SPEC),
    "hourly-facts": (impact.hourly_facts, TAPE_SPEC, COMMENTS_SPEC),
    "price-impact": (impact.price_impact, COMMENTS_SPEC, TAPE_SPEC),
    "volume-impact": (impact.volume_impact, SUBMISSIONS_SPEC, TAPE_SPEC),
}


def publish_trades(
    capture: Capture,
    *,
    feed: str,
    topics: str,
    archive: str,
    root: str,
    wire_format: str = "avro",
    live: bool = False,
) -> None:
    """Publish the listed symbols' trades from the raw market feed, and archive them."""
    locations = {"feed": feed, "topics": topics, "archive": archive, "root": root}
    run_trade_producer(
        capture.spark, capture.dictionary(), CODECS[wire_format], **locations, live=live
    )


def publish_posts(
    capture: Capture,
    *,
    polls: str,
    topics: str,
    root: str,
    since: datetime | None = None,
    wire_format: str = "avro",
    live: bool = False,
) -> None:
    """Publish submissions and comments from the followed forums."""
    forums = capture.table("followed_forums")
    locations = {"polls": polls, "topics": topics, "root": root}
    run_post_producer(
        capture.spark,
        forums,
        CODECS[wire_format],
        **locations,
        since=_default_to_now(since),
        live=live,
    )


def process(
    capture: Capture,
    *,
    source: str,
    store: str,
    progress: str,
    after: datetime | None = None,
    starting_offsets: str = "latest",
    mirror: str | None = None,
    mirror_option: Assignments = (),
    sweep_hours: float | None = None,
    days: float = RETENTION.days,
    wire_format: str = "avro",
    live: bool = False,
) -> DataFrame:
    """Decode, score and store messages from all topics, and report the run's ingestion metrics."""
    processor = run_processor(
        capture.spark,
        capture.analyzer(),
        CODECS[wire_format],
        source=source,
        store=store,
        progress=progress,
        after=after,
        starting_offsets=starting_offsets,
        mirror=MirrorSink(mirror, dict(mirror_option)) if mirror else None,
        retention=(
            RetentionPolicy(timedelta(days=days), timedelta(hours=sweep_hours))
            if sweep_hours
            else None
        ),
        live=live,
    )
    return processor.run_report()


def run_all(
    capture: Capture,
    *,
    store: str,
    topics: str | None = None,
    since: datetime | None = None,
    wire_format: str = "avro",
    live: bool = False,
) -> None:
    """Run both producers and the processor, from the raw feeds to the stored tables."""
    custom_topics = (
        open_topics(capture.spark, topics, starting_offsets="earliest")
        if topics
        else None
    )
    run_application(
        capture, store, _default_to_now(since), CODECS[wire_format], custom_topics, live
    )


def load(
    capture: Capture,
    table: str,
    *,
    store: str,
    tolerate_loss: bool = False,
    live: bool = False,
) -> None:
    """Load already decoded records into one stored table."""
    LOADERS[table](replace(capture, tolerate_loss=tolerate_loss), store, live)


def keep_view(
    capture: Capture,
    view: str,
    *,
    root: str,
    tolerate_loss: bool = False,
    live: bool = False,
) -> DataFrame:
    """Refresh a live view and show it."""
    return run_view(view, replace(capture, tolerate_loss=tolerate_loss), root, live)


def show_board(
    capture: Capture,
    *,
    store: str,
    ticker: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Show all dashboard panels for a ticker, or one overview row per ticker if none is given."""
    prices, submissions, comments = (
        table.read() for table in _open_existing_store(capture, store).tables
    )
    now = _default_to_now(now)
    if ticker is None:
        return build_ticker_overview(prices, submissions, comments, now)
    return build_ticker_dashboard(prices, comments, ticker, now, now)


def show_panel(
    capture: Capture,
    panel: str,
    *,
    store: str,
    ticker: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Show one dashboard panel, optionally filtered by ticker."""
    spec, build_panel = PANELS[panel]
    df = _read_stored_rows(capture, store, spec)
    if ticker is not None:
        df = df.filter(F.col(spec.owner) == ticker)
    extra_args = (
        [capture.table("forum_colours")]
        if build_panel is panels.comment_sentiment
        else []
    )
    return build_panel(df, _default_to_now(now), *extra_args)


def show_report(capture: Capture, report: str, *, store: str) -> DataFrame:
    """Run a report on the stored tables using their existing scores. Some reports need the trade tape to be loaded."""
    build_report, *specs = REPORTS[report]
    return build_report(
        *(_read_stored_rows(capture, store, spec) for spec in specs)
    ).drop(*POSITION_COLUMNS)


def run_sql(
    capture: Capture, statement: str, *, store: str, bind: Assignments = ()
) -> DataFrame:
    """Run SQL over the stored tables."""
    _open_existing_store(capture, store).register_views()
    return capture.spark.sql(statement, args=dict(bind))


def run_query(capture: Capture, query: str) -> DataFrame:
    """Run a predefined query over the tables in the data folder."""
    if capture.folder is None:
        raise ValueError("a query needs the folder of its input tables: give --data")
    return QUERIES[query](capture.spark, capture.folder)


def expire(
    capture: Capture,
    *,
    store: str,
    now: datetime | None = None,
    days: float = RETENTION.days,
) -> DataFrame:
    """Delete stored rows whose last write is older than the retention period."""
    return upkeep.expire(
        _open_existing_store(capture, store), _default_to_now(now), timedelta(days=days)
    )


def compact(capture: Capture, *, store: str) -> DataFrame:
    """Compact the stored tables to one row per key, so they can be read without a shuffle."""
    return upkeep.compact(_open_existing_store(capture, store))


def backfill(capture: Capture, *, store: str) -> DataFrame:
    """Backfill the comment table from all comment records after a ticker dictionary change."""
    comments = _open_existing_store(capture, store).comments
    return upkeep.backfill_tickers(
        comments, capture.table("comment_records"), capture.analyzer()
    )


def rescore(capture: Capture, *, store: str) -> DataFrame:
    """Rescore the stored comments with a different lexicon or rule set."""
    return upkeep.rescore_comments(
        _open_existing_store(capture, store).comments, capture.scorer()
    )


def purge(capture: Capture, *, store: str) -> DataFrame:
    """Purge text that the records mark as withdrawn. Afterwards, manually delete the folders listed by `unused`."""
    _, submissions, comments = _open_existing_store(capture, store).tables
    return purge_withdrawn(
        submissions,
        comments,
        capture.table("submission_records"),
        capture.table("comment_records"),
    )


def list_unused(capture: Capture, *, root: str, hours: float = 24) -> None:
    """Print the data folders no longer referenced by the tables of a store or job."""
    for table in list_tables(capture.spark, root):
        for folder in table.unused_folders(datetime.now(UTC) - timedelta(hours=hours)):
            print(folder)


def _open_existing_store(capture: Capture, store: str) -> Store:
    Folder(capture.spark, store).require()
    return Store(capture.spark, store)


def _read_stored_rows(capture: Capture, store: str, spec: TableSpec) -> DataFrame:
    Folder(capture.spark, f"{store}/{spec.name}").require()
    return KeyedTable(capture.spark, store, spec).read()


def _default_to_now(timestamp: datetime | None) -> datetime:
    return timestamp or datetime.now(UTC)


COMMANDS = {
    "publish-trades": publish_trades,
    "publish-posts": publish_posts,
    "process": process,
    "run": run_all,
    "load": load,
    "view": keep_view,
    "board": show_board,
    "panel": show_panel,
    "report": show_report,
    "sql": run_sql,
    "query": run_query,
    "expire": expire,
    "compact": compact,
    "backfill": backfill,
    "rescore": rescore,
    "purge": purge,
    "unused": list_unused,
}
