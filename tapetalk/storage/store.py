"""The dashboard's prices, submissions and comments tables, and the optional trade tape stored alongside them."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tapetalk.operators.delivery import DELIVERY_ORDER, POSITION_COLUMNS, WRITE_ORDER
from tapetalk.operators.posts import POST_KEY
from tapetalk.storage.keyed_table import KeyedTable, TableSpec

RETENTION = timedelta(seconds=604_800)

WRITE_COLUMNS = {
    "written_at": "timestamp",
    "source_part": "bigint",
    "source_offset": "bigint",
}

PRICES_SPEC = TableSpec(
    name="prices",
    columns={
        "symbol": "string",
        "timestamp": "timestamp",
        "price": "double",
        "volume": "double",
        "conditions": "array<string>",
        **WRITE_COLUMNS,
    },
    key=("symbol", "timestamp"),
    time="timestamp",
    version=WRITE_ORDER,
)

SUBMISSIONS_SPEC = TableSpec(
    name="submissions",
    columns={
        "ticker": "string",
        "created_utc": "timestamp",
        "id": "string",
        "name": "string",
        "title": "string",
        "title_sentiment_score": "double",
        "selftext": "string",
        "selftext_sentiment_score": "double",
        "subreddit": "string",
        "upvote_ratio": "double",
        "num_comments": "int",
        "score": "int",
        "submission_tickers": "array<string>",
        **WRITE_COLUMNS,
    },
    key=POST_KEY,
    time="created_utc",
    version=WRITE_ORDER,
)

COMMENTS_SPEC = TableSpec(
    name="comments",
    columns={
        "ticker": "string",
        "created_utc": "timestamp",
        "id": "string",
        "body": "string",
        "body_sentiment_score": "double",
        "subreddit": "string",
        "submissionid": "string",
        "submissiontitle": "string",
        "submissiontitle_sentiment_score": "double",
        "submissionselftext": "string",
        "submissionselftext_sentiment_score": "double",
        "score": "int",
        "submission_tickers": "array<string>",
        **WRITE_COLUMNS,
    },
    key=POST_KEY,
    time="created_utc",
    version=WRITE_ORDER,
)

TAPE_SPEC = TableSpec(
    name="tape",
    columns={
        "seq": "bigint",
        "symbol": "string",
        "trade_time": "timestamp",
        "price": "double",
        "volume": "double",
        "conditions": "array<string>",
        "received_at": "timestamp",
    },
    key=("symbol", "trade_time", "price", "volume"),
    time="trade_time",
    version=DELIVERY_ORDER,
    first_wins=True,
)


class Store:
    """The dashboard tables under ``root``, created if missing."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.prices = KeyedTable(spark, root, PRICES_SPEC)
        self.submissions = KeyedTable(spark, root, SUBMISSIONS_SPEC)
        self.comments = KeyedTable(spark, root, COMMENTS_SPEC)

    @property
    def tables(self) -> tuple[KeyedTable, ...]:
        """All three tables. Each key starts with the ticker symbol, followed by the event time."""
        return self.prices, self.submissions, self.comments

    def register_views(self, prefix: str = "") -> None:
        """Register each table's current snapshot as a temp view named ``prefix`` plus the table name."""
        for table in self.tables:
            table.read().drop(*POSITION_COLUMNS).createOrReplaceTempView(
                prefix + table.spec.name
            )

    def listing(self) -> DataFrame:
        """Union the keys, write times and measures of all three tables, filling missing columns with null."""
        post_columns = ("ticker", "created_utc AS event_time", "id", "written_at")
        prices = self.prices.read().selectExpr(
            "'prices' AS store",
            "symbol AS ticker",
            "timestamp AS event_time",
            "'' AS id",
            "written_at",
            "price",
            "volume",
        )
        submissions = self.submissions.read().selectExpr(
            "'submissions' AS store",
            *post_columns,
            "title_sentiment_score AS title_score",
            "selftext_sentiment_score AS selftext_score",
        )
        comments = self.comments.read().selectExpr(
            "'comments' AS store",
            *post_columns,
            "submissiontitle_sentiment_score AS title_score",
            "submissionselftext_sentiment_score AS selftext_score",
            "body_sentiment_score AS body_score",
        )
        return prices.unionByName(submissions, allowMissingColumns=True).unionByName(
            comments, allowMissingColumns=True
        )
