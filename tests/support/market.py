"""A small market dataset covering edge cases. All companies, posts and malformed messages are synthetic.

The data is skewed: one symbol has over a third of the trades, and one thread over a third of the comments.
Rows are in delivery order.
"""

import json
import random
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapetalk.codecs.records import COMMENT, SUBMISSION, TRADE
from tapetalk.functions.time import DAY, HOUR
from tapetalk.sources.tables import SCHEMAS
from tests.support.wire import encode_avro, encode_json, is_complete, to_wire_fields

START = 1_709_251_200
BUSY_HOURS = [
    day * DAY + hour * HOUR
    for day in (0, 1, 5, 8, 9)
    for hour in (0, 14, 15, 16, 17, 18, 23)
]

COMPANIES = [
    ("Zorvex", "ZORV"),
    ("Acme", "ACME"),
    ("Acme Air", "ACA"),
    ("Drell & Wumbry", "DW"),
    ("Twin", "TWA"),
    ("Hulvex (North) Mining", "HVXN"),
    ("Bolt Inc.", "BOLT"),
    ("Longname", "LONGX"),
    ("Dotty", "DT.B"),
    (None, "A"),
    ("Orphan", None),
    ("", "EMPT"),
    ("Blank", ""),
    ("Zorvex", "ZORV"),
    (' Say "Hi",\r\nLtd ', "HI"),
    ("Névrault", "NEV"),
    ("Go", "GO"),
    ("Twin", "TWB"),
]
VALENCES = {
    "good": 1.9,
    "great": 3.1,
    "süß": 1.2345,
    "bomb": -2.2,
    "bad": -2.5,
    "awful": -1.9,
    "kind": 2.4,
    "flat": 0.0,
    ":)": 2.0,
    "LOUD": 3.0,
    "not bad": 1.0,
}
WORD_MODIFIERS = {
    "not": "negate",
    "never": "negate",
    "very": "boost",
    "so": "boost",
    "barely": "dampen",
}
SYMBOLS = ["ZORV"] * 5 + ["ACME", "ACME", "ACA", "DW", "NEV", "zorv", "NOPE"]
FORUMS = ["stocks", "stocks", "Stocks", "ZorvexLounge", "bogo_deals", "unfollowed"]
PHRASES = [
    *"the it was is of but BUT at least this isn't moon dip 42 _ 株 😀 GOOD Bad SÜß VERY".split(),
    *VALENCES,
    *WORD_MODIFIERS,
    "the bomb",
    "kind of",
    "never so",
]
MENTIONS = [
    *"ZORV $ZORV zorv ZORVX ACME_ 𝒜ACME éACME A $LONGX $WXYZ $WXYZé DT.B NÉVRAULT Nevrault twin Orphan".split(),
    *(
        "Acme Air",
        "acme  air",
        "Drell & Wumbry's",
        "hulvex (north) mining",
        "Bolt Inc.",
        "Bolt Inc.x",
        "Longname",
    ),
]
SEPARATORS = [" "] * 8 + [", ", ". ", "! ", "?? ", "\n", "\N{NO-BREAK SPACE}", "-"]

rng = random.Random(11)


def at(offset_seconds: float) -> datetime:
    """Return the UTC timestamp ``offset_seconds`` after ``START``, midnight on the dataset's first day."""
    return datetime.fromtimestamp(START + offset_seconds, UTC)


def _random_text(max_phrases: int, max_mentions: int) -> str | None:
    fragments = rng.choices(PHRASES, k=rng.randint(0, max_phrases))
    fragments += rng.choices(MENTIONS, k=rng.randint(0, max_mentions))
    rng.shuffle(fragments)
    return (
        None
        if rng.random() < 0.04
        else "".join(fragment + rng.choice(SEPARATORS) for fragment in fragments)
    )


def _random_second() -> int:
    boundary_offset = rng.choice(
        [0, 1, 29, 30, 59, 60, 299, 300, 1799, 1800, 1801, 3599]
    )
    return rng.choice(BUSY_HOURS) + rng.choice([boundary_offset, rng.randrange(HOUR)])


def _random_arrival_time(offset_seconds: int) -> datetime:
    delay = rng.choice([0, 0, 0, 1, 1.000_5, 5, 5.001, -3, 2 * HOUR + 1, 3 * DAY])
    return at(min(offset_seconds + delay, 10 * DAY))


def _to_delivery_order(rows: list[dict]) -> list[dict]:
    seq_numbers = rng.sample(range(5 * len(rows)), len(rows))
    sequenced_rows = (
        row | {"seq": seq} for row, seq in zip(rows, seq_numbers, strict=True)
    )
    return sorted(sequenced_rows, key=lambda row: (row["received_at"], row["seq"]))


def _make_redelivery(row: dict, **overrides: object) -> dict:
    return (
        row
        | overrides
        | {
            "received_at": _random_arrival_time(
                int(row["received_at"].timestamp()) - START
            )
        }
    )


def _generate_trades(count: int) -> list[dict]:
    def make_trade(offset_seconds: int) -> dict:
        millis = 1000 * (START + offset_seconds) + rng.choice([0, 0, 1, 500, 999])
        return {
            "received_at": _random_arrival_time(offset_seconds),
            "c": rng.choice(
                [None, [], ["1"], ["12", "1", "1"], [None, ""], ["é", None]]
            ),
            "p": rng.choice(
                [round(rng.uniform(99, 101), 3)] * 40 + [0.0, -1.0, 1.005, 250.0]
            ),
            "s": rng.choice(SYMBOLS),
            "t": rng.choice([millis] * 150 + [millis // 1000, -1500]),
            "v": rng.choice([float(rng.randint(1, 500))] * 20 + [0.0, -2.5, 0.5]),
        }

    trades = [make_trade(_random_second()) for _ in range(count)]
    burst = [
        make_trade(0) | {"s": "ZORV", "t": 1000 * (START + 15 * HOUR)}
        for _ in range(count // 15)
    ]
    redeliveries = [
        _make_redelivery(row, c=["again"]) for row in rng.choices(trades, k=count // 10)
    ]
    return _to_delivery_order(
        [*trades, *burst, *redeliveries, make_trade(9 * DAY) | {"s": "ONCE"}]
    )


def _generate_submissions(count: int) -> list[dict]:
    posts = [
        {
            "received_at": _random_arrival_time(offset_seconds),
            "subreddit": rng.choice(FORUMS),
            "name": f"t3_s{index}",
            "id": f"s{index}",
            "title": _random_text(5, 2),
            "selftext": _random_text(20, 3),
            "upvote_ratio": rng.choice([0.1, 0.93, 1.0, 1.5]),
            "num_comments": rng.randint(-1, 9),
            "score": rng.randint(-5, 500),
            "created_utc": START + offset_seconds,
        }
        for index, offset_seconds in enumerate(
            [14 * HOUR, *(_random_second() for _ in range(count))]
        )
    ]
    posts[0] |= {
        "subreddit": "stocks",
        "title": "Daily ZORV and Acme talk",
        "selftext": "good",
    }
    posts[1]["selftext"] = "dip " * 9000 + "great Dotty"
    edits = [
        _make_redelivery(row, selftext=_random_text(9, 1), score=7)
        for row in rng.choices(posts, k=count // 4)
    ]
    return _to_delivery_order(posts + edits)


def _generate_comments(count: int, submissions: list[dict]) -> list[dict]:
    hot_thread_versions = [thread for thread in submissions if thread["id"] == "s0"]

    def make_comment(index: int, offset_seconds: int) -> dict:
        thread = rng.choice(hot_thread_versions if rng.random() < 0.4 else submissions)
        return {
            "received_at": _random_arrival_time(offset_seconds),
            "id": rng.choice(["c", "C", "é"]) + str(index),
            "body": _random_text(12, 1),
            "created_utc": START + offset_seconds,
            "subreddit": thread["subreddit"],
            "submissionid": thread["id"] if rng.random() < 0.95 else "unknown",
            "submissiontitle": thread["title"],
            "submissionselftext": thread["selftext"],
            "score": rng.randint(-9, 40),
        }

    comments = [make_comment(index, _random_second()) for index in range(count)]
    comments[0]["created_utc"] = -61
    overrides = [
        {},
        {"body": "edited, awful"},
        {"submissiontitle": "", "submissionselftext": None},
    ]
    overrides += [{"created_utc": START + 16 * HOUR}, {"submissionid": "s2"}]
    return _to_delivery_order(
        comments
        + [
            _make_redelivery(row, **rng.choice(overrides))
            for row in rng.sample(comments, count // 5)
        ]
    )


def _generate_frames(count: int) -> list[dict]:
    trades = [to_wire_fields(row, TRADE) for row in _generate_trades(2 * count)]
    template = trades[0]
    invalid_trades = [
        None,
        7,
        {},
        json.dumps(template),
        template | {"p": "1.5"},
        template | {"t": 1.5},
        template | {"c": [1]},
    ]
    edge_case_trades = [
        template | {"venue": {"id": 1}},
        {"s": "DW", "t": 1000 * START, "p": 3, "v": 1e3},
    ]

    def make_payload() -> str | None:
        elements = rng.choices(
            trades + 3 * (invalid_trades + edge_case_trades), k=rng.randint(0, 6)
        )
        frame = json.dumps({"data": elements, "type": "trade"})
        ignored_frames = [
            '{"type": "ping"}',
            '{"type": "trade"}',
            frame.replace("trade", "Trade"),
        ]
        return rng.choice(
            [frame] * 25 + [None, "", "[]", frame[:-9], frame + "}", *ignored_frames]
        )

    return _to_delivery_order(
        [
            {
                "received_at": _random_arrival_time(_random_second()),
                "payload": make_payload(),
            }
            for _ in range(count)
        ]
    )


def _generate_polls(count: int) -> list[dict]:
    submissions = _generate_submissions(count // 4)
    posts = [row | {"feed": "submission"} for row in submissions]
    posts += [
        row | {"feed": "comment"} for row in _generate_comments(count, submissions)
    ]
    invalid_overrides = [
        {field: None}
        for field in ("id", "score", "subreddit", "created_utc", "submissionid", "name")
    ]
    invalid_overrides += [
        {"feed": "poll"},
        {"created_utc": 3e9},
        {"created_utc": START - 99.5},
    ]
    return _to_delivery_order(
        [
            row
            | {"created_utc": row["created_utc"] + 0.75}
            | rng.choice([{}] * 50 + invalid_overrides)
            for row in posts
        ]
    )


def _generate_broker_logs(count: int) -> tuple[list[dict], list[dict]]:
    """Generate equivalent JSON and Avro logs, with the same messages corrupted in both."""
    submissions = _generate_submissions(count // 8)
    topics = (
        (TRADE, _generate_trades(count)),
        (SUBMISSION, submissions),
        (COMMENT, _generate_comments(count // 2, submissions)),
    )
    corruptions = [
        lambda value: None,
        lambda value: b"",
        lambda value: value[:-2],
        lambda value: value + b"\xff",
    ]
    message_pairs = []
    for record_type, rows in topics:
        for offset, row in enumerate(rows):
            maybe_corrupt = rng.choice([bytes] * 40 + corruptions)
            message = {
                "topic": rng.choice(
                    [record_type.topic] * 40 + [record_type.topic.upper()]
                ),
                "msg_partition": offset % 2,
                "msg_offset": offset // 2 + (offset // 50 << 20),
                "received_at": row["received_at"],
                "msg_key": rng.choice([row[record_type.key].encode()] * 9 + [None]),
            }
            values = encode_json(row, record_type), (
                encode_avro(row, record_type)
                if is_complete(row, record_type)
                else b"\x01"
            )
            message_pairs += rng.choice([1] * 9 + [2]) * [
                [message | {"msg_value": maybe_corrupt(value)} for value in values]
            ]
    message_pairs.sort(key=lambda pair: pair[0]["received_at"])
    return [json_message for json_message, _ in message_pairs], [
        avro_message for _, avro_message in message_pairs
    ]


def _with_deletion_markers(
    rows: list[dict], text_column: str, marker: str
) -> list[dict]:
    """Duplicate every 15th post with its text replaced by ``marker``, delivered just before the original."""
    marker_rows = [
        row | {"seq": -1 - row["seq"], text_column: marker} for row in rows[::15]
    ]
    return sorted(rows + marker_rows, key=lambda row: (row["received_at"], row["seq"]))


def _generate_tables() -> dict[str, list[dict]]:
    submissions, (broker_log, avro_log) = _generate_submissions(
        60
    ), _generate_broker_logs(200)
    trades = _generate_trades(1200)
    comments = _generate_comments(400, submissions)
    return {
        "trade_records": trades,
        "submission_records": _with_deletion_markers(
            submissions, "selftext", "[removed]"
        ),
        "comment_records": _with_deletion_markers(comments, "body", "[deleted]"),
        "trade_feed": _generate_frames(150),
        "forum_polls": _generate_polls(160),
        "broker_log": broker_log,
        "avro_log": avro_log,
        "tickers": [
            {"line_no": 2 * n, "name": name, "ticker": ticker}
            for n, (name, ticker) in enumerate(COMPANIES)
        ],
        "lexicon": [
            {"word": word, "valence": Decimal(str(valence))}
            for word, valence in VALENCES.items()
        ],
        "word_modifiers": [
            {"word": word, "effect": effect} for word, effect in WORD_MODIFIERS.items()
        ],
        "followed_forums": [
            {"subreddit": name}
            for name in ("stocks", "stocks", "zorvexlounge", "bogo_deals", "idle")
        ],
        "forum_colours": [{"subreddit": "stocks", "legend_index": 0, "colour": "blue"}],
    }


TABLES = _generate_tables()


def _to_arrow_table(rows: list[dict] | list[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def make_df(
    spark: SparkSession, rows: list[dict] | list[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from ``rows``; ``schema`` is a DDL string or the name of an input table."""
    return spark.createDataFrame(_to_arrow_table(rows, SCHEMAS.get(schema, schema)))


def write_capture(capture_dir: Path, tables: dict[str, list]) -> str:
    """Append the given rows to the capture in ``capture_dir``, writing one Parquet file per table."""
    for name, rows in tables.items():
        table_dir = capture_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        staging_path = table_dir / ".unfinished"
        pq.write_table(_to_arrow_table(rows, SCHEMAS[name]), staging_path)
        staging_path.rename(
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        )
    return str(capture_dir)
