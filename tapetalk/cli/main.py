"""Ingest stock trades and forum posts, store them in keyed tables and analyse them."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from tapetalk.cli.commands import CODECS, COMMANDS, PANELS, REPORTS
from tapetalk.plans.catalog import QUERIES
from tapetalk.session import build_session
from tapetalk.sources.capture import RULE_SCORERS, Capture
from tapetalk.streaming.loaders import LOADERS
from tapetalk.streaming.views import VIEW_NAMES

MAX_DISPLAY_ROWS = 40
MAX_COLUMN_WIDTH = 60


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def assignment(text: str) -> tuple[str, str]:
    """Parse ``name=value`` into a ``(name, value)`` tuple."""
    name, value = text.split("=", 1)
    return name, value


ASSIGNMENT_KWARGS = {"type": assignment, "action": "append", "metavar": "NAME=VALUE"}

COMMON_OPTIONS = {
    "data": {"help": "folder with a NAME.parquet file or folder for each input table"},
    "input": ASSIGNMENT_KWARGS
    | {
        "default": [],
        "help": "an input table that lies elsewhere; tickers may be a CSV file",
    },
    "rules": {
        "choices": ["plain", *RULE_SCORERS],
        "default": "plain",
        "help": "the sentiment rules (default: plain)",
    },
    "output": {
        "help": "write the result to this new Parquet folder instead of printing its first rows"
    },
    "master": {"help": "the Spark master, unless spark-submit sets it"},
    "conf": ASSIGNMENT_KWARGS | {"default": [], "help": "a Spark setting"},
}

# Keyword arguments for argparse's add_argument, keyed by command parameter name.
PARAMETERS = {
    "query": {"choices": QUERIES, "metavar": "QUERY", "help": "one of %(choices)s"},
    "table": {"choices": LOADERS},
    "view": {"choices": VIEW_NAMES},
    "panel": {"choices": PANELS},
    "report": {"choices": REPORTS},
    "statement": {"help": "Spark SQL over the tables prices, submissions and comments"},
    "bind": ASSIGNMENT_KWARGS
    | {"help": "the value of a :NAME marker in the statement"},
    "feed": {"help": "Parquet file or folder of raw market frames"},
    "polls": {"help": "Parquet file or folder of forum polls"},
    "topics": {"help": "kafka://HOST:PORT, or a folder"},
    "source": {
        "help": "kafka://HOST:PORT, a folder of topics, or a captured log ending in .parquet"
    },
    "archive": {"help": "folder for the Avro copy of the published trades"},
    "store": {"help": "folder of the stored tables"},
    "root": {"help": "folder for the job's own tables and progress"},
    "progress": {"help": "folder in which the job saves how far it has come"},
    "wire_format": {
        "choices": CODECS,
        "help": "the encoding of messages (default: avro)",
    },
    "live": {
        "action": "store_true",
        "help": "keep running in 5-second batches instead of ending when caught up",
    },
    "tolerate_loss": {
        "action": "store_true",
        "help": "pass over input files that vanish before they are read",
    },
    "since": {
        "type": instant,
        "help": "posts created earlier are backlog (default: the moment of the first start)",
    },
    "after": {
        "type": instant,
        "help": "on a first start, ignore the messages received at or before this time",
    },
    "starting_offsets": {
        "help": "where a first start begins to read Kafka (default: latest)"
    },
    "mirror": {"help": "a Spark data source that also gets every stored row"},
    "mirror_option": ASSIGNMENT_KWARGS
    | {"help": "an option of that data source; {table} and {topic} are filled in"},
    "ticker": {"help": "the ticker to show"},
    "now": {"type": instant, "help": "the moment to work from (default: the present)"},
    "days": {
        "type": float,
        "help": "how long a row is kept after its last write (default: 7)",
    },
    "sweep_hours": {
        "type": float,
        "help": "enforce retention within the job, once in so many hours of arrivals",
    },
    "hours": {
        "type": float,
        "help": "the longest that a read or write may take (default: 24)",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build a subparser per command. Keyword-only parameters become options, required unless they have a default."""
    parser = argparse.ArgumentParser(prog="tapetalk", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        _, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            kwargs = PARAMETERS[parameter.name]
            if parameter.kind is parameter.KEYWORD_ONLY:
                flag = f"--{parameter.name.replace('_', '-')}"
                is_required = parameter.default is parameter.empty
                subparser.add_argument(
                    flag, required=is_required, default=argparse.SUPPRESS, **kwargs
                )
            else:
                subparser.add_argument(parameter.name, **kwargs)
        common_group = subparser.add_argument_group("common options")
        for option, kwargs in COMMON_OPTIONS.items():
            common_group.add_argument(f"--{option}", **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and print or write its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tapetalk").setLevel(logging.INFO)
    capture = Capture(
        build_session(args.master, dict(args.conf)),
        args.data,
        dict(args.input),
        args.rules,
    )
    command_kwargs = {
        name: value for name, value in vars(args).items() if name in PARAMETERS
    }
    result = COMMANDS[args.command](capture, **command_kwargs)
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(MAX_DISPLAY_ROWS, MAX_COLUMN_WIDTH)
