"""Run one corpus query over a folder of Parquet tables, and write its result."""

import argparse
from collections.abc import Sequence

from tapetalk.llm import queries
from tapetalk.session import build_session

QUERIES = {
    "repeated-spans": queries.repeated_spans,
    "toxicity-scores": queries.toxicity_scores,
    "exact-copies": queries.exact_copies,
    "cross-site-lines": queries.cross_site_lines,
    "pseudonymized-texts": queries.pseudonymized_texts,
    "benchmark-leaks": queries.benchmark_leaks,
    "packed-pieces": queries.packed_pieces,
    "near-copies": queries.near_copies,
    "page-texts": queries.page_texts,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the query."""
    parser = argparse.ArgumentParser(prog="tapetalk.llm", description=__doc__)
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument(
        "--data",
        required=True,
        help="folder with a NAME.parquet file or folder for each input table",
    )
    parser.add_argument(
        "--output", required=True, help="new Parquet folder for the result"
    )
    args = parser.parse_args(argv)
    QUERIES[args.query](build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
