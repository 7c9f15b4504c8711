"""Tests for ticker matching in text, using the synthetic market's ticker dictionary."""

import pytest

from tapetalk.operators.tickers import TickerDictionary
from tapetalk.sources.ticker_csv import read_ticker_csv
from tests.support.compare import assert_same_rows
from tests.support.market import TABLES, make_df

TEXT_MATCH_CASES = {
    "$ZORV and ACA's, (DW)": ["ACA", "DW", "ZORV"],
    "zorv Zorv ZORVX ZORV_ ZORV1 éZORV ZORV株 𝒜ZORV": [],
    "ZORV😀": ["ZORV"],
    "A plan": ["A"],
    "LONGX and DT.B": [],
    "longNAME, DOTTY": ["DT.B", "LONGX"],
    "acme air": ["ACA", "ACME"],
    "acme  air": ["ACME"],
    "acme airline": ["ACME"],
    "macme air": [],
    "NÉVRAULT": ["NEV"],
    "Nevrault": [],
    "Hulvex (North) Mining!": ["HVXN"],
    "Hulvex North Mining": [],
    "twin": ["TWB"],
    "TWA": ["TWA"],
    "Orphan Blank": [],
    "Drell\x01 & Wumbry": [],
    "word " * 20_000 + "Zorvex": ["ZORV"],
    "": [],
    None: [],
}
FORUM_MATCH_CASES = {
    "ZORVEXinvestors": ["ZORV"],
    "bogo": ["GO"],
    "acmetwins": ["ACME", "TWB"],
    "ZORV": [],
    None: [],
}


@pytest.fixture(params=["spark", "joining"])
def dictionary(request):
    return TickerDictionary(
        make_df(request.getfixturevalue(request.param), TABLES["tickers"], "tickers")
    )


def collect_tickers(dictionary, posts):
    posts_df = make_df(
        dictionary.lines.sparkSession,
        posts,
        "title string, selftext string, subreddit string",
    )
    return {
        tuple(row[:3]): row[3]
        for row in dictionary.with_tickers(posts_df, ["title", "selftext"]).collect()
    }


def test_symbols_and_names_match_whole_words(dictionary):
    expected = {(None, text, ""): tickers for text, tickers in TEXT_MATCH_CASES.items()}
    assert collect_tickers(dictionary, list(expected)) == expected


def test_forum_names_match_company_name_substrings_but_not_symbols(dictionary):
    expected = {
        ("", "", forum): tickers for forum, tickers in FORUM_MATCH_CASES.items()
    }
    assert collect_tickers(dictionary, list(expected)) == expected


def test_matches_do_not_span_fields(dictionary):
    assert collect_tickers(dictionary, [("Drell &", " Wumbry", "")]) == {
        ("Drell &", " Wumbry", ""): []
    }


def test_max_symbol_length_is_configurable(market):
    dictionary = TickerDictionary(market.table("tickers"), max_symbol_length=5)
    assert collect_tickers(dictionary, [("LONGX", "", "")]) == {
        ("LONGX", "", ""): ["LONGX"]
    }


def test_read_ticker_csv_handles_spreadsheet_export(spark, tmp_path):
    path = tmp_path / "companies.csv"
    path.write_bytes(
        'name,ticker\r\nNévrault,NEV\r\n"Say ""Hi"", Ltd",HI\r\n,A\r\n"",B\r\n'.encode(
            "utf-8-sig"
        )
    )
    expected = [
        (1, "Névrault", "NEV"),
        (2, 'Say "Hi", Ltd', "HI"),
        (3, None, "A"),
        (4, "", "B"),
    ]
    assert_same_rows(read_ticker_csv(spark, str(path)), expected)


def test_read_ticker_csv_rejects_multiple_files(spark, tmp_path):
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text("name,ticker\nAcme,ACME\n")
    with pytest.raises(ValueError, match="not one file"):
        read_ticker_csv(spark, str(tmp_path))
