"""Tests for format-preserving pseudonymization. All numbers, dates and addresses are synthetic test data."""

import re
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapetalk.llm import queries
from tapetalk.llm.kernels.feistel import FeistelPermutation, FormatPreservingShifter
from tapetalk.llm.kernels.personal_data import iter_pii_replacements
from tapetalk.llm.pseudonyms import pseudonymize, depseudonymize
from tests.llm import plain
from tests.support.compare import assert_same_rows

KEY = b"made up for the test"
PII_TYPE_BY_VALUE = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "DE89370400440532013000": "iban",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "078-05-1120": "ssn",
    "+1 (017) 555-7713": "phone",
    "017-555-7713": "phone",
    "+49 30 1234567": "phone",
    "192.0.2.15": "ipv4",
    "2020-02-29": "date",
    "29.02.2020": "date",
    "02/29/2020": "date",
    "Zoë.k.34@mail.example.com": "email",
}
INVALID_PII_TEXT = "4111111111111112 DE00370400440532013000 666-12-1234 1.2.3.256 01.2.3.4 1.2.3.4.5 2021-02-29 1492-10-12 @x"


def get_pseudonyms(text, key=KEY, steps=1):
    return [
        (pii_type, pseudonym)
        for pii_type, _, _, pseudonym in iter_pii_replacements(
            text, FormatPreservingShifter(key, steps)
        )
    ]


def get_format_mask(value):
    return "".join(
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.islower() else c
        for c in value
    )


@pytest.mark.parametrize("value", PII_TYPE_BY_VALUE)
def test_pseudonym_is_format_preserving_key_dependent_and_reversible(value):
    ((pii_type, pseudonym),) = get_pseudonyms(f"see ({value}), please.")
    assert (pii_type, get_format_mask(pseudonym)) == (
        PII_TYPE_BY_VALUE[value],
        get_format_mask(value),
    )
    assert len({value, pseudonym, get_pseudonyms(value, b"another key")[0][1]}) == 3
    assert get_pseudonyms(pseudonym, steps=-1) == [(pii_type, value)]


def test_ignores_values_that_fail_validation():
    assert get_pseudonyms(INVALID_PII_TEXT) == []


def test_pseudonyms_are_consistent_across_formats():
    cards = get_pseudonyms("4111111111111111 or 4111-1111-1111-1111")
    phones = get_pseudonyms("+1 (017) 555-7713 or 017.555.7713")
    assert [
        len({re.sub(r"\D", "", pseudonym)[-10:] for _, pseudonym in replacements})
        for replacements in (cards, phones)
    ] == [1, 1]
    formats = ["%Y-%m-%d", "%Y/%m/%d", "%d.%m.%Y", "%m/%d/%Y", "%d %B %Y", "%B %d, %Y"]
    dates = get_pseudonyms("; ".join(map(datetime(1984, 12, 24).strftime, formats)))
    assert (
        len(
            {
                datetime.strptime(pseudonym, fmt)
                for (_, pseudonym), fmt in zip(dates, formats, strict=True)
            }
        )
        == 1
    )


@settings(deadline=None, max_examples=20)
@given(st.integers(1, 300))
def test_shift_is_permutation_without_fixed_points(domain_size):
    outputs = [
        FeistelPermutation(KEY, "test", domain_size).shift(value, 1)
        for value in range(domain_size)
    ]
    assert sorted(outputs) == list(range(domain_size))
    assert domain_size == 1 or all(
        output != value for value, output in enumerate(outputs)
    )


@pytest.mark.parametrize("gap", [1, 60, 250, 315, 320, 325, 2000])
def test_detects_each_value_once_regardless_of_spacing(gap):
    assert [
        pii_type
        for pii_type, _ in get_pseudonyms(f",{' ' * gap}".join(PII_TYPE_BY_VALUE))
    ] == list(PII_TYPE_BY_VALUE.values())


def test_edge_case_rows_round_trip(spark):
    mixed_text = f"😀 born 30 September 1999, {', '.join(PII_TYPE_BY_VALUE)} and {INVALID_PII_TEXT}"
    docs = [
        (doc_id, text and f"{text} {mixed_text}")
        for doc_id, text in plain.make_edge_case_docs()
    ]
    pseudonymized_df = pseudonymize(plain.table(spark, docs, clashing=True), KEY)
    for row in pseudonymized_df.filter("text != ''").collect():
        assert [
            (span.kind, row.text[span.start : span.end]) for span in row.replaced
        ] == get_pseudonyms(mixed_text)
        assert not any(
            value in row.text for value in PII_TYPE_BY_VALUE
        ) and row.text.endswith(INVALID_PII_TEXT)
    assert_same_rows(
        depseudonymize(pseudonymized_df, KEY).select("doc_id", "text"),
        [(doc_id, text or "") for doc_id, text in docs],
    )
    assert pseudonymize(plain.table(spark, []), KEY).collect() == []


def test_query_reads_key_from_session_config_and_warns_if_unset(spark, sample_dir):
    with pytest.warns(UserWarning, match="is not set"):
        fallback_key_rows = queries.pseudonymized_texts(spark, sample_dir).collect()
    session_with_key = spark.newSession()
    session_with_key.conf.set(queries.PSEUDONYM_SETTING, KEY.decode())
    text_by_doc_id = dict(
        queries.pseudonymized_texts(session_with_key, sample_dir)
        .select("doc_id", "text")
        .collect()
    )
    assert {
        (row.n_replaced > 0, row.text != text_by_doc_id[row.doc_id])
        for row in fallback_key_rows
    } == {(True, True), (False, False)}
