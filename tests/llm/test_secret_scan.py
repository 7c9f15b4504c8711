"""Tests for secret scanning on held-out findings. All credentials here are synthetic test data."""

import random
import string

import pytest

from tapetalk.llm.secret_scan import redact_secrets, scan_secrets, train_secret_forest
from tests.llm import plain
from tests.support.compare import assert_same_rows

FINDINGS_SCHEMA = (
    "candidate string, before string, after string, path string, is_secret boolean"
)


def generate_findings(seed: int, count: int) -> list[tuple]:
    """Generate labeled secrets and false positives.

    Each false positive differs from a secret in one feature only: length, character transitions, dictionary words,
    file path or surrounding context.
    """
    rng = random.Random(seed)

    def generate_token(length: int = 32) -> str:
        return "7" + "".join(
            rng.choices(string.ascii_letters + string.digits, k=length - 1)
        )

    def make_finding(kind: int) -> tuple:
        identifier = "".join(
            word.title()
            for word in rng.sample(
                ["user", "account", "manager", "service", "cache"], 4
            )
        )
        candidate = {
            1: generate_token(200),
            2: "1" + rng.choice("xz") * 31,
            3: identifier,
        }.get(kind) or generate_token()
        before = (
            'checksum = "' if kind == 4 else rng.choice(['token = "', 'apiKey = "'])
        )
        return (
            candidate,
            before,
            '"',
            "tests/fixtures/a.py" if kind == 5 else "app/a.py",
            kind not in range(1, 6),
        )

    return [make_finding(n % 8) for n in range(count)]


@pytest.fixture(scope="module")
def forest(spark):
    edge_case_rows = [
        (None, None, None, None, True),
        ("unreviewed", "", "", "", None),
        ("abcdefgh", None, None, None, False),
    ]
    return train_secret_forest(
        spark.createDataFrame(
            generate_findings(1, 800) + edge_case_rows, FINDINGS_SCHEMA
        ),
        max_examples=600,
    )


def test_classifies_held_out_findings_without_python_udfs_or_shuffle(spark, forest):
    held_out = generate_findings(2, 160)
    docs = [
        (n, f"heading\n{before}{value}{after}", path)
        for n, (value, before, after, path, _) in enumerate(held_out)
    ]
    result_df = scan_secrets(plain.table(spark, docs, clashing=True), forest)
    columns = ["doc_id", "line", "candidate", "before", "after", "path", "is_secret"]
    assert_same_rows(
        result_df.select(columns),
        [(n, 2, *finding) for n, finding in enumerate(held_out)],
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not [node for node in ("Python", "Arrow", "UDF", "Exchange") if node in plan]


def test_redacts_secrets_in_edge_case_rows(spark, forest):
    secret, digest = (finding[0] for finding in generate_findings(3, 5)[::4])
    suffix = f'\ntoken = "{secret}" {plain.generate_text(1, 20)} checksum = "{digest}"'
    docs = [
        (doc_id, text and text + suffix, None)
        for doc_id, text in plain.make_edge_case_docs()
    ]
    expected = [
        (n, 2, 1, text.replace(secret, "[SECRET]")) if text else (n, 0, 0, "")
        for n, text, _ in docs
    ]
    assert_same_rows(
        redact_secrets(plain.table(spark, docs, clashing=True), forest), expected
    )
    assert redact_secrets(plain.table(spark, []), forest).collect() == []


def test_flags_all_candidates_as_secrets_without_training_data(spark):
    forest = train_secret_forest(spark.createDataFrame([], FINDINGS_SCHEMA))
    text = f"pwd: 'hunter2!!' short1 Donaudampfschifffahrt {'a1' * 100_000} x = \"too few\""
    result_df = scan_secrets(plain.table(spark, [(1, text)]), forest).select(
        "candidate", "is_secret"
    )
    assert_same_rows(result_df, [("hunter2!!", True), ("a1" * 100_000, True)])


def test_redacts_unquoted_passwords_and_url_credentials(spark):
    forest = train_secret_forest(spark.createDataFrame([], FINDINGS_SCHEMA))
    password = "Xk9fQ2mLp7w!"  # Dummy credential for this test.
    secret_lines = [
        "DB_PASSWORD={}",
        "password: {}",
        "(pwd   := {}).",
        "Pwd={};Port=1",
        "postgres://app:{}@db",
    ]
    secret_lines += ['url = "redis://:{}@cache/0"', "https://token:{}@git.test/a"]
    benign_lines = [
        "colour: turquoise",
        "password: short",
        "http://db.test:5432/ann@home",
    ]
    docs = list(enumerate(secret_lines + benign_lines))
    result_df = redact_secrets(
        plain.table(spark, [(n, line.format(password)) for n, line in docs]), forest
    )
    assert_same_rows(
        result_df.select("doc_id", "text"),
        [(n, line.format("[SECRET]")) for n, line in docs],
    )
