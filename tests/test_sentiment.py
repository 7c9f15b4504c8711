"""Test the three sentiment scorers against valence sums computed by hand from the synthetic market's lexicon."""

import math
import string
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tapetalk.operators.posts import PostAnalyzer
from tapetalk.operators.sentiment import FunctionScorer
from tapetalk.operators.sentiment_rules import (
    ATTACHED_PUNCTUATION,
    HEDGES,
    IDIOMS,
    FullRuleScorer,
)
from tapetalk.plans.text import score_sentiment_full_rules
from tapetalk.sources.capture import Capture
from tests.support.compare import assert_same_rows
from tests.support.market import WORD_MODIFIERS, TABLES, VALENCES, make_df

VALENCE_SUMS = {
    "plain": {
        None: 0,
        "": 0,
        "good, GOOD\nGood": 3 * 1.9,
        "good awful": 0,
        "not bad": -2.5,
        "goodness good_ :) LOUD": 0,
        "SÜß": 1.2345,
        "dip " * 20_000 + "bad": -2.5,
    },
    "context": {
        None: 0,
        "GOOD": 1.9,
        "GOOD day": 1.9 + 0.733,
        "very bad": -2.5 - 0.293,
        "barely, it is good": 1.9 - 0.9 * 0.293,
        "not very good": (1.9 + 0.293) * -0.74,
        "never not good": 1.9 * 0.74**2,
        "not one two three good": 1.9,
        "good but bad but great": 0.5 * 1.9 + 1.5 * (3.1 - 2.5),
        "bad!!!!!!": -2.5 - 4 * 0.292,
        "good awful!": 0,
    },
    "full": {
        None: 0,
        "today :)": 2.0,
        "good-ish": 0,
        "good,😀 a.😀good. !good !good!": 1.9 + 3 * 0.292,
        "it isn't good.": 1.9 * -0.74,
        "VERY good day": 1.9 + 0.293 + 0.733,
        "never so good": (1.9 + 0.293) * 1.5,
        "it is the bomb": 3.0,
        "kind of": 0,
        "it sort of good": 1.9 - 0.293,
        "the least good": 1.9 * -0.74,
        "at least good": 1.9,
        "good??": 1.9 + 2 * 0.18,
        "bad? why? how? what?": -2.5 - 0.96,
    },
}


def normalise_score(total):
    return round(total / math.sqrt(total * total + 15), 4)


@pytest.mark.parametrize("rules", VALENCE_SUMS)
def test_scores_match_hand_computed_values(spark, market_dir, rules):
    texts = make_df(spark, [(text,) for text in VALENCE_SUMS[rules]], "body string")
    scored = (
        Capture(spark, market_dir, rules=rules).scorer().with_scores(texts, ["body"])
    )
    assert dict(scored.collect()) == {
        text: normalise_score(total) for text, total in VALENCE_SUMS[rules].items()
    }


# An idiom overrides the valence of a word in or just after it, provided at least three tokens precede that word.
IDIOM_SUMS = {
    "this one is the shit": 3.0,
    "this one is the bomb": 3.0,
    "this one is bad ass": 1.5,
    "oh well, yeah right": -2.0,
    "they will cut the mustard": 2.0,
    "it was the kiss of death": -1.5,
    "they live from hand to mouth": -2.0,
    "the bomb": -2.2,
    "this one is The Bomb": -2.2,
}
# Each occurrence of a word is scored using its own surrounding tokens.
REPEATED_WORD_SUMS = {
    "bad day, really not bad": -2.5 + 2.5 * 0.74,
    "not bad at all, then again bad": 2.5 * 0.74 - 2.5,
    "bad and then very bad": -2.5 - 2.5 - 0.293,
}


def test_idiom_and_repeated_word_scores_match_hand_computed_values(spark, market):
    valences = {
        "shit": -2.6,
        "bomb": -2.2,
        "bad": -2.5,
        "right": 0.7,
        "mustard": 0.1,
        "death": -2.9,
        "hand": 2.2,
    }
    lexicon = make_df(
        spark,
        [(word, Decimal(str(valence))) for word, valence in valences.items()],
        "lexicon",
    )
    expected_sums = IDIOM_SUMS | REPEATED_WORD_SUMS
    texts = make_df(spark, [(text,) for text in expected_sums], "body string")
    scored = FullRuleScorer(lexicon, market.table("word_modifiers")).with_scores(
        texts, ["body"]
    )
    assert dict(scored.collect()) == {
        text: normalise_score(total) for text, total in expected_sums.items()
    }


def strip_punctuation(token):
    candidates = (
        strip(token, mark)
        for mark in ATTACHED_PUNCTUATION
        for strip in (str.removeprefix, str.removesuffix)
    )
    return next(
        (
            word
            for word in candidates
            if len(word) > 1 and not set(word) & set(string.punctuation)
        ),
        token,
    )


def compute_token_valence(tokens, index, mixed_case):
    def ngram(*offsets):
        return " ".join(
            tokens[index + offset]
            for offset in offsets
            if 0 <= index + offset < len(tokens)
        )

    def get_caps_boost(token):
        return (
            math.copysign(0.733, valence or -1) if mixed_case and token.isupper() else 0
        )

    if (valence := VALENCES.get(ngram(0).lower())) is None or ngram(
        0, 1
    ).lower() == "kind of":
        return 0
    valence += get_caps_boost(ngram(0))
    for distance, weight in ((1, 1), (2, 0.95), (3, 0.9)):
        if index < distance or (word := ngram(-distance).lower()) in VALENCES:
            continue
        if direction := {"boost": 1, "dampen": -1}.get(WORD_MODIFIERS.get(word)):
            valence += weight * (
                direction * math.copysign(0.293, valence or 1)
                + get_caps_boost(ngram(-distance))
            )
        is_never_so = ngram(-distance, 1 - distance) in ("never so", "never this")
        if distance == 2 and is_never_so:
            valence *= 1.5
        elif distance == 3 and (is_never_so or ngram(-1) in ("so", "this")):
            valence *= 1.25
        elif WORD_MODIFIERS.get(word) == "negate" or "n't" in word:
            valence *= -0.74
        if distance == 3:
            phrases = (
                ngram(0, 1, 2),
                ngram(0, 1),
                ngram(-1, 0),
                ngram(-2, -1, 0),
                ngram(-2, -1),
                ngram(-3, -2, -1),
            )
            valence = next(
                (
                    IDIOMS[phrase]
                    for phrase in (*phrases, ngram(-3, -2))
                    if phrase in IDIOMS
                ),
                valence,
            )
            valence -= 0.293 * (ngram(-3, -2) in HEDGES or ngram(-2, -1) in HEDGES)
    negated_by_least = ngram(-1).lower() == "least" and ngram(-2).lower() not in (
        "at",
        "very",
    )
    return valence * -0.74 if negated_by_least else valence


def compute_full_score(text):
    tokens = [
        strip_punctuation(raw_token) for raw_token in text.split() if len(raw_token) > 1
    ]
    words = [token.lower() for token in tokens]
    mixed_case = not all(map(str.isupper, tokens))
    valences = [
        compute_token_valence(tokens, index, mixed_case) for index in range(len(tokens))
    ]
    but_idx = words.index("but") if "but" in words else None
    total = round(
        (
            sum(valences)
            if but_idx is None
            else 0.5 * sum(valences[:but_idx]) + 1.5 * sum(valences[but_idx:])
        ),
        11,
    )
    emphasis = 0.292 * min(text.count("!"), 4) + {0: 0, 1: 0, 2: 0.36, 3: 0.54}.get(
        text.count("?"), 0.96
    )
    return normalise_score(total + math.copysign(emphasis, total)) if total else 0.0


def test_full_rules_match_python_reference_implementation(spark, market_dir):
    fields = {
        "submission": ("title", "selftext"),
        "comment": ("body", "submissiontitle", "submissionselftext"),
    }
    expected = [
        (f"{kind}s", row["seq"], row["id"], field, compute_full_score(row[field] or ""))
        for kind in fields
        for row in TABLES[f"{kind}_records"]
        for field in fields[kind]
    ]
    assert_same_rows(score_sentiment_full_rules(spark, market_dir), expected)


def test_custom_udf_scorer_scores_every_text(market):
    @F.pandas_udf("double")
    def length(texts: pd.Series) -> pd.Series:
        return texts.str.len().astype(float)

    scored = PostAnalyzer(market.dictionary(), FunctionScorer(length)).comments(
        market.table("comment_records")
    )
    expected = [
        (
            row["seq"],
            float(len(row["body"] or "")),
            float(len(row["submissiontitle"] or "")),
        )
        for row in TABLES["comment_records"]
    ]
    assert_same_rows(
        scored.select("seq", "body_sentiment_score", "submissiontitle_sentiment_score"),
        expected,
    )
