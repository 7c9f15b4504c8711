"""The complete VADER sentiment rule set, built on the SQL variables and helpers of ``sentiment_context``."""

import re

from tapetalk.functions.sharing import let
from tapetalk.functions.text import find_all, quote_pattern
from tapetalk.operators.sentiment_context import (
    DISTANCE_WEIGHTS,
    MODIFIER_BOOST,
    NEGATION_FACTOR,
    ContextScorer,
    preceding_element_sql,
    modifier_sign_sql,
    capitals_boost_sql,
)

NON_WHITESPACE_PATTERN = r"\P{IsWhite_Space}"

# Leading or trailing punctuation that VADER strips from a word.
ATTACHED_PUNCTUATION = (
    ".",
    "!",
    "?",
    ",",
    ";",
    ":",
    "-",
    "'",
    '"',
    "!!",
    "!!!",
    "??",
    "???",
    "?!?",
    "!?!",
    "?!?!",
    "!?!?",
)
# VADER's idioms, each with a valence that overrides the word's own.
IDIOMS = {
    "the shit": 3.0,
    "the bomb": 3.0,
    "bad ass": 1.5,
    "yeah right": -2.0,
    "cut the mustard": 2.0,
    "kiss of death": -1.5,
    "hand to mouth": -2.0,
}
# VADER's two-word dampeners.
HEDGES = ("just enough", "kind of", "sort of")
# VADER's factors for "never so good" and "never been so good", and its question mark emphasis.
NEVER_SO_FACTOR = 1.5
SO_FACTOR = 1.25
QUESTION_BOOST = 0.18
MAX_QUESTION_EMPHASIS = 0.96

# Token offsets from the scored word to check for idioms and hedges. The first matching idiom takes precedence.
IDIOM_SPANS = (
    (0, 1, 2),
    (0, 1),
    (-1, 0),
    (-2, -1, 0),
    (-2, -1),
    (-3, -2, -1),
    (-3, -2),
)
HEDGE_SPANS = ((-3, -2), (-2, -1))


class FullRuleScorer(ContextScorer):
    """Adds rules for emoticons, contractions, idioms, hedges, "least", "never so" and question marks.

    Each occurrence of a repeated word is scored in its own context.
    """

    def _tokens(self, text: str) -> str:
        """Return SQL that splits text on whitespace into tokens of two or more characters.

        One leading or trailing punctuation mark is stripped, but only from tokens with no other
        punctuation, so that emoticons and contractions are preserved.
        """
        punct_pattern = (
            r"(?=\p{Punct})(?:" + "|".join(map(re.escape, ATTACHED_PUNCTUATION)) + ")"
        )
        word_pattern = r"([^\p{Punct}\p{IsWhite_Space}]{2,}+)"
        strip_pattern = quote_pattern(
            f"(?<!{NON_WHITESPACE_PATTERN})(?:{punct_pattern}{word_pattern}|{word_pattern}{punct_pattern})(?!{NON_WHITESPACE_PATTERN})"
        )
        return find_all(
            f"regexp_replace({text}, {strip_pattern}, '$1$2')",
            NON_WHITESPACE_PATTERN + "{2,}",
        )

    def _emphasis(self) -> str:
        question_count = "regexp_count(text, '[?]')"
        return f"""{super()._emphasis()} + CASE WHEN {question_count} > 3 THEN {MAX_QUESTION_EMPHASIS}
                   WHEN {question_count} > 1 THEN {QUESTION_BOOST} * {question_count} ELSE 0 END"""

    def _altered_valence(self) -> str:
        adjusted_valence = f"valence + if(valence > 0, 1, -1) * {capitals_boost_sql(0)}"
        for rule in (
            *map(_neighbour_rule_sql, DISTANCE_WEIGHTS),
            _idiom_rule_sql(),
            _least_rule_sql(),
        ):
            adjusted_valence = let(rule, valence=adjusted_valence)
        is_modifier = (
            f"{modifier_sign_sql(0)} != 0 OR lower({_phrase_sql((0, 1))}) = 'kind of'"
        )
        return f"if({is_modifier}, NULL, {adjusted_valence})"


def _has_no_valence_sql(distance: int) -> str:
    """Return SQL checking that a preceding token exists and has no valence; only such tokens act as modifiers."""
    return (
        f"place >= {distance} AND {preceding_element_sql('valences', distance)} IS NULL"
    )


def _phrase_sql(offsets: tuple[int, ...]) -> str:
    return f"concat_ws(' ', {', '.join(preceding_element_sql('tokens', -offset) for offset in offsets)})"


def _neighbour_rule_sql(distance: int) -> str:
    modifier_boost = (
        f"{modifier_sign_sql(distance)} * if(valence < 0, -1, 1) * {MODIFIER_BOOST}"
    )
    capitals_boost = f"if({modifier_sign_sql(distance)} = 0, 0, if(valence > 0, 1, -1) * {capitals_boost_sql(distance)})"
    boosted_valence = f"valence + {DISTANCE_WEIGHTS[distance]} * ({modifier_boost} + {capitals_boost})"
    return f"if({_has_no_valence_sql(distance)}, ({boosted_valence}) * {_negation_factor_sql(distance)}, valence)"


def _negation_factor_sql(distance: int) -> str:
    """Return SQL for the negation factor ``distance`` tokens back; "never so" and "never this" intensify instead."""
    is_negation = rf"{preceding_element_sql('effects', distance)} = 'negate' OR contains({preceding_element_sql('words', distance)}, 'n\'t')"
    is_never_so = (
        f"{_phrase_sql((-distance, 1 - distance))} IN ('never so', 'never this')"
    )
    intensifier_clauses = {
        2: f"WHEN {is_never_so} THEN {NEVER_SO_FACTOR}",
        3: f"WHEN {is_never_so} OR {preceding_element_sql('tokens', 1)} IN ('so', 'this') THEN {SO_FACTOR}",
    }
    return f"CASE {intensifier_clauses.get(distance, '')} WHEN {is_negation} THEN {NEGATION_FACTOR} ELSE 1 END"


def _idiom_rule_sql() -> str:
    idiom_map = (
        "map("
        + ", ".join(f"'{idiom}', {valence}D" for idiom, valence in IDIOMS.items())
        + ")"
    )
    idiom_lookups = ", ".join(
        f"{idiom_map}[{_phrase_sql(span)}]" for span in IDIOM_SPANS
    )
    is_hedged = " OR ".join(f"{_phrase_sql(span)} IN {HEDGES}" for span in HEDGE_SPANS)
    return f"if({_has_no_valence_sql(3)}, coalesce({idiom_lookups}, valence) - if({is_hedged}, {MODIFIER_BOOST}, 0), valence)"


def _least_rule_sql() -> str:
    is_negation = f"{preceding_element_sql('words', 1)} = 'least' AND lower({_phrase_sql((-2, -1))}) NOT IN ('at least', 'very least')"
    return f"valence * if({_has_no_valence_sql(1)} AND {is_negation}, {NEGATION_FACTOR}, 1)"
