"""Sentiment rules that adjust a word's valence based on its context.

Rules are SQL expressions over ``text``, its arrays ``tokens``, ``words`` (lowercased), ``valences`` and
modifier ``effects``, and the current word's ``valence`` and index ``place``. Neighbouring tokens are
read by array index, so no window function is needed; out-of-bounds lookups return null.
"""

from pyspark.sql import DataFrame

from tapetalk.functions.sharing import let
from tapetalk.functions.text import lowercase_tokens, words
from tapetalk.operators.sentiment import LexiconScorer, compound_score_sql, valences_sql
from tapetalk.operators.word_table import WordLookupTable, lookup_sql

# VADER's published constants.
CAPITALS_BOOST = 0.733
MODIFIER_BOOST = 0.293
DISTANCE_WEIGHTS = {1: 1.0, 2: 0.95, 3: 0.9}
NEGATION_FACTOR = -0.74
BEFORE_CONTRAST_WEIGHT = 0.5
AFTER_CONTRAST_WEIGHT = 1.5
EXCLAMATION_BOOST = 0.292
MAX_EXCLAMATIONS = 4

CONTRAST_FACTOR_SQL = f"""
    CASE WHEN place < but_at THEN {BEFORE_CONTRAST_WEIGHT}
         WHEN place > but_at AND but_at >= 0 THEN {AFTER_CONTRAST_WEIGHT} ELSE 1 END"""


def preceding_element_sql(array: str, distance: int) -> str:
    """Return SQL for the array element ``distance`` positions before the current word, or after it if negative."""
    return f"get({array}, place - ({distance}))"


def is_all_caps_sql(token: str) -> str:
    """Return SQL that checks whether a token has uppercase letters and no lowercase ones."""
    return rf"({token} NOT RLIKE r'\p{{Ll}}' AND {token} RLIKE r'\p{{Lu}}')"


def capitals_boost_sql(distance: int) -> str:
    """Return SQL for an all-caps token's boost, which applies unless the whole text is in capitals."""
    return f"if(mixed_case AND {is_all_caps_sql(preceding_element_sql('tokens', distance))}, {CAPITALS_BOOST}, 0)"


def modifier_sign_sql(distance: int) -> str:
    """Return SQL that evaluates to 1 for a booster, -1 for a dampener and 0 for any other token."""
    return f"CASE {preceding_element_sql('effects', distance)} WHEN 'boost' THEN 1 WHEN 'dampen' THEN -1 ELSE 0 END"


class ContextScorer(LexiconScorer):
    """Adjusts valences for capitalisation, the three preceding words, "but" and exclamation marks.

    ``modifiers`` has columns ``(word, effect)``, where the effect is ``boost``, ``dampen`` or ``negate``.
    """

    def __init__(self, lexicon: DataFrame, modifiers: DataFrame):
        super().__init__(lexicon)
        self.modifiers = WordLookupTable(modifiers.selectExpr("word", "effect"))

    def _tokens(self, text: str) -> str:
        return words(text)

    def _emphasis(self) -> str:
        return (
            f"{EXCLAMATION_BOOST} * least(regexp_count(text, '!'), {MAX_EXCLAMATIONS})"
        )

    def _altered_valence(self) -> str:
        boosts = " + ".join(
            f"{weight} * {modifier_sign_sql(distance)}"
            for distance, weight in DISTANCE_WEIGHTS.items()
        )
        negations = " * ".join(
            f"if({preceding_element_sql('effects', distance)} = 'negate', {NEGATION_FACTOR}, 1)"
            for distance in DISTANCE_WEIGHTS
        )
        return f"(valence + sign(valence) * ({capitals_boost_sql(0)} + {MODIFIER_BOOST} * ({boosts}))) * {negations}"

    def _with_tables(self, df: DataFrame, all_text: str) -> DataFrame:
        all_words = lowercase_tokens(self._tokens(all_text))
        return self.modifiers.attach(
            self.lexicon.attach(df, all_words, "_lexicon"), all_words, "_modifiers"
        )

    def _score_of_text(self) -> str:
        adjusted_valence = f"if(valence IS NULL, NULL, ({self._altered_valence()}) * {CONTRAST_FACTOR_SQL})"
        valences = let(
            f"transform(valences, (valence, place) -> {adjusted_valence})",
            tokens=self._tokens("text"),
            words=lowercase_tokens("tokens"),
            valences=valences_sql("words"),
            effects=f"transform(words, word -> {lookup_sql('_modifiers', 'word')})",
            but_at="array_position(words, 'but') - 1",
            mixed_case=f"NOT forall(tokens, token -> {is_all_caps_sql('token')})",
        )
        return compound_score_sql(valences, self._emphasis())
