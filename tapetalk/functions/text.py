"""Text tokenization and matching. A word is a maximal run of Unicode letters, numbers and underscores.

Arguments and results are SQL expressions, so they can be nested in the lambdas of higher-order
array functions. Null text is treated as an empty string, except in :func:`digest`.
"""

from collections.abc import Sequence

# The ASCII class comes first because it is the cheapest to test.
WORD_CHARACTER = r"[\w\p{L}\p{N}]"
WORD_PATTERN = WORD_CHARACTER + "+"
WORD_BOUNDARY_MARKER = "char(1)"


def quote_pattern(pattern: str) -> str:
    """Quote a regular expression as a raw SQL string literal."""
    return "r'" + pattern.replace("'", r"\x27") + "'"


def find_all(text: str, pattern: str, group: int = 0) -> str:
    """Extract all matches of a regular expression, in order."""
    return (
        f"regexp_extract_all(coalesce({text}, ''), {quote_pattern(pattern)}, {group})"
    )


def words(text: str) -> str:
    """Tokenize text into words, preserving order and case."""
    return find_all(text, WORD_PATTERN)


def lowercase_tokens(tokens: str) -> str:
    """Lowercase every string in an array."""
    return f"transform({tokens}, token -> lower(token))"


def extract_lowercase_words(text: str) -> str:
    """Tokenize text into lowercase words, preserving order."""
    return lowercase_tokens(words(text))


def extract_distinct_lowercase_words(text: str) -> str:
    """Tokenize text into distinct lowercase words."""
    return f"array_distinct({extract_lowercase_words(text)})"


def mark_word_boundaries(text: str) -> str:
    """Wrap every word in ``WORD_BOUNDARY_MARKER``, first replacing any markers already in the text."""
    sanitized = f"replace(coalesce({text}, ''), {WORD_BOUNDARY_MARKER}, char(2))"
    return f"regexp_replace({sanitized}, r'{WORD_PATTERN}', concat({WORD_BOUNDARY_MARKER}, '$0', {WORD_BOUNDARY_MARKER}))"


def mark_phrase_boundaries(phrase: str) -> str:
    """Build the substring that matches ``phrase`` on word boundaries in :func:`mark_word_boundaries` output."""
    return f"concat({WORD_BOUNDARY_MARKER}, btrim({mark_word_boundaries(phrase)}, {WORD_BOUNDARY_MARKER}), {WORD_BOUNDARY_MARKER})"


def digest(texts: Sequence[str]) -> str:
    """Compute a 32-byte SHA-256 digest to shuffle instead of the full texts."""
    length_prefixed = ", ".join(
        f"string(coalesce(octet_length({text}), -1)), {text}" for text in texts
    )
    # A non-nullable join key avoids recomputing the hash for the join's null check.
    return f"coalesce(unhex(sha2(concat_ws(':', {length_prefixed}), 256)), X'')"
