"""Helpers that prevent Spark from re-evaluating an expensive expression at every reference."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(body: str, **bindings: str) -> str:
    """Build SQL that evaluates ``body`` with named bindings, each of which may reference earlier ones.

    Each binding is evaluated once per row, even if ``body`` references it for every word of a text.
    """
    for name, expr in reversed(bindings.items()):
        body = f"transform(array({expr}), {name} -> {body})[0]"
    return body


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a generator so downstream filters read its output column instead of inlining the expression."""
    return F.explode(F.array(expr))
