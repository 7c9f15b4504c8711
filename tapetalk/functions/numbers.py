"""Numeric expressions for prices and scores, where decimal precision matters."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Statistics treat a column as constant when its range (max - min) is below this tolerance.
CONSTANT_TOLERANCE = 1e-9
# Limits the quantile sketch's relative rank error to 0.0001.
QUANTILE_ACCURACY = 10_000


def decimal_difference(left_col: str, right_col: str, decimals: int) -> Column:
    """Subtract two double columns using decimal arithmetic, rounding half away from zero.

    Floating-point subtraction could put a tie such as 0.00005 on either side of the rounding boundary.
    Values that overflow the decimal type have no fractional part and are subtracted as doubles.
    """
    left, right = F.col(left_col), F.col(right_col)
    exact_diff = left.try_cast("decimal(37, 20)") - right.try_cast("decimal(37, 20)")
    return F.coalesce(F.round(exact_diff, decimals).cast("double"), left - right)


def fixed_point_text(column: str, decimals: int) -> Column:
    """Format a double to exactly ``decimals`` places, without thousands separators, exponent or negative zero."""
    return F.when(
        F.isnotnull(column),
        F.format_string(f"%.{decimals}f", F.round(column, decimals)),
    )


def all_non_constant(*columns: str) -> Column:
    """Build an aggregate checking that no column is constant. Requires at least two columns."""
    return (
        F.least(*(F.max(column) - F.min(column) for column in columns))
        >= CONSTANT_TOLERANCE
    )


def approximate_quantiles(column: str, probabilities: Sequence[float]) -> Column:
    """Estimate quantiles with a bounded-size sketch, returning one observed value per probability."""
    return F.percentile_approx(column, list(probabilities), QUANTILE_ACCURACY)
