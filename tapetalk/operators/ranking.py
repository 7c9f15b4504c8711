"""Select the first, last or top N rows per key.

Spark applies a ``row_number`` limit in every map task before the shuffle, so even a skewed key
sends only a few rows per task to its reducer.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows for each key, with their 1-based row number in ``place``."""
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn("place", row_number).filter(f"place <= {limit}")


def first_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key."""
    return top_per_key(df, key, order, 1).drop("place")


def last_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the row with the greatest values in the ``order`` columns for each key."""
    return first_per_key(df, key, [F.desc(column) for column in order])
