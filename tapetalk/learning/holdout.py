"""Time-based train/test split that holds out the latest examples to evaluate models on unseen future data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapetalk.functions.time import HOUR

TEST_SECONDS = 48 * HOUR


def with_split(examples: DataFrame, epoch_seconds: Column) -> DataFrame:
    """Add a ``split`` column: ``test`` for the last 48 hours of data by ``epoch_seconds``, otherwise ``train``."""
    max_epoch_seconds = examples.select(F.max(epoch_seconds)).first()[0] or 0
    return examples.withColumn(
        "split",
        F.when(epoch_seconds > max_epoch_seconds - TEST_SECONDS, "test").otherwise(
            "train"
        ),
    )
