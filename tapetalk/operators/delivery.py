"""Delivery order, which determines the latest version of a record.

Records are ordered by ``received_at``, then by their position in the source: a message's partition
and offset, or 0 and ``seq`` for a row of a record table.
"""

from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapetalk.functions.time import from_micros
from tapetalk.operators.ranking import last_per_key

DELIVERY_ORDER = ("received_at", "seq")
POSITION_COLUMNS = ("source_part", "source_offset")
WRITE_ORDER = ("written_at", *POSITION_COLUMNS)


class ArrivalRange(NamedTuple):
    """The earliest and latest arrival times of a set of rows."""

    first: datetime
    last: datetime


def get_arrival_range(*dfs: DataFrame) -> ArrivalRange:
    """Return the earliest and latest ``received_at`` across the DataFrames, or the Unix epoch if all are empty."""
    arrivals = reduce(DataFrame.union, (df.select("received_at") for df in dfs))
    first, last = arrivals.select(
        F.unix_micros(F.min("received_at")), F.unix_micros(F.max("received_at"))
    ).first()
    return ArrivalRange(from_micros(first or 0), from_micros(last or 0))


def with_position(records: DataFrame) -> DataFrame:
    """Add source partition and offset columns to a record table. Decoded messages already have them."""
    if "source_offset" in records.columns:
        return records
    return records.selectExpr("*", "0L AS source_part", "seq AS source_offset")


def get_latest_posts(records: DataFrame) -> DataFrame:
    """Return the most recently delivered version of each post in a record table."""
    return last_per_key(records, ["id"], DELIVERY_ORDER)
