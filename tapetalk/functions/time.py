"""UTC timestamp arithmetic that is independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1
MINUTE = 60
HOUR = 3_600
DAY = 86_400
WEEK = 604_800
MILLIS = 1_000
MICROS = 1_000_000

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Maximum offset from the epoch, in seconds, that fits Spark's 64-bit microsecond timestamps.
MAX_SECONDS = 9_223_372_036_854
# A tighter limit, in milliseconds, that leaves room for the start and end of any enclosing window.
MAX_MILLIS = 9_223_000_000_000_000


def is_in_timestamp_range(millis: Column | str) -> Column:
    """Check whether a time in epoch milliseconds, floored to the second, fits in a Spark timestamp."""
    millis = F.col(millis) if isinstance(millis, str) else millis
    return millis.between(-MAX_SECONDS * MILLIS, (MAX_SECONDS + 1) * MILLIS - 1)


def period_number(time: Column | str, seconds: int) -> Column:
    """Return the number of whole periods from the epoch to ``time``, rounding down even before the epoch."""
    return F.floor(F.unix_seconds(time) / seconds)


def floor_time(time: Column | str, seconds: int) -> Column:
    """Round ``time`` down to a multiple of ``seconds`` since the epoch."""
    return F.timestamp_seconds(period_number(time, seconds) * seconds)


def ceil_time(time: Column | str, seconds: int) -> Column:
    """Round ``time`` up to a multiple of ``seconds`` since the epoch."""
    micros = F.unix_micros(time)
    return F.timestamp_micros(micros + F.pmod(-micros, seconds * MICROS))


def shift_time(time: Column | str, seconds: Column | int) -> Column:
    """Shift ``time`` by a whole number of seconds."""
    return F.timestamp_micros(
        F.unix_micros(time) + F.lit(seconds).cast("bigint") * MICROS
    )


def utc_day(time: Column | str) -> Column:
    """Return the UTC date of ``time``."""
    return F.date_from_unix_date(period_number(time, DAY).cast("int"))


def utc_second_of_day(time: Column | str) -> Column:
    """Return the number of whole seconds from UTC midnight to ``time``."""
    return F.pmod(F.unix_seconds(time), DAY)


def utc_hour_of_day(time: Column | str) -> Column:
    """Return the UTC hour of ``time``, from 0 to 23."""
    return (utc_second_of_day(time) / HOUR).cast("int")


def format_utc(time: Column | str) -> Column:
    """Format ``time`` as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    second_of_day = utc_second_of_day(time)
    time_parts = (
        utc_hour_of_day(time),
        F.floor(second_of_day % HOUR / MINUTE),
        second_of_day % MINUTE,
    )
    return F.format_string(
        "%s %02d:%02d:%02d", utc_day(time).cast("string"), *time_parts
    )


def from_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return EPOCH + timedelta(microseconds=micros)


def unix_second(time: datetime) -> int:
    """Convert a datetime to epoch seconds, rounding down."""
    return (time - EPOCH) // timedelta(seconds=1)
