"""Column expressions for parsing, binning and formatting timestamps.

Spark's built-in date functions depend on the session time zone. These helpers use epoch
seconds and an explicit time zone, so jobs produce the same results on every machine.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = "UTC"
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Timestamp format written by the collectors: "Mon Feb 03 00:05:00 +0000 2020". The weekday is
# redundant, so only the rest of the string is captured and parsed.
CREATED_AT_PATTERN = (
    r"\A[A-Za-z]{3} ([A-Z][a-z]{2} \d\d \d\d:\d\d:\d\d [+-]\d{4} \d{4})\z"
)
CREATED_AT_FORMAT = "MMM dd HH:mm:ss Z yyyy"


def parse_created_at(raw_timestamp: Column | str) -> Column:
    """Parse a timestamp in the collector format, returning null if it is malformed or invalid."""
    return F.try_to_timestamp(
        F.regexp_extract(raw_timestamp, CREATED_AT_PATTERN, 1), F.lit(CREATED_AT_FORMAT)
    )


def floor_time(timestamp: Column | str, seconds: Column | int = HOUR) -> Column:
    """Round ``timestamp`` down to the start of its epoch-aligned bin of width ``seconds``."""
    epoch = F.unix_seconds(timestamp)
    return F.timestamp_seconds(epoch - F.pmod(epoch, F.lit(seconds)))


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add a whole number of seconds to ``timestamp``."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + F.lit(seconds).cast("long") * 1_000_000
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1_000_000


def bins_between(start: Column | str, end: Column | str, seconds: int = HOUR) -> Column:
    """Return the number of whole bins that fit between two timestamps."""
    return F.floor((F.unix_seconds(end) - F.unix_seconds(start)) / seconds)


def _local_epoch_seconds(timestamp: Column | str, zone: str) -> Column:
    return F.unix_seconds(
        timestamp if zone == UTC else F.from_utc_timestamp(timestamp, zone)
    )


def to_local_date(timestamp: Column | str, zone: str = UTC) -> Column:
    """Return the calendar date of a timestamp in ``zone``."""
    return F.date_from_unix_date(
        F.floor(_local_epoch_seconds(timestamp, zone) / DAY).cast("int")
    )


def day_start(day: Column | str, zone: str = UTC) -> Column:
    """Return the timestamp at which a calendar date begins in ``zone``."""
    return F.to_utc_timestamp(
        F.timestamp_seconds(F.unix_date(day).cast("long") * DAY), zone
    )


def hour_of_day(timestamp: Column | str, zone: str = UTC) -> Column:
    """Return the local hour (0-23) of a timestamp in ``zone``."""
    return (F.pmod(_local_epoch_seconds(timestamp, zone), F.lit(DAY)) / HOUR).cast(
        "int"
    )


def is_in_hour_range(
    timestamp: Column | str, start: int, end: int, zone: str = UTC
) -> Column:
    """Check whether the hour is in ``[start, end)``, wrapping past midnight if ``start > end``."""
    hour = hour_of_day(timestamp, zone)
    return (
        (hour >= start) & (hour < end)
        if start <= end
        else (hour >= start) | (hour < end)
    )


def _pad_two_digits(number: Column) -> Column:
    return F.lpad(number.cast("int").cast("string"), 2, "0")


def hour_key(timestamp: Column | str, zone: str = UTC) -> Column:
    """Format a timestamp as ``yyyyMMddHH`` in ``zone``."""
    day = F.replace(to_local_date(timestamp, zone).cast("string"), F.lit("-"))
    return F.concat(day, _pad_two_digits(hour_of_day(timestamp, zone)))


def parse_hour_key(key: Column | str) -> Column:
    """Parse a ``yyyyMMddHH`` key as the start of a UTC hour, returning null if it is invalid."""
    return F.try_to_timestamp(F.concat(key, F.lit(" +0000")), F.lit("yyyyMMddHH Z"))


def format_gmt(timestamp: Column | str) -> Column:
    """Format a timestamp in GMT, e.g. ``3 Feb 2020 00:05:00 GMT``."""
    day = to_local_date(timestamp)
    epoch = F.unix_seconds(timestamp)
    minute = F.pmod(epoch, F.lit(HOUR)) / MINUTE
    second = F.pmod(epoch, F.lit(MINUTE))
    time_of_day = F.concat_ws(
        ":", *map(_pad_two_digits, (hour_of_day(timestamp), minute, second))
    )
    date_parts = (
        F.day(day).cast("string"),
        F.monthname(day),
        F.year(day).cast("string"),
    )
    return F.when(
        epoch.isNotNull(), F.concat_ws(" ", *date_parts, time_of_day, F.lit("GMT"))
    )
