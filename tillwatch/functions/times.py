"""Parsing and arithmetic for timestamps without a time zone (TIMESTAMP_NTZ).

``timestampdiff``, ``date_trunc`` and ``date_format`` convert these through the session time zone,
which shifts values in a daylight-saving gap. These helpers don't depend on the session time zone.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat,
    hour,
    lit,
    make_dt_interval,
    raise_error,
    when,
)
from pyspark.sql.types import StringType

from tillwatch.functions.columns import column
from tillwatch.functions.text import matches, strip

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP = _DATE + r" [0-9]{2}:[0-9]{2}:[0-9]{2}"
_ISO_TIMESTAMP = (
    r"\s*" + _DATE + r"(?:[ T][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?)?\s*"
)


def parse_timestamp(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd HH:mm:ss`` timestamp, returning null if invalid."""
    return when(matches(text, _TIMESTAMP), text.try_cast("timestamp_ntz"))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO timestamp without a time zone, to microsecond precision.

    Surrounding whitespace is allowed. Invalid values become null.
    """
    return when(matches(text, _ISO_TIMESTAMP), text.try_cast("timestamp_ntz"))


def time_column(df: DataFrame, name: str) -> Column:
    """Cast a timestamp or ISO string column to TIMESTAMP_NTZ. Unparseable strings fail the job."""
    value = column(name)
    if not isinstance(df.schema[name].dataType, StringType):
        return value.cast("timestamp_ntz")
    error = raise_error(concat(lit(f"{name} is not a time: "), value))
    return when(
        value.isNotNull(), coalesce(strip(value).try_cast("timestamp_ntz"), error)
    )


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    interval = end - start
    seconds = interval.cast("bigint")
    fraction = interval - seconds.cast("interval second")
    return seconds * 1_000_000 + (fraction * 1_000_000).cast("bigint")


def epoch_micros(timestamp: Column) -> Column:
    """Return the microseconds since the Unix epoch."""
    return micros_between(lit("1970-01-01").cast("timestamp_ntz"), timestamp)


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Return the elapsed fractional seconds, clamped at 0, or null if either input is null."""
    return when(end < start, 0.0).otherwise(micros_between(start, end) / 1e6)


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of the hour."""
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(timestamp))
