"""Strict ISO 8601 parsing and date keys. All results are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_format,
    date_from_unix_date,
    dayofmonth,
    expr,
    floor,
    lit,
    month,
    regexp_extract,
    replace,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    year,
)

# YYYY-MM-DD, optionally followed by T or a space, hh:mm[:ss[.fraction]] and optionally Z or an offset.
_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_ISO_TIMESTAMP_PATTERN = rf"\A((?!0000)\d{{4}}-\d\d-\d\d)(?:([T ]{_HOUR_MINUTE}(?::[0-5]\d(?:\.\d+)?)?)(?:Z|([+-]{_HOUR_MINUTE}))?)?\z"

_MICROS_PER_MINUTE = 60 * 1_000_000
_SECONDS_PER_DAY = 24 * 60 * 60


def iso_date(text: Column | str) -> Column:
    """Parse the date part, ignoring any time and offset. Return null unless the entire string is valid."""
    return regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 1).try_cast("date")


def parse_iso_timestamp(text: Column | str) -> Column:
    """Parse a timestamp, assuming UTC if it has no offset. Return null unless the entire string is valid."""
    local_ts = concat(
        regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 1),
        regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 2),
    ).try_cast("timestamp_ntz")
    offset_minutes = (
        regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 3)
        .try_cast("interval hour to minute")
        .cast("long")
    )
    local_micros = unix_micros(
        concat(local_ts.cast("string"), lit("Z")).cast("timestamp")
    )
    return timestamp_micros(
        local_micros - coalesce(offset_minutes, lit(0)) * _MICROS_PER_MINUTE
    )


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as an ISO 8601 string in UTC."""
    utc_ts = timestamp_add(
        "MICROSECOND", unix_micros(timestamp), expr("timestamp_ntz'1970-01-01'")
    )
    return concat(replace(utc_ts.cast("string"), lit(" "), lit("T")), lit("+00:00"))


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_hour_start(timestamp: Column | str) -> Column:
    return timestamp_seconds(floor(unix_seconds(timestamp) / 3600) * 3600)


def year_month(date: Column | str) -> Column:
    """Format a date as ``YYYY-MM``."""
    return date_format(date, "yyyy-MM")


def date_key(date: Column | str) -> Column:
    """Convert a date to a YYYYMMDD integer key."""
    return year(date) * 10_000 + month(date) * 100 + dayofmonth(date)
