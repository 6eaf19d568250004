"""Timestamp parsing, arithmetic and formatting, independent of the session time zone.

Timestamps are ``timestamp_ntz`` values in UTC. Spark's built-in casts drop offsets or are too
lenient, and ``date_trunc``, ``date_format`` and ``timestampdiff`` convert through the session time
zone, so this module does not rely on them for these values.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    lpad,
    pmod,
    regexp_replace,
    replace,
    substring_index,
    timestamp_add,
    translate,
    trunc,
    unix_micros,
    when,
)

from tidemark.functions.text import strip

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_EPOCH = datetime(1970, 1, 1)

# The source sends two timestamp formats: ISO 8601 (2024-03-10T10:00:00.5+05:30 or
# 20240310T1000) and day-first (10-03-2024 10:00 or 1-3-2024 9:05:07).
_ISO_PATTERN = (
    r"(?<year>\d{4})(?<dash>-?)(?<month>\d\d)\k<dash>(?<day>\d\d)"
    r"(?:[T ](?<hour>\d\d)"
    r"(?:(?<colon>:?)(?<minute>\d\d)"
    r"(?:\k<colon>(?<second>\d\d)(?:[.,](?<fraction>\d{1,6})\d*+)?)?)?"
    r"(?:Z|(?<offset>[+-]\d\d(?::?\d\d)?))?)?"
)
_DAY_FIRST_PATTERN = r"(?<dd>\d\d?)-(?<mm>\d\d?)-(?<yyyy>\d{4}) (?<hh>\d\d?):(?<mi>\d\d?)(?::(?<ss>\d\d?))?"

_YEAR_ZERO_PATTERN = r"(?:\d\d?-\d\d?-)?0000"
_STANDARD_PATTERN = r"\A[12]\d{3}-\d\d-\d\dT\d\d:\d\d:\d\d(?:Z|[+-]\d\d:\d\d)\z"

# Unmatched capture groups are empty, so one replacement template handles both formats.
_STANDARD_REPLACEMENT = (
    "${year}${yyyy}-${month}${mm}-${day}${dd} "
    "${hour}${hh}:${minute}${mi}:${second}${ss}.${fraction}0 UTC${offset}"
)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive inputs are assumed to be in UTC already."""
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def utc_literal(dt: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal in UTC."""
    return lit(as_utc(dt).isoformat()).cast("timestamp_ntz")


def to_micros(time: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return (
        (time - utc_literal(_EPOCH)).cast("decimal(18,6)") * MICROS_PER_SECOND
    ).cast("long")


def from_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of :func:`to_micros`."""
    return timestamp_add("MICROSECOND", micros, utc_literal(_EPOCH))


def floor_time(time: Column, interval_micros: int) -> Column:
    """Round a timestamp down to a multiple of ``interval_micros``."""
    micros = to_micros(time)
    return from_micros(micros - pmod(micros, lit(interval_micros)))


def parse_time(text: Column) -> Column:
    """Parse an ISO or day-first string into a UTC timestamp; null for any other input.

    Spark's cast validates the date and applies the offset. Non-standard strings are first
    normalized to a format it parses correctly. Strings matching neither format are stripped of
    their digits, so the cast fails.
    """
    catch_all_pattern = rf"(?s)\A(?:(?!{_YEAR_ZERO_PATTERN})(?:{_ISO_PATTERN}|{_DAY_FIRST_PATTERN})|.*)\z"
    normalized = regexp_replace(strip(text), catch_all_pattern, _STANDARD_REPLACEMENT)
    for empty_part, zero_filled in ((" :", " 0:"), ("::", ":0:"), (":.", ":0.")):
        normalized = replace(normalized, lit(empty_part), lit(zero_filled))
    timestamp_str = when(text.rlike(_STANDARD_PATTERN), text).otherwise(normalized)
    return from_micros(unix_micros(timestamp_str.try_cast("timestamp")))


def matches_iso_format(text: Column) -> Column:
    """Check whether a string matches the ISO format, without validating the date."""
    return strip(text).rlike(rf"\A{_ISO_PATTERN}\z")


def matches_day_first_format(text: Column) -> Column:
    """Check whether a string matches the day-first format, without validating the date."""
    return strip(text).rlike(rf"\A{_DAY_FIRST_PATTERN}\z")


def parse_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format; null for any other input."""
    return when(text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def month_start(time: Column) -> Column:
    """Return the first day of a timestamp's month."""
    return trunc(time.cast("date"), "month")


def format_iso_seconds(time: Column) -> Column:
    """Like 2024-03-10T10:00:00; a fraction is cut off."""
    return translate(substring_index(time.cast("string"), ".", 1), " ", "T")


def iso_micros(time: Column) -> Column:
    """Like 2024-03-10T10:00:00.000000."""
    fraction = pmod(to_micros(time), lit(MICROS_PER_SECOND)).cast("string")
    return concat(format_iso_seconds(time), lit("."), lpad(fraction, 6, "0"))


def report_time(time: Column) -> Column:
    """Format a timestamp for run reports, with six fractional digits unless they are all zero."""
    return replace(iso_micros(time), lit(".000000"), lit(""))


def request_time(time: Column) -> Column:
    """As the API expects a lower bound: like 2024-03-10T10:00:00+00:00."""
    return concat(format_iso_seconds(time), lit("+00:00"))
