"""Extract and normalize the fields of contact, deal and user records.

The extractors take a ``record``: a struct with one variant per field, which is null if the
payload is malformed. :func:`with_parsed_record` adds that column to a DataFrame.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    length,
    lit,
    lower,
    regexp_replace,
    size,
    transform,
    when,
)

from tidemark.functions import json_values as J
from tidemark.functions.text import null_if_empty, strip
from tidemark.functions.times import parse_time

# The fields that can hold a record's owner, in order of precedence.
OWNER_FIELDS = ("Owner", "Contact_Owner", "Account_Owner")

# Terminal deal stages. A deal with any other stage, or no stage, is open.
WON_STAGE = "closed won"
LOST_STAGE = "closed lost"

AMOUNT_LIMIT = 10**12
MIN_PHONE_DIGITS = 7


@cache
def _parse_payload(fields: tuple[str, ...]) -> Column:
    return J.parse_fields(col("payload_json"), fields)


def with_parsed_record(df: DataFrame, fields: Iterable[str]) -> DataFrame:
    """Parse ``payload_json`` once and add the named fields as the struct column ``record``."""
    return J.with_column_evaluated_once(df, "record", _parse_payload(tuple(fields)))


def key(record: Column) -> Column:
    """Return the record key; null if ``id`` is missing, blank or not a string or integer."""
    return J.as_identifier(record["id"])


def _has_owner(value: Column) -> Column:
    return size(J.as_object(value)) > 0


def owner_field(record: Column) -> Column:
    """Return the name of the first owner field that contains a non-empty object."""
    return coalesce(*(when(_has_owner(record[name]), name) for name in OWNER_FIELDS))


def owner(record: Column) -> Column:
    """Return the object in :func:`owner_field`, with no fallback if it lacks an ID or name."""
    return coalesce(
        *(when(_has_owner(record[name]), record[name]) for name in OWNER_FIELDS)
    )


def owner_id(record: Column) -> Column:
    """Return the owner's ID without normalization."""
    return J.text(J.member(owner(record), "id"))


def owner_name(record: Column) -> Column:
    """Return the owner's name without normalization."""
    return J.text(J.member(owner(record), "name"))


def created_time(record: Column) -> Column:
    """Return the record's creation timestamp in UTC."""
    return parse_time(J.string(record["Created_Time"]))


def modified_time(record: Column) -> Column:
    """Return the record's last-modified timestamp in UTC."""
    return parse_time(J.string(record["Modified_Time"]))


def user_name(record: Column) -> Column:
    """Return ``full_name``, or ``name`` if it is null or empty. Whitespace-only names are kept."""
    return coalesce(null_if_empty(J.text(record["full_name"])), J.text(record["name"]))


def is_active(status: Column) -> Column:
    """Check whether a user's status is active (case-insensitive). Never returns null."""
    return lower(status).eqNullSafe("active")


def stage(record: Column) -> Column:
    """Return a deal's stage in lowercase."""
    return lower(J.text(record["Stage"]))


def is_won(deal_stage: Column) -> Column:
    """Return true for a won deal, false for a lost deal and null for an open deal."""
    return when(deal_stage == WON_STAGE, True).when(deal_stage == LOST_STAGE, False)


def amount(record: Column) -> Column:
    """Return a deal's amount rounded to cents; null if not a JSON number or out of range."""
    value = record["Amount"]
    in_range = F.abs(J.number(value, "decimal(38,25)")) < lit(AMOUNT_LIMIT).cast(
        "decimal(13)"
    )
    return when(in_range, J.number(value, "decimal(18,2)"))


def seats(record: Column) -> Column:
    """Parse a deal's seat count from an integer or a string of digits."""
    digits = J.text(record["Seats"])
    return when(digits.rlike(r"\A\d{1,9}\z"), digits.try_cast("int"))


def tags(record: Column) -> Column:
    """Return the string elements of ``Tags`` in order; null if it is not an array."""
    return F.filter(transform(J.as_array(record["Tags"]), J.string), isnotnull)


def match_email(record: Column) -> Column:
    """Normalize a contact's email for duplicate matching."""
    email = J.text(record["Email"])
    return when(email.contains("@"), lower(strip(email)))


def match_phone(record: Column) -> Column:
    """Normalize a contact's phone number to digits; null if shorter than ``MIN_PHONE_DIGITS``."""
    digits = regexp_replace(J.text(record["Phone"]), r"\D+", "")
    return when(length(digits) >= MIN_PHONE_DIGITS, digits)


def match_name(record: Column) -> Column:
    """Return a contact's first and last name in lowercase; null if either is missing or blank."""
    first, last = (
        null_if_empty(strip(J.text(record[name])))
        for name in ("First_Name", "Last_Name")
    )
    return lower(concat(first, lit(" "), last))
