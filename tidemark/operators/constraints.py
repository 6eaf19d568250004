"""Constraints on stored records, validated here because Parquet does not enforce them."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, raise_error, when

from tidemark.entities import MAX_COLUMN_LENGTHS
from tidemark.functions.text import exceeds_utf16_length

QUARANTINE_SCHEMA = (
    "entity_name string, arrival_no bigint, run_id bigint, reason string, record_id string, "
    "payload_json string"
)


@cache
def _exceeds_width(column: str) -> Column:
    return exceeds_utf16_length(col(column), MAX_COLUMN_LENGTHS[column])


def width_violations(columns: Iterable[str]) -> dict[str, Column]:
    """Map each length-limited column to a predicate that is true when the limit is exceeded."""
    return {
        name: _exceeds_width(name) for name in columns if name in MAX_COLUMN_LENGTHS
    }


def has_width_violation(columns: Iterable[str]) -> Column:
    """Check whether a row has a non-null key and exceeds a column length limit. Never null."""
    return col("record_id").isNotNull() & reduce(
        or_, width_violations(columns).values()
    )


def with_reject_reason(df: DataFrame) -> DataFrame:
    """Add ``reason``: ``unreadable``, ``keyless`` or ``over_wide``, or null for a valid row."""
    reason = (
        when(~col("is_readable"), "unreadable")
        .when(col("record_id").isNull(), "keyless")
        .when(has_width_violation(df.columns), "over_wide")
    )
    return df.withColumn("reason", reason)


def enforce_column_widths(df: DataFrame) -> DataFrame:
    """Add length checks that fail the job on any value a database might truncate."""
    return df.withColumns(
        {
            name: when(exceeds_width, raise_error(f"{name} is too wide")).otherwise(
                col(name)
            )
            for name, exceeds_width in width_violations(df.columns).items()
        }
    )
