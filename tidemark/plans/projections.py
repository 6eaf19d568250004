"""Jobs that parse raw JSON into typed columns or demonstrate an individual parsing rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, create_map, explode, lit, sha2, size, when

from tidemark.entities import (
    ALL_ENTITIES,
    OWNED_ENTITIES,
    RECORD_COLUMNS,
    USER_COLUMNS,
    USERS,
)
from tidemark.functions import json_values as J
from tidemark.functions import records as R
from tidemark.functions import times
from tidemark.functions.text import null_if_empty, strip
from tidemark.operators.projection import drop_null_keys
from tidemark.sources.inputs import Inputs

TIME_FIELDS = ("Created_Time", "Modified_Time")

_FEED_ROW_KEY = ["entity_name", "arrival_no"]


def project_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key, owner, UTC timestamps and payload of each contact and deal row with a key."""
    records = drop_null_keys(Inputs(spark, data_dir).feed(OWNED_ENTITIES))
    return records.select(*_FEED_ROW_KEY, *RECORD_COLUMNS, "payload_json")


def project_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key, resolved name, email, status and payload of each user row with a key."""
    users = drop_null_keys(Inputs(spark, data_dir).feed([USERS]))
    return users.select("arrival_no", *USER_COLUMNS, "payload_json")


def valid_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed rows that have a valid key, along with the raw source ID."""
    parsed = R.with_parsed_record(
        Inputs(spark, data_dir).feed_payloads(ALL_ENTITIES), ["id"]
    )
    record = col("record")
    return drop_null_keys(
        parsed.select(
            *_FEED_ROW_KEY,
            J.text(record["id"]).alias("source_id"),
            R.key(record).alias("record_id"),
        )
    )


def resolve_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the owner and its source field for each contact and deal row with a key."""
    payloads = Inputs(spark, data_dir).feed_payloads(OWNED_ENTITIES)
    record = col("record")
    return drop_null_keys(
        R.with_parsed_record(payloads, ["id", *R.OWNER_FIELDS]).select(
            *_FEED_ROW_KEY,
            R.key(record).alias("record_id"),
            R.owner_field(record).alias("owner_field"),
            R.owner_id(record).alias("owner_id"),
            R.owner_name(record).alias("owner_name"),
        )
    )


def user_name_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resolved name and its source field for each user row with a key."""
    payloads = Inputs(spark, data_dir).feed_payloads([USERS])
    record = col("record")
    name_field = when(
        null_if_empty(J.text(record["full_name"])).isNotNull(), "full_name"
    ).when(J.text(record["name"]).isNotNull(), "name")
    return drop_null_keys(
        R.with_parsed_record(payloads, ["id", "full_name", "name"]).select(
            "arrival_no",
            R.key(record).alias("record_id"),
            R.user_name(record).alias("full_name"),
            name_field.alias("name_field"),
        )
    )


def retain_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw payload that parses as a JSON object, with a hash of its canonical form.

    Two payloads have the same ``content_digest`` if they hold the same JSON value.
    """
    payloads = Inputs(spark, data_dir).feed_payloads(ALL_ENTITIES)
    value = col("value")
    parsed = J.with_column_evaluated_once(
        payloads, "value", J.parse_variant(col("payload_json"))
    )
    return parsed.where(J.is_object(value)).select(
        *_FEED_ROW_KEY,
        "payload_json",
        size(J.as_object(value)).alias("field_count"),
        sha2(J.to_canonical_json(value), 256).alias("content_digest"),
    )


def _extract_timestamp_strings(inputs: Inputs) -> DataFrame:
    """Return one row per string-valued timestamp field, with ``field_name`` and ``raw_text``."""
    map_args = [
        arg for f in TIME_FIELDS for arg in (lit(f), J.string(col("record")[f]))
    ]
    return (
        R.with_parsed_record(inputs.feed_payloads(OWNED_ENTITIES), TIME_FIELDS)
        .select(
            *_FEED_ROW_KEY,
            explode(create_map(*map_args)).alias("field_name", "raw_text"),
        )
        .where(col("raw_text").isNotNull())
    )


def iso_to_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the feeds' ISO-format timestamps to UTC. Invalid values become null."""
    raw = col("raw_text")
    timestamps = _extract_timestamp_strings(Inputs(spark, data_dir)).where(
        times.matches_iso_format(raw)
    )
    return timestamps.withColumn("time_utc", times.parse_time(raw))


def day_first_to_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the feeds' day-first timestamps to UTC. Invalid values become null."""
    raw = col("raw_text")
    timestamps = _extract_timestamp_strings(Inputs(spark, data_dir)).where(
        times.matches_day_first_format(raw)
    )
    return timestamps.withColumn("time_utc", times.parse_time(raw))


def parse_record_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct timestamp string with its format, UTC value and occurrence count."""
    raw = col("raw_text")
    counts = (
        _extract_timestamp_strings(Inputs(spark, data_dir))
        .groupBy(raw)
        .agg(count("*").alias("occurrences"))
    )
    time_format = (
        when(strip(raw) == "", "blank")
        .when(col("time_utc").isNull(), "invalid")
        .when(times.matches_day_first_format(raw), "day_first")
        .otherwise("iso")
    )
    parsed = counts.withColumn("time_utc", times.parse_time(raw))
    return parsed.select(raw, time_format.alias("spelling"), "time_utc", "occurrences")


def format_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each stored record's modified time for reports and for API requests."""
    modified_time = col("modified_time_utc")
    return (
        Inputs(spark, data_dir)
        .stored(OWNED_ENTITIES)
        .select(
            "entity_name",
            "record_id",
            times.report_time(modified_time).alias("report_text"),
            times.request_time(modified_time).alias("request_text"),
        )
    )
