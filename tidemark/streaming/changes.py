"""Streaming jobs that log, aggregate or validate changes in the contact and deal feeds.

None of them sets a watermark. Rows can arrive weeks late and some are dated years in the future.
A single future-dated row would advance the watermark and cause the late rows to be dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, struct

from tidemark.entities import OWNED_ENTITIES, RECORD_KEY, USERS
from tidemark.folders import Folder, resolve_output_folder
from tidemark.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    floor_time,
    to_micros,
)
from tidemark.operators import owners
from tidemark.operators.merge import get_latest_by_key, union_by_name
from tidemark.operators.projection import derive, drop_null_keys
from tidemark.operators.staging import cached
from tidemark.sinks.tables import BatchLog
from tidemark.sources.inputs import Inputs
from tidemark.streaming.runner import StreamJob, replay_feeds
from tidemark.streaming.state import CounterTable, append_unseen_rows

LATE_ARRIVAL_THRESHOLD = MICROS_PER_DAY

_VERSION_KEY = [*RECORD_KEY, "modified_time_utc"]


class VersionLog(StreamJob):
    """Appends each record version (key and modified time) to a change log exactly once."""

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.change_log = BatchLog(
            folder / "change_log",
            "entity_name string, record_id string, modified_time_utc timestamp_ntz, "
            "arrival_no bigint, payload_json string",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = drop_null_keys(derive(batch_df, _VERSION_KEY[1:])).select(
            *_VERSION_KEY, "arrival_no", "payload_json"
        )
        with cached(
            get_latest_by_key(batch_df, _VERSION_KEY, struct("arrival_no"))
        ) as versions:
            append_unseen_rows(self.change_log, versions, _VERSION_KEY, batch_id)

    def result(self) -> DataFrame:
        return self.change_log.read()


class HourlyChangeCounts(StreamJob):
    """Keeps exact counts per entity and hour. Each micro-batch writes only the hours it changed."""

    def __init__(self, folder: Folder):
        super().__init__(folder)
        key_schema = "entity_name string, hour_start_utc timestamp_ntz"
        self.seen = BatchLog(folder / "seen_records", f"{key_schema}, record_id string")
        self.counts = CounterTable(
            folder / "hourly_changes",
            f"{key_schema}, row_count bigint, record_count bigint, late_rows bigint",
            ["entity_name", "hour_start_utc"],
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        modified_time = col("modified_time_utc")
        is_late = (
            to_micros(col("fetched_at")) - to_micros(modified_time)
            > LATE_ARRIVAL_THRESHOLD
        )
        counts_per_record = (
            drop_null_keys(derive(batch_df, _VERSION_KEY[1:]))
            .where(modified_time.isNotNull())
            .groupBy(
                *RECORD_KEY,
                floor_time(modified_time, MICROS_PER_HOUR).alias("hour_start_utc"),
            )
            .agg(count("*").alias("row_count"), count_if(is_late).alias("late_rows"))
        )
        with cached(counts_per_record):
            first_seen = append_unseen_rows(
                self.seen, counts_per_record, [*RECORD_KEY, "hour_start_utc"], batch_id
            )
            increments = union_by_name(
                [counts_per_record, first_seen.withColumn("record_count", lit(1))]
            )
            self.counts.add(increments, batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()


class OwnerAlerts(StreamJob):
    """Appends exactly one alert for each incoming record without an active owner."""

    def __init__(self, folder: Folder, users: DataFrame):
        super().__init__(folder)
        self.users = users.select("record_id", "status")
        self.alerts = BatchLog(
            folder / "owner_alerts",
            "entity_name string, arrival_no bigint, record_id string, owner_id string, "
            "reason string, owner_status string",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        records = drop_null_keys(derive(batch_df, ["record_id", "owner_id"]))
        with cached(records.select(*RECORD_KEY, "arrival_no", "owner_id")) as records:
            alerts = owners.without_active_owner(
                owners.with_profile(records, self.users)
            )
            self.alerts.append(
                batch_id, alerts.withColumnRenamed("status", "owner_status")
            )

    def result(self) -> DataFrame:
        return self.alerts.read()


def stream_dedupe_versions(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Stream the feeds into a change log deduplicated by record version, and return the log."""
    job = VersionLog(resolve_output_folder(spark, out_dir))
    return replay_feeds(job, Inputs(spark, data_dir), OWNED_ENTITIES)


def stream_hourly_changes(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Stream the feeds into hourly counts, including late arrivals, and return the final counts."""
    job = HourlyChangeCounts(resolve_output_folder(spark, out_dir))
    return replay_feeds(job, Inputs(spark, data_dir), OWNED_ENTITIES)


def stream_owner_alerts(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Stream the feeds, validate owners against the stored users, and return all alerts."""
    inputs = Inputs(spark, data_dir)
    job = OwnerAlerts(resolve_output_folder(spark, out_dir), inputs.table(USERS.table))
    return replay_feeds(job, inputs, OWNED_ENTITIES)
