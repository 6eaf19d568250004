"""Jobs that upsert the feeds into the stored tables or preview the result of an upsert."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    struct,
    substring_index,
    when,
)

from tidemark.entities import (
    ALL_ENTITIES,
    BATCH_KEY,
    CONTACTS,
    DEALS,
    OWNED_ENTITIES,
    RECORD_KEY,
    USERS,
    Entity,
)
from tidemark.folders import resolve_output_folder
from tidemark.functions.json_values import equal_payloads
from tidemark.functions.times import utc_literal
from tidemark.operators.merge import (
    get_latest_by_key,
    split_by_keys,
    union_by_name,
    upsert,
    with_stored_row,
)
from tidemark.operators.projection import drop_null_keys
from tidemark.operators.staging import cached, stage_if_large
from tidemark.plans import AUDIT_TIME
from tidemark.plans.syncs import load_in_full
from tidemark.sinks.tables import publish, publish_in_place
from tidemark.sinks.warehouse import Warehouse
from tidemark.sources.deliveries import FeedSource
from tidemark.sources.inputs import Inputs, label

_TABLE_COLUMNS = ["entity_name", *CONTACTS.columns]


def _upsert_feed(
    entity: Entity, inputs: Inputs, out_dir: str | None, audit_time: datetime
) -> DataFrame:
    """Upsert an entire feed into its table, keeping the latest row per key by arrival order.

    Batches with a column width violation are rejected before anything is written. Rejected batches
    and malformed row counts are recorded in the ``batch_report`` table.
    """
    folder = resolve_output_folder(inputs.spark, out_dir)
    warehouse = Warehouse.starting_from(inputs, [entity.table], folder)
    load_in_full(
        FeedSource(inputs.feed_payloads([entity])), warehouse, [entity], audit_time
    )
    return warehouse.read(entity)


def upsert_contacts(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    audit_time: datetime = AUDIT_TIME,
) -> DataFrame:
    """Upsert the contact feed into the stored contacts and return the updated table."""
    return _upsert_feed(CONTACTS, Inputs(spark, data_dir), out_dir, audit_time)


def upsert_deals(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    audit_time: datetime = AUDIT_TIME,
) -> DataFrame:
    """Upsert the deal feed into the stored deals and return the updated table."""
    return _upsert_feed(DEALS, Inputs(spark, data_dir), out_dir, audit_time)


def upsert_users(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    audit_time: datetime = AUDIT_TIME,
) -> DataFrame:
    """Upsert the user feed into the stored users, retaining users missing from the feed."""
    return _upsert_feed(USERS, Inputs(spark, data_dir), out_dir, audit_time)


def last_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feeds to the latest row per key by arrival order, ignoring modified time."""
    feed = drop_null_keys(Inputs(spark, data_dir).feed(ALL_ENTITIES, ["record_id"]))
    feed = feed.select(*RECORD_KEY, "arrival_no", "run_id", "payload_json")
    return get_latest_by_key(
        feed, RECORD_KEY, "arrival_no", count("*").alias("deliveries")
    )


def merge_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a merge's inserts and updates, flagging owner changes and stale updates."""
    inputs = Inputs(spark, data_dir)
    compare_cols = ["owner_id", "modified_time_utc"]
    feed = drop_null_keys(inputs.feed(OWNED_ENTITIES, ["record_id", *compare_cols]))
    latest = get_latest_by_key(
        feed.select(*RECORD_KEY, "arrival_no", *compare_cols), RECORD_KEY, "arrival_no"
    )

    stored = col("stored")
    owner_changed = stored.isNotNull() & ~col("owner_id").eqNullSafe(stored["owner_id"])
    is_stale = (col("modified_time_utc") < stored["modified_time_utc"]).eqNullSafe(True)
    return with_stored_row(
        latest, inputs.stored(OWNED_ENTITIES), RECORD_KEY, compare_cols
    ).select(
        *RECORD_KEY,
        "arrival_no",
        when(stored.isNull(), "insert").otherwise("update").alias("merge_action"),
        owner_changed.alias("owner_changed"),
        is_stale.alias("goes_back"),
    )


def _feed_with_audit_time(inputs: Inputs, audit_time: datetime) -> DataFrame:
    feed = drop_null_keys(inputs.feed(OWNED_ENTITIES))
    feed = feed.withColumn("last_synced_at_utc", utc_literal(audit_time))
    return feed.select(*_TABLE_COLUMNS, "arrival_no")


def upsert_changed_only(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    audit_time: datetime = AUDIT_TIME,
) -> DataFrame:
    """Upsert only new or changed records, so unchanged records keep their audit timestamps.

    Writes the tables to ``merged`` and the inserted and updated rows to ``change_set``.
    """
    inputs = Inputs(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    values = struct(*(name for name in _TABLE_COLUMNS if name not in RECORD_KEY))
    latest = stage_if_large(
        get_latest_by_key(
            _feed_with_audit_time(inputs, audit_time), RECORD_KEY, "arrival_no"
        )
    )
    matched, unmatched = split_by_keys(
        inputs.stored(OWNED_ENTITIES), latest.select(*RECORD_KEY)
    )
    joined = latest.select(*RECORD_KEY, values.alias("new")).join(
        matched.select(*RECORD_KEY, values.alias("old")), RECORD_KEY, "left"
    )

    new, old = col("new"), col("old")
    outcome = (
        when(old.isNull(), "inserted")
        .when(equal_payloads(new["payload_json"], old["payload_json"]), "unchanged")
        .otherwise("updated")
    )
    is_change = col("outcome").isin("inserted", "updated")
    merged = (
        joined.withColumn("outcome", outcome)
        .withColumn("row", when(is_change, new).otherwise(old))
        .select(*RECORD_KEY, "row.*", "outcome")
    )
    merged = union_by_name([merged, unmatched.withColumn("outcome", lit("untouched"))])
    merged = publish(merged, folder / "merged", ["entity_name"])
    publish(merged.where(is_change), folder / "change_set")
    return merged


def upsert_newest_wins(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    audit_time: datetime = AUDIT_TIME,
) -> DataFrame:
    """Upsert by modified time, so a late-arriving older version never overwrites a newer one.

    Null timestamps are treated as oldest, and ties are broken by latest arrival.
    """
    inputs = Inputs(spark, data_dir)
    modified_col = "modified_time_utc"
    stored = inputs.stored(OWNED_ENTITIES)
    latest = get_latest_by_key(
        _feed_with_audit_time(inputs, audit_time),
        RECORD_KEY,
        struct(modified_col, "arrival_no"),
    )
    stored_time = col("stored")[modified_col]
    rows_to_upsert = with_stored_row(latest, stored, RECORD_KEY, [modified_col]).where(
        stored_time.isNull() | (col(modified_col) >= stored_time)
    )
    with cached(rows_to_upsert.select(*_TABLE_COLUMNS)) as changes:
        merged = upsert(stored, changes, RECORD_KEY)
        return publish(
            merged, resolve_output_folder(spark, out_dir) / "merged", ["entity_name"]
        )


def flag_source_deletions(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write a tombstone for each deal and user not seen in or after the latest full load.

    The sync never deletes rows, so tombstones are how source deletions are surfaced.
    Every user extract is a full load; for deals, only runs with ``force_full`` are.
    """
    inputs = Inputs(spark, data_dir)
    entities = (DEALS, USERS)
    batches = (
        union_by_name(label(inputs.table(e.feed), e) for e in entities)
        .select(*BATCH_KEY)
        .distinct()
    )
    latest_full_runs = (
        batches.join(inputs.runs(), "run_id", "left")
        .where(col("force_full") | (col("entity_name") == USERS.name))
        .groupBy("entity_name")
        .agg(F.max("run_id").alias("full_run_id"))
    )
    all_keys = union_by_name(
        [
            drop_null_keys(inputs.feed(entities, ["record_id"])).select(
                *RECORD_KEY, "run_id"
            ),
            inputs.stored(entities).select(*RECORD_KEY),
        ]
    )
    keys = all_keys.groupBy(*RECORD_KEY).agg(
        F.max("run_id").alias("last_seen_run_id"),
        bool_or(col("run_id").isNull()).alias("is_stored"),
    )
    last_seen = col("last_seen_run_id")
    tombstones = (
        keys.join(broadcast(latest_full_runs), "entity_name")
        .where(last_seen.isNull() | (last_seen < col("full_run_id")))
        .select(*RECORD_KEY, "full_run_id", "last_seen_run_id", "is_stored")
    )
    return publish(tombstones, resolve_output_folder(spark, out_dir) / "tombstones")


def export_by_modified_month(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Export stored records partitioned by entity and modified month, and return the manifest.

    This enables partition pruning when querying recent changes. The ``export`` folder only ever
    contains the latest export, so any Parquet reader can use it.
    """
    partition_cols = ["entity_name", "modified_month"]
    modified_time = col("modified_time_utc")
    month = coalesce(
        substring_index(modified_time.cast("string"), "-", 2), lit("unknown")
    )
    records = (
        Inputs(spark, data_dir)
        .stored(OWNED_ENTITIES)
        .withColumn("modified_month", month)
    )
    # Rebalancing writes one file for a small partition and splits a large one across many tasks.
    exported = publish_in_place(
        records.hint("rebalance", *partition_cols),
        resolve_output_folder(spark, out_dir) / "export",
        partition_cols,
    )
    return exported.groupBy(*partition_cols).agg(
        count("*").alias("row_count"),
        F.min(modified_time).alias("first_modified_utc"),
        F.max(modified_time).alias("last_modified_utc"),
        F.sum(octet_length("payload_json")).alias("payload_bytes"),
    )
