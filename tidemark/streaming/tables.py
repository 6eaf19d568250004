"""Streaming jobs that maintain current-state tables.

Each row stores its ``arrival_no`` and is only overwritten by a row with a higher one, so
out-of-order or retried micro-batches do not affect the result.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, explode, lit, struct

from tidemark.entities import ALL_ENTITIES, OWNED_ENTITIES, RECORD_KEY, USERS
from tidemark.folders import Folder, resolve_output_folder
from tidemark.operators.constraints import QUARANTINE_SCHEMA, with_reject_reason
from tidemark.operators.merge import (
    get_latest_by_key,
    filter_newer_than_stored,
    union_by_name,
    with_stored_row,
)
from tidemark.operators.owners import OWNER_MAPPING_SCHEMA, map_owners
from tidemark.operators.projection import drop_null_keys, filter_entity, project
from tidemark.operators.staging import cached
from tidemark.session import run_concurrently
from tidemark.sinks.tables import BatchLog, KeyedTable, SnapshotTable
from tidemark.sources.inputs import Inputs, label
from tidemark.streaming.runner import StreamJob, replay_feeds
from tidemark.streaming.state import CounterTable


def _get_newer_rows(table: KeyedTable, rows: DataFrame) -> DataFrame:
    """Return the latest row per key, unless the stored ``arrival_no`` is the same or higher."""
    latest_rows = get_latest_by_key(
        rows.select(*table.columns), table.keys, "arrival_no"
    )
    return filter_newer_than_stored(latest_rows, table.read(), table.keys, "arrival_no")


def _upsert_changes(table: KeyedTable, changes: DataFrame) -> None:
    if changes.count():
        table.upsert(changes)
        table.expire_own_versions()


def _upsert_latest_rows(table: KeyedTable, rows: DataFrame) -> None:
    with cached(_get_newer_rows(table, rows)) as changes:
        _upsert_changes(table, changes)


class TableSync(StreamJob):
    """Upserts contacts and deals as they arrive, and quarantines invalid rows.

    ``seeds`` maps table names to their initial Parquet data. Large tables write micro-batches
    to an overlay, and can be bucketed with ``buckets``; see :class:`KeyedTable`.
    """

    def __init__(
        self,
        folder: Folder,
        seeds: Mapping[str, Folder] | None = None,
        buckets: int | None = None,
    ):
        super().__init__(folder)
        self.quarantine = BatchLog(folder / "quarantine", QUARANTINE_SCHEMA)
        self.tables = {
            entity: KeyedTable(
                folder / entity.table,
                f"{entity.schema}, arrival_no bigint",
                ["record_id"],
                (seeds or {}).get(entity.table),
                buckets=buckets,
            )
            for entity in OWNED_ENTITIES
        }

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        rows = rows.withColumnRenamed("fetched_at", "last_synced_at_utc")
        is_rejected = col("reason").isNotNull()
        with cached(with_reject_reason(project(rows, OWNED_ENTITIES))) as records:
            self.quarantine.append(batch_id, records.where(is_rejected))
            upsert_tasks = [
                partial(
                    _upsert_latest_rows,
                    table,
                    filter_entity(records, entity).where(~is_rejected),
                )
                for entity, table in self.tables.items()
            ]
            run_concurrently(self.spark, upsert_tasks)

    def result(self) -> DataFrame:
        tables = (label(table.read(), entity) for entity, table in self.tables.items())
        return union_by_name(tables).drop("arrival_no")


class OwnerMappingSync(StreamJob):
    """Maintains the owner mapping from per-owner record counts.

    For each changed record, a micro-batch decrements the old owner's count and increments the new
    owner's, so the mapping is rebuilt from the owners and users rather than from all records.
    """

    def __init__(self, folder: Folder):
        super().__init__(folder)
        base_schema = "entity_name string, record_id string, arrival_no bigint"
        owner_field = "owner struct<owner_id: string, owner_name: string>"
        self.mapping = SnapshotTable(folder / "owner_mapping", OWNER_MAPPING_SCHEMA)
        self.records = KeyedTable(
            folder / "records", f"{base_schema}, {owner_field}", RECORD_KEY
        )
        self.users = KeyedTable(
            folder / "users",
            f"{base_schema}, full_name string, email string",
            RECORD_KEY,
        )
        self.holdings = CounterTable(
            folder / "holdings", f"{owner_field}, records bigint", ["owner"]
        )

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        typed_columns = ["record_id", "owner_id", "owner_name", "full_name", "email"]
        rows = drop_null_keys(project(rows, ALL_ENTITIES, typed_columns)).drop(
            "payload_json"
        )
        with cached(rows.withColumn("owner", struct("owner_id", "owner_name"))) as rows:
            is_user = col("entity_name") == USERS.name
            update_tasks = [
                partial(_upsert_latest_rows, self.users, rows.where(is_user)),
                partial(self._hand_over, rows.where(~is_user), batch_id),
            ]
            run_concurrently(self.spark, update_tasks)
        owners = self.holdings.read().where(col("records") > 0).select("owner.*")
        self.mapping.replace(map_owners(owners, self.users.read()))
        self.mapping.expire_own_versions()

    def _hand_over(self, rows: DataFrame, batch_id: int) -> None:
        """Update the per-owner counts, then upsert the changed records.

        The order matters: a retry only computes the same deltas until the records are written.
        """
        with cached(_get_newer_rows(self.records, rows)) as changes:
            joined = with_stored_row(
                changes, self.records.read(), RECORD_KEY, ["owner"]
            )
            owner_by_delta = create_map(
                lit(1), col("owner"), lit(-1), col("stored.owner")
            )
            deltas = joined.select(explode(owner_by_delta).alias("records", "owner"))
            self.holdings.add(deltas.where(col("owner.owner_id").isNotNull()), batch_id)
            _upsert_changes(self.records, changes)

    def result(self) -> DataFrame:
        return self.mapping.read()


def stream_sync(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Stream the contact and deal feeds into the stored tables, and return the final tables."""
    inputs = Inputs(spark, data_dir)
    seeds = {entity.table: inputs.location(entity.table) for entity in OWNED_ENTITIES}
    job = TableSync(resolve_output_folder(spark, out_dir), seeds)
    return replay_feeds(job, inputs, OWNED_ENTITIES)


def stream_owner_mapping(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Stream all three feeds into an owner mapping, excluding owners with no remaining records."""
    job = OwnerMappingSync(resolve_output_folder(spark, out_dir))
    return replay_feeds(job, Inputs(spark, data_dir), ALL_ENTITIES)
