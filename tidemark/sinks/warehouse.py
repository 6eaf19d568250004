"""Parquet storage for the synced tables, registered in the Spark catalog for SQL access."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tidemark.entities import (
    ALL_ENTITIES,
    BATCH_KEY,
    SYNC_STATE,
    SYNC_STATE_SCHEMA,
    Entity,
)
from tidemark.folders import Folder
from tidemark.operators.merge import upsert
from tidemark.sinks.tables import KeyedTable, SnapshotTable
from tidemark.sinks.target import (
    OWNER_VIEW,
    RUN_LOG,
    RUN_LOG_SCHEMA,
    validate_identifier,
    owner_view_query,
)
from tidemark.sources.inputs import Inputs


class Warehouse:
    """Stores contacts, deals, users and checkpoints under one folder and one catalog namespace.

    All state lives in the folder, so a new session or a restarted job can resume from it. The
    catalog only points to a new version once it is committed, and the owner view then reflects it.

    ``seeds`` maps table names to existing, read-only Parquet data used as their initial contents.
    ``overlay_share`` and ``buckets`` apply to the entity tables; see :class:`KeyedTable`.
    With overlays, those tables are registered as views that merge the base snapshot and overlay.
    ``keep_versions`` sets how many of the versions written by this instance are retained per table.
    """

    def __init__(
        self,
        folder: Folder,
        namespace: str | None = None,
        seeds: Mapping[str, Folder] | None = None,
        overlay_share: float = 0.0,
        buckets: int | None = None,
        keep_versions: int | None = None,
    ):
        self.spark = folder.spark
        self.folder = folder
        self.namespace = validate_identifier(
            f"crm_{uuid.uuid5(uuid.NAMESPACE_URL, folder.uri()).hex}"
            if namespace is None
            else namespace
        )
        seeds = seeds or {}
        self.tables = {
            entity.table: KeyedTable(
                folder / entity.table,
                entity.schema,
                ["record_id"],
                seeds.get(entity.table),
                overlay_share,
                buckets,
            )
            for entity in ALL_ENTITIES
        }
        self.tables[SYNC_STATE] = KeyedTable(
            folder / SYNC_STATE,
            SYNC_STATE_SCHEMA,
            ["entity_name"],
            seeds.get(SYNC_STATE),
            0.0,
        )
        self._log = SnapshotTable(
            folder / RUN_LOG, f"{RUN_LOG_SCHEMA}, marks_version bigint"
        )
        self.keep_versions = keep_versions

    @classmethod
    def starting_from(
        cls,
        inputs: Inputs,
        table_names: Iterable[str],
        folder: Folder,
        namespace: str | None = None,
        **storage_options,
    ) -> Warehouse:
        """Create a warehouse with the given tables seeded from input tables of the same name."""
        return cls(
            folder,
            namespace,
            {name: inputs.location(name) for name in table_names},
            **storage_options,
        )

    def create(self) -> None:
        """Create the namespace and the four tables if missing, and define the owner view."""
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self.namespace} LOCATION {self.folder.sql_literal()}"
        )
        for name in self.tables:
            self._register(name)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.namespace}.{OWNER_VIEW} "
            f"AS {owner_view_query(self.namespace)}"
        )

    def read(self, entity: Entity) -> DataFrame:
        """Read the current version of an entity's table."""
        return self.tables[entity.table].read()

    def row_count(self, entity: Entity) -> int:
        """Return the current row count of an entity's table."""
        return self.tables[entity.table].row_count()

    def upsert(self, entity: Entity, rows: DataFrame) -> None:
        """Atomically upsert ``rows``, which must have at most one row per key."""
        self._upsert(entity.table, rows)

    def marks(self) -> DataFrame:
        """Read the current version of the checkpoint table."""
        return self.tables[SYNC_STATE].read()

    def write_marks(
        self, checkpoints: DataFrame, runs: DataFrame | None = None
    ) -> None:
        """Atomically upsert checkpoints and log the runs that produced them.

        Log rows are written first, tagged with the current checkpoint version. They only become
        visible once that version is superseded, so the checkpoint write commits both. Uncommitted
        log rows from an earlier attempt are dropped first, so this write cannot commit them.
        """
        version = self.tables[SYNC_STATE].version()
        log_rows = self._log.read()
        committed = log_rows.where(col("marks_version") < version)
        if runs is not None:
            runs = runs.withColumn("marks_version", lit(version).cast("long"))
            self._log.replace(upsert(committed, runs, BATCH_KEY).coalesce(1))
        elif self._log.version():
            self._log.replace(committed)
        self._upsert(SYNC_STATE, checkpoints)

    def run_log(self) -> DataFrame:
        """Read the run log, with one row per finished run and entity."""
        is_committed = col("marks_version") < self.tables[SYNC_STATE].version()
        return self._log.read().where(is_committed).drop("marks_version")

    def owner_view(self) -> DataFrame:
        """Read the owner view over the current table versions."""
        return self.spark.table(f"{self.namespace}.{OWNER_VIEW}")

    def _upsert(self, name: str, rows: DataFrame) -> None:
        self.tables[name].upsert(rows)
        if self.spark.catalog.tableExists(f"{self.namespace}.{name}"):
            self._register(name)
        if self.keep_versions:
            self.tables[name].expire_own_versions(self.keep_versions)
            self._log.expire_own_versions(self.keep_versions)

    def _register(self, name: str) -> None:
        """Point the catalog at the current version of a table."""
        catalog = self.spark.catalog
        table = self.tables[name]
        qualified_name = f"{self.namespace}.{name}"
        uses_overlay = table.overlay_share or table.layers()[1]
        if not catalog.tableExists(qualified_name):
            self.spark.sql(
                f"CREATE VIEW {qualified_name} AS {_overlay_query(table)}"
                if uses_overlay
                else f"CREATE TABLE {qualified_name} ({table.schema}) USING parquet {_location(table)}"
            )
        elif catalog.getTable(qualified_name).tableType == "VIEW":
            self.spark.sql(f"ALTER VIEW {qualified_name} AS {_overlay_query(table)}")
        elif uses_overlay:
            raise ValueError(
                f"{qualified_name} cannot show overlays; use a new namespace for them"
            )
        else:
            self.spark.sql(f"ALTER TABLE {qualified_name} SET {_location(table)}")


def _location(table: KeyedTable) -> str:
    location = table.location()
    if location is None:
        location = table.folder / "empty"
        location.create()
    return f"LOCATION {location.sql_literal()}"


def _overlay_query(table: KeyedTable) -> str:
    """Build a query that merges a table's base snapshot with its overlay."""

    def format_parquet_source(folder: Folder) -> str:
        return "parquet.`" + folder.uri().replace("`", "``") + "`"

    if table.location() is None:
        table.replace(table.read())
    (base, overlay), columns = table.layers(), ", ".join(table.columns)
    query = f"SELECT {columns} FROM {format_parquet_source(base)}"
    if overlay is None:
        return query
    return (
        f"{query} LEFT ANTI JOIN {format_parquet_source(overlay)} USING ({', '.join(table.keys)}) "
        f"UNION ALL SELECT {columns} FROM {format_parquet_source(overlay)} WHERE NOT _removed"
    )
