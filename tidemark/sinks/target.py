"""The interface for sync targets, and the definitions shared by its implementations."""

from __future__ import annotations

import re
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tidemark.entities import OWNED_ENTITIES, USERS, Entity

OWNER_VIEW = "vw_owner_mapping"

RUN_LOG = "sync_log"
RUN_LOG_SCHEMA = (
    "run_id bigint, entity_name string, module_api_name string, trigger_name string, "
    "force_full boolean, status string, cause string, rows_upserted bigint, "
    "incremental_from_utc timestamp_ntz, last_modified_written_utc timestamp_ntz"
)


class Target(Protocol):
    """A sink with the three entity tables, their checkpoints, a run log and the owner view."""

    spark: SparkSession

    def create(self) -> None:
        """Create any missing tables and views, preserving existing data."""

    def read(self, entity: Entity) -> DataFrame:
        """Read an entity's table."""

    def row_count(self, entity: Entity) -> int:
        """Return the number of rows in an entity's table."""

    def upsert(self, entity: Entity, rows: DataFrame) -> None:
        """Atomically upsert ``rows``, which must have at most one row per key."""

    def marks(self) -> DataFrame:
        """Read the checkpoint table."""

    def write_marks(
        self, checkpoints: DataFrame, runs: DataFrame | None = None
    ) -> None:
        """Atomically upsert checkpoints and log the runs that produced them."""

    def run_log(self) -> DataFrame:
        """Read the run log, with one row per finished run and entity."""


def validate_identifier(name: str) -> str:
    """Return ``name`` if it is a safe SQL identifier, or raise ``ValueError``.

    Only letters, digits and underscores are allowed, with no leading digit.
    """
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        raise ValueError(f"Not a valid namespace: {name!r}")
    return name


def owner_view_query(namespace: str) -> str:
    """Build the owner view query in SQL that both Spark and relational databases accept.

    This is the SQL equivalent of :func:`tidemark.operators.owners.map_owners`.
    """
    owners_sql = " UNION ALL ".join(
        f"SELECT owner_id, owner_name FROM {namespace}.{entity.table}"
        for entity in OWNED_ENTITIES
    )
    return f"""
        SELECT pairs.owner_id, COALESCE(full_name, pairs.owner_name) AS owner_name, email
        FROM (SELECT DISTINCT owner_id, owner_name FROM ({owners_sql}) owned) pairs
        LEFT JOIN {namespace}.{USERS.table} known ON pairs.owner_id = known.record_id
        WHERE pairs.owner_id IS NOT NULL
    """
