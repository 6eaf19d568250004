"""Readers for the Parquet input tables used by the jobs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, spark_partition_id

from tidemark.entities import (
    ALL_ENTITIES,
    BATCH_KEY,
    SYNC_STATE,
    SYNC_STATE_SCHEMA,
    Entity,
)
from tidemark.folders import Folder
from tidemark.operators.batches import expected_batches
from tidemark.operators.merge import union_by_name
from tidemark.operators.projection import derive, project
from tidemark.sources.pages import REPLY_SCHEMA
from tidemark.sources.requests import REQUEST_SCHEMA, resolve_requests

FEED_SCHEMA = (
    "arrival_no bigint, run_id bigint, fetched_at timestamp_ntz, payload_json string"
)

SCHEMAS = {
    "api_pages": REPLY_SCHEMA,
    "sync_runs": REQUEST_SCHEMA,
    SYNC_STATE: SYNC_STATE_SCHEMA,
    **{entity.feed: FEED_SCHEMA for entity in ALL_ENTITIES},
    **{entity.table: entity.schema for entity in ALL_ENTITIES},
}

# Minimum bytes of compressed text that justify a separate task.
_MIN_TASK_BYTES = 256 * 1024
# Scans never split files below the minimum size, and almost always split those above the maximum.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024
_MAX_SPLIT_BYTES = 128 * 1024 * 1024


@dataclass(frozen=True)
class Inputs:
    """Input tables at ``<data_dir>/<name>.parquet``, each a file or a folder of files."""

    spark: SparkSession
    data_dir: str

    def location(self, name: str) -> Folder:
        """Return a table's location."""
        return Folder(self.spark, self.data_dir) / f"{name}.parquet"

    def present(self, names: Iterable[str]) -> dict[str, Folder]:
        """Map table names to their locations, skipping tables that do not exist."""
        return {
            name: self.location(name) for name in names if self.location(name).exists()
        }

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.location(name).path)

    def to_parse(self, name: str) -> DataFrame:
        """Read a table, repartitioning it if needed to parallelize JSON parsing."""
        return repartition_for_parallelism(self.table(name), self.location(name))

    def replies(self) -> DataFrame:
        """Read the stored API replies."""
        return self.to_parse("api_pages")

    def runs(self) -> DataFrame:
        """Read the sync requests and resolve each to a full or incremental run."""
        return resolve_requests(self.table("sync_runs"))

    def batch_sizes(self, entities: Sequence[Entity]) -> DataFrame:
        """Count feed rows per run and entity as ``row_count``, with 0 for empty batches."""
        feed_rows = union_by_name(
            label(self.table(entity.feed), entity) for entity in entities
        )
        counts = feed_rows.groupBy(*BATCH_KEY).agg(count("*").alias("row_count"))
        batches = expected_batches(self.runs(), entities)
        return batches.join(counts, BATCH_KEY, "left").fillna({"row_count": 0})

    def stored(self, entities: Sequence[Entity]) -> DataFrame:
        """Union the entities' stored tables, adding ``entity_name``."""
        return union_by_name(
            label(self.table(entity.table), entity) for entity in entities
        )

    def stored_payloads(self, entities: Sequence[Entity]) -> DataFrame:
        """Like :meth:`stored`, but repartitioned if needed for payload parsing."""
        return union_by_name(
            label(self.to_parse(entity.table), entity) for entity in entities
        )

    def stored_details(self, entity: Entity, columns: Sequence[str]) -> DataFrame:
        """Read an entity's stored table and derive additional columns from its payloads."""
        return derive(self.to_parse(entity.table), columns)

    def feed_payloads(self, entities: Sequence[Entity]) -> DataFrame:
        """Union the entities' raw feeds, adding ``entity_name``."""
        return union_by_name(
            label(self.to_parse(entity.feed), entity) for entity in entities
        )

    def feed(
        self, entities: Sequence[Entity], columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the feeds with ``columns`` (default: the typed columns), keeping null-key rows."""
        payloads = self.feed_payloads(entities)
        return derive(payloads, columns) if columns else project(payloads, entities)


def repartition_for_parallelism(df: DataFrame, location: Folder) -> DataFrame:
    """Increase a stored table's parallelism for processing that costs far more than the scan.

    If the table has too few files or row groups for the scan to use the available cores, it is
    repartitioned by its first column. Large tables are never shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = location.size()
    num_partitions = min(cores, size_bytes // _MIN_TASK_BYTES)
    if num_partitions < 2 or size_bytes > cores * _MAX_SPLIT_BYTES:
        return df
    if size_bytes > cores * _MIN_SPLIT_BYTES:
        nonempty_partitions = df.select(spark_partition_id()).distinct().count()
        if 4 * nonempty_partitions >= 3 * cores:
            return df
    return df.repartition(num_partitions, df.columns[0])


def label(df: DataFrame, entity: Entity) -> DataFrame:
    """Add ``entity_name`` as the first column."""
    return df.select(lit(entity.name).alias("entity_name"), "*")
