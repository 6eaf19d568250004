"""Parquet tables with atomic writes.

Files are immutable. Each write goes to a new numbered version folder, and readers only use folders
that contain Spark's ``_SUCCESS`` marker. A failed job leaves an uncommitted folder, which is
ignored. Each table is assumed to have one writer at a time.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit

from tidemark.folders import Folder, ManagedFolder
from tidemark.operators.merge import union_by_name, anti_join_keys
from tidemark.operators.staging import (
    create_control_table,
    short_lived_staging,
    struct_of,
)
from tidemark.session import run_concurrently

# By default, a large table is compacted once its overlay reaches this fraction of the base size.
MAX_OVERLAY_FRACTION = 0.1

# Smaller tables skip the overlay, because a full rewrite takes no longer than a single task.
MIN_OVERLAID_BYTES = 128 * 1024 * 1024

_FULL, _OVERLAY = "full", "overlay"


def _list_versions(folder: Folder) -> list[str]:
    """List a table's version folder names, such as ``00000007-full``, oldest first."""
    return [name for name in folder.names() if name.partition("-")[0].isdigit()]


def _parse_version_number(name: str) -> int:
    return int(name.partition("-")[0])


def _committed_versions(folder: Folder, suffix: str = "") -> Iterator[str]:
    """Iterate over the committed version names that end with ``suffix``, latest first."""
    candidates = (
        name for name in reversed(_list_versions(folder)) if name.endswith(suffix)
    )
    return (name for name in candidates if (folder / name / "_SUCCESS").exists())


def _next_version_folder(folder: Folder, suffix: str) -> ManagedFolder:
    return folder.new_child(
        f"{max(map(_parse_version_number, _list_versions(folder)), default=0) + 1:08d}-{suffix}"
    )


def _parquet_writer(rows: DataFrame, target: ManagedFolder) -> DataFrameWriter:
    commit_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
    return (
        rows.write.format("parquet")
        .mode("append")
        .options(path=target.uri(), **commit_options)
    )


def _read_parquet(
    spark: SparkSession, schema: str, *folders: Folder | None
) -> DataFrame:
    paths = [folder.path for folder in folders if folder]
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_control_table(spark, [], schema)
    )


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary table name, dropped on exit. Spark bucketing requires a catalog table."""
    name = f"buckets_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _bucket_count(snapshot: Folder | None) -> int | None:
    match = snapshot and re.search(rf"-(\d+)buckets-{_FULL}$", snapshot.path)
    return int(match[1]) if match else None


class SnapshotTable:
    """A table written as full snapshots. Before the first write it reads ``seed``, or is empty."""

    def __init__(self, folder: Folder, schema: str, seed: Folder | None = None):
        self.spark = folder.spark
        self.folder = folder
        self.schema = schema
        self.columns = struct_of(schema).names
        self.seed = seed
        self._own_writes: list[ManagedFolder] = []

    def version(self) -> int:
        """Return the latest committed version number, or 0 before the first commit."""
        return next(map(_parse_version_number, _committed_versions(self.folder)), 0)

    def location(self) -> Folder | None:
        """Return the folder of the latest full snapshot, falling back to the seed, if any."""
        return next(
            (self.folder / name for name in _committed_versions(self.folder, _FULL)),
            self.seed,
        )

    def read(self) -> DataFrame:
        """Read the current version. Later writes do not affect the returned DataFrame."""
        return _read_parquet(self.spark, self.schema, self.location()).select(
            *self.columns
        )

    def replace(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Overwrite the table by writing ``rows`` as a new full snapshot."""
        target = _next_version_folder(self.folder, _FULL)
        _parquet_writer(rows.select(*self.columns), target).partitionBy(
            *partition_by
        ).save()
        self._own_writes.append(target)

    def expire_own_versions(self, keep: int = 2) -> None:
        """Delete versions this instance wrote, except the last ``keep`` and their base snapshot."""
        older = self._own_writes[:-keep]
        retained = self._own_writes[-keep:]
        if retained and retained[0].path.endswith(_OVERLAY):
            retained = [folder for folder in older if folder.path.endswith(_FULL)][
                -1:
            ] + retained
        for folder in older:
            if folder not in retained:
                folder.remove()
        self._own_writes = retained


class KeyedTable(SnapshotTable):
    """A table that supports upserts, with two optimizations for large tables.

    Changed rows can accumulate in an overlay, which is merged on read with the latest snapshot. The
    table is only compacted once the overlay reaches ``overlay_share`` of the snapshot's size; 0
    rewrites it on every upsert. With ``buckets``, snapshots are bucketed by key, so that neither a
    merge nor a read shuffles the table, however many keys change.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        keys: Sequence[str],
        seed: Folder | None = None,
        overlay_share: float = MAX_OVERLAY_FRACTION,
        buckets: int | None = None,
    ):
        super().__init__(folder, schema, seed)
        self.keys = list(keys)
        self.overlay_share = overlay_share
        self.buckets = buckets
        self._counted: dict[int, int] = {}

    def layers(self) -> tuple[Folder | None, Folder | None]:
        """Return the folders of the base snapshot and its latest overlay; either may be None."""
        overlay = None
        for name in _committed_versions(self.folder):
            if name.endswith(_FULL):
                return self.folder / name, overlay
            overlay = overlay or self.folder / name
        return self.seed, None

    def read(self) -> DataFrame:
        """Read the current version. Later writes do not affect the returned DataFrame."""
        base, overlay = self.layers()
        base_rows = self._read_copy(base)
        if overlay is None:
            return base_rows
        changes = self._read_overlay(overlay)
        unchanged = base_rows.join(changes, self.keys, "left_anti").select(
            *self.columns
        )
        return union_by_name([unchanged, self._live(changes)])

    def row_count(self) -> int:
        """Return the current row count, cached by version because versions are immutable."""
        version = self.version()
        if not version or version not in self._counted:
            self._counted = {version: self.read().count()}
        return self._counted[version]

    @short_lived_staging()
    def upsert(self, rows: DataFrame, replaced_keys: DataFrame | None = None) -> None:
        """Atomically delete all rows whose keys appear in ``rows``, and insert ``rows``.

        ``replaced_keys`` extends the set of keys to delete; it must include the keys of ``rows``.
        """
        changes = rows.select(*self.columns, lit(False).alias("_removed"))
        delete_keys = (rows if replaced_keys is None else replaced_keys).select(
            *self.keys
        )
        if replaced_keys is not None:
            changes = union_by_name(
                [changes, delete_keys.withColumn("_removed", lit(True))]
            )

        base, overlay = self.layers()
        if overlay is not None:
            prior_changes = self._read_overlay(overlay)
            changes = union_by_name(
                [changes, anti_join_keys(prior_changes, delete_keys)]
            )
            delete_keys = union_by_name([delete_keys, prior_changes.select(*self.keys)])

        if self._has_room(base, overlay):
            target = _next_version_folder(self.folder, _OVERLAY)
            _parquet_writer(changes, target).save()
            self._own_writes.append(target)
        elif self.buckets:
            self._rewrite_in_buckets(base, delete_keys, self._live(changes))
        else:
            unchanged = anti_join_keys(self._read_copy(base), delete_keys)
            self.replace(union_by_name([unchanged, self._live(changes)]))

    def _rewrite_in_buckets(
        self, base: Folder | None, delete_keys: DataFrame, new: DataFrame
    ) -> None:
        base_rows = self._read_copy(base)
        if _bucket_count(base) != self.buckets:
            base_rows = base_rows.repartition(self.buckets, *self.keys)
        unchanged = base_rows.join(delete_keys, self.keys, "left_anti")
        rows = union_by_name([new.repartition(self.buckets, *self.keys), unchanged])
        target = _next_version_folder(self.folder, f"{self.buckets}buckets-{_FULL}")
        with _temp_table_name(self.spark) as name:
            _parquet_writer(rows, target).bucketBy(
                self.buckets, *self.keys
            ).saveAsTable(name)
        self._own_writes.append(target)

    def _read_copy(self, snapshot: Folder | None) -> DataFrame:
        if not _bucket_count(snapshot):
            return _read_parquet(self.spark, self.schema, snapshot)
        with _temp_table_name(self.spark) as name:
            self.spark.sql(
                f"CREATE TABLE {name} ({self.schema}) USING parquet LOCATION {snapshot.sql_literal()} "
                f"CLUSTERED BY ({', '.join(self.keys)}) INTO {_bucket_count(snapshot)} BUCKETS"
            )
            return self.spark.table(name)

    def _read_overlay(self, overlay: Folder) -> DataFrame:
        return _read_parquet(self.spark, f"{self.schema}, _removed boolean", overlay)

    def _live(self, changes: DataFrame) -> DataFrame:
        return changes.where(~col("_removed")).drop("_removed")

    def _has_room(self, base: Folder | None, overlay: Folder | None) -> bool:
        # The seed is managed externally and may change, so the first write is a full snapshot.
        if not self.overlay_share or base == self.seed:
            return False
        base_bytes = base.size()
        overlay_bytes = overlay.size() if overlay else 0
        return (
            base_bytes >= MIN_OVERLAID_BYTES
            and overlay_bytes < self.overlay_share * base_bytes
        )


class BatchLog:
    """An append-only table whose writes are idempotent by batch ID."""

    def __init__(self, folder: Folder, schema: str):
        self.folder = folder
        self.schema = schema
        self._finished: dict[int, Folder] = {}

    def append(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Append a batch unless it is already committed, and return its stored rows."""
        batch = self._batch(batch_id)
        if not batch.version():
            batch.replace(rows)
        return batch.read()

    def read(self, before: float = math.inf) -> DataFrame:
        """Read all committed batches, or only those with an ID less than ``before``.

        Committed batches are immutable, so their locations are cached after the first lookup.
        """
        batch_ids = (int(name.removeprefix("batch-")) for name in self.folder.names())
        selected_ids = [batch_id for batch_id in batch_ids if batch_id < before]
        if uncached_ids := [
            batch_id for batch_id in selected_ids if batch_id not in self._finished
        ]:
            locations = run_concurrently(
                self.folder.spark, [self._batch(n).location for n in uncached_ids]
            )
            self._finished |= {
                n: location for n, location in zip(uncached_ids, locations) if location
            }
        return _read_parquet(
            self.folder.spark, self.schema, *map(self._finished.get, selected_ids)
        )

    def _batch(self, batch_id: int) -> SnapshotTable:
        return SnapshotTable(self.folder / f"batch-{batch_id:08d}", self.schema)


def publish(
    rows: DataFrame, folder: Folder, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` as a new full snapshot in ``folder``, and read it back."""
    target = _next_version_folder(folder, _FULL)
    _parquet_writer(rows, target).partitionBy(*partition_by).save()
    written = folder.spark.read.schema(rows.schema).parquet(target.path)
    return written.select(*rows.columns) if partition_by else written


def publish_in_place(
    rows: DataFrame, folder: Folder, partition_by: Sequence[str]
) -> DataFrame:
    """Like :func:`publish`, but for consumers that read the folder as plain, unversioned Parquet.

    The rows are written to a staging folder, which is then renamed to ``folder``. The previous
    contents are archived in ``<folder>_versions``.
    """
    versions = Folder(folder.spark, f"{folder.path.rstrip('/')}_versions")
    target = _next_version_folder(versions, "new")
    _parquet_writer(rows, target).partitionBy(*partition_by).save()
    if folder.exists():
        folder.rename_to(
            Folder(folder.spark, target.path.removesuffix("new") + "superseded")
        )
    target.rename_to(folder)
    return (
        folder.spark.read.schema(rows.schema).parquet(folder.path).select(*rows.columns)
    )


def read_published(folder: Folder) -> DataFrame | None:
    """Read the latest published snapshot, inferring its schema; return None if there is none."""
    name = next(_committed_versions(folder, _FULL), None)
    return None if name is None else folder.spark.read.parquet((folder / name).path)
