"""Helpers to stage intermediate results and to create and collect small control tables."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.folders import ManagedFolder, get_shared_folder

# Control tables have a row per run or batch. This allows for decades of hourly runs.
MAX_CONTROL_ROWS = 1_000_000

_staged_in_block: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "staged_in_block", default=None
)


def is_broadcastable(rows: DataFrame) -> bool:
    """Check whether the DataFrame's estimated size is within the session's broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def stage(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared folder as Parquet and read it back.

    This truncates the lineage and survives executor loss. Later steps benefit from column
    pruning and accurate size statistics for join planning. The files are kept until the
    application or the enclosing :func:`short_lived_staging` block exits.
    """
    spark = rows.sparkSession
    folder = get_shared_folder(spark).unique_child("staged")
    if (staged_folders := _staged_in_block.get()) is None:
        folder.remove_at_exit()
    else:
        staged_folders.append(folder)
    rows.write.mode("append").parquet(folder.path)
    return spark.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def short_lived_staging() -> Iterator[None]:
    """On exit, delete the data this thread staged in the block. Intended for long-running jobs."""
    staged_folders: list[ManagedFolder] = []
    token = _staged_in_block.set(staged_folders)
    try:
        yield
    finally:
        _staged_in_block.reset(token)
        for folder in staged_folders:
            folder.remove()


def stage_if_large(rows: DataFrame) -> DataFrame:
    """Stage a large DataFrame for repeated reads. Small ones are cheaper to recompute."""
    return rows if is_broadcastable(rows) else stage(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows = rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def collect_control_rows(rows: DataFrame, limit: int = MAX_CONTROL_ROWS) -> list[Row]:
    """Collect a table that does not grow with record volume; raise if it exceeds ``limit`` rows."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"Expected at most {limit} rows of {rows.columns}")
    return collected


@cache
def struct_of(schema: str) -> StructType:
    """Parse a DDL schema string into a StructType."""
    return StructType.fromDDL(schema)


def create_control_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of known size from local rows. Reading it needs no Python worker."""
    struct = struct_of(schema)
    row_dicts = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct)), struct
    )


def materialise_control_table(rows: DataFrame) -> DataFrame:
    """Compute a control table once. Its size is checked, so the result is safe to broadcast."""
    return create_control_table(
        rows.sparkSession, collect_control_rows(rows), rows.schema.toDDL()
    )
