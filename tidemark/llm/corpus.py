"""Helpers for reading corpus tables, building document keys and sampling documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, shiftrightunsigned, struct, xxhash64

from tidemark.folders import Folder
from tidemark.sources.inputs import repartition_for_parallelism


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(_location(spark, data_dir, name).path)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table with enough partitions to use all cores."""
    location = _location(spark, data_dir, "documents")
    return repartition_for_parallelism(spark.read.parquet(location.path), location)


def _location(spark: SparkSession, data_dir: str, name: str) -> Folder:
    return Folder(spark, data_dir) / f"{name}.parquet"


def document_key() -> Column:
    """Build a join key that also distinguishes documents with a null or duplicate ``doc_id``."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% evaluation split. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def draw(*columns: str | Column) -> Column:
    """Hash the columns to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit("draw"), *columns), 11) / 2**53


def bounded_sample(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Sample at most ``limit`` distinct rows by hashing ``key``. Scans ``df`` twice.

    Rows are prefiltered, as otherwise every task would send ``limit`` rows to the final top-k task.
    """
    sampled_df = df.where(draw(key) < 2 * limit / max(df.count(), 1))
    return sampled_df.distinct().orderBy(draw(key)).limit(limit)
