"""Hot key detection and salted joins for skewed data."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tidemark.functions.names import quoted_col, unique_column_name
from tidemark.operators.staging import is_broadcastable
from tidemark.session import get_shuffle_partitions

SAMPLE_ROWS_PER_TASK = 500
MERGE_SALT_BUCKETS = 256

# A hot key gets more splits than there are tasks, since hash partitioning assigns them unevenly.
SPLITS_PER_TASK = 4


def sample_for_skew(df: DataFrame) -> DataFrame:
    """Take a sample of fixed expected size. It only affects partitioning, never results."""
    sample_size = SAMPLE_ROWS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    return df.sample(min(1.0, sample_size / max(df.count(), 1)), seed=0)


def hot_key_condition(sample: DataFrame, keys: Sequence[str]) -> Column | None:
    """Build a predicate matching keys with more than half the rows of an average partition.

    There are at most two such keys per partition at any data size. Return None if there are none.
    """
    num_partitions = get_shuffle_partitions(sample.sparkSession)
    key_hash = xxhash64(*keys)
    counts = sample.groupBy(key_hash.alias("key_hash")).count()
    hot_keys = counts.where(
        col("count") * 2 * num_partitions > counts.agg(F.sum("count")).scalar()
    )
    hashes = [row["key_hash"] for row in hot_keys.collect()]
    return key_hash.isin(hashes) if hashes else None


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join two DataFrames where the left side may be skewed on the join key.

    ``right`` is broadcast if it fits the broadcast threshold. Otherwise each hot key in ``left``,
    including null, is salted across all tasks, and only its rows in ``right`` are replicated.

    The salt is a hash of the row, so a retried task sends each row to the same partition; rows
    should therefore include their id. A large ``left`` is read more than once, so stage it if it
    is expensive to compute.

    ``how`` is left, inner, left_semi or left_anti.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if is_broadcastable(right):
        return left.join(broadcast(right), keys, how)
    is_hot = (
        None
        if is_broadcastable(left)
        else hot_key_condition(sample_for_skew(left), keys)
    )
    if is_hot is None:
        return left.join(right, keys, how)

    num_salts = when(
        is_hot, SPLITS_PER_TASK * get_shuffle_partitions(left.sparkSession)
    ).otherwise(1)
    salt_column = unique_column_name("_salt", left, right)
    salted = left.withColumn(
        salt_column, pmod(F.hash(*_hashable_columns(left)), num_salts)
    )
    replicated = right.withColumn(salt_column, explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*keys, salt_column], how).drop(salt_column)


def _hashable_columns(df: DataFrame) -> list[Column]:
    """Return all columns except those containing maps or variants, which Spark cannot hash."""
    return [
        quoted_col(name)
        for name, dtype in df.dtypes
        if not re.search(r"map<|\bvariant\b", dtype)
    ]


def with_merge_salt(df: DataFrame) -> DataFrame:
    """Add ``lane``, a salt column for two-stage aggregation of sketches.

    Every input partition yields a sketch per group. With a million partitions, merging them all in
    one task would be the job's bottleneck; merging per salt bucket first keeps it parallel.
    """
    return df.withColumn("lane", pmod(spark_partition_id(), lit(MERGE_SALT_BUCKETS)))
