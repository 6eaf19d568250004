"""Skew handling must distribute hot keys across tasks without changing results."""

from __future__ import annotations

from statistics import median

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    last,
    lead,
    lit,
    nullif,
    pmod,
    row_number,
    struct,
    when,
)

from tests.support import max_partition_fraction, get_physical_plan, collect_sorted_rows
from tidemark.operators import sequences
from tidemark.operators.medians import exact_medians
from tidemark.operators.sequences import Sequences
from tidemark.operators.skew import skew_join


@pytest.fixture
def rows(spark):
    """A third of the rows have the key ``hot``. Positions are unevenly spaced, some negative."""
    row_id = col("id")
    return spark.range(6000).select(
        when(row_id % 3 == 0, "hot")
        .otherwise((row_id % 500).cast("string"))
        .alias("key"),
        nullif((row_id - 100) * (row_id - 100) * (row_id - 100), lit(8)).alias(
            "position"
        ),
        when(row_id % 2000 < 300, pmod(F.hash(row_id), lit(50))).alias("value"),
    )


@pytest.fixture
def table(spark):
    key = when(col("id") < 2, "hot").otherwise(col("id").cast("string"))
    return spark.range(300).select(key.alias("key"), col("id").alias("found"))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(rows, table, as_if_large, how):
    assert collect_sorted_rows(
        skew_join(rows, table, "key", how)
    ) == collect_sorted_rows(rows.join(table, "key", how))


@pytest.mark.parametrize("hot_key", ["hot", None])
def test_skew_join_distributes_hot_key_across_partitions(
    rows, table, as_if_large, hot_key
):
    skewed_df = rows.replace("hot", hot_key)
    assert max_partition_fraction(skewed_df.join(table, "key", "left")) > 1 / 3
    assert max_partition_fraction(skew_join(skewed_df, table, "key")) < 1 / 4


def test_skew_join_broadcasts_only_small_tables(spark, rows, table):
    large_df = spark.range(10**9).select(col("id").cast("string").alias("key"))
    assert "BroadcastHashJoin" in get_physical_plan(skew_join(rows, table, "key"))
    assert "Broadcast" not in get_physical_plan(skew_join(rows, large_df, "key"))


def test_sliced_windows_match_regular_windows(rows, as_if_large):
    value = col("value")
    window = Window.partitionBy("key").orderBy("position")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = rows.select(
        "*",
        lag(struct("position")).over(window),
        lead(struct("position")).over(window),
        last(value, ignorenulls=True).over(preceding_window),
        F.max(value).over(preceding_window),
        coalesce(F.sum(value).over(preceding_window), lit(0)),
    )
    sliced = Sequences.of(rows, ["key"], col("position")).look(
        previous=sequences.lag_columns("position"),
        following=sequences.lead_columns("position"),
        last=sequences.last_before(value),
        most=sequences.max_before(value),
        total=sequences.sum_before(value),
    )
    assert collect_sorted_rows(sliced.rows) == collect_sorted_rows(expected_df)
    assert (
        max_partition_fraction(sliced.rows)
        < 1 / 4
        < 1 / 3
        < max_partition_fraction(expected_df)
    )


def test_sliced_windows_skip_slices_emptied_by_filter(rows, as_if_large):
    window = Window.partitionBy("key").orderBy("position")
    expected_df = rows.where("value < 9").withColumn("n", row_number().over(window) - 1)
    filtered = Sequences.of(rows, ["key"], col("position")).where(col("value") < 9)
    assert collect_sorted_rows(
        filtered.look(n=sequences.sum_before(lit(1))).rows
    ) == collect_sorted_rows(expected_df)


def test_medians_are_exact(rows, as_if_large):
    non_null_df = rows.select("key", "value").dropna()
    values_by_key = {}
    for key, value in non_null_df.collect():
        values_by_key.setdefault(key, []).append(value)
    expected = sorted((key, median(values)) for key, values in values_by_key.items())
    assert collect_sorted_rows(exact_medians(non_null_df, ["key"], "value")) == expected
