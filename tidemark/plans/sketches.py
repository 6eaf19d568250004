"""Jobs that compute approximate aggregates with mergeable sketches to avoid shuffling records."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from tidemark.entities import ALL_ENTITIES, BATCH_KEY, OWNED_ENTITIES
from tidemark.folders import resolve_output_folder
from tidemark.functions import json_values as J
from tidemark.functions.times import MICROS_PER_SECOND, to_micros
from tidemark.operators.projection import drop_null_keys
from tidemark.operators.shapes import explode_top_level_fields
from tidemark.operators.skew import with_merge_salt
from tidemark.sinks.tables import publish
from tidemark.sources.inputs import Inputs

# 2^14 HyperLogLog registers take at most 16 KB and give a standard error of 0.8%.
HLL_PRECISION = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# Minimum fraction of a feed's rows for a key to count as a hot key.
HOT_KEY_MIN_SHARE = 0.0015


def approx_distinct_keys(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Estimate per-batch and cumulative distinct key counts.

    Writes one sketch per batch to the ``key_sketches`` table. Distinct counts for any set of
    batches can later be estimated with ``hll_union_agg``, without rescanning the feeds.
    """
    salted = with_merge_salt(
        drop_null_keys(Inputs(spark, data_dir).feed(ALL_ENTITIES, ["record_id"]))
    )
    sketches = (
        salted.groupBy(*BATCH_KEY, "lane")
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg("record_id", HLL_PRECISION).alias("keys"),
        )
        .groupBy(*BATCH_KEY)
        .agg(
            F.sum("rows").alias("keyed_rows"), hll_union_agg("keys").alias("key_sketch")
        )
    )
    cumulative_sketch = hll_union_agg("key_sketch").over(
        Window.partitionBy("entity_name").orderBy("run_id")
    )
    return publish(
        sketches, resolve_output_folder(spark, out_dir) / "key_sketches"
    ).select(
        *BATCH_KEY,
        "keyed_rows",
        hll_sketch_estimate("key_sketch").alias("batch_keys"),
        hll_sketch_estimate(cumulative_sketch).alias("keys_so_far"),
    )


def approx_field_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct string values per top-level field of the stored payloads."""
    group_cols = ["entity_name", "field_name"]
    fields = explode_top_level_fields(
        Inputs(spark, data_dir).stored_payloads(ALL_ENTITIES), "entity_name"
    )
    field_values = fields.select(*group_cols, J.text(col("value")).alias("text"))
    # Hash the values first, because the sketch ignores empty strings.
    hashed = when(col("text").isNotNull(), xxhash64("text"))
    return (
        with_merge_salt(field_values)
        .groupBy(*group_cols, "lane")
        .agg(
            count("text").alias("filled"),
            hll_sketch_agg(hashed, HLL_PRECISION).alias("values"),
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("filled").alias("filled_count"),
            hll_sketch_estimate(hll_union_agg("values")).alias("distinct_values"),
        )
        .where(col("filled_count") > 0)
    )


def approx_sync_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-batch percentiles of the lag between modified time and fetch time."""
    feed = Inputs(spark, data_dir).feed(OWNED_ENTITIES, ["modified_time_utc"])
    lag = (
        to_micros(col("fetched_at")) - to_micros(col("modified_time_utc"))
    ) / MICROS_PER_SECOND
    quantiles = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
    return (
        feed.select(*BATCH_KEY, lag.alias("lag"))
        .groupBy(*BATCH_KEY)
        .agg(
            count("lag").alias("row_count"),
            percentile_approx("lag", list(quantiles.values()), QUANTILE_ACCURACY).alias(
                "lags"
            ),
            F.max("lag").alias("max_lag_seconds"),
        )
        .where(col("row_count") > 0)
        .select(
            *BATCH_KEY,
            "row_count",
            *(col("lags")[index].alias(name) for index, name in enumerate(quantiles)),
            "max_lag_seconds",
        )
    )


def approx_hot_records(
    spark: SparkSession, data_dir: str, *, min_share: float = HOT_KEY_MIN_SHARE
) -> DataFrame:
    """Find hot keys that account for approximately ``min_share`` or more of a feed.

    The frequent-items sketch tracks enough keys to keep each error within ``min_share / 5``.
    """
    salted = with_merge_salt(
        drop_null_keys(Inputs(spark, data_dir).feed(OWNED_ENTITIES, ["record_id"]))
    )
    max_hot_keys = ceil(1 / min_share)
    max_items_tracked = lit(15 * max_hot_keys)
    partial_sketch = call_function(
        "approx_top_k_accumulate", col("record_id"), max_items_tracked
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), max_items_tracked
    )
    top_keys = call_function(
        "approx_top_k_estimate", col("sketch"), lit(2 * max_hot_keys)
    )
    return (
        salted.groupBy("entity_name", "lane")
        .agg(count("*").alias("rows"), partial_sketch.alias("sketch"))
        .groupBy("entity_name")
        .agg(F.sum("rows").alias("keyed_rows"), merged_sketch.alias("sketch"))
        .select(
            "entity_name",
            inline(top_keys).alias("record_id", "deliveries"),
            "keyed_rows",
        )
        .where(col("deliveries") >= min_share * col("keyed_rows"))
    )
