"""Data quality jobs that validate feeds and stored tables against the target's constraints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    lit,
    lower,
    rtrim,
    struct,
    when,
)

from tidemark.entities import (
    ALL_ENTITIES,
    BATCH_KEY,
    OWNED_ENTITIES,
    RECORD_COLUMNS,
    RECORD_KEY,
)
from tidemark.folders import resolve_output_folder
from tidemark.functions.times import iso_micros
from tidemark.operators.constraints import (
    QUARANTINE_SCHEMA,
    width_violations,
    with_reject_reason,
)
from tidemark.operators.merge import union_by_name
from tidemark.operators.projection import drop_null_keys, project, typed_columns
from tidemark.operators.skew import skew_join
from tidemark.operators.staging import cached, stage_if_large
from tidemark.sinks.tables import SnapshotTable, publish
from tidemark.sources.inputs import Inputs


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count key and column width violations by batch and rule. Width violations block the write."""
    width_checks = width_violations(typed_columns(ALL_ENTITIES))
    records = project(
        Inputs(spark, data_dir).feed_payloads(ALL_ENTITIES),
        ALL_ENTITIES,
        list(width_checks),
    )
    has_key = col("record_id").isNotNull()
    is_readable = col("is_readable")
    rules = {
        "unreadable": ~is_readable,
        "key_missing": is_readable & ~has_key,
        **{
            f"{name}_width": has_key & too_wide
            for name, too_wide in width_checks.items()
        },
    }
    violations_per_key = records.groupBy(*BATCH_KEY, "record_id").agg(
        greatest(count("record_id") - 1, lit(0)).alias("key_repeated"),
        *(count_if(is_violated).alias(name) for name, is_violated in rules.items()),
    )
    rule_names = ["key_repeated", *rules]
    return (
        violations_per_key.groupBy(*BATCH_KEY)
        .agg(*(F.sum(name).alias(name) for name in rule_names))
        .unpivot(BATCH_KEY, rule_names, "rule_name", "violations")
        .where(col("violations") > 0)
        .withColumn("blocks_write", col("rule_name").endswith("_width"))
    )


def quarantine_bad_records(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Split the feeds into the ``accepted`` and ``quarantine`` tables, and return the latter.

    Raises ``RuntimeError`` if their combined row count differs from the input row count.
    """
    inputs = Inputs(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    quarantine = SnapshotTable(folder / "quarantine", QUARANTINE_SCHEMA)
    is_rejected = col("reason").isNotNull()
    with cached(
        with_reject_reason(inputs.feed(ALL_ENTITIES)).drop("is_readable")
    ) as records:
        accepted = publish(
            records.where(~is_rejected).drop("reason"), folder / "accepted"
        )
        quarantine.replace(records.where(is_rejected))

    rejected = quarantine.read()
    input_count = union_by_name(
        inputs.table(entity.feed) for entity in ALL_ENTITIES
    ).count()
    output_count = union_by_name([accepted, rejected]).count()
    if output_count != input_count:
        raise RuntimeError(
            f"{input_count} rows were delivered, but {output_count} were written"
        )
    return rejected


def batch_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new keys, redeliveries and rows missing a key, owner or modified time per batch."""
    inputs = Inputs(spark, data_dir)
    modified_col = "modified_time_utc"
    feed = inputs.feed(OWNED_ENTITIES, ["record_id", "owner_id", modified_col])
    feed = stage_if_large(
        feed.select(*BATCH_KEY, "arrival_no", "record_id", "owner_id", modified_col)
    )

    has_key = col("record_id").isNotNull()
    has_modified_time = col(modified_col).isNotNull()
    counts = feed.groupBy(*BATCH_KEY).agg(
        count("*").alias("row_count"),
        count_if(~has_key).alias("keyless_rows"),
        count_distinct("record_id").alias("distinct_keys"),
        count_if(has_key & has_modified_time).alias("dated_rows"),
        count_if(has_key & col("owner_id").isNull()).alias("ownerless_rows"),
        count_if(has_key & ~has_modified_time).alias("undated_rows"),
    )
    all_records = union_by_name(
        [
            drop_null_keys(feed),
            inputs.stored(OWNED_ENTITIES).select(*RECORD_KEY, modified_col),
        ]
    )

    def count_first_seen(
        df: DataFrame, keys: list[str], order_by: str, alias: str
    ) -> DataFrame:
        # Stored rows have a null run_id and arrival_no, and nulls sort first within a struct.
        sort_key = struct(order_by, col("run_id").alias("run"))
        first_seen = df.groupBy(*keys).agg(F.min(sort_key).alias("at"))
        by_batch = first_seen.groupBy("entity_name", col("at.run").alias("run_id"))
        return by_batch.agg(count("*").alias(alias))

    new_keys = count_first_seen(all_records, RECORD_KEY, "run_id", "new_keys")
    new_versions = count_first_seen(
        all_records.where(has_modified_time),
        [*RECORD_KEY, modified_col],
        "arrival_no",
        "new_versions",
    )
    report = counts.join(new_keys, BATCH_KEY, "left").join(
        new_versions, BATCH_KEY, "left"
    )
    return report.fillna(0, ["new_keys", "new_versions"]).select(
        *BATCH_KEY,
        "row_count",
        "keyless_rows",
        "distinct_keys",
        "new_keys",
        (col("dated_rows") - col("new_versions")).alias("redelivered_rows"),
        "ownerless_rows",
        "undated_rows",
    )


def stored_column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the typed columns from the stored payloads and return any mismatched values."""
    stored = Inputs(spark, data_dir).stored_payloads(OWNED_ENTITIES)
    stored = stored.select(
        "entity_name", struct(*RECORD_COLUMNS).alias("stored"), "payload_json"
    )
    projected = project(stored, OWNED_ENTITIES)

    def compare_column(name: str) -> Column:
        format_value = iso_micros if name.endswith("_utc") else lambda text: text
        stored_value = col("stored")[name]
        derived_value = col(name)
        mismatch = struct(
            lit(name).alias("column_name"),
            format_value(stored_value).alias("stored_value"),
            format_value(derived_value).alias("derived_value"),
        )
        return when(~stored_value.eqNullSafe(derived_value), mismatch)

    mismatches = inline(array(*map(compare_column, RECORD_COLUMNS)))
    exploded = projected.select("entity_name", "stored.record_id", mismatches)
    return exploded.where(col("column_name").isNotNull())


def key_case_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct keys that collide under a collation that ignores case and trailing spaces."""
    inputs = Inputs(spark, data_dir)
    all_keys = union_by_name(
        [
            inputs.stored(ALL_ENTITIES).select(
                *RECORD_KEY, lit(True).alias("is_stored")
            ),
            drop_null_keys(inputs.feed(ALL_ENTITIES, ["record_id"])).select(
                *RECORD_KEY, lit(False).alias("is_stored")
            ),
        ]
    )
    keys = all_keys.groupBy(*RECORD_KEY).agg(bool_or("is_stored").alias("is_stored"))
    keys = stage_if_large(keys.withColumn("folded_key", rtrim(lower("record_id"))))

    join_keys = ["entity_name", "folded_key"]
    collisions = (
        keys.groupBy(*join_keys)
        .agg(count("*").alias("spellings"))
        .where("spellings > 1")
    )
    return skew_join(keys, collisions, join_keys, "inner").select(
        *RECORD_KEY, "folded_key", "spellings", "is_stored"
    )
