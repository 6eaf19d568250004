"""Jobs that profile and flatten the schemaless JSON payloads."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    explode,
    map_keys,
    when,
)

from tidemark.entities import ALL_ENTITIES, Entity
from tidemark.folders import Folder, resolve_output_folder
from tidemark.functions import json_values as J
from tidemark.operators import wide_tables
from tidemark.operators.merge import get_latest_by_key, union_by_name, anti_join_keys
from tidemark.operators.projection import derive, drop_null_keys
from tidemark.operators.shapes import (
    distinct_payload_schemas,
    fields_at_any_depth,
    explode_top_level_fields,
)
from tidemark.operators.staging import create_control_table, stage_if_large
from tidemark.operators.wide_tables import MISFITS_COLUMN, FieldColumn
from tidemark.session import run_concurrently
from tidemark.sinks.tables import publish, read_published
from tidemark.sources.inputs import Inputs, label


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored rows per entity, field path and JSON type, including nested fields."""
    inputs = Inputs(spark, data_dir)
    schemas = distinct_payload_schemas(
        inputs.stored_payloads(ALL_ENTITIES), "entity_name"
    )
    counts = (
        fields_at_any_depth(schemas, "entity_name", "rows")
        .groupBy("entity_name", "field_path", "json_type")
        .agg(F.sum("rows").alias("record_count"))
    )
    rows_per_entity = inputs.stored(ALL_ENTITIES).groupBy("entity_name").count()
    return (
        counts.join(broadcast(rows_per_entity), "entity_name")
        .withColumn("record_share", col("record_count") / col("count"))
        .drop("count")
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the feed fields and field types that are absent from the entity's stored payloads."""
    inputs = Inputs(spark, data_dir)
    payloads = union_by_name(
        [inputs.feed_payloads(ALL_ENTITIES), inputs.stored_payloads(ALL_ENTITIES)]
    )
    field_types = (
        explode_top_level_fields(payloads, "entity_name", "run_id")
        .groupBy(
            "entity_name", "field_name", J.json_type(col("value")).alias("json_type")
        )
        .agg(
            F.min("run_id").alias("first_run_id"),
            count("run_id").alias("row_count"),
            bool_or(col("run_id").isNull()).alias("is_stored"),
        )
    )
    # Each window partition has at most six rows, one per JSON type.
    field_is_stored = bool_or("is_stored").over(
        Window.partitionBy("entity_name", "field_name")
    )
    return (
        field_types.withColumn(
            "drift", when(field_is_stored, "new_type").otherwise("new_field")
        )
        .where(~col("is_stored"))
        .select(
            "entity_name",
            "field_name",
            "json_type",
            "drift",
            "first_run_id",
            "row_count",
        )
    )


def merge_into_wide_table(
    updates: DataFrame, folder: Folder, payloads: DataFrame | None = None
) -> DataFrame:
    """Upsert rows with a unique ``record_id`` and a ``payload_json`` into a wide typed table.

    Adds a column for each new field in ``updates``, or in ``payloads`` if given, which must include
    the rows of ``updates``. A column is widened when a wider type fits more of its values. Schema
    and data changes are applied in the same write. Returns the table read back after the write.
    """
    existing = read_published(folder)
    columns = wide_tables.evolve_columns(
        existing, updates if payloads is None else payloads
    )
    wide_table = wide_tables.to_wide_table(updates, columns)
    if existing is not None:
        unmatched = anti_join_keys(existing, updates.select("record_id"))
        wide_table = union_by_name(
            [wide_table, wide_tables.apply_evolved_schema(unmatched, columns)]
        )
    publish(wide_table, folder)
    return read_published(folder)


def flatten_all_fields(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Maintain ``<entity>_wide`` tables with a typed column per field; return a column catalogue.

    Each table is seeded from the stored rows, then the feed is upserted. ``change`` says whether
    the feed added a column, widened it or left it unchanged. ``filled_rows`` counts rows with a
    value in the column, and ``misfit_rows`` counts type mismatches, whose values are preserved in
    the table's ``misfits`` column.
    """
    inputs = Inputs(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    tasks = [
        partial(_flatten_entity, inputs, e, folder / f"{e.name}_wide")
        for e in ALL_ENTITIES
    ]
    return union_by_name(run_concurrently(spark, tasks))


def _flatten_entity(inputs: Inputs, entity: Entity, folder: Folder) -> DataFrame:
    existing = read_published(folder)
    if existing is None:
        existing = merge_into_wide_table(inputs.to_parse(entity.table), folder)
    payloads = inputs.to_parse(entity.feed)
    updates = get_latest_by_key(
        drop_null_keys(derive(payloads, ["record_id"])), ["record_id"], "arrival_no"
    )
    merged = merge_into_wide_table(stage_if_large(updates), folder, payloads)
    return label(
        _build_column_catalogue(wide_tables.get_field_columns(existing), merged), entity
    )


def _build_column_catalogue(
    old_columns: list[FieldColumn], table: DataFrame
) -> DataFrame:
    old_types = {column.field_path: column.data_type for column in old_columns}
    columns = wide_tables.get_field_columns(table)
    non_null_counts = wide_tables.filled_rows(table)
    column_stats = create_control_table(
        table.sparkSession,
        [
            (*c, old_types.get(c.field_path), non_null_counts[c.column_name])
            for c in columns
        ],
        "field_path string, column_name string, data_type string, previous_type string, "
        "filled_rows bigint",
    )
    type_mismatches = table.select(
        explode(map_keys(MISFITS_COLUMN)).alias("field_path")
    )
    type_mismatches = type_mismatches.groupBy("field_path").agg(
        count("*").alias("misfit_rows")
    )
    change_kind = (
        when(col("previous_type").isNull(), "added")
        .when(col("previous_type") != col("data_type"), "widened")
        .otherwise("kept")
    )
    catalogue = column_stats.withColumn("change", change_kind).join(
        type_mismatches, "field_path", "left"
    )
    return catalogue.fillna({"misfit_rows": 0})
