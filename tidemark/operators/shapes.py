"""Field and type discovery for schemaless JSON payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    any_value,
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    explode_outer,
    lit,
    map_entries,
    when,
    xxhash64,
)

from tidemark.functions import json_values as J
from tidemark.session import prepare


def distinct_payload_schemas(rows: DataFrame, *keys: str) -> DataFrame:
    """Return a sample ``payload_json`` and a row count (``rows``) per key and payload schema.

    Payloads share a schema if they have the same fields with the same types at every depth.
    There are few distinct schemas, so schema-only computations run on very few rows.
    """
    payload_schema = J.shape(col("payload_json"))
    # Schema strings share long prefixes. Grouping by their hash first makes sorting cheap.
    return (
        J.with_column_evaluated_once(rows, "shape", payload_schema)
        .groupBy(xxhash64("shape"), *keys, "shape")
        .agg(any_value("payload_json").alias("payload_json"), count("*").alias("rows"))
        .select(*keys, "payload_json", "rows")
    )


def explode_top_level_fields(rows: DataFrame, *carried: str) -> DataFrame:
    """Explode ``payload_json`` into a ``field_name`` and variant ``value`` per top-level field."""
    prepare(rows.sparkSession)
    fields = explode(J.parse_top_level_fields(col("payload_json")))
    return rows.select(*carried, fields.alias("field_name", "value"))


def fields_at_any_depth(rows: DataFrame, *carried: str) -> DataFrame:
    """Return one row per field at any depth, with ``field_path``, ``json_type`` and ``value``.

    String fields also populate ``content``. Nearly all fields are in the first two levels, which
    are exploded with generators that support codegen. Only deeper fields use the slower, generic
    traversal.
    """
    path = col("field_path")
    value = col("value")
    child = col("inner")

    def explode_children(
        fields: DataFrame, children: Column, path_suffix: Column
    ) -> DataFrame:
        """Return each field and its nested fields. A null ``inner`` marks the parent row."""
        exploded = fields.withColumn(
            "inner", explode_outer(concat(children, array(lit(None))))
        )
        return exploded.select(
            *carried,
            when(child.isNull(), path)
            .otherwise(concat(path, path_suffix))
            .alias("field_path"),
            coalesce(child["value"], value).alias("value"),
            child.isNotNull().alias("is_inner"),
        )

    fields = explode_top_level_fields(rows, *carried)
    fields = fields.withColumn("field_path", J.to_path_segment(col("field_name")))
    fields = explode_children(
        fields, map_entries(J.as_object(value)), J.to_path_segment(child["key"])
    )
    descendants = when(col("is_inner") & J.is_object(value), J.flatten_fields(value))
    fields = J.with_string_columns(
        explode_children(fields, descendants, child["field_path"]), {"content": value}
    )
    json_type = when(col("content").isNotNull(), "string").otherwise(J.json_type(value))
    return fields.select(
        *carried, "field_path", json_type.alias("json_type"), "value", "content"
    )
