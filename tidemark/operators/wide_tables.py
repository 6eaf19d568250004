"""Schema inference and schema evolution for wide tables built from schemaless payloads.

Every field gets a column, and nested objects are flattened, so ``/Owner/id`` has its own. A column
has the narrowest type that holds most of its values losslessly, and falls back to string only if
no other type holds over half of them. Values that cannot be cast are kept as strings in the
``misfits`` map, keyed by field path.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    forall,
    is_variant_null,
    isnotnull,
    lit,
    map_filter,
    regexp_replace,
    to_json,
    transform,
    transform_values,
    when,
    xxhash64,
)

from tidemark.functions import json_values as J
from tidemark.functions.times import parse_date, parse_time
from tidemark.operators.shapes import fields_at_any_depth
from tidemark.operators.staging import collect_control_rows

MISFITS_COLUMN = "misfits"

_INTEGER = "bigint"
_DECIMAL = "decimal(38,9)"
_DOUBLE = "double"
_DATE = "date"
_TIME = "timestamp_ntz"
_STRING = "string"
_LIST = "array<string>"

# Candidate Spark types from narrowest to widest, each mapped to its source JSON type.
_JSON_TYPES = {
    "boolean": "boolean",
    _INTEGER: "number",
    _DECIMAL: "number",
    _DOUBLE: "number",
    _DATE: "string",
    _TIME: "string",
    _LIST: "array",
}
# Allowed type promotions. Any column can also be widened to string.
_TYPE_PROMOTIONS = {_INTEGER: _DECIMAL, _DATE: _TIME}

_DATE_PREFIX_PATTERN = r"\A\d{1,4}-\d"
# Numbers this short fit both decimal and double, so they skip the slow round-trip check.
_SHORT_NUMBER_PATTERN = r"\A-?\d{1,9}(?:\.\d{1,6})?\z"

# Patterns for dates and timestamps that are valid in every year, and a placeholder for each.
_VALID_DATE_PATTERN = r"[12]\d{3}-(?!02-29|02-3|(?:0[469]|11)-31)(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])"
_VALID_TIMESTAMP_PATTERN = (
    rf"(?:{_VALID_DATE_PATTERN}[T ](?:[01]\d|2[0-3])(?::[0-5]\d(?::[0-5]\d(?:[.,]\d++)?)?)?"
    r"(?:Z|[+-](?:0\d|1[0-4])(?::?[0-5]\d)?)?"
    r"|(?:0?[1-9]|1\d|2[0-8])-(?:0?[1-9]|1[0-2])-[12]\d{3} (?:[01]?\d|2[0-3])(?::[0-5]\d){1,2})"
)
_PLACEHOLDERS = {
    _VALID_TIMESTAMP_PATTERN: "2000-01-01T00:00:00Z",
    _VALID_DATE_PATTERN: "2000-01-01",
}


class FieldColumn(NamedTuple):
    """The mapping from a payload field to its column name and type."""

    field_path: str
    column_name: str
    data_type: str


def _is_leaf_value(value: Column) -> Column:
    return value.isNotNull() & ~is_variant_null(value) & ~J.is_object(value)


def _try_lossless_cast(value: Column, content: Column, data_type: str) -> Column:
    """Cast a value to ``data_type``, or return null if that would lose or add information.

    ``content`` is the text of a JSON string, and null for any other value.
    """
    if data_type == _STRING:
        return coalesce(
            content, when(_is_leaf_value(value), J.to_canonical_json(value))
        )
    if data_type in (_DATE, _TIME):
        parse = parse_date if data_type == _DATE else parse_time
        return when(
            content.contains("-") & content.rlike(_DATE_PREFIX_PATTERN), parse(content)
        )
    return when(content.isNull(), _try_cast_unquoted(value, data_type))


def _try_cast_unquoted(value: Column, data_type: str) -> Column:
    if data_type == "boolean":
        return J.boolean(value)
    if data_type == _INTEGER:
        return J.text(value).try_cast(_INTEGER)
    if data_type == _LIST:
        elements = transform(J.as_array(value), J.string)
        return J.bind(
            elements, lambda strings: when(forall(strings, isnotnull), strings)
        )

    def null_if_lossy(converted: Column) -> Column:
        is_short = J.as_type(value, _STRING).rlike(_SHORT_NUMBER_PATTERN)
        round_trips = J.to_canonical_json(
            converted.cast("variant")
        ) == J.to_canonical_json(value)
        return when(converted.isNotNull() & (is_short | round_trips), converted)

    return J.bind(J.number(value, data_type), null_if_lossy)


def _choose_type(castable_counts: Mapping[str, int], values: int) -> str:
    best_type = max(castable_counts, key=castable_counts.get)
    return best_type if 2 * castable_counts[best_type] > values else _STRING


def _unique_column_name(path: str, used_names: set[str]) -> str:
    base = re.sub(r"[^a-z0-9]+", "_", path.lower()).strip("_") or "field"
    candidates = (base if suffix == 1 else f"{base}_{suffix}" for suffix in count(1))
    return next(name for name in candidates if name not in used_names)


def evolve_columns(table: DataFrame | None, rows: DataFrame) -> list[FieldColumn]:
    """Infer columns for the payloads in ``rows``, widening and extending any from ``table``.

    Existing columns keep their name and position. New ones are appended, most frequent first.
    """
    columns = (
        {}
        if table is None
        else {column.field_path: column for column in get_field_columns(table)}
    )
    non_null_counts = {} if table is None else filled_rows(table)
    used_names = {"record_id", MISFITS_COLUMN, *non_null_counts}
    for path, value_count, *counts in _count_castable_values(rows):
        castable_counts = dict(zip(_JSON_TYPES, counts))
        if (column := columns.get(path)) is None:
            used_names.add(name := _unique_column_name(path, used_names))
            columns[path] = FieldColumn(
                path, name, _choose_type(castable_counts, value_count)
            )
        elif column.data_type != _STRING:
            stored_count = non_null_counts[column.column_name]
            candidate_types = column.data_type, _TYPE_PROMOTIONS.get(column.data_type)
            castable_counts = {
                dtype: stored_count + castable_counts[dtype]
                for dtype in candidate_types
                if dtype
            }
            columns[path] = column._replace(
                data_type=_choose_type(castable_counts, stored_count + value_count)
            )
    return list(columns.values())


def _distinct_payload_patterns(rows: DataFrame) -> DataFrame:
    """Deduplicate and count payloads that differ only in values castable to the same types.

    Only values of unambiguous type are replaced by placeholders, so counts over patterns are exact.
    """
    pattern = J.replace_values_with_placeholders(col("payload_json"))
    for regex, placeholder in _PLACEHOLDERS.items():
        pattern = regexp_replace(pattern, rf':\s*+"{regex}"', f':"{placeholder}"')
    pattern_counts = rows.groupBy(pattern.alias("payload_json")).agg(
        F.count("*").alias("rows")
    )
    # Patterns compress so well that Spark would run the expensive downstream work in very few tasks.
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return pattern_counts.repartition(parallelism, xxhash64("payload_json"))


def _count_castable_values(rows: DataFrame) -> list[tuple]:
    """Return each field's path, its value count, and the number of values castable to each type."""

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("rows")).otherwise(0))

    value = col("value")
    json_type = col("json_type")
    content = col("content")
    value_count = count_rows_where(~json_type.isin("object", "null")).alias("values")
    castable_counts = (
        count_rows_where(
            when(
                json_type == source_type, _try_lossless_cast(value, content, data_type)
            ).isNotNull()
        )
        for data_type, source_type in _JSON_TYPES.items()
    )
    fields = fields_at_any_depth(_distinct_payload_patterns(rows), "rows")
    field_counts = fields.groupBy("field_path").agg(value_count, *castable_counts)
    totals = collect_control_rows(field_counts.where(col("values") > 0))
    return sorted(totals, key=lambda row: (-row[1], row[0]))


def _alias_with_field_path(value: Column, column: FieldColumn) -> Column:
    return value.alias(column.column_name, metadata={"field_path": column.field_path})


def get_field_columns(table: DataFrame) -> list[FieldColumn]:
    """Return a wide table's field columns, reading their paths from the schema metadata."""
    return [
        FieldColumn(
            field.metadata["field_path"], field.name, field.dataType.simpleString()
        )
        for field in table.schema
        if "field_path" in field.metadata
    ]


def filled_rows(table: DataFrame) -> dict[str, int]:
    """Count the non-null values in each column."""
    return (
        table.agg(*(F.count(name).alias(name) for name in table.columns))
        .first()
        .asDict()
    )


def to_wide_table(rows: DataFrame, columns: Sequence[FieldColumn]) -> DataFrame:
    """Flatten the payloads of keyed rows into the given typed columns.

    Each value is cast only to its column's type, and is converted to a string only if that fails.
    """
    value_columns, content_columns, typed_columns = (
        {f"{prefix}_{index}": column for index, column in enumerate(columns)}
        for prefix in ("value", "content", "cell")
    )
    cast_specs = list(
        zip(columns, map(col, value_columns), map(col, content_columns), typed_columns)
    )

    parsed = J.with_column_evaluated_once(
        rows, "payload", J.parse_variant(col("payload_json"))
    )
    extracted = (
        J.get_at_path(col("payload"), c.field_path).alias(name)
        for name, c in value_columns.items()
    )
    rows = parsed.select(
        "record_id", J.is_object(col("payload")).alias("is_readable"), *extracted
    )
    rows = J.with_string_columns(
        rows, dict(zip(content_columns, map(col, value_columns)))
    )
    rows = rows.withColumns(
        {
            name: _try_lossless_cast(value, content, c.data_type)
            for c, value, content, name in cast_specs
        }
    )
    failed_casts = {
        column.field_path: when(col(name).isNull(), value)
        for column, value, _, name in cast_specs
        if column.data_type != _STRING
    }
    return rows.select(
        "record_id",
        when(col("is_readable"), _to_string_map(failed_casts)).alias(MISFITS_COLUMN),
        *(
            _alias_with_field_path(col(name), column)
            for name, column in typed_columns.items()
        ),
    )


def _to_string_map(fields: Mapping[str, Column]) -> Column:
    """Build a map from field path to string value, skipping nulls and objects."""
    map_args = (arg for path, value in fields.items() for arg in (lit(path), value))
    all_fields = create_map(*map_args).cast("map<string, variant>")
    leaf_fields = map_filter(all_fields, lambda _, value: _is_leaf_value(value))
    return transform_values(
        leaf_fields,
        lambda _, value: _try_lossless_cast(value, J.string(value), _STRING),
    )


def apply_evolved_schema(table: DataFrame, columns: Sequence[FieldColumn]) -> DataFrame:
    """Migrate a wide table to the evolved schema without reparsing the payloads."""
    old_types = {
        column.column_name: column.data_type for column in get_field_columns(table)
    }

    def cast_column(column: FieldColumn) -> Column:
        old_value = col(column.column_name)
        old_type = old_types.get(column.column_name)
        if old_type in (_LIST, _DECIMAL) and column.data_type == _STRING:
            return to_json(old_value.cast("variant"))
        return (old_value if old_type else lit(None)).cast(column.data_type)

    return table.select(
        "record_id",
        MISFITS_COLUMN,
        *(_alias_with_field_path(cast_column(c), c) for c in columns),
    )
