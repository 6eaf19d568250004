"""Test helpers for building input tables and comparing results."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id

from tidemark.operators.staging import create_control_table
from tidemark.session import settings
from tidemark.sources.inputs import SCHEMAS

NOON = datetime(2024, 3, 10, 12)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_tables(directory: Path, **tables: Sequence[Sequence]) -> str:
    """Write all input tables as Parquet with the given rows; unspecified tables are empty."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        columns = (column.split() for column in ddl.split(", "))
        schema = pa.schema(
            [(column, _ARROW_TYPES[sql_type]) for column, sql_type in columns]
        )
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.pop(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), directory / f"{name}.parquet"
        )
    assert not tables, f"Unknown tables: {list(tables)}"
    return str(directory)


def record(key, modified: str | None = None, **fields) -> dict:
    """Build a source record. ``modified`` is a time such as ``"10:15"`` on the date of ``NOON``."""
    modified_field = (
        {"Modified_Time": f"{NOON:%Y-%m-%d}T{modified}Z"} if modified else {}
    )
    return {"id": key, **modified_field, **fields}


def make_feed_rows(*batches: Iterable[dict | str | None]) -> list[tuple]:
    """Build feed rows, one batch per run from run 1. Strings and None are used as raw payloads."""
    payloads = [
        (run_id, json.dumps(item) if isinstance(item, dict) else item)
        for run_id, batch in enumerate(batches, start=1)
        for item in batch
    ]
    return [
        (arrival_no, run_id, NOON, payload)
        for arrival_no, (run_id, payload) in enumerate(payloads, start=1)
    ]


def make_stored_row(
    key: str, owner_id: str | None = None, created=None, **fields
) -> tuple:
    """Build a ``contacts_raw`` or ``deals_raw`` row."""
    return (key, owner_id, None, created, None, json.dumps({"id": key, **fields}), NOON)


def make_scheduled_runs(count: int) -> list[tuple]:
    """Build ``sync_runs`` rows for scheduled runs 1 to ``count``, all started at ``NOON``."""
    return [(run_id, "timer", NOON, None, None) for run_id in range(1, count + 1)]


def at(time_of_day: str) -> datetime:
    """Return the datetime for a time such as ``"10:15"`` on the date of ``NOON``."""
    return datetime.fromisoformat(f"{NOON:%Y-%m-%d}T{time_of_day}")


def page(records: Iterable, more: bool = False, array: str = "data") -> str:
    """Build the JSON body of a paginated API response."""
    return json.dumps({array: list(records), "info": {"more_records": more}})


def make_response_row(
    reply_id, body, page_no=1, run_id=1, module="Contacts", status=200, extract_id=1
):
    """Build an ``api_pages`` row."""
    return (reply_id, run_id, module, extract_id, page_no, status, NOON, body)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples (nulls first), optionally selecting only ``columns``."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query over the input tables."""
    with duckdb.connect(config={"threads": 1}) as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def json_value(text: str):
    """Parse JSON into a hashable canonical form so that equivalent documents compare equal."""

    def to_hashable(value):
        if isinstance(value, dict):
            return frozenset(
                (name, to_hashable(child)) for name, child in value.items()
            )
        if isinstance(value, list):
            return tuple(map(to_hashable, value))
        return type(value), value

    return to_hashable(json.loads(text, parse_int=Decimal, parse_float=Decimal))


def assert_same_rows(
    actual: DataFrame, expected: pa.Table, normalize_json: bool = False
) -> None:
    """Assert equal column names, types and rows. ``normalize_json`` compares payloads as JSON."""

    def normalize_value(name: str, value):
        if isinstance(value, float):
            return float(f"{value:.9g}")
        if normalize_json and name == "payload_json":
            return json_value(value) if _is_json(value) else value
        return tuple(value) if isinstance(value, list) else value

    def summarize(table: pa.Table) -> tuple[dict, Counter]:
        types = {f.name: getattr(f.type, "value_type", f.type) for f in table.schema}
        rows = (
            tuple((n, normalize_value(n, row[n])) for n in sorted(row))
            for row in table.to_pylist()
        )
        return types, Counter(rows)

    (actual_types, actual_rows), (expected_types, expected_rows) = summarize(
        actual.toArrow()
    ), summarize(expected)
    assert actual_types == expected_types, f"{actual_types} != {expected_types}"
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert not extra and not missing, (
        f"{len(extra)} unexpected, like {sorted(extra, key=str)[:2]}\n"
        f"{len(missing)} missing, like {sorted(missing, key=str)[:2]}"
    )


def _is_json(text: str) -> bool:
    try:
        json.loads(text)
    except ValueError:
        return False
    return True


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final plan if the DataFrame has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def evaluate(spark: SparkSession, texts: Sequence[str | None], expression) -> list:
    """Apply a single-column function to each string and return the results in input order."""
    input_df = create_control_table(spark, enumerate(texts), "place int, text string")
    result_df = input_df.repartition(1).select("place", expression(col("text")))
    return [value for _, value in sorted(result_df.collect(), key=lambda row: row[0])]


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition, as a measure of skew."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        partition_ids = (
            df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
        )
    return max(Counter(partition_ids).values()) / len(partition_ids)
