from __future__ import annotations

import json
from decimal import Decimal
from unittest.mock import Mock

from tests.support import (
    NOON,
    make_feed_rows,
    get_physical_plan,
    record,
    collect_sorted_rows,
    make_stored_row,
    write_tables,
)
from tidemark.operators import wide_tables
from tidemark.operators.staging import create_control_table
from tidemark.operators.wide_tables import FieldColumn, get_field_columns, to_wide_table
from tidemark.plans.payloads import flatten_all_fields, merge_into_wide_table
from tidemark.sinks.tables import read_published


def merge(folder, payloads: dict[str, dict]):
    rows = [(key, json.dumps(fields)) for key, fields in payloads.items()]
    df = create_control_table(
        folder.spark, rows, "record_id string, payload_json string"
    )
    return merge_into_wide_table(df, folder)


def values(wide_df) -> dict[str, dict]:
    """Map each record ID to its non-null values, keyed by field path."""
    paths = {
        column.column_name: column.field_path for column in get_field_columns(wide_df)
    }
    return {
        row.record_id: {
            path: row[name] for name, path in paths.items() if row[name] is not None
        }
        for row in wide_df.collect()
    }


def test_schema_evolution_adds_and_widens_columns_without_data_loss(folder):
    initial_df = merge(
        folder, {"a": {"n": 1, "price": 2.5, "tags": ["x"], "ok": True, "o": {"id": 7}}}
    )
    assert {
        column.field_path: column.data_type for column in get_field_columns(initial_df)
    } == {
        "/n": "bigint",
        "/price": "decimal(38,9)",
        "/tags": "array<string>",
        "/ok": "boolean",
        "/o/id": "bigint",
    }

    evolved_df = merge(
        folder, {"b": {"n": 0.25, "price": "n/a", "tags": [1], "ok": "yes", "o": "Ann"}}
    )
    assert evolved_df.columns[: len(initial_df.columns)] == initial_df.columns
    assert values(evolved_df) == {
        "a": {"/n": 1, "/price": "2.5", "/tags": '["x"]', "/ok": "true", "/o/id": 7},
        "b": {
            "/n": Decimal("0.25"),
            "/price": "n/a",
            "/tags": "[1]",
            "/ok": "yes",
            "/o": "Ann",
        },
    }


def test_colliding_field_names_get_distinct_columns(folder):
    fields = {
        "a_b": 1,
        "A.B": 2,
        "a": {"b": 3},
        "a/b": 4,
        "": 5,
        "record_id": 6,
        "`'\"": 7,
    }
    assert sorted(values(merge(folder, {"k": fields}))["k"].values()) == list(
        range(1, 8)
    )


def test_flattens_every_field_of_very_wide_payload(spark, tmp_path):
    fields = {f"f{n}": n for n in range(520)}
    data_dir = write_tables(tmp_path, deals_raw=[make_stored_row("a", **fields)])
    assert (
        collect_sorted_rows(flatten_all_fields(spark, data_dir), "filled_rows")
        == [(1,)] * 521
    )


def test_mismatched_values_are_rescued_without_changing_column_types(folder):
    valid = {
        "day": "2024-03-10",
        "at": "2024-03-10T17:30+05:30",
        "sum": 1.5,
        "lat": 0.1234567891,
    }
    mismatched = {"day": "soon", "at": 7, "sum": 10**40 + 1, "lat": [1]}
    wide_df = merge(folder, {"a": valid, "b": valid, "c": mismatched})
    expected = {
        "/day": NOON.date(),
        "/at": NOON,
        "/sum": Decimal("1.5"),
        "/lat": 0.1234567891,
    }
    assert values(wide_df) == {"a": expected, "b": expected, "c": {}}
    rescued_values = {row.record_id: row.misfits for row in wide_df.collect()}
    assert rescued_values == {
        "a": {},
        "b": {},
        "c": {f"/{name}": str(mismatched[name]) for name in mismatched},
    }


def test_flatten_upserts_feed_and_reports_schema_changes(spark, tmp_path, folder):
    data_dir = write_tables(
        tmp_path,
        deals_raw=[make_stored_row("a", Seats=1), make_stored_row("b", Seats=2)],
        deal_feed=make_feed_rows(
            [record("b", Seats=2.5), record("b", Seats="many", Next="call"), None]
        ),
    )
    catalog_df = flatten_all_fields(spark, data_dir, out_dir=folder.path)

    assert collect_sorted_rows(
        catalog_df, "entity_name", "column_name", "change", "filled_rows"
    ) == [
        ("deals", "id", "kept", 2),
        ("deals", "next", "added", 1),
        ("deals", "seats", "widened", 1),
    ]
    wide_df = read_published(folder / "deals_wide")
    rows = collect_sorted_rows(wide_df, "record_id", "seats", "misfits")
    assert rows == [("a", Decimal(1), {}), ("b", None, {"/Seats": "many"})]


def test_values_are_cast_only_to_their_column_type(spark):
    payloads_df = spark.range(1).selectExpr(
        "id AS record_id",
        "to_json(named_struct('n', id, 'note', '2024-03-10')) AS payload_json",
    )
    wide_df = to_wide_table(
        payloads_df,
        [FieldColumn("/n", "n", "bigint"), FieldColumn("/note", "note", "string")],
    )
    assert collect_sorted_rows(wide_df) == [(0, {}, 0, "2024-03-10")]
    assert "as timestamp" not in get_physical_plan(
        wide_df
    ) and "as date" not in get_physical_plan(wide_df)


def test_flattens_deeply_nested_fields_with_special_characters(folder):
    fields = {
        "a": {"b": {"c": {"d": {"e": 1}, "f": None}, "']": {"g h": "x"}}, "~/": 2},
        "z": {},
    }
    wide_df = merge(folder, {"k": fields, "flat": {"a": {"b": "y"}}, "bare": {}})
    assert values(wide_df) == {
        "k": {"/a/b/c/d/e": 1, "/a/b/']/g h": "x", "/a/~0~1": 2},
        "flat": {"/a/b": "y"},
        "bare": {},
    }


def test_schema_inference_deduplicates_by_type_signature_and_keeps_row_counts(
    spark, monkeypatch
):
    uniform_payloads = [
        {"n": n + 0.5, "s": f"no. {n}", "at": f"2024-03-{n:02d}"} for n in range(1, 32)
    ]
    outliers = [{"n": f"{n}-", "at": f"2024-02-3{n}"} for n in range(3)]
    payloads_df = create_control_table(
        spark, zip(map(json.dumps, uniform_payloads + outliers)), "payload_json string"
    )
    flatten_spy = Mock(wraps=wide_tables.fields_at_any_depth)
    monkeypatch.setattr(wide_tables, "fields_at_any_depth", flatten_spy)

    types = {
        c.field_path: c.data_type for c in wide_tables.evolve_columns(None, payloads_df)
    }
    assert types == {"/n": "decimal(38,9)", "/s": "string", "/at": "date"}
    assert collect_sorted_rows(flatten_spy.call_args.args[0], "rows") == [
        (1,),
        (1,),
        (1,),
        (31,),
    ]


def test_malformed_payload_yields_no_fields_or_rescued_values(spark, folder):
    # These corrupt payloads are synthetic test data.
    payloads = ['{"a": "\\q"}', '{"b": 01}', '{"c": "\t"}', '{"d": 1.}', "[1]", None]
    payloads_df = create_control_table(
        spark, zip("uvwxyz", payloads), "record_id string, payload_json string"
    )
    assert collect_sorted_rows(merge_into_wide_table(payloads_df, folder)) == [
        (key, None) for key in "uvwxyz"
    ]
