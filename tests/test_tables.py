from __future__ import annotations

from datetime import datetime
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, isnotnull, lit, raise_error, when

from tests.support import (
    NOON,
    make_feed_rows,
    get_physical_plan,
    record,
    collect_sorted_rows,
    make_stored_row,
    write_tables,
)
from tidemark.entities import CONTACTS, USERS
from tidemark.folders import get_shared_folder
from tidemark.operators.staging import (
    collect_control_rows,
    create_control_table,
    short_lived_staging,
    stage,
)
from tidemark.plans.quality import quarantine_bad_records
from tidemark.plans.upserts import (
    export_by_modified_month,
    upsert_changed_only,
    upsert_contacts,
)
from tidemark.sinks import tables
from tidemark.sinks.tables import BatchLog, KeyedTable, SnapshotTable, read_published
from tidemark.sinks.warehouse import Warehouse

SCHEMA = "key string, value bigint"


@pytest.fixture
def overlays_at_any_size(monkeypatch):
    monkeypatch.setattr(tables, "MIN_OVERLAID_BYTES", 0)


def make_failing_df(spark):
    value = when(col("id") == 99, raise_error("made-up failure")).otherwise(col("id"))
    return spark.range(0, 100, 1, 4).select(lit("x").alias("key"), value.alias("value"))


def test_failed_write_is_not_visible_to_readers(spark, folder):
    table = SnapshotTable(folder, SCHEMA)
    assert table.read().isEmpty()
    table.replace(create_control_table(spark, [("a", 1)], SCHEMA))
    previous_snapshot_df = table.read()

    with pytest.raises(PySparkException, match="made-up failure"):
        table.replace(make_failing_df(spark))
    assert collect_sorted_rows(SnapshotTable(folder, SCHEMA).read()) == [("a", 1)]

    table.replace(create_control_table(spark, [("b", 2)], SCHEMA))
    assert collect_sorted_rows(table.read()) == [("b", 2)]
    assert collect_sorted_rows(previous_snapshot_df) == [("a", 1)]


@pytest.mark.parametrize("buckets", [None, 2])
def test_upserts_match_dict_reference_model(
    spark, folder, overlays_at_any_size, buckets
):
    rng = Random(0)
    table = KeyedTable(folder, SCHEMA, ["key"], overlay_share=0.6, buckets=buckets)
    expected = {str(key): 0 for key in range(2000)}
    table.upsert(create_control_table(spark, expected.items(), SCHEMA).coalesce(1))
    version_types = []
    for value, batch_size in enumerate([20, 20, 3000, 20, 20], start=1):
        keys = [str(key) for key in rng.sample(range(max(40, batch_size)), batch_size)]
        updates, deleted_keys = dict.fromkeys(keys[5:], value), keys[:5]
        replaced_keys_df = create_control_table(spark, zip(keys), "key string")
        updates_df = create_control_table(spark, updates.items(), SCHEMA)
        table.upsert(updates_df.coalesce(1), replaced_keys_df.coalesce(1))
        table.expire_own_versions()

        expected = {
            key: v for key, v in (expected | updates).items() if key not in deleted_keys
        }
        assert collect_sorted_rows(
            KeyedTable(folder, SCHEMA, ["key"]).read()
        ) == sorted(expected.items())
        version_types.append(folder.names()[-1].rpartition("-")[2])

    assert version_types == ["overlay", "overlay", "overlay", "full", "overlay"]
    assert len(folder.names()) == 2


def test_merge_does_not_shuffle_bucketed_table(spark, folder, as_if_large):
    def make_batch(start, value):
        key = col("id").cast("string").alias("key")
        return spark.range(start, start + 100).select(
            key, lit(value).cast("long").alias("value")
        )

    table = KeyedTable(folder, SCHEMA, ["key"], overlay_share=0, buckets=8)
    for value in range(3):
        table.upsert(make_batch(50 * value, value))

    assert collect_sorted_rows(table.read().groupBy("value").count()) == [
        (0, 50),
        (1, 50),
        (2, 100),
    ]
    plan = get_physical_plan(table.read().join(make_batch(0, 0), "key", "left_anti"))
    assert "Bucketed: true" in plan and plan.count("Exchange") == 1


def test_expires_only_versions_written_by_same_instance(spark, folder):
    df = create_control_table(spark, [("a", 1)], SCHEMA)
    SnapshotTable(folder, SCHEMA).replace(df)
    table = SnapshotTable(folder, SCHEMA)
    for _ in range(3):
        table.replace(df)
    table.expire_own_versions(keep=1)
    assert folder.names() == ["00000001-full", "00000004-full"]


def test_batch_log_append_is_idempotent(spark, folder):
    log = BatchLog(folder, SCHEMA)
    with pytest.raises(PySparkException):
        log.append(1, make_failing_df(spark))
    for batch_id, key in [(11, "a"), (1, "b"), (1, "c")]:
        log.append(batch_id, create_control_table(spark, [(key, batch_id)], SCHEMA))
    assert collect_sorted_rows(log.read()) == [("a", 11), ("b", 1)]


@pytest.mark.parametrize("overlay_share", [0, 100])
def test_catalog_reflects_table_updates(
    spark, folder, overlays_at_any_size, overlay_share
):
    warehouse = Warehouse(folder, overlay_share=overlay_share)
    warehouse.create()
    assert warehouse.owner_view().isEmpty()

    for rows in (
        [make_stored_row("a", "u1"), make_stored_row("b", "u2")],
        [make_stored_row("b", "u3")],
    ):
        warehouse.upsert(CONTACTS, create_control_table(spark, rows, CONTACTS.schema))
    user = ("u1", "Ann", "ann@firm.example", "active", "{}", NOON)
    warehouse.upsert(USERS, create_control_table(spark, [user], USERS.schema))
    expected = [("u1", "Ann", "ann@firm.example"), ("u3", None, None)]
    assert (
        collect_sorted_rows(spark.table(f"{warehouse.namespace}.vw_owner_mapping"))
        == expected
    )

    warehouse.create()
    reopened = Warehouse(
        folder, f"reopened_{overlay_share}", overlay_share=overlay_share
    )
    reopened.create()
    assert (
        collect_sorted_rows(warehouse.owner_view())
        == collect_sorted_rows(reopened.owner_view())
        == expected
    )


def test_disabling_overlays_preserves_existing_rows(
    spark, folder, overlays_at_any_size
):
    with_overlays = Warehouse(folder, overlay_share=100)
    with_overlays.create()
    for key in "ab":
        with_overlays.upsert(
            CONTACTS,
            create_control_table(spark, [make_stored_row(key)], CONTACTS.schema),
        )

    without_overlays = Warehouse(folder)
    without_overlays.create()
    assert collect_sorted_rows(
        spark.table(f"{without_overlays.namespace}.contacts_raw"), "record_id"
    ) == [("a",), ("b",)]


@pytest.mark.parametrize("namespace", ["", "1st", "a.b", "a; DROP TABLE b", "crm\n"])
def test_rejects_invalid_namespace(folder, namespace):
    with pytest.raises(ValueError, match="namespace"):
        Warehouse(folder, namespace)


def test_intermediate_results_are_staged_in_shared_folder(spark):
    root = get_shared_folder(spark).path.removeprefix("file:")
    assert all(root in file for file in stage(spark.range(3)).inputFiles())


def test_short_lived_staging_cleans_up_only_its_own_files(spark):
    long_lived_df = stage(spark.range(3))
    with short_lived_staging():
        files = [
            Path(file.removeprefix("file://"))
            for file in stage(long_lived_df).inputFiles()
        ]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert long_lived_df.count() == 3


def test_collect_control_rows_enforces_row_limit(spark):
    with pytest.raises(ValueError, match="at most 2 rows"):
        collect_control_rows(spark.range(3), limit=2)


def test_upsert_is_idempotent_and_reports_rejections(spark, tmp_path, folder):
    feed = make_feed_rows(
        [record("a"), None], [record("b"), record("x" * 101)], [record("A")]
    )
    data_dir = write_tables(
        tmp_path, contact_feed=feed, contacts_raw=[make_stored_row("z")]
    )

    first_result = collect_sorted_rows(
        upsert_contacts(spark, data_dir, out_dir=folder.path)
    )
    assert [row[0] for row in first_result] == ["A", "a", "z"]
    assert (
        collect_sorted_rows(upsert_contacts(spark, data_dir, out_dir=folder.path))
        == first_result
    )

    report_df = read_published(folder / "batch_report")
    batch_results = collect_sorted_rows(
        report_df.select("run_id", "unreadable_rows", isnotnull("cause"))
    )
    assert batch_results == [(1, 1, False), (2, 0, True), (3, 0, False)]


def test_change_set_excludes_unchanged_records(spark, tmp_path, folder):
    data_dir = write_tables(
        tmp_path,
        deals_raw=[make_stored_row(key, n=1) for key in ("same", "edited", "absent")],
        deal_feed=make_feed_rows(
            ['{"n": 1.0, "id": "same"}', record("edited", n=2), record("new")]
        ),
    )
    upsert_changed_only(spark, data_dir, out_dir=folder.path)
    changes = collect_sorted_rows(
        read_published(folder / "change_set"), "record_id", "outcome"
    )
    assert changes == [("edited", "updated"), ("new", "inserted")]


def test_every_feed_row_is_accepted_or_quarantined(spark, tmp_path, folder):
    data_dir = write_tables(
        tmp_path, user_feed=make_feed_rows([record("a"), "[]", {}, record("a")])
    )
    rejected_df = quarantine_bad_records(spark, data_dir, out_dir=folder.path)
    assert collect_sorted_rows(rejected_df, "arrival_no", "reason") == [
        (2, "unreadable"),
        (3, "keyless"),
    ]
    assert collect_sorted_rows(read_published(folder / "accepted"), "arrival_no") == [
        (1,),
        (4,),
    ]


def test_export_overwrites_previous_output(spark, tmp_path, folder):
    def run_export(name, *modified_times):
        rows = [
            (str(n), None, None, None, time, "{}", NOON)
            for n, time in enumerate(modified_times)
        ]
        data_dir = write_tables(tmp_path / name, deals_raw=rows)
        manifest_df = export_by_modified_month(spark, data_dir, out_dir=folder.path)
        return collect_sorted_rows(manifest_df, "modified_month", "row_count")

    assert run_export("first", datetime(2024, 1, 1), None) == [
        ("2024-01", 1),
        ("unknown", 1),
    ]
    assert run_export("second", NOON) == [("2024-03", 1)]
    assert Path(folder.path, "export/entity_name=deals/modified_month=2024-03").is_dir()
    assert collect_sorted_rows(
        spark.read.parquet((folder / "export").path), "modified_time_utc"
    ) == [(NOON,)]
