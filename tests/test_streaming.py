"""Test stream ordering, restarts and replays. Final results are also compared with SQL elsewhere."""

from __future__ import annotations

from pathlib import Path
from shutil import copytree

import pytest

from tests.support import (
    make_feed_rows,
    page,
    record,
    make_response_row,
    collect_sorted_rows,
    run_sql,
    write_tables,
)
from tidemark.entities import USERS
from tidemark.folders import Folder
from tidemark.jobs import get_all_jobs
from tidemark.operators.staging import create_control_table
from tidemark.sinks import tables
from tidemark.sources.inputs import FEED_SCHEMA
from tidemark.statements import with_shared_ctes
from tidemark.streaming.changes import (
    HourlyChangeCounts,
    OwnerAlerts,
    VersionLog,
    stream_dedupe_versions,
)
from tidemark.streaming.pages import PageIngest
from tidemark.streaming.runner import StreamJob
from tidemark.streaming.tables import OwnerMappingSync, TableSync

ROWS = [
    ("contacts", *row)
    for row in make_feed_rows(
        [
            record("a", "10:30", Owner={"id": "u1"}),
            record("a", "10:30", Owner={"id": "u1"}),
            "[]",
            record("a", "10:00", Owner={"id": "u2"}),
            record("b", Modified_Time="2034-01-01"),
        ]
    )
]

JOBS = {
    "tables": TableSync,
    "owner_mapping": OwnerMappingSync,
    "versions": VersionLog,
    "hourly": HourlyChangeCounts,
    "alerts": lambda folder: OwnerAlerts(
        folder, create_control_table(folder.spark, [], USERS.schema)
    ),
}

EXPECTED = {
    "tables": (["record_id", "owner_id"], [("a", "u2"), ("b", None)]),
    "owner_mapping": (["owner_id"], [("u2",)]),
    "versions": (["record_id"], [("a",), ("a",), ("b",)]),
    "hourly": (["row_count", "record_count"], [(1, 1), (3, 1)]),
    "alerts": (["arrival_no"], [(1,), (2,), (4,), (5,)]),
}


def run_micro_batch(job, rows):
    """Append rows to the job's input directory and process them as one micro-batch."""
    input_folder = job.folder / "inbox"
    create_control_table(job.spark, rows, job.input_schema).coalesce(1).write.parquet(
        input_folder.path, "append"
    )
    job.catch_up(input_folder)
    return job


@pytest.mark.parametrize("name", JOBS)
def test_handles_out_of_order_rows_restart_and_micro_batch_replay(
    folder, tmp_path, name
):
    columns, expected = EXPECTED[name]
    run_micro_batch(JOBS[name](folder), ROWS[3:] + ROWS[:1])
    job = run_micro_batch(JOBS[name](folder), ROWS[1:3])
    assert collect_sorted_rows(job.result(), *columns) == expected

    # Simulate a crash just before the last commit by copying the checkpoint without that commit.
    def ignore_last_commit(directory, _):
        return ["1", ".1.crc"] if Path(directory).name == "commits" else []

    checkpoint_copy = copytree(
        Path(folder.path, "checkpoint"), tmp_path / "crashed", ignore=ignore_last_commit
    )
    job = JOBS[name](folder)
    job.checkpoint = Folder(folder.spark, str(checkpoint_copy))
    query = job.start(job.read_inbox(folder / "inbox"))
    query.awaitTermination()

    assert query.recentProgress[0].batchId == 1
    assert collect_sorted_rows(job.result(), *columns) == expected
    if name == "tables":
        assert collect_sorted_rows(job.quarantine.read(), "arrival_no", "reason") == [
            (3, "unreadable")
        ]


@pytest.mark.parametrize("min_overlaid_bytes", [0, tables.MIN_OVERLAID_BYTES])
def test_page_ingest_buffers_emits_updates_and_retracts_records(
    folder, monkeypatch, min_overlaid_bytes
):
    monkeypatch.setattr(tables, "MIN_OVERLAID_BYTES", min_overlaid_bytes)

    def ingest_and_collect_keys(*responses):
        records_df = run_micro_batch(PageIngest(folder), responses).result()
        return "".join(key for (key,) in collect_sorted_rows(records_df, "record_id"))

    def make_page(keys, has_more=False):
        return page(map(record, keys), has_more)

    unrelated_response = make_response_row(1, make_page("z"), extract_id=2)
    assert (
        ingest_and_collect_keys(
            unrelated_response, make_response_row(5, make_page("cd"), page_no=2)
        )
        == "z"
    )
    assert (
        ingest_and_collect_keys(make_response_row(4, make_page("ab", has_more=True)))
        == "abcdz"
    )
    assert (
        ingest_and_collect_keys(
            make_response_row(3, None, status=429),
            make_response_row(6, make_page("e"), page_no=2),
        )
        == "abez"
    )
    assert (
        ingest_and_collect_keys(
            unrelated_response, make_response_row(7, None, status=500)
        )
        == "z"
    )


@pytest.mark.parametrize("tables_fixture", ["sample_dir", "awkward_dir", "empty_dir"])
def test_deduplication_keeps_one_source_row_per_version(spark, request, tables_fixture):
    data_dir = request.getfixturevalue(tables_fixture)
    versions_df = stream_dedupe_versions(spark, data_dir)
    query = with_shared_ctes(f"SELECT {', '.join(versions_df.columns)} FROM keyed_feed")
    source_rows = {tuple(row.values()) for row in run_sql(data_dir, query).to_pylist()}

    rows = collect_sorted_rows(versions_df)
    expected_versions = {row[:3] for row in source_rows}
    assert set(rows) <= source_rows
    assert {row[:3] for row in rows} == expected_versions and len(rows) == len(
        expected_versions
    )


@pytest.mark.parametrize(
    "name", [name for name in get_all_jobs() if name.startswith("stream_")]
)
def test_interrupted_or_repeated_replay_is_idempotent(
    spark, tmp_path, monkeypatch, name
):
    responses = [
        make_response_row(n, page([record(n)]), extract_id=n) for n in range(6)
    ]
    data_dir = write_tables(
        tmp_path, contact_feed=[row[1:] for row in ROWS], api_pages=responses
    )
    original_start, started_jobs = StreamJob.start, []
    columns, expected = {
        "stream_sync": EXPECTED["tables"],
        "stream_owner_mapping": EXPECTED["owner_mapping"],
        "stream_dedupe_versions": EXPECTED["versions"],
        "stream_hourly_changes": EXPECTED["hourly"],
        "stream_owner_alerts": EXPECTED["alerts"],
        "stream_page_ingest": (["record_id"], [(str(n),) for n in range(6)]),
    }[name]

    def start_only_once(job, stream):
        if started_jobs:
            raise OSError("made-up crash")
        started_jobs.append(job)
        return original_start(job, stream)

    def run_job():
        return collect_sorted_rows(
            get_all_jobs()[name](spark, data_dir, out_dir=str(tmp_path / "out")),
            *columns,
        )

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(StreamJob, "start", start_only_once)
        run_job()
    assert run_job() == expected == run_job()
    if name == "stream_sync":
        assert started_jobs[0].quarantine.read().count() == 1


def test_source_directory_is_streamed_in_place(spark, tmp_path, folder):
    for count, row in enumerate((ROWS[0], ROWS[4]), start=1):
        for feed in ("contact_feed", "deal_feed"):
            feed_df = create_control_table(spark, [row[1:]], FEED_SCHEMA)
            feed_df.write.parquet(str(tmp_path / f"{feed}.parquet"), "append")
        versions_df = stream_dedupe_versions(spark, str(tmp_path), out_dir=folder.path)
        assert versions_df.count() == 2 * count
    assert (folder / "inbox").names() == []
