from __future__ import annotations

import json

import pytest

from tests.support import (
    NOON,
    make_feed_rows,
    page,
    record,
    make_response_row,
    collect_sorted_rows,
    make_stored_row,
    write_tables,
)
from tidemark.cli import main
from tidemark.entities import CONTACTS
from tidemark.jobs import get_all_jobs
from tidemark.operators.staging import create_control_table
from tidemark.sinks.tables import read_published
from tidemark.sinks.warehouse import Warehouse
from tidemark.streaming.tables import TableSync


@pytest.fixture
def data_dir(spark, tmp_path):
    return write_tables(
        tmp_path / "data",
        contacts_raw=[make_stored_row("stored", "u1")],
        api_pages=[
            make_response_row(1, page([record("a", "10:00")])),
            make_response_row(2, None, run_id=2, status=500),
        ],
        sync_runs=[(run_id, "timer", NOON, None, None) for run_id in (1, 2)],
    )


def test_list_describes_every_job(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split(":")[0] for line in lines] == sorted(get_all_jobs())


def test_run_writes_result(data_dir, folder):
    assert main(["run", "owner_mapping", "--data", data_dir, "--out", folder.path]) == 0
    assert collect_sorted_rows(read_published(folder / "result")) == [
        ("u1", None, None)
    ]


def test_sync_reports_only_new_runs_and_exits_nonzero_on_failure(
    data_dir, folder, capsys
):
    def run_sync(*options):
        exit_code = main(
            ["sync", "--data", data_dir, "--warehouse", folder.path, *options]
        )
        return exit_code, {
            json.loads(line)["run_id"] for line in capsys.readouterr().out.splitlines()
        }

    assert run_sync("--run-id", "1") == (0, {1})
    assert run_sync() == (1, {2})
    assert run_sync() == (0, set())
    assert collect_sorted_rows(Warehouse(folder).read(CONTACTS), "record_id") == [
        ("a",),
        ("stored",),
    ]


def test_stream_reads_inbox(spark, data_dir, folder, tmp_path):
    rows = [("contacts", *row) for row in make_feed_rows([record("a")])]
    inbox = str(tmp_path / "inbox")
    create_control_table(spark, rows, TableSync.input_schema).write.parquet(inbox)
    options = ["--data", data_dir, "--inbox", inbox, "--out", folder.path]
    assert main(["stream", "tables", *options]) == 0
    assert collect_sorted_rows(TableSync(folder).result(), "record_id") == [
        ("a",),
        ("stored",),
    ]
