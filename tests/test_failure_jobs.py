"""Test sync failures and retries against hand-computed results and a brute-force reference."""

from __future__ import annotations

from datetime import timedelta

import pytest

from tests.support import (
    NOON,
    at,
    make_feed_rows,
    page,
    record,
    make_response_row,
    collect_sorted_rows,
    run_sql,
    make_stored_row,
    make_scheduled_runs,
    write_tables,
)
from tidemark.attempts import AttemptRunner
from tidemark.entities import ALL_ENTITIES
from tidemark.plans.failures import ATTEMPT_LOG, sync_error_report, sync_rerun
from tidemark.sources.inputs import Inputs
from tidemark.statements import with_shared_ctes

FIRST_RESPONSES_SQL = """
    SELECT * FROM main.api_pages
    QUALIFY reply_id = min(reply_id) OVER (
        PARTITION BY run_id, module_api_name, extract_id, page_no)
"""
INCOMING_RECORDS_SQL = """
    SELECT origin, run_id, entity_name, record_id, modified_time_utc, over_wide FROM typed
    UNION ALL BY NAME SELECT *, true AS broken FROM broken_batches
"""


def offered(
    data_dir: str, origin: str, responses_sql: str = "FROM main.api_pages"
) -> list[dict]:
    query = f"WITH api_pages AS ({responses_sql}) FROM ({with_shared_ctes(INCOMING_RECORDS_SQL)})"
    return run_sql(data_dir, f"{query} WHERE origin = '{origin}'").to_pylist()


class ReferenceSync:
    """Row-by-row reference sync that tracks keys and watermarks in sets and dictionaries."""

    def __init__(self, data_dir: str):
        def fetch_rows(query: str) -> list[tuple]:
            return [tuple(row.values()) for row in run_sql(data_dir, query).to_pylist()]

        self.runs = sorted(
            fetch_rows(with_shared_ctes("SELECT run_id, force_full FROM runs"))
        )
        self.keys = {
            e.name: set(fetch_rows(f"SELECT record_id FROM {e.table}"))
            for e in ALL_ENTITIES
        }
        self.marks = dict(
            fetch_rows("SELECT entity_name, last_modified_time_utc FROM sync_state")
        )
        self.marks["users"] = None

    def attempt(
        self, rows: list[dict], run_id: int, force_full: bool, failing_writes=()
    ) -> dict:
        """Return each entity's fetched count or failure cause, stopping at the first failure."""
        results = {}
        for name in self.keys:
            results[name] = self._load(rows, run_id, name, force_full, failing_writes)
            if isinstance(results[name], str):
                break
        return results

    def _load(
        self, rows: list[dict], run_id: int, name: str, force_full: bool, failing_writes
    ) -> int | str:
        rows = [
            row for row in rows if (row["run_id"], row["entity_name"]) == (run_id, name)
        ]
        if self.marks.get(name) and not force_full:
            lower_bound = (self.marks[name] - timedelta(minutes=5)).replace(
                microsecond=0
            )
            rows = [
                row
                for row in rows
                if (row["modified_time_utc"] or lower_bound) >= lower_bound
            ]
        for cause in ("broken", "over_wide"):
            if any(row[cause] for row in rows):
                return cause
        keys = {(row["record_id"],) for row in rows if row["record_id"]}
        if keys and (run_id, name, "data_write") in failing_writes:
            return "data_write"
        self.keys[name] |= keys
        modified_times = [
            row["modified_time_utc"] for row in rows if row["modified_time_utc"]
        ]
        if modified_times and name != "users":
            if (run_id, name, "mark_write") in failing_writes:
                return "mark_write"
            self.marks[name] = max(modified_times)
        return len(rows)


def expected_attempts(data_dir: str) -> list[tuple]:
    state, expected = ReferenceSync(data_dir), []
    attempt_inputs = offered(data_dir, "pages", FIRST_RESPONSES_SQL), offered(
        data_dir, "pages"
    )
    for run_id, force_full in state.runs:
        for attempt_no, rows in enumerate(attempt_inputs, start=1):
            results = state.attempt(rows, run_id, force_full or attempt_no == 2)
            for name, keys in state.keys.items():
                status = {int: "ok", str: "error"}.get(
                    type(results.get(name)), "skipped"
                )
                count = results[name] if status == "ok" else None
                watermark = state.marks.get(name)
                expected.append(
                    (run_id, attempt_no, name, status, count, len(keys), watermark)
                )
            if status == "ok":
                break
    return expected


def expected_responses(data_dir: str, failing_writes: set[tuple]) -> list[tuple]:
    state = ReferenceSync(data_dir)
    rows = offered(data_dir, "feed")
    expected = []
    for run_id, force_full in state.runs:
        name, last_result = state.attempt(
            rows, run_id, force_full, failing_writes
        ).popitem()
        outcome = (
            ("error", name, last_result)
            if isinstance(last_result, str)
            else ("ok", None, None)
        )
        watermarks = state.marks.get("contacts"), state.marks.get("deals")
        expected.append((run_id, *outcome, *map(len, state.keys.values()), *watermarks))
    return expected


def test_rerun_recovers_from_transient_but_not_persistent_errors(
    spark, tmp_path, folder
):
    responses = [
        make_response_row(
            1,
            page(
                [record("a", "11:00"), record("old", "09:54:59"), record(None, "11:30")]
            ),
        ),
        make_response_row(2, None, module="Deals", status=429),
        *[
            make_response_row(
                3, page([record("d", "08:00"), record("d", "07:00")]), module="Deals"
            )
        ]
        * 2,
        make_response_row(4, page([record("b", "11:25")]), run_id=2),
        make_response_row(5, None, run_id=3, status=500),
    ]
    data_dir = write_tables(
        tmp_path,
        api_pages=responses,
        contacts_raw=[make_stored_row("a"), make_stored_row("z")],
        sync_state=[("contacts", at("10:00"), NOON), ("users", NOON, NOON)],
        sync_runs=make_scheduled_runs(3),
    )
    persistent_error_rows = [
        ("contacts", "error", None, 4, at("11:25")),
        ("deals", "skipped", None, 1, at("08:00")),
        ("users", "skipped", None, 0, None),
    ]
    expected = [
        (1, 1, "contacts", "ok", 2, 2, at("11:30")),
        (1, 1, "deals", "error", None, 0, None),
        (1, 1, "users", "skipped", None, 0, None),
        (1, 2, "contacts", "ok", 3, 3, at("11:30")),
        (1, 2, "deals", "ok", 2, 1, at("08:00")),
        (1, 2, "users", "ok", 0, 0, None),
        (2, 1, "contacts", "ok", 1, 4, at("11:25")),
        (2, 1, "deals", "ok", 0, 1, at("08:00")),
        (2, 1, "users", "ok", 0, 0, None),
        *((3, attempt, *row) for attempt in (1, 2) for row in persistent_error_rows),
    ]
    for _ in range(2):
        assert (
            collect_sorted_rows(sync_rerun(spark, data_dir, out_dir=folder.path))
            == expected
        )

    attempt_log = AttemptRunner(
        Inputs(spark, data_dir).table("sync_runs"), folder / ATTEMPT_LOG
    ).report()
    causes = collect_sorted_rows(
        attempt_log.where("status = 'error'"), "cause", "message"
    )
    assert causes == [("broken_extract", "extract 1: bad_status at page 1")] * 3


def test_write_failure_aborts_run_and_preserves_earlier_writes(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        contact_feed=make_feed_rows(
            [record("a", "09:00")], [record("b", "10:00")], [record(None, "10:30")]
        ),
        deal_feed=make_feed_rows(
            [record("d", "09:00")], [record("e", "11:00")], [record("f", "07:00")]
        ),
        user_feed=make_feed_rows(
            *([record("u", status="x" * width)] for width in (1, 1, 101, 100))
        ),
        sync_runs=make_scheduled_runs(4),
    )
    injected_failures = {
        "refused_rows": [(1, "contacts"), (3, "contacts")],
        "refused_marks": [(2, "deals"), (4, "deals")],
    }
    report_df = sync_error_report(spark, data_dir, **injected_failures)
    assert collect_sorted_rows(report_df.drop("message")) == [
        (1, "error", "contacts", "data_write", 0, 0, 0, None, None),
        (2, "error", "deals", "mark_write", 1, 1, 0, at("10:00"), None),
        (3, "error", "users", "over_wide", 1, 2, 0, at("10:30"), at("07:00")),
        (4, "ok", None, None, 1, 2, 1, at("10:30"), at("07:00")),
    ]
    messages = dict(collect_sorted_rows(report_df, "run_id", "message"))
    assert messages[1].endswith("PermissionError: The table contacts_raw is read-only")
    assert "checkpoint of deals" in messages[2] and "too wide" in messages[3]
    assert messages[4] is None


@pytest.mark.parametrize("job", [sync_rerun, sync_error_report])
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_rerun_matches_brute_force_on_edge_cases(spark, awkward_dir):
    assert collect_sorted_rows(sync_rerun(spark, awkward_dir)) == expected_attempts(
        awkward_dir
    )


def test_error_report_matches_brute_force_on_edge_cases(spark, awkward_dir):
    injected_failures = {
        "refused_rows": [(1, "deals")],
        "refused_marks": [(2, "contacts")],
    }
    report_df = sync_error_report(spark, awkward_dir, **injected_failures).drop(
        "message"
    )
    failing_writes = {(1, "deals", "data_write"), (2, "contacts", "mark_write")}
    assert collect_sorted_rows(report_df) == expected_responses(
        awkward_dir, failing_writes
    )
