"""Tests for the history, watermark, deal, owner and quality jobs against hand-computed results."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.support import (
    NOON,
    at,
    make_feed_rows,
    record,
    collect_sorted_rows,
    make_stored_row,
    make_scheduled_runs,
    write_tables,
)
from tidemark.plans import contacts, deals, history, marks, owners, quality, upserts


@pytest.fixture(scope="module")
def edits(tmp_path_factory):
    """Write a feed with a duplicate, an update and then a stale version of a stored contact."""
    feed = [
        '{ "Title": "clerk", "id": "a" }',
        record("a", "10:00", Title="chief"),
        record("a", "09:00"),
        record("new"),
        record("same"),
    ]
    stored_rows = [
        make_stored_row("a", Title="clerk"),
        make_stored_row("same"),
        make_stored_row("z"),
    ]
    data_dir = tmp_path_factory.mktemp("edits")
    return write_tables(
        data_dir, contact_feed=make_feed_rows(feed), contacts_raw=stored_rows
    )


@pytest.fixture(scope="module")
def late_rows(tmp_path_factory):
    """Write a feed with late-arriving records and an initial watermark of 10:00.

    The lookback bound is 09:55 for run 1 and 10:25 for run 2. Run 3 has no rows.
    """
    first_run_times = {
        "missed": "09:54:59",
        "edge": "09:55",
        "mark": "10:00",
        "fresh": "10:30",
        "none": None,
    }
    feed = make_feed_rows(
        [record(*pair) for pair in first_run_times.items()], [record("back", "10:26")]
    )
    return write_tables(
        tmp_path_factory.mktemp("late"),
        contact_feed=feed,
        sync_runs=make_scheduled_runs(3),
        sync_state=[("contacts", at("10:00"), NOON)],
    )


def collect_contact_rows(df, *columns):
    return collect_sorted_rows(
        df.where("entity_name = 'contacts'").drop("entity_name"), *columns
    )


def test_record_history(spark, edits, as_if_large):
    versions_df = history.record_history(spark, edits)
    assert collect_sorted_rows(
        versions_df, "record_id", "version_no", "arrival_no", "is_current"
    ) == [
        ("a", 1, None, False),
        ("a", 2, 2, False),
        ("a", 3, 3, True),
        ("new", 1, 4, True),
        ("same", 1, None, True),
        ("z", 1, None, True),
    ]


def test_field_changes(spark, edits):
    changes_df = history.field_changes(spark, edits)
    assert collect_sorted_rows(
        changes_df, "arrival_no", "field_name", "change_kind", "old_text"
    ) == [
        (2, "Modified_Time", "added", None),
        (2, "Title", "changed", "clerk"),
        (3, "Modified_Time", "changed", "2024-03-10T10:00Z"),
        (3, "Title", "removed", "chief"),
    ]


def test_stale_overwrites(spark, edits):
    stale_rows = collect_contact_rows(history.stale_overwrites(spark, edits))
    assert stale_rows == [(3, "a", at("09:00"), at("10:00"), True)]


def test_upsert_changed_only(spark, edits):
    outcomes = dict(
        collect_sorted_rows(
            upserts.upsert_changed_only(spark, edits), "record_id", "outcome"
        )
    )
    assert outcomes == {
        "a": "updated",
        "new": "inserted",
        "same": "unchanged",
        "z": "untouched",
    }


def test_user_missing_from_snapshot_leaves_and_rejoins_roster(spark, tmp_path):
    snapshots = (
        [record("u"), record("v")],
        [record("v", status="active")],
        [None],
        [record("u")],
    )
    data_dir = write_tables(tmp_path, user_feed=make_feed_rows(*snapshots))
    assert collect_sorted_rows(
        history.user_roster_changes(spark, data_dir).where("run_id > 1")
    ) == [
        (2, "u", "left", None, None),
        (2, "v", "status", None, "active"),
        (4, "u", "joined", None, None),
        (4, "v", "left", None, None),
    ]


def test_high_water_mark(spark, late_rows):
    columns = "run_id", "row_count", "batch_mark_utc", "previous_mark_utc", "moved_back"
    assert collect_contact_rows(marks.high_water_mark(spark, late_rows), *columns) == [
        (1, 5, at("10:30"), at("10:00"), False),
        (2, 1, at("10:26"), at("10:30"), True),
        (3, 0, None, at("10:26"), False),
    ]


def test_overlap_window_bounds_are_inclusive(spark, late_rows):
    count_columns = "fresh_rows", "overlap_rows", "missed_rows", "undated_rows"
    overlap_df = marks.late_data_overlap(spark, late_rows)
    assert collect_contact_rows(overlap_df, "run_id", "bound_utc", *count_columns) == [
        (1, at("09:55"), 1, 2, 1, 1),
        (2, at("10:25"), 0, 1, 0, 0),
        (3, at("10:21"), 0, 0, 0, 0),
    ]


def test_lookback_sizing(spark, late_rows):
    versions_lost = collect_contact_rows(
        marks.lookback_sizing(spark, late_rows), "lookback_minutes", "versions_lost"
    )
    assert versions_lost == [(0, 3), (5, 1), (15, 0), (60, 0), (1440, 0)]


def test_incremental_full_drift(spark, late_rows):
    drift_rows = collect_contact_rows(marks.incremental_full_drift(spark, late_rows))
    assert drift_rows == [("missed", "missing", 1, None)]


def test_median_transition_time_is_interpolated_for_even_count(spark, tmp_path):
    won_deals = [
        record(hours, f"{hours:02}:00", Stage="Won") for hours in (1, 2, 5, 12)
    ]
    open_deals = [record(hours, "00:00", Stage="Open") for hours in (1, 2, 5, 12)]
    feed = make_feed_rows(won_deals, open_deals, [record(12, "06:00", Stage="OPEN")])
    transitions_df = deals.deal_stage_transitions(
        spark, write_tables(tmp_path, deal_feed=feed)
    )
    assert collect_sorted_rows(transitions_df) == [("open", "won", 4, 4, 5.0, 3.5)]


def test_deal_stages_by_run_omits_empty_stages(spark, tmp_path):
    updates = [
        record("a", Stage="Lost"),
        record("a", Stage="Won", Amount=7.005),
        record("b"),
    ]
    data_dir = write_tables(
        tmp_path,
        deals_raw=[make_stored_row("a", Stage="Open", Amount=5)],
        deal_feed=make_feed_rows(
            [], updates, [record("b", Stage="Won", Amount=-1)], [record("unrun")]
        ),
        sync_runs=make_scheduled_runs(3),
    )
    assert collect_sorted_rows(deals.deal_stages_by_run(spark, data_dir)) == [
        (1, "open", 1, Decimal(5)),
        (2, None, 1, Decimal(0)),
        (2, "won", 1, Decimal("7.01")),
        (3, "won", 2, Decimal("6.01")),
    ]


def test_contact_conversion_window_is_90_days_inclusive(spark, tmp_path):
    epsilon = timedelta(microseconds=1)
    conversion_window = timedelta(days=90)
    delays = {
        "before": -epsilon,
        "at once": 0 * epsilon,
        "last": conversion_window,
        "after": conversion_window + epsilon,
    }
    stored_deals = [
        make_stored_row(
            key, None, NOON + delay, Contact_Name={"id": key}, Stage=f"closed {outcome}"
        )
        for (key, delay), outcome in zip(delays.items(), ["won", "won", "lost", "won"])
    ]
    stored_contacts = [make_stored_row(key, None, NOON) for key in delays]
    data_dir = write_tables(
        tmp_path, contacts_raw=stored_contacts, deals_raw=stored_deals
    )
    cohorts_df = contacts.contact_conversion_cohorts(spark, data_dir)
    assert collect_sorted_rows(cohorts_df) == [(date(2024, 3, 1), None, 4, 2, 1, 0.5)]


def test_gap_of_exactly_300_seconds_does_not_end_edit_burst(spark, tmp_path):
    times = ["10:10:00.000001", "10:00", "10:05", "10:05"]
    feed = make_feed_rows([record("a", time, Owner={"id": "u"}) for time in times])
    bursts_df = owners.owner_edit_bursts(
        spark, write_tables(tmp_path, contact_feed=feed)
    )
    assert collect_sorted_rows(bursts_df, "burst_end_utc", "edit_count") == [
        (at("10:05"), 2),
        (at(times[0]), 1),
    ]


def test_handovers_include_owner_removal_but_not_rename(spark, tmp_path):
    feed = make_feed_rows(
        [record("a", Owner={"id": "u", "name": "New"}), record("a"), record("b")]
    )
    data_dir = write_tables(
        tmp_path, contact_feed=feed, contacts_raw=[make_stored_row("a", "u")]
    )
    assert collect_contact_rows(owners.owner_handovers(spark, data_dir)) == [
        ("u", None, 1, 1, NOON)
    ]


def test_owners_with_equal_workloads_share_a_rank(spark, tmp_path):
    stored_rows = [
        make_stored_row(str(n), owner)
        for n, owner in enumerate(["u", "u", "v", "v", "", None])
    ]
    workload_df = owners.owner_workload(
        spark, write_tables(tmp_path, deals_raw=stored_rows)
    )
    ranks = collect_sorted_rows(workload_df, "owner_id", "record_share", "load_rank")
    assert ranks == [("", 0.2, 3), ("u", 0.4, 1), ("v", 0.4, 1)]


def test_each_rejected_row_has_one_reason(spark, tmp_path):
    emoji = "\N{GRINNING FACE}"
    feed = make_feed_rows(
        ["[]", record(" "), record(emoji * 50), record(emoji * 50 + "x")]
    )
    rejected_df = quality.quarantine_bad_records(
        spark, write_tables(tmp_path, deal_feed=feed)
    )
    reasons = collect_sorted_rows(rejected_df, "arrival_no", "reason")
    assert reasons == [(1, "unreadable"), (2, "keyless"), (4, "over_wide")]
