"""Test the jobs that inspect ingested data against hand-computed results."""

from __future__ import annotations

from datetime import datetime

import pytest

from tests.support import (
    NOON,
    at,
    make_feed_rows,
    record,
    make_response_row,
    collect_sorted_rows,
    make_stored_row,
    make_scheduled_runs,
    write_tables,
)
from tidemark.plans import marks, owners, payloads, quality, scans, upserts


@pytest.fixture(scope="module")
def deliveries(tmp_path_factory):
    """Write three contact batches: the second predates the first; the third has no timestamps."""
    first = [
        record("a", "10:00"),
        record("a", "10:00"),
        record("A", Owner={"id": ""}),
        "{",
        {},
    ]
    second = [
        record("A", "09:55", Title=7),
        record("b", "09:54:59", Owner={"id": "😀" * 50}),
    ]
    third = [record("c", Owner={"id": "😀" * 50 + "x"})]
    return write_tables(
        tmp_path_factory.mktemp("deliveries"),
        contact_feed=make_feed_rows(first, second, third),
        deal_feed=make_feed_rows([record("B")]),
        contacts_raw=[
            make_stored_row("a", Title=None, Modified_Time=""),
            make_stored_row("c "),
        ],
        sync_state=[("contacts", at("10:00:00.9"), NOON), ("leftover", None, NOON)],
        sync_runs=make_scheduled_runs(3),
    )


def test_check_constraints_measures_widths_in_utf16_units(spark, deliveries):
    violations = quality.check_constraints(spark, deliveries)
    assert collect_sorted_rows(
        violations, "run_id", "rule_name", "violations", "blocks_write"
    ) == [
        (1, "key_missing", 1, False),
        (1, "key_repeated", 1, False),
        (1, "unreadable", 1, False),
        (3, "owner_id_width", 1, True),
    ]


def test_batch_quality_report_counts_a_key_as_new_only_once(spark, deliveries):
    assert collect_sorted_rows(quality.batch_quality_report(spark, deliveries)) == [
        ("contacts", 1, 5, 2, 2, 1, 1, 2, 1),
        ("contacts", 2, 2, 0, 2, 1, 0, 1, 0),
        ("contacts", 3, 1, 0, 1, 1, 0, 0, 1),
        ("deals", 1, 1, 0, 1, 1, 0, 1, 1),
    ]


def test_key_case_collisions_are_scoped_per_entity(spark, deliveries):
    collisions = quality.key_case_collisions(spark, deliveries)
    assert collect_sorted_rows(
        collisions, "record_id", "folded_key", "spellings", "is_stored"
    ) == [
        ("A", "a", 2, False),
        ("a", "a", 2, True),
        ("c", "c", 2, False),
        ("c ", "c", 2, True),
    ]


def test_payload_schema_drift_treats_null_only_field_as_existing(spark, deliveries):
    drift = payloads.payload_schema_drift(spark, deliveries)
    assert collect_sorted_rows(
        drift, "field_name", "json_type", "drift", "first_run_id", "row_count"
    ) == [
        ("Owner", "object", "new_field", 1, 3),
        ("Title", "number", "new_type", 2, 1),
        ("id", "string", "new_field", 1, 1),
    ]


def test_scan_modified_since_truncates_lower_bound_to_seconds(spark, deliveries):
    actual = collect_sorted_rows(
        marks.scan_modified_since(spark, deliveries), "modified_since", "arrival_no"
    )
    assert actual == [
        (None, 1),
        *(("2024-03-10T09:55:00+00:00", n) for n in (1, 2, 3, 4, 5, 6, 8)),
    ]


def test_upsert_checkpoint_uses_last_timestamped_batch_even_if_watermark_regresses(
    spark, deliveries
):
    assert collect_sorted_rows(marks.upsert_checkpoint(spark, deliveries)) == [
        ("contacts", at("09:55"), datetime(2024, 3, 16)),
        ("leftover", None, NOON),
    ]


def test_flag_source_deletions_excludes_keys_that_reappear(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        deal_feed=make_feed_rows(
            [record("gone"), record("back")], [record("kept")], [record("back")]
        ),
        deals_raw=[make_stored_row("old"), make_stored_row("kept")],
        sync_runs=[(1, "timer", NOON, None, None), (2, "adhoc", NOON, "y", None)],
    )
    deletions = upserts.flag_source_deletions(spark, data_dir)
    assert collect_sorted_rows(
        deletions, "record_id", "full_run_id", "last_seen_run_id", "is_stored"
    ) == [
        ("gone", 2, 1, False),
        ("old", 2, None, True),
    ]


def test_owner_as_of_fetch_ignores_later_profiles(spark, tmp_path):
    def make_timestamped_feed(*rows):
        feed = make_feed_rows([payload for _, payload in rows])
        return [
            (arrival_no, run_id, at(time), text)
            for (arrival_no, run_id, _, text), (time, _) in zip(feed, rows)
        ]

    matched = record("a", Owner={"id": "u"})
    unmatched = record("b", Owner={"id": "v"})
    profiles = [("10:00", "tied"), ("10:00", "known"), ("10:01", "later")]
    data_dir = write_tables(
        tmp_path,
        contact_feed=make_timestamped_feed(
            ("09:59", matched), ("10:00", matched), ("10:00", unmatched)
        ),
        user_feed=make_timestamped_feed(
            *((time, record("u", full_name=name)) for time, name in profiles)
        ),
        users_raw=[("u", "stored", None, None, "{}", NOON)],
    )
    result_df = owners.owner_as_of_fetch(spark, data_dir)
    assert collect_sorted_rows(
        result_df, "arrival_no", "profile_source", "owner_full_name"
    ) == [
        (1, "stored", "stored"),
        (2, "feed", "known"),
        (3, "none", None),
    ]


def test_fetch_retry_stats_deduplicates_responses(spark, tmp_path):
    exhausted = [
        make_response_row(1, None, status=None),
        make_response_row(2, "", status=429),
        make_response_row(3, "", status=503),
    ]
    recovered = [
        make_response_row(4, "", page_no=2, status=500),
        *[make_response_row(5, "é", page_no=2)] * 2,
    ]
    stats = scans.fetch_retry_stats(
        spark, write_tables(tmp_path, api_pages=exhausted + recovered)
    )
    assert collect_sorted_rows(stats) == [(1, "Contacts", 5, 2, 3, 1, 2, 1, 2)]
