"""Tests for jobs that each apply a single record-parsing rule, against hand-computed results."""

from __future__ import annotations

import pytest

from tests.support import (
    NOON,
    at,
    make_feed_rows,
    page,
    record,
    make_response_row,
    collect_sorted_rows,
    write_tables,
)
from tidemark.plans import marks, projections, scans

# Synthetic test users.
USERS = [
    record("u", full_name="", name="Uma"),
    record("v", full_name=" ", name="Val"),
    record(""),
]


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    contacts = [
        record(
            " a ",
            "10:00:00.5",
            Owner={},
            Contact_Owner={"id": 7},
            Created_Time="2024-02-30",
        ),
        record(
            12, Owner={"x": 1}, Account_Owner={"id": "o"}, Created_Time="10-3-2024 9:05"
        ),
        record(1.5, Created_Time=" ", Modified_Time="10-3-2024 9:05"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("rules"),
        contact_feed=make_feed_rows(contacts),
        user_feed=make_feed_rows(USERS),
        api_pages=[make_response_row(1, page(USERS, array="users"), module="users")],
        deals_raw=[("d", None, None, None, at("10:00:00.5"), "{}", NOON)],
    )


def test_valid_keys_are_stripped_strings_and_integers(spark, tables):
    keys = collect_sorted_rows(
        projections.valid_keys(spark, tables), "source_id", "record_id"
    )
    assert keys == [(" a ", "a"), ("12", "12"), ("u", "u"), ("v", "v")]


def test_resolve_owner_uses_first_non_empty_object(spark, tables):
    owners_df = projections.resolve_owner(spark, tables)
    assert collect_sorted_rows(owners_df, "owner_field", "owner_id") == [
        ("Contact_Owner", "7"),
        ("Owner", None),
    ]


def test_user_name_fallback_replaces_empty_but_not_whitespace_name(spark, tables):
    names = collect_sorted_rows(
        projections.user_name_fallback(spark, tables), "full_name", "name_field"
    )
    assert names == [(" ", "full_name"), ("Uma", "name")]


def test_user_without_key_is_scanned_but_not_projected(spark, tables):
    assert collect_sorted_rows(scans.scan_user_pages(spark, tables), "record_id") == [
        (None,),
        ("u",),
        ("v",),
    ]
    assert collect_sorted_rows(
        projections.project_users(spark, tables), "record_id"
    ) == [("u",), ("v",)]


def test_iso_and_day_first_jobs_parse_their_timestamp_formats(spark, tables):
    iso_job = projections.iso_to_utc
    day_first_job = projections.day_first_to_utc
    assert collect_sorted_rows(iso_job(spark, tables), "time_utc") == [
        (None,),
        (at("10:00:00.5"),),
    ]
    assert (
        collect_sorted_rows(day_first_job(spark, tables), "time_utc")
        == [(at("09:05"),)] * 2
    )


def test_parse_record_times_counts_occurrences_across_both_fields(spark, tables):
    format_counts = collect_sorted_rows(
        projections.parse_record_times(spark, tables), "spelling", "occurrences"
    )
    assert format_counts == [("blank", 1), ("day_first", 2), ("invalid", 1), ("iso", 1)]


def test_format_times_keeps_fractional_seconds_only_for_reports(spark, tables):
    formatted_times = collect_sorted_rows(
        projections.format_times(spark, tables), "report_text", "request_text"
    )
    assert formatted_times == [
        ("2024-03-10T10:00:00.500000", "2024-03-10T10:00:00+00:00")
    ]


def test_lookback_bound_truncates_request_timestamp_to_seconds(spark, tables):
    bounds_df = marks.lookback_bound(spark, tables, lookback_minutes=30)
    assert collect_sorted_rows(bounds_df, "next_from_utc", "next_modified_since") == [
        (at("09:30:00.5"), "2024-03-10T09:30:00+00:00")
    ]
