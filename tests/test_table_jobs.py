"""Test deal and user upserts and reports on stored rows against hand-computed results."""

from __future__ import annotations

import pytest

from tests.support import (
    NOON,
    at,
    make_feed_rows,
    record,
    collect_sorted_rows,
    make_scheduled_runs,
    write_tables,
)
from tidemark.plans import AUDIT_TIME, marks, owners, upserts


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Input tables where run 2 has a deal key over the length limit and only deals have a watermark."""
    return write_tables(
        tmp_path_factory.mktemp("tables"),
        contacts_raw=[("c", "u1", "A. Lee", None, at("11:00"), "{}", NOON)],
        deals_raw=[
            ("d", "u1", "A. Lee", None, at("10:00"), "{}", NOON),
            ("e", "u2", "Bo", None, at("10:00:00.000001"), "{}", NOON),
            ("f", "u9", None, None, None, "{}", NOON),
        ],
        users_raw=[
            ("u1", "Ann Lee", None, None, "{}", NOON),
            ("u2", None, None, None, "{}", NOON),
        ],
        deal_feed=make_feed_rows(
            [record("d", "11:00"), record(" d ", "09:00"), record(7), "not JSON"],
            [record("e", "11:00"), record("x" * 101)],
        ),
        user_feed=make_feed_rows(
            [record("u1", full_name="", name="Ann")], [record("u3", name="Cy")]
        ),
        sync_state=[("deals", at("10:00"), NOON)],
        sync_runs=make_scheduled_runs(2),
    )


def test_upsert_deals(spark, data_dir):
    deals_df = upserts.upsert_deals(spark, data_dir)
    assert collect_sorted_rows(
        deals_df, "record_id", "owner_id", "modified_time_utc", "last_synced_at_utc"
    ) == [
        ("7", None, None, AUDIT_TIME),
        ("d", None, at("09:00"), AUDIT_TIME),
        ("e", "u2", at("10:00:00.000001"), NOON),
        ("f", "u9", None, NOON),
    ]


def test_upsert_users(spark, data_dir):
    users = collect_sorted_rows(
        upserts.upsert_users(spark, data_dir), "record_id", "full_name"
    )
    assert users == [("u1", "Ann"), ("u2", None), ("u3", "Cy")]


def test_read_checkpoint(spark, data_dir):
    assert collect_sorted_rows(marks.read_checkpoint(spark, data_dir)) == [
        ("contacts", None, 1, at("11:00"), 0),
        ("deals", at("10:00"), 3, at("10:00:00.000001"), 1),
    ]


def test_batch_counts(spark, data_dir):
    counts = [
        count for *_, count in collect_sorted_rows(marks.batch_counts(spark, data_dir))
    ]
    assert counts == [0, 0, 4, 2, 1, 1]


def test_owner_user_join(spark, data_dir):
    owner_matches = collect_sorted_rows(
        owners.owner_user_join(spark, data_dir), "owner_id", "is_known_user"
    )
    assert owner_matches == [("u1", True), ("u2", True), ("u9", False)]


def test_owner_name_fallback(spark, data_dir):
    assert collect_sorted_rows(owners.owner_name_fallback(spark, data_dir)) == [
        ("u1", "A. Lee", "Ann Lee", "user"),
        ("u2", "Bo", "Bo", "record"),
        ("u9", None, None, None),
    ]
