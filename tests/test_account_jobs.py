"""Test the account overview against hand-computed results."""

from __future__ import annotations

import json
from decimal import Decimal

from tests.support import NOON, at, collect_sorted_rows, write_tables
from tidemark.plans.accounts import account_overview
from tidemark.sinks.tables import read_published


def linked(
    key: str, account_id, account_name=None, modified: str | None = None, **fields
) -> tuple:
    payload = json.dumps(
        {"Account_Name": {"id": account_id, "name": account_name}, **fields}
    )
    return (key, None, None, None, modified and at(modified), payload, NOON)


def test_account_overview(spark, tmp_path, folder):
    contacts = [
        linked("1", "a", "Ancient", "08:00"),
        linked("2", " a ", "Zeta", "10:00"),
        linked("3", "a", "", "11:00"),
        linked("4", "a", "Absent time"),
        linked("5", "A"),
        linked("6", " ", "No link"),
        ("7", None, None, None, None, "not JSON", NOON),
    ]
    deals = [
        linked("1", "a", "Beta ", "10:00", Stage="CLOSED Won", Amount=10.005),
        linked("2", "a", Stage="Closed Won", Amount=-3),
        linked("3", "a", Stage="closed lost", Amount=99),
        linked("4", "a", Amount="5"),
        linked("5", 7, 42, Stage="Proposal", Amount=0),
    ]
    data_dir = write_tables(tmp_path, contacts_raw=contacts, deals_raw=deals)
    expected = [
        ("7", "42", 0, 1, 0, 0, Decimal(0), None),
        ("A", None, 1, 0, 0, 0, None, None),
        ("a", "Beta ", 4, 1, 2, 1, None, Decimal("7.01")),
    ]
    assert (
        collect_sorted_rows(account_overview(spark, data_dir, out_dir=folder.path))
        == expected
    )
    assert collect_sorted_rows(read_published(folder / "accounts")) == expected
