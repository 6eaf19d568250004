from __future__ import annotations

import json
from datetime import date
from decimal import Decimal

import pytest

from tests.support import NOON, make_feed_rows, collect_sorted_rows, write_tables
from tidemark.entities import CONTACTS, DEALS, USERS, with_modules
from tidemark.operators.constraints import with_reject_reason
from tidemark.operators.projection import derive
from tidemark.operators.staging import create_control_table
from tidemark.plans.owners import owner_mapping
from tidemark.sources.inputs import Inputs
from tidemark.sources.requests import REQUEST_SCHEMA, resolve_requests

# All names and addresses here are synthetic test data.
ANN, BO, CY = (
    {"id": f"u{n}", "name": name} for n, name in enumerate(["Ann", "Bo", "Cy"], start=1)
)


def collect_derived_values(spark, records: list[dict], *columns: str) -> list:
    payloads_df = create_control_table(
        spark, enumerate(map(json.dumps, records)), "n int, payload_json string"
    )
    rows = derive(payloads_df, columns).orderBy("n").select(*columns).collect()
    return [row[0] if len(row) == 1 else tuple(row) for row in rows]


def test_record_id_normalization(spark):
    ids = [
        "a",
        " a ",
        "\ta\n",
        "\xa0a\N{IDEOGRAPHIC SPACE}",
        "A",
        0,
        42,
        "",
        "  ",
        None,
        True,
        1.5,
    ]
    keys = collect_derived_values(
        spark, [{"id": value} for value in ids] + [{}], "record_id"
    )
    assert keys == ["a", "a", "a", "a", "A", "0", "42", *[None] * 6]


def test_all_owner_fields_come_from_first_non_empty_object(spark):
    invalid_owners = [None, {}, "Ann", [ANN], json.dumps(ANN)]
    cases = [
        ({"Owner": ANN, "Contact_Owner": BO}, ("u1", "Ann")),
        *(
            ({"Owner": value, "Contact_Owner": BO}, ("u2", "Bo"))
            for value in invalid_owners
        ),
        ({"owner": ANN}, ("u3", "Cy")),
        ({"Owner": {"name": "Ann"}, "Contact_Owner": BO}, (None, "Ann")),
        ({"Owner": {"x": 1}, "Contact_Owner": BO}, (None, None)),
        ({"Owner": {"id": None}, "Contact_Owner": BO}, (None, None)),
        ({"Owner": {"id": 7}}, ("7", None)),
        ({"Owner": {"id": " u1 ", "name": ""}}, (" u1 ", "")),
    ]
    records = [{**fields, "Account_Owner": CY} for fields, _ in cases]
    assert collect_derived_values(spark, records, "owner_id", "owner_name") == [
        owner for _, owner in cases
    ]


def test_non_string_timestamp_parses_to_null(spark):
    assert collect_derived_values(
        spark, [{"Modified_Time": 20240310}], "modified_time_utc"
    ) == [None]


def test_user_name_falls_back_only_when_null_or_empty(spark):
    users = [{"full_name": name, "name": "Bo"} for name in ("Ann", "", None, " ")]
    names = collect_derived_values(spark, [*users, {"full_name": ""}], "full_name")
    assert names == ["Ann", "Bo", "Bo", " ", None]


def test_amounts_round_half_up_to_two_decimals(spark):
    amounts = [5, 2.345, -2.345, 1e-7, 999999999999.995, 1e12, -1e300, "5", True]
    expected = ["5", "2.35", "-2.35", "0", "1000000000000"]
    actual = collect_derived_values(
        spark, [{"Amount": amount} for amount in amounts], "amount"
    )
    assert actual == [*map(Decimal, expected), None, None, None, None]


def test_invalid_field_nulls_only_its_own_column(spark):
    records = [
        {
            "Seats": "07",
            "Closing_Date": "2024-02-29",
            "Tags": ["a", 1, "a"],
            "Email_Opt_Out": True,
        },
        {"Seats": -1, "Closing_Date": "2024-2-9", "Tags": "a", "Email_Opt_Out": "true"},
    ]
    assert collect_derived_values(
        spark, records, "seats", "closing_date", "tags", "email_opt_out"
    ) == [
        (7, date(2024, 2, 29), ["a", "a"], True),
        (None, None, None, None),
    ]


def test_length_limits_count_utf16_units_and_apply_only_to_entity_columns(
    spark, tmp_path
):
    emoji = "\N{GRINNING FACE}"
    contacts = [
        *(
            {"id": key}
            for key in ("a" * 100, "é" * 100, emoji * 50, "a" * 101, emoji * 51)
        ),
        {"id": "a", "status": "s" * 101},
        {"Owner": {"id": "u" * 101}},
    ]
    data_dir = write_tables(tmp_path, contact_feed=make_feed_rows(contacts))
    validated_df = with_reject_reason(Inputs(spark, data_dir).feed([CONTACTS, USERS]))
    reasons = [
        reason
        for _, reason in collect_sorted_rows(validated_df, "arrival_no", "reason")
    ]
    assert reasons == [None, None, None, "over_wide", "over_wide", None, "keyless"]


def test_resolve_requests_derives_force_full_flag(spark):
    true_body = '{"force_full": true}'
    false_body = '{"force_full": false}'
    cases = [
        ("timer", "true", true_body, False),
        ("http", "true", false_body, False),
        ("http", None, '{"force_full": "false"}', True),
        ("http", None, '{"force_full": [0]}', True),
        *(
            ("http", None, f'{{"force_full": {v}}}', False)
            for v in ("0", "0e3", '""', "[]", "{}")
        ),
        *(
            ("http", None, body, False)
            for body in (None, "force_full=true", f"[{true_body}]")
        ),
        ("adhoc", " YES\t", false_body, True),
        ("adhoc", "", true_body, False),
        ("adhoc", None, true_body, True),
        ("other", "1", true_body, False),
    ]
    requests = [(n, case[0], NOON, case[1], case[2]) for n, case in enumerate(cases)]
    resolved_df = resolve_requests(
        create_control_table(spark, requests, REQUEST_SCHEMA)
    )
    assert collect_sorted_rows(resolved_df, "run_id", "force_full") == [
        (n, case[3]) for n, case in enumerate(cases)
    ]


@pytest.mark.parametrize(
    "modules", [{"leads": "Leads"}, {"users": "Staff"}, {"deals": "Contacts"}]
)
def test_with_modules_rejects_invalid_mappings(modules):
    with pytest.raises(ValueError):
        with_modules([CONTACTS, DEALS], modules)
