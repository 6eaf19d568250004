"""Parse raw JSON records into typed columns."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when

from tidemark.entities import Entity
from tidemark.functions import json_values as J
from tidemark.functions import records as R
from tidemark.functions.times import parse_date


class _ColumnRule(NamedTuple):
    fields: tuple[str, ...]
    derive: Callable[[Column], Column]


def _field_rule(name: str, parser: Callable[[Column], Column] = J.text) -> _ColumnRule:
    return _ColumnRule((name,), lambda record: parser(record[name]))


# Maps each derivable column to its source fields in the payload and its parser.
_COLUMN_RULES = {
    "record_id": _ColumnRule(("id",), R.key),
    # Contacts and deals
    "owner_id": _ColumnRule(R.OWNER_FIELDS, R.owner_id),
    "owner_name": _ColumnRule(R.OWNER_FIELDS, R.owner_name),
    "created_time_utc": _ColumnRule(("Created_Time",), R.created_time),
    "modified_time_utc": _ColumnRule(("Modified_Time",), R.modified_time),
    "lead_source": _field_rule("Lead_Source"),
    "account_id": _field_rule("Account_Name", J.link),
    "account_name": _field_rule(
        "Account_Name", lambda value: J.text(J.member(value, "name"))
    ),
    # Contacts
    "first_name": _field_rule("First_Name"),
    "last_name": _field_rule("Last_Name"),
    "contact_email": _field_rule("Email"),
    "phone": _field_rule("Phone"),
    "title": _field_rule("Title"),
    "mailing_city": _field_rule("Mailing_City"),
    "email_opt_out": _field_rule("Email_Opt_Out", J.boolean),
    "tags": _ColumnRule(("Tags",), R.tags),
    "match_name": _ColumnRule(("First_Name", "Last_Name"), R.match_name),
    "match_email": _ColumnRule(("Email",), R.match_email),
    "match_phone": _ColumnRule(("Phone",), R.match_phone),
    # Deals
    "deal_name": _field_rule("Deal_Name"),
    "deal_type": _field_rule("Type"),
    "stage": _ColumnRule(("Stage",), R.stage),
    "amount": _ColumnRule(("Amount",), R.amount),
    "seats": _ColumnRule(("Seats",), R.seats),
    "closing_date": _field_rule(
        "Closing_Date", lambda value: parse_date(J.string(value))
    ),
    "contact_id": _field_rule("Contact_Name", J.link),
    # Users
    "full_name": _ColumnRule(("full_name", "name"), R.user_name),
    "email": _field_rule("email"),
    "status": _field_rule("status"),
    "manager_id": _field_rule("Reporting_To", J.link),
}


@cache
def _derive_column(name: str) -> Column:
    return _COLUMN_RULES[name].derive(col("record")).alias(name)


def derive(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Derive the given columns and ``is_readable`` from ``payload_json`` without dropping rows.

    Each payload is parsed once, for only the required fields, and each column is evaluated once.
    """
    fields = [field for name in columns for field in _COLUMN_RULES[name].fields]
    parsed = R.with_parsed_record(df, fields)
    derived = struct(
        col("record").isNotNull().alias("is_readable"), *map(_derive_column, columns)
    )
    return J.with_column_evaluated_once(parsed, "record", derived).select(
        *df.columns, "record.*"
    )


def typed_columns(entities: Sequence[Entity]) -> list[str]:
    """Return the distinct payload-derived columns across the given entities."""
    return list(
        dict.fromkeys(name for entity in entities for name in entity.typed_columns)
    )


def project(
    df: DataFrame, entities: Sequence[Entity], columns: Sequence[str] | None = None
) -> DataFrame:
    """Derive the entities' typed columns, or only the subset given in ``columns``.

    When entities have different schemas, ``entity_name`` identifies each row's entity, and columns
    outside that entity's schema are set to null.
    """
    columns = columns or typed_columns(entities)
    entities_by_column = {
        name: [e.name for e in entities if name in e.typed_columns] for name in columns
    }
    masked_columns = {
        name: when(col("entity_name").isin(entity_names), col(name))
        for name, entity_names in entities_by_column.items()
        if len(entity_names) < len(entities)
    }
    return derive(df, columns).withColumns(masked_columns)


def drop_null_keys(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``record_id``, since they cannot be stored."""
    return df.where(col("record_id").isNotNull())


def filter_entity(df: DataFrame, entity: Entity) -> DataFrame:
    """Return the rows for the given entity."""
    return df.where(col("entity_name") == entity.name)
