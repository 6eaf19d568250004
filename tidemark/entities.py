"""Definitions and table schemas for the synced entities: contacts, deals and users."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

# Composite keys: record IDs and run IDs only identify a record or batch within an entity.
RECORD_KEY = ["entity_name", "record_id"]
BATCH_KEY = ["entity_name", "run_id"]

# Maximum length of each string column, in UTF-16 code units.
MAX_COLUMN_LENGTHS = {
    "record_id": 100,
    "owner_id": 100,
    "owner_name": 255,
    "full_name": 255,
    "email": 320,
    "status": 100,
    "entity_name": 50,
}

RECORD_COLUMNS = (
    "record_id",
    "owner_id",
    "owner_name",
    "created_time_utc",
    "modified_time_utc",
)
USER_COLUMNS = ("record_id", "full_name", "email", "status")

SYNC_STATE = "sync_state"
SYNC_STATE_SCHEMA = "entity_name string, last_modified_time_utc timestamp_ntz, updated_at_utc timestamp_ntz"


@dataclass(frozen=True)
class Entity:
    """A synced record type with its API module, feed, target table and typed columns.

    Incremental entities are loaded from their last checkpoint; the others get a full load.
    """

    name: str
    module: str
    feed: str
    table: str
    typed_columns: tuple[str, ...]
    incremental: bool

    @property
    def columns(self) -> list[str]:
        """All columns of the entity's table, in order."""
        return [*self.typed_columns, "payload_json", "last_synced_at_utc"]

    @property
    def schema(self) -> str:
        """The table's DDL schema: ``timestamp_ntz`` for UTC timestamps, otherwise ``string``."""
        return ", ".join(
            f"{name} {'timestamp_ntz' if name.endswith('_utc') else 'string'}"
            for name in self.columns
        )


CONTACTS = Entity(
    "contacts", "Contacts", "contact_feed", "contacts_raw", RECORD_COLUMNS, True
)
DEALS = Entity("deals", "Deals", "deal_feed", "deals_raw", RECORD_COLUMNS, True)
USERS = Entity("users", "users", "user_feed", "users_raw", USER_COLUMNS, False)

# Both tuples are listed in sync order.
OWNED_ENTITIES = (CONTACTS, DEALS)
ALL_ENTITIES = (CONTACTS, DEALS, USERS)


def with_modules(
    entities: Iterable[Entity], overrides: Mapping[str, str]
) -> tuple[Entity, ...]:
    """Return the entities with API module overrides applied, given as ``{entity name: module}``.

    Tables and checkpoints are keyed by entity name, so renaming a module does not affect them.
    """
    updated = tuple(
        replace(e, module=overrides.get(e.name, e.module)) for e in entities
    )
    unknown = set(overrides) - {entity.name for entity in OWNED_ENTITIES}
    if unknown:
        raise ValueError(
            f"Only contacts and deals have a choice of module, not {sorted(unknown)}"
        )
    if len({entity.module for entity in updated}) < len(updated):
        raise ValueError("Each entity needs a module of its own")
    return updated
