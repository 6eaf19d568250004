"""A target wrapper that rejects selected writes to simulate an outage or freeze an entity."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from tidemark.entities import Entity
from tidemark.operators.staging import collect_control_rows
from tidemark.sinks.target import Target


class RestrictedTarget:
    """Rejects row or checkpoint writes for the given entities and delegates all other calls.

    As with a revoked database grant, callers only discover the restriction when a write fails.
    """

    def __init__(
        self, target: Target, rows: Collection[str] = (), marks: Collection[str] = ()
    ):
        self._target = target
        self._refused_rows = rows
        self._refused_marks = marks

    def __getattr__(self, name: str):
        return getattr(self._target, name)

    def upsert(self, entity: Entity, rows: DataFrame) -> None:
        """Upsert the rows, or raise ``PermissionError`` if the entity's table is read-only."""
        if entity.name in self._refused_rows:
            raise PermissionError(f"The table {entity.table} is read-only")
        self._target.upsert(entity, rows)

    def write_marks(self, marks: DataFrame, runs: DataFrame | None = None) -> None:
        """Write the checkpoints. If any is read-only, write none and raise ``PermissionError``."""
        for (name,) in collect_control_rows(marks.select("entity_name")):
            if name in self._refused_marks:
                raise PermissionError(f"The checkpoint of {name} is read-only")
        self._target.write_marks(marks, runs)
