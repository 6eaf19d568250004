"""Streaming state persisted across micro-batches, with idempotent updates for safe retries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, zeroifnull

from tidemark.folders import Folder
from tidemark.operators.merge import prune_target, with_stored_row
from tidemark.operators.staging import cached
from tidemark.sinks.tables import BatchLog, KeyedTable


def append_unseen_rows(
    log: BatchLog, rows: DataFrame, keys: Sequence[str], batch_id: int
) -> DataFrame:
    """Deduplicate the rows against earlier batches, then append and return the new ones.

    Expects one row per key. The log is the only state, and only its key columns are read.
    Key comparison is null-safe.
    """
    join_key = struct(*keys).alias("key")
    incoming = rows.select("*", join_key)
    seen_keys = log.read(before=batch_id).select(join_key)
    return log.append(
        batch_id,
        incoming.join(prune_target(seen_keys, incoming, ["key"]), "key", "left_anti"),
    )


class CounterTable:
    """A table of running totals by key. Each row stores the last ``batch_id`` applied to it."""

    def __init__(self, folder: Folder, schema: str, keys: Sequence[str]):
        self._table = KeyedTable(folder, f"{schema}, batch_id bigint", keys)
        self._sums = [name for name in self._table.columns[:-1] if name not in keys]

    def add(self, deltas: DataFrame, batch_id: int) -> None:
        """Add a micro-batch's deltas to the totals unless already applied. Nulls count as zero."""
        table, stored = self._table, col("stored")
        batch_totals = deltas.groupBy(*table.keys).agg(
            *(F.sum(n).alias(n) for n in self._sums)
        )
        joined = with_stored_row(
            batch_totals, table.read(), table.keys, [*self._sums, "batch_id"]
        )
        new_totals = {
            name: zeroifnull(name) + zeroifnull(stored[name]) for name in self._sums
        }
        unapplied = joined.where(stored.isNull() | (stored.batch_id < batch_id))
        with cached(
            unapplied.withColumns(new_totals | {"batch_id": lit(batch_id).cast("long")})
        ) as changes:
            if changes.count():
                table.upsert(changes)
                table.expire_own_versions()

    def read(self) -> DataFrame:
        """Return the current totals."""
        return self._table.read().drop("batch_id")
