"""Sync one run at a time so that every request gets a result, even if a target write fails.

:meth:`SyncJob.run` processes many runs in one pass, commits their watermarks together and raises
if a write fails. An *attempt* executes a single run and commits in the smallest safe steps: an
entity's rows, then its watermark, then the next entity. A failure stops the attempt without
rolling back earlier commits.
"""

from __future__ import annotations

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import bool_and, col, lit

from tidemark.entities import Entity
from tidemark.folders import Folder
from tidemark.operators.batches import WIDTH_VIOLATION_MESSAGE
from tidemark.operators.checkpoints import ERROR, OK, SKIPPED, with_watermark
from tidemark.operators.staging import (
    collect_control_rows,
    create_control_table,
    materialise_control_table,
)
from tidemark.session import run_concurrently
from tidemark.sinks.tables import BatchLog
from tidemark.sinks.target import Target
from tidemark.sources.requests import resolve_requests
from tidemark.sync import Changes, SyncJob, describe

log = logging.getLogger(__name__)

_ATTEMPT_SCHEMA = (
    "run_id bigint, attempt int, force_full boolean, entity_name string, table_rows bigint, "
    "status string, rows_upserted bigint, cause string, message string"
)


class EntityResult(NamedTuple):
    """The result of a sync attempt for one entity.

    On success, ``rows_upserted`` counts all fetched records, including duplicates and records with
    no key. On error, ``cause`` is broken_extract, over_wide, data_write or mark_write.
    """

    status: str
    rows_upserted: int | None = None
    cause: str | None = None
    message: str | None = None


class AttemptRunner:
    """Runs or retries sync requests by ID and logs every attempt in ``folder``.

    The log is stored separately from the target because the target itself may fail. A new instance
    on the same folder resumes from the log. An interrupted attempt is not logged and is safe to
    retry.
    """

    def __init__(self, requests: DataFrame, folder: Folder):
        self._runs = materialise_control_table(resolve_requests(requests))
        self._log = BatchLog(folder, f"{_ATTEMPT_SCHEMA}, mark_utc timestamp_ntz")
        self.run_ids = sorted(run.run_id for run in self._runs.collect())

        attempts_df = (
            self.report()
            .groupBy("run_id", "attempt")
            .agg(bool_and(col("status") == OK))
        )
        self._results: dict[int, list[bool]] = {}
        for run_id, _, succeeded in sorted(collect_control_rows(attempts_df)):
            self._results.setdefault(run_id, []).append(succeeded)

    def results(self, run_id: int) -> list[bool]:
        """Return a success flag for each logged attempt of a run, oldest first."""
        return list(self._results.get(run_id, []))

    def make(
        self, job: SyncJob, run_id: int, force_full: bool = False
    ) -> dict[Entity, EntityResult]:
        """Execute or retry a run, re-reading the source, tables and watermarks.

        Run a full sync with no time filter if ``force_full`` is set here or on the request.
        """
        if run_id not in self.run_ids:
            raise ValueError(f"There is no request with the id {run_id}")
        run_df = self._runs.where(col("run_id") == run_id)
        run_df = run_df.withColumn("force_full", col("force_full") | lit(force_full))
        with job.prepare(run_df) as changes:
            entity_results = _commit_in_order(changes)
        self._record(run_df.first(), entity_results, job.target)
        return entity_results

    def report(self) -> DataFrame:
        """Return one row per run, ``attempt`` (1-based) and entity, with :class:`EntityResult` fields.

        ``table_rows`` and ``mark_utc`` are read back from the target after each attempt, so they
        reflect only committed writes.
        """
        return self._log.read()

    def _record(
        self, run: Row, entity_results: dict[Entity, EntityResult], target: Target
    ) -> None:
        row_counts = run_concurrently(
            target.spark, [partial(target.row_count, e) for e in entity_results]
        )
        attempt_history = self._results.setdefault(run.run_id, [])
        attempt = (run.run_id, len(attempt_history) + 1, run.force_full)
        rows = [
            (*attempt, e.name, count, *entity_results[e])
            for e, count in zip(entity_results, row_counts)
        ]
        attempt_df = with_watermark(
            create_control_table(target.spark, rows, _ATTEMPT_SCHEMA), target.marks()
        )
        self._log.append(sum(map(len, self._results.values())), attempt_df.coalesce(1))
        attempt_history.append(
            all(result.status == OK for result in entity_results.values())
        )


def _commit_in_order(changes: Changes) -> dict[Entity, EntityResult]:
    """Commit one run's entities in order, stopping at the first failure."""
    planned_runs = {
        planned_run.entity_name: planned_run for planned_run in changes.runs.collect()
    }
    entity_results = dict.fromkeys(changes.entities, EntityResult(SKIPPED))
    for entity in changes.entities:
        entity_results[entity] = _commit(changes, entity, planned_runs[entity.name])
        if entity_results[entity].status == ERROR:
            break
    return entity_results


def _commit(changes: Changes, entity: Entity, planned_run: Row) -> EntityResult:
    if planned_run.status == ERROR:
        cause = (
            "over_wide"
            if planned_run.cause == WIDTH_VIOLATION_MESSAGE
            else "broken_extract"
        )
        return EntityResult(ERROR, cause=cause, message=planned_run.cause)
    write_steps = [
        ("data_write", changes.write_data, entity in changes.rows),
        (
            "mark_write",
            changes.write_mark,
            planned_run.last_modified_written_utc is not None,
        ),
    ]
    for cause, write, should_write in write_steps:
        try:
            if should_write:
                write(entity)
        except Exception as error:
            log.warning(
                "Run %d failed on %s: %s",
                planned_run.run_id,
                entity.name,
                describe(error),
            )
            return EntityResult(ERROR, cause=cause, message=describe(error))
    return EntityResult(OK, planned_run.rows_upserted)
