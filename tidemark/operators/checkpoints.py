"""High-water marks for incremental loads: each run's lower bound and the watermark it writes.

A watermark here is an extraction cursor, not a streaming event-time watermark. It is the latest
modified time fetched by the last run, so it can move backwards or jump into the future.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from datetime import datetime
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, lit

from tidemark.entities import BATCH_KEY, OWNED_ENTITIES, Entity
from tidemark.functions.times import (
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    floor_time,
    from_micros,
    to_micros,
)
from tidemark.operators.batches import WIDTH_VIOLATION_MESSAGE, modified_time_or_null
from tidemark.operators.staging import collect_control_rows, create_control_table

# How far before the watermark a run starts reading, to pick up late-arriving changes.
LOOKBACK_MINUTES = 5

OK, ERROR, SKIPPED = "ok", "error", "skipped"

_STEP_SCHEMA = (
    "run_id bigint, trigger_name string, started_at timestamp_ntz, force_full boolean, "
    "entity_name string, module_api_name string, status string, cause string, "
    "mark_used bigint, mark_written bigint"
)


def overlap_start(watermark: Column, lookback_minutes: int) -> Column:
    """Return the watermark minus the lookback, or null if there is no watermark."""
    return from_micros(to_micros(watermark) - lookback_minutes * MICROS_PER_MINUTE)


def fetch_bound(watermark: Column, lookback_minutes: int) -> Column:
    """Return :func:`overlap_start` floored to whole seconds, matching the API's precision."""
    return floor_time(overlap_start(watermark, lookback_minutes), MICROS_PER_SECOND)


def is_fetched(modified_at: Column, lower_bound: Column) -> Column:
    """Check whether the modified time is at or after the lower bound. True if either is null."""
    return coalesce(modified_at >= lower_bound, lit(True))


def get_entity_watermarks(state: DataFrame) -> DataFrame:
    """Return ``entity_name`` and ``mark_utc``, with at most one row per incremental entity."""
    incremental_state = state.where(
        col("entity_name").isin([entity.name for entity in OWNED_ENTITIES])
    )
    return incremental_state.select(
        "entity_name", col("last_modified_time_utc").alias("mark_utc")
    )


def with_watermark(df: DataFrame, state: DataFrame) -> DataFrame:
    """Add each entity's watermark as ``mark_utc``; null if its checkpoint is missing or null."""
    return df.join(broadcast(get_entity_watermarks(state)), "entity_name", "left")


def filter_since_watermark(
    records: DataFrame, state: DataFrame, lookback_minutes: int
) -> DataFrame:
    """Filter records by their entity's checkpointed lower bound, added as ``bound_utc``."""
    lower_bound = fetch_bound(col("mark_utc"), lookback_minutes).alias("bound_utc")
    entity_bounds = get_entity_watermarks(state).select("entity_name", lower_bound)
    with_bounds = records.join(broadcast(entity_bounds), "entity_name", "left")
    return with_bounds.where(
        is_fetched(modified_time_or_null(records), col("bound_utc"))
    )


def compute_batch_watermarks(records: DataFrame) -> DataFrame:
    """Compute ``row_count`` and ``batch_mark_utc`` per batch, including null and duplicate keys."""
    return records.groupBy(*BATCH_KEY).agg(
        count("*").alias("row_count"),
        F.max("modified_time_utc").alias("batch_mark_utc"),
    )


def build_checkpoint_table(
    spark: SparkSession, watermarks: Iterable[tuple[str, int, datetime]]
) -> DataFrame:
    """Build checkpoint rows from (entity name, watermark in microseconds, audit time) tuples."""
    df = create_control_table(
        spark, watermarks, "entity_name string, micros bigint, written timestamp_ntz"
    )
    return df.select(
        "entity_name",
        from_micros(col("micros")).alias("last_modified_time_utc"),
        col("written").alias("updated_at_utc"),
    )


class SyncStep(NamedTuple):
    """The outcome of syncing one entity in one run. Watermarks are in epoch microseconds.

    ``mark_used`` is the watermark that sets the lower bound, or None for a full load.
    """

    run_id: int
    trigger_name: str
    started_at: datetime
    force_full: bool
    entity_name: str
    module_api_name: str
    status: str = OK
    cause: str | None = None
    mark_used: int | None = None
    mark_written: int | None = None


class RunHistory(NamedTuple):
    """Ordered runs with their batch summaries and initial watermarks.

    Each run's lower bound depends on the previous run, so runs must be resolved sequentially. This
    needs only one summary per batch and no records. Resolving the bounds up front allows any number
    of runs to be applied to the records in a single pass.
    """

    runs: list[Row]
    batches: Mapping[tuple[str, int], dict]
    marks: Mapping[str, int | None]

    @classmethod
    def gather(
        cls, runs: DataFrame, summaries: DataFrame, state: DataFrame
    ) -> RunHistory:
        """Collect the three control tables. Summaries without fault columns never fail a run."""
        return cls.planned(runs, state).with_batches(summaries)

    @classmethod
    def planned(cls, runs: DataFrame, state: DataFrame) -> RunHistory:
        """Collect the runs and watermarks, which are known before any record is read."""
        watermarks = get_entity_watermarks(state).select(
            "entity_name", to_micros(col("mark_utc"))
        )
        sorted_runs = sorted(collect_control_rows(runs), key=lambda run: run.run_id)
        return cls(sorted_runs, {}, dict(collect_control_rows(watermarks)))

    def with_batches(self, summaries: DataFrame) -> RunHistory:
        """Return a copy with the batch summaries collected to the driver."""
        batches = collect_control_rows(summaries)
        return self._replace(
            batches={(b.entity_name, b.run_id): b.asDict() for b in batches}
        )

    def within_reach(self, records: DataFrame, lookback_minutes: int) -> DataFrame:
        """Prune records that are too old to be fetched, regardless of batch contents.

        Before the first forced full load, each run can move a watermark back by at most the
        lookback plus one second.
        """
        incremental_runs = list(takewhile(lambda run: not run.force_full, self.runs))
        max_lookback = len(incremental_runs) * (
            max(lookback_minutes, 0) * MICROS_PER_MINUTE + MICROS_PER_SECOND
        )
        is_too_old = lit(False)
        for entity_name, watermark in self.marks.items():
            if incremental_runs and watermark is not None:
                is_bounded = (col("entity_name") == entity_name) & (
                    col("run_id") <= incremental_runs[-1].run_id
                )
                is_too_old |= is_bounded & (
                    to_micros(modified_time_or_null(records)) < watermark - max_lookback
                )
        return records.where(~is_too_old.eqNullSafe(True))

    def before_faults(
        self, records: DataFrame, faults: DataFrame, entities: Sequence[Entity]
    ) -> DataFrame:
        """Drop batches that have a fault, along with the later batches skipped in the same run.

        Their records cannot affect any outcome. The predicate uses only run and entity, so it is
        pushed down ahead of page parsing. ``faults`` has at most one row per batch.
        """
        failed_batches = collect_control_rows(faults)
        run_ids = {run.run_id for run in self.runs}
        failed_run_ids = set()
        should_process = lit(False)
        for entity in entities:
            failed_run_ids |= {
                batch.run_id
                for batch in failed_batches
                if batch.entity_name == entity.name
            }
            if run_ids <= failed_run_ids:
                break
            is_run_active = ~col("run_id").isin(sorted(failed_run_ids))
            should_process |= (col("entity_name") == entity.name) & is_run_active
        return records.where(should_process)

    def play(
        self, entities: Sequence[Entity], lookback_minutes: int
    ) -> Iterator[SyncStep]:
        """Yield one step per run and entity. If an entity fails, the rest of its run is skipped."""
        watermarks = dict(self.marks)
        for run in self.runs:
            failed_entity = None
            for entity in entities:
                step = SyncStep(
                    **run.asDict(),
                    entity_name=entity.name,
                    module_api_name=entity.module,
                )
                if failed_entity:
                    yield step._replace(status=SKIPPED, cause=f"{failed_entity} failed")
                    continue
                watermark = None if run.force_full else watermarks.get(entity.name)
                step = self._decide(step, watermark, lookback_minutes)
                if step.status == ERROR:
                    failed_entity = entity.name
                if step.mark_written is not None:
                    watermarks[entity.name] = step.mark_written
                yield step

    def _decide(
        self, step: SyncStep, watermark: int | None, lookback_minutes: int
    ) -> SyncStep:
        batch = self.batches.get((step.entity_name, step.run_id), {})
        lower_bound = (
            None
            if watermark is None
            else (watermark - lookback_minutes * MICROS_PER_MINUTE)
            // MICROS_PER_SECOND
            * MICROS_PER_SECOND
        )

        def apply_lower_bound(micros: int | None) -> int | None:
            return (
                None
                if micros is None or (lower_bound is not None and micros < lower_bound)
                else micros
            )

        if batch.get("fault"):
            return step._replace(status=ERROR, cause=batch["fault"])
        if apply_lower_bound(batch.get("over_wide_micros")) is not None:
            return step._replace(status=ERROR, cause=WIDTH_VIOLATION_MESSAGE)
        return step._replace(
            mark_used=watermark,
            mark_written=apply_lower_bound(batch.get("latest_micros")),
        )


def build_step_table(
    spark: SparkSession, steps: Iterable[SyncStep], lookback_minutes: int
) -> DataFrame:
    """Build a step control table with ``mark_used_utc``, ``bound_utc`` and ``mark_written_utc``."""
    watermark_used = from_micros(col("mark_used"))
    timestamp_columns = {
        "mark_used_utc": watermark_used,
        "bound_utc": fetch_bound(watermark_used, lookback_minutes),
        "mark_written_utc": from_micros(col("mark_written")),
    }
    df = create_control_table(spark, steps, _STEP_SCHEMA)
    return df.withColumns(timestamp_columns).drop("mark_used", "mark_written")
