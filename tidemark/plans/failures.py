"""Jobs that process sync requests one at a time and report on failures and recovery."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tidemark.attempts import AttemptRunner
from tidemark.entities import ALL_ENTITIES, CONTACTS, DEALS, SYNC_STATE, USERS, Entity
from tidemark.folders import resolve_output_folder
from tidemark.operators.checkpoints import ERROR, LOOKBACK_MINUTES, OK
from tidemark.sinks.restricted import RestrictedTarget
from tidemark.sinks.tables import MAX_OVERLAY_FRACTION
from tidemark.sinks.warehouse import Warehouse
from tidemark.sources.deliveries import FeedSource, PageSource
from tidemark.sources.inputs import Inputs
from tidemark.sources.pages import get_earliest_replies
from tidemark.sync import SyncJob

ATTEMPT_LOG = "sync_attempts"

# Every attempt writes new table versions. Retain the previous one for readers still using it.
_RETAINED_VERSIONS = 2


def _init_warehouse(
    inputs: Inputs, out_dir: str | None, buckets: int | None
) -> tuple[Warehouse, AttemptRunner]:
    """Return a warehouse seeded from the stored tables and a runner with its prior attempts."""
    folder = resolve_output_folder(inputs.spark, out_dir)
    warehouse = Warehouse.starting_from(
        inputs,
        [*(entity.table for entity in ALL_ENTITIES), SYNC_STATE],
        folder,
        overlay_share=MAX_OVERLAY_FRACTION,
        buckets=buckets,
        keep_versions=_RETAINED_VERSIONS,
    )
    return warehouse, AttemptRunner(inputs.table("sync_runs"), folder / ATTEMPT_LOG)


def sync_rerun(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    force_full: bool = True,
    lookback_minutes: int = LOOKBACK_MINUTES,
    buckets: int | None = None,
) -> DataFrame:
    """Sync each request from the first response per page, retrying with all responses on failure.

    ``force_full`` applies to the retry. Returns one row per run, attempt and entity, with the
    resulting row count and watermark; the ``sync_attempts`` table also records each failure's
    cause. Rerunning with the same ``out_dir`` executes only the pending attempts.
    """
    inputs = Inputs(spark, data_dir)
    warehouse, runner = _init_warehouse(inputs, out_dir, buckets)
    responses = inputs.table("api_pages")
    initial_job, retry_job = (
        SyncJob(
            PageSource(pages),
            warehouse,
            ALL_ENTITIES,
            lookback_minutes,
            create_tables=False,
        )
        for pages in (get_earliest_replies(responses), responses)
    )
    for run_id in runner.run_ids:
        if not runner.results(run_id):
            runner.make(initial_job, run_id)
        if runner.results(run_id) == [False]:
            runner.make(retry_job, run_id, force_full)
    return runner.report().select(
        "run_id",
        "attempt",
        "entity_name",
        "status",
        "rows_upserted",
        "table_rows",
        "mark_utc",
    )


def sync_error_report(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    refused_rows: Sequence[tuple[int, str]] = ((3, CONTACTS.name),),
    refused_marks: Sequence[tuple[int, str]] = ((9, DEALS.name),),
    lookback_minutes: int = LOOKBACK_MINUTES,
    buckets: int | None = None,
) -> DataFrame:
    """Simulate an outage by syncing the feeds with injected write failures, and report each run.

    The writes to reject are given as (run id, entity name) pairs. Each run's row shows what
    failed, the target's error message, and the resulting row counts and watermarks. Rerunning
    with the same ``out_dir`` processes only the requests that have no result yet.
    """
    inputs = Inputs(spark, data_dir)
    warehouse, runner = _init_warehouse(inputs, out_dir, buckets)
    source = FeedSource(inputs.feed_payloads(ALL_ENTITIES))
    for run_id in runner.run_ids:
        if not runner.results(run_id):
            target = RestrictedTarget(
                warehouse,
                rows=[name for run, name in refused_rows if run == run_id],
                marks=[name for run, name in refused_marks if run == run_id],
            )
            job = SyncJob(
                source, target, ALL_ENTITIES, lookback_minutes, create_tables=False
            )
            runner.make(job, run_id)
    return _summarise_first_attempts(runner.report())


def _summarise_first_attempts(report: DataFrame) -> DataFrame:
    """Return one summary row for the first attempt of each run."""

    def get_failure_value(name: str) -> Column:
        return F.max(when(col("status") == ERROR, col(name)))

    def get_entity_value(entity: Entity, name: str) -> Column:
        return F.max(when(col("entity_name") == entity.name, col(name)))

    first_attempts = report.where(col("attempt") == 1).groupBy("run_id")
    return first_attempts.agg(
        coalesce(get_failure_value("status"), lit(OK)).alias("status"),
        get_failure_value("entity_name").alias("failed_entity"),
        get_failure_value("cause").alias("cause"),
        get_failure_value("message").alias("message"),
        get_entity_value(CONTACTS, "table_rows").alias("contact_rows"),
        get_entity_value(DEALS, "table_rows").alias("deal_rows"),
        get_entity_value(USERS, "table_rows").alias("user_rows"),
        get_entity_value(CONTACTS, "mark_utc").alias("contact_mark_utc"),
        get_entity_value(DEALS, "mark_utc").alias("deal_mark_utc"),
    )
