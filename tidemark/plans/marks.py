"""Jobs that inspect and update watermarks, and analyse which rows their fetch bounds select."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    last,
    lit,
    map_from_entries,
    max_by,
    struct,
    when,
)

from tidemark.entities import (
    ALL_ENTITIES,
    BATCH_KEY,
    OWNED_ENTITIES,
    RECORD_KEY,
    SYNC_STATE,
)
from tidemark.folders import resolve_output_folder
from tidemark.functions.json_values import equal_payloads
from tidemark.functions.times import request_time, to_micros, utc_literal
from tidemark.operators import checkpoints
from tidemark.operators.batches import expected_batches
from tidemark.operators.checkpoints import LOOKBACK_MINUTES, RunHistory, is_fetched
from tidemark.operators.merge import get_latest_by_key, union_by_name, with_stored_row
from tidemark.operators.projection import drop_null_keys
from tidemark.operators.staging import (
    create_control_table,
    materialise_control_table,
    stage_if_large,
)
from tidemark.plans import AUDIT_TIME
from tidemark.sinks.warehouse import Warehouse
from tidemark.sources.inputs import Inputs

LOOKBACK_CHOICES = (0, 5, 15, 60, 1440)

_MODIFIED_COLUMN = "modified_time_utc"


def scan_modified_since(
    spark: SparkSession, data_dir: str, *, lookback_minutes: int = LOOKBACK_MINUTES
) -> DataFrame:
    """Select the feed rows that a read from the stored watermark minus the lookback would fetch."""
    inputs = Inputs(spark, data_dir)
    feed = inputs.feed(OWNED_ENTITIES, ["record_id", _MODIFIED_COLUMN])
    return checkpoints.filter_since_watermark(
        feed, inputs.table(SYNC_STATE), lookback_minutes
    ).select(
        "entity_name",
        "arrival_no",
        "record_id",
        _MODIFIED_COLUMN,
        request_time(col("bound_utc")).alias("modified_since"),
    )


def read_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each entity's watermark with its stored table, counting the rows modified later."""
    inputs = Inputs(spark, data_dir)
    stored = checkpoints.with_watermark(
        inputs.stored(OWNED_ENTITIES), inputs.table(SYNC_STATE)
    )
    return stored.groupBy("entity_name", "mark_utc").agg(
        count("*").alias("stored_rows"),
        F.max(_MODIFIED_COLUMN).alias("latest_stored_utc"),
        count_if(col(_MODIFIED_COLUMN) > col("mark_utc")).alias("rows_after_mark"),
    )


def batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed rows per run and entity, reporting 0 for empty batches."""
    return (
        Inputs(spark, data_dir)
        .batch_sizes(ALL_ENTITIES)
        .select(*BATCH_KEY, "row_count")
    )


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each batch's watermark, and flag those that regress or are in the future."""
    inputs = Inputs(spark, data_dir)
    watermark = col("batch_mark_utc")
    watermarks = checkpoints.compute_batch_watermarks(
        inputs.feed(OWNED_ENTITIES, [_MODIFIED_COLUMN])
    )
    batches = expected_batches(inputs.table("sync_runs"), OWNED_ENTITIES).join(
        watermarks, BATCH_KEY, "left"
    )
    # One row per run and entity, so the window size is independent of the record count.
    entity_window = Window.partitionBy("entity_name").orderBy("run_id")
    prior_runs_window = entity_window.rowsBetween(Window.unboundedPreceding, -1)
    previous_watermark = coalesce(
        last(watermark, ignorenulls=True).over(prior_runs_window), "mark_utc"
    )
    return checkpoints.with_watermark(batches, inputs.table(SYNC_STATE)).select(
        "run_id",
        "entity_name",
        coalesce("row_count", lit(0)).alias("row_count"),
        watermark,
        previous_watermark.alias("previous_mark_utc"),
        (watermark < previous_watermark).eqNullSafe(True).alias("moved_back"),
        (watermark > col("started_at")).eqNullSafe(True).alias("in_future"),
    )


def lookback_bound(
    spark: SparkSession, data_dir: str, *, lookback_minutes: int = LOOKBACK_MINUTES
) -> DataFrame:
    """Derive the next read's start time and modified-since value from each batch's watermark."""
    watermark = col("batch_mark_utc")
    watermarks = checkpoints.compute_batch_watermarks(
        Inputs(spark, data_dir).feed(OWNED_ENTITIES, [_MODIFIED_COLUMN])
    )
    return watermarks.select(
        *BATCH_KEY,
        watermark,
        checkpoints.overlap_start(watermark, lookback_minutes).alias("next_from_utc"),
        request_time(checkpoints.fetch_bound(watermark, lookback_minutes)).alias(
            "next_modified_since"
        ),
    )


def upsert_checkpoint(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    audit_time: datetime = AUDIT_TIME,
) -> DataFrame:
    """Upsert each entity's checkpoint from its latest batch with a non-null watermark."""
    inputs = Inputs(spark, data_dir)
    watermark = col("batch_mark_utc")
    watermarks = checkpoints.compute_batch_watermarks(
        inputs.feed(OWNED_ENTITIES, [_MODIFIED_COLUMN])
    )
    latest = get_latest_by_key(
        watermarks.where(watermark.isNotNull()), ["entity_name"], "run_id"
    )
    warehouse = Warehouse.starting_from(
        inputs, [SYNC_STATE], resolve_output_folder(spark, out_dir)
    )
    updated_at = utc_literal(audit_time).alias("updated_at_utc")
    checkpoint = latest.select(
        "entity_name", watermark.alias("last_modified_time_utc"), updated_at
    )
    warehouse.write_marks(materialise_control_table(checkpoint))
    return warehouse.marks()


def _load_feed_and_history(
    inputs: Inputs, *columns: str
) -> tuple[DataFrame, RunHistory]:
    """Return the feed rows with modified times and ``columns``, and the run history to replay."""
    typed_cols = [
        name
        for name in (*columns, _MODIFIED_COLUMN)
        if name in ("record_id", _MODIFIED_COLUMN)
    ]
    feed = inputs.feed(OWNED_ENTITIES, typed_cols)
    feed = stage_if_large(feed.select(*BATCH_KEY, _MODIFIED_COLUMN, *columns))
    summaries = feed.groupBy(*BATCH_KEY).agg(
        to_micros(F.max(_MODIFIED_COLUMN)).alias("latest_micros")
    )
    return feed, RunHistory.gather(inputs.runs(), summaries, inputs.table(SYNC_STATE))


def _compute_fetch_bounds(
    spark: SparkSession, history: RunHistory, lookback_minutes: int
) -> DataFrame:
    steps = history.play(OWNED_ENTITIES, lookback_minutes)
    step_table = checkpoints.build_step_table(spark, steps, lookback_minutes)
    return step_table.select(*BATCH_KEY, "mark_used_utc", "bound_utc")


def _is_fetched() -> Column:
    return is_fetched(col(_MODIFIED_COLUMN), col("bound_utc"))


def late_data_overlap(
    spark: SparkSession, data_dir: str, *, lookback_minutes: int = LOOKBACK_MINUTES
) -> DataFrame:
    """Count each batch's rows that are new, in the lookback window, missed or lack a timestamp."""
    feed, history = _load_feed_and_history(Inputs(spark, data_dir))
    bounds = _compute_fetch_bounds(spark, history, lookback_minutes)
    modified = col(_MODIFIED_COLUMN)
    categories = ["fresh_rows", "overlap_rows", "missed_rows", "undated_rows"]
    category = (
        when(modified.isNull(), "undated_rows")
        .when(~_is_fetched(), "missed_rows")
        .when(modified <= col("mark_used_utc"), "overlap_rows")
        .otherwise("fresh_rows")
    )
    counts = (
        feed.join(broadcast(bounds), BATCH_KEY)
        .groupBy(*BATCH_KEY)
        .agg(*(count_if(category == name).alias(name) for name in categories))
    )
    all_batches = bounds.join(counts, BATCH_KEY, "left").fillna(0, categories)
    return all_batches.select("run_id", "entity_name", "bound_utc", *categories)


def lookback_sizing(
    spark: SparkSession, data_dir: str, *, choices: Sequence[int] = LOOKBACK_CHOICES
) -> DataFrame:
    """Compare lost versions with duplicate reads for each candidate lookback.

    All lookbacks share a single shuffle, with one fetched-row count column per lookback.
    """
    feed, history = _load_feed_and_history(Inputs(spark, data_dir), "record_id")
    bounds = union_by_name(
        _compute_fetch_bounds(spark, history, minutes).withColumn(
            "minutes", lit(minutes)
        )
        for minutes in choices
    )
    bound_by_lookback = map_from_entries(collect_list(struct("minutes", "bound_utc")))
    batch_bounds = bounds.groupBy(*BATCH_KEY).agg(bound_by_lookback.alias("bound_of"))

    def count_fetched_rows(minutes: int) -> Column:
        fetch_count = count_if(
            is_fetched(col(_MODIFIED_COLUMN), col("bound_of")[minutes])
        )
        return struct(
            lit(minutes).alias("lookback_minutes"), fetch_count.alias("fetched")
        )

    version_counts = (
        feed.join(broadcast(batch_bounds), BATCH_KEY)
        .groupBy(*RECORD_KEY, _MODIFIED_COLUMN)
        .agg(
            count("*").alias("offered"),
            array(*map(count_fetched_rows, choices)).alias("outcomes"),
        )
        .select("*", inline("outcomes"))
    )
    fetch_count = col("fetched")
    is_valid_version = col("record_id").isNotNull() & col(_MODIFIED_COLUMN).isNotNull()
    totals = version_counts.groupBy("entity_name", "lookback_minutes").agg(
        F.sum(fetch_count).alias("rows_fetched"),
        F.sum(col("offered") - fetch_count).alias("rows_missed"),
        count_if(is_valid_version & (fetch_count == 0)).alias("versions_lost"),
        F.sum(when(is_valid_version & (fetch_count > 0), fetch_count - 1)).alias(
            "repeat_reads"
        ),
    )
    combinations = [
        (entity.name, minutes) for entity in OWNED_ENTITIES for minutes in choices
    ]
    entity_lookbacks = create_control_table(
        spark, combinations, "entity_name string, lookback_minutes int"
    )
    return entity_lookbacks.join(totals, entity_lookbacks.columns, "left").fillna(0)


def incremental_full_drift(
    spark: SparkSession, data_dir: str, *, lookback_minutes: int = LOOKBACK_MINUTES
) -> DataFrame:
    """List records left missing or stale by incremental syncs that a full sync would repair."""
    inputs = Inputs(spark, data_dir)
    feed, history = _load_feed_and_history(
        inputs, "record_id", "arrival_no", "payload_json"
    )
    bounds = _compute_fetch_bounds(spark, history, lookback_minutes)

    version = struct("arrival_no", "payload_json")
    arrival_no = col("arrival_no")
    latest_versions = (
        drop_null_keys(feed)
        .join(broadcast(bounds), BATCH_KEY)
        .groupBy(*RECORD_KEY)
        .agg(
            max_by(version, arrival_no).alias("full"),
            max_by(version, when(_is_fetched(), arrival_no)).alias("incremental"),
        )
    )
    full = col("full")
    incremental = col("incremental")
    drift_candidates = latest_versions.where(
        ~full["arrival_no"].eqNullSafe(incremental["arrival_no"])
    )
    current_payload = coalesce(incremental["payload_json"], col("stored.payload_json"))
    return (
        with_stored_row(
            drift_candidates,
            inputs.stored(OWNED_ENTITIES),
            RECORD_KEY,
            ["payload_json"],
        )
        .where(~equal_payloads(full["payload_json"], current_payload))
        .select(
            *RECORD_KEY,
            when(current_payload.isNull(), "missing")
            .otherwise("differs")
            .alias("drift"),
            full["arrival_no"].alias("full_arrival_no"),
            incremental["arrival_no"].alias("incremental_arrival_no"),
        )
    )
