"""Batch statistics and validation. A batch is all the records for one entity in one run."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    when,
)

from tidemark.entities import BATCH_KEY, Entity
from tidemark.functions.times import to_micros
from tidemark.operators.constraints import has_width_violation
from tidemark.operators.merge import union_by_name
from tidemark.operators.staging import materialise_control_table

log = logging.getLogger(__name__)

# Sentinel for a missing modified time, so that the record passes every lower bound.
MAX_TIMESTAMP_MICROS = 2**63 - 1

WIDTH_VIOLATION_MESSAGE = "a record is too wide for its table"


def expected_batches(runs: DataFrame, entities: Sequence[Entity]) -> DataFrame:
    """Return one row per run and entity, so that empty batches can also be reported."""
    return runs.withColumn(
        "entity_name", explode(lit([entity.name for entity in entities]))
    )


def modified_time_or_null(df: DataFrame) -> Column:
    """Return ``modified_time_utc``, or null if the column is missing, as it is for users."""
    if "modified_time_utc" in df.columns:
        return col("modified_time_utc")
    return lit(None).cast("timestamp_ntz")


def summarise_batches(records: DataFrame, faults: DataFrame | None = None) -> DataFrame:
    """Compute the statistics needed to validate each batch and advance its watermark.

    ``latest_micros`` is the latest modified time, including null-key and superseded records.
    ``over_wide_micros`` is the latest among records with a width violation. Together they determine
    the batch's outcome for any time bound without rescanning the records. ``fault`` is one of the
    batch's faults, if any.
    """
    modified_micros = to_micros(modified_time_or_null(records))
    exceeds_width = has_width_violation(records.columns)
    record_stats = records.select(
        *BATCH_KEY,
        "is_readable",
        modified_micros.alias("micros"),
        when(exceeds_width, coalesce(modified_micros, lit(MAX_TIMESTAMP_MICROS))).alias(
            "over_wide_micros"
        ),
        lit(None).cast("string").alias("fault"),
    )
    if faults is not None:
        record_stats = union_by_name([record_stats, faults])
    return record_stats.groupBy(*BATCH_KEY).agg(
        count("is_readable").alias("row_count"),
        count_if(~col("is_readable")).alias("unreadable_rows"),
        count("over_wide_micros").alias("over_wide_rows"),
        F.max("micros").alias("latest_micros"),
        F.max("over_wide_micros").alias("over_wide_micros"),
        F.min("fault").alias("fault"),
    )


def validate_batches(records: DataFrame, faults: DataFrame | None = None) -> DataFrame:
    """Return a control table of batch summaries, with ``cause`` set for rejected batches."""
    cause = coalesce("fault", when(col("over_wide_rows") > 0, WIDTH_VIOLATION_MESSAGE))
    summaries = summarise_batches(records, faults).withColumn("cause", cause)
    batches = materialise_control_table(summaries.drop("fault", "over_wide_micros"))
    for batch in batches.collect():
        batch_label = f"{batch.entity_name} of run {batch.run_id}"
        if batch.cause:
            log.warning("Rejected the %s: %s", batch_label, batch.cause)
        elif batch.unreadable_rows:
            log.info(
                "Skipped %d unreadable rows among the %s",
                batch.unreadable_rows,
                batch_label,
            )
    return batches


def filter_accepted_records(records: DataFrame, batches: DataFrame) -> DataFrame:
    """Return the records from batches accepted by :func:`validate_batches`."""
    accepted_batches = batches.where(col("cause").isNull()).select(*BATCH_KEY)
    return records.join(broadcast(accepted_batches), BATCH_KEY, "left_semi")
