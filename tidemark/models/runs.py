"""Batch anomaly detection for flagging outages and mass edits.

The run history is small and includes the anomalies, so each metric uses the median as its baseline
and the median absolute deviation (MAD) for its spread. Both are robust to outliers.
Weekends have separate baselines because edit volume is lower.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    greatest,
    last,
    lit,
    log,
    log1p,
    median,
    sqrt,
    try_divide,
    weekday,
    when,
)

from tidemark.entities import ALL_ENTITIES, BATCH_KEY, USERS
from tidemark.folders import resolve_output_folder
from tidemark.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    floor_time,
    to_micros,
)
from tidemark.operators.constraints import with_reject_reason
from tidemark.operators.staging import materialise_control_table
from tidemark.sinks.tables import publish
from tidemark.sources.inputs import Inputs

# Modified z-score at or above which a metric is anomalous (Iglewicz and Hoaglin, 1993).
ANOMALY_THRESHOLD = 3.5
MAD_TO_STDDEV = 1.4826

# Minimum spread per metric, so that noise in a very stable feed does not cause false positives.
MIN_SPREAD = {
    "log_volume": 0.25,
    "log_peak": 0.35,
    "stale_share": 0.08,
    "bad_share": 0.01,
}

# With fewer batches than this, the weekend or weekday baseline falls back to the overall one.
MIN_PERIOD_BATCHES = 3

PEAK_WINDOW = 10 * MICROS_PER_MINUTE

_ANOMALY_TYPES = ["outage", "mass_edit", "bad_records"]


def _batch_periods(inputs: Inputs) -> DataFrame:
    """Return each run and entity with ``since``, the start of its previous non-empty run."""
    entity_window = Window.partitionBy("entity_name").orderBy("run_id")
    preceding_runs = entity_window.rowsBetween(Window.unboundedPreceding, -1)
    non_empty_start = when(col("row_count") > 0, col("started_at"))
    since = last(non_empty_start, ignorenulls=True).over(preceding_runs)
    return materialise_control_table(
        inputs.batch_sizes(ALL_ENTITIES).withColumn("since", since).drop("row_count")
    )


def _batch_totals(inputs: Inputs, batches: DataFrame) -> DataFrame:
    modified_at = col("modified_time_utc")
    records = with_reject_reason(inputs.feed(ALL_ENTITIES)).join(
        broadcast(batches), BATCH_KEY
    )
    is_stale = (modified_at < col("since")).eqNullSafe(True)
    time_bucket = when(~is_stale, floor_time(modified_at, PEAK_WINDOW)).alias("slot")
    sums = [F.sum(name).alias(name) for name in ("rows", "bad", "stale")]
    return (
        records.groupBy(*BATCH_KEY, time_bucket, "record_id")
        .agg(
            count("*").alias("rows"),
            count_if(
                col("reason").isNotNull() | (modified_at > col("fetched_at"))
            ).alias("bad"),
            count_if(is_stale).alias("stale"),
        )
        .groupBy(*BATCH_KEY, "slot")
        .agg(*sums, count("slot").alias("records"))
        .groupBy(*BATCH_KEY)
        .agg(*sums, F.max("records").alias("peak"))
    )


def compute_batch_metrics(inputs: Inputs) -> DataFrame:
    """Return one row per run and entity with its ``row_count`` and applicable metrics.

    A row is stale if it predates the previous non-empty run. ``log_volume`` measures non-stale rows
    per hour since that run, or the snapshot size for users. ``log_peak`` measures the records
    edited in the busiest ten-minute window. ``bad_share`` is the fraction of rows that are invalid
    or future-dated. ``stale_share`` is null for forced full loads, where old rows are expected.
    """
    started_at = col("started_at")
    since = col("since")
    batches = _batch_periods(inputs)
    totals = batches.join(_batch_totals(inputs, batches), BATCH_KEY, "left").fillna(0)

    is_snapshot = col("entity_name") == USERS.name
    row_count = col("rows")
    elapsed_hours = (to_micros(started_at) - to_micros(since)) / MICROS_PER_HOUR
    exposure = when(is_snapshot, 1.0).when(elapsed_hours > 0, elapsed_hours)
    midpoint = coalesce(since + (started_at - since) / 2, started_at)
    is_incremental = ~is_snapshot & ~col("force_full") & since.isNotNull()
    return totals.select(
        "run_id",
        "entity_name",
        "force_full",
        (weekday(midpoint.cast("date")) >= 5).alias("is_weekend"),
        row_count.alias("row_count"),
        log((row_count - col("stale") + 1) / exposure).alias("log_volume"),
        when(~is_snapshot, log1p("peak")).alias("log_peak"),
        when(is_incremental, try_divide("stale", row_count)).alias("stale_share"),
        try_divide("bad", row_count).alias("bad_share"),
    )


def _unpivot_metrics(metrics: DataFrame) -> DataFrame:
    id_columns = [*BATCH_KEY, "is_weekend", "row_count"]
    return metrics.unpivot(id_columns, list(MIN_SPREAD), "measure", "value")


def fit_batch_baselines(metrics: DataFrame) -> DataFrame:
    """Fit the baseline (``usual``) and ``spread`` per entity and metric on non-empty batches."""
    value = when(col("row_count") > 0, col("value"))
    overall_window = Window.partitionBy("entity_name", "measure")
    period_window = Window.partitionBy("entity_name", "measure", "is_weekend")
    baseline = when(
        count(value).over(period_window) >= MIN_PERIOD_BATCHES,
        median(value).over(period_window),
    ).otherwise(median(value).over(overall_window))

    min_spreads = create_map(
        *(lit(item) for pair in MIN_SPREAD.items() for item in pair)
    )
    scaled_mad = MAD_TO_STDDEV * median(F.abs(value - col("usual"))).over(
        overall_window
    )
    spread = greatest(scaled_mad, min_spreads[col("measure")])
    return (
        _unpivot_metrics(metrics)
        .withColumn("usual", baseline)
        .select("entity_name", "measure", "is_weekend", "usual", spread.alias("spread"))
        .distinct()
    )


def flag_anomalous_batches(metrics: DataFrame, baselines: DataFrame) -> DataFrame:
    """Add ``anomaly_score``, ``is_anomaly`` and the ``anomaly`` type to each batch."""
    # Add sampling variance: small batches have noisy metrics regardless of between-batch spread.
    value = col("value")
    is_share = col("measure").endswith("_share")
    sampling_variance = try_divide(
        when(is_share, value * (1 - value)).otherwise(1.0), "row_count"
    )
    variance = col("spread") ** 2 + coalesce(sampling_variance, lit(0.0))

    def z_score(metric: str) -> Column:
        standardised = (value - col("usual")) / sqrt(variance)
        return F.max(when(col("measure") == metric, standardised))

    scores = (
        _unpivot_metrics(metrics)
        .join(baselines, ["entity_name", "measure", "is_weekend"])
        .groupBy(*BATCH_KEY)
        .agg(
            greatest(-z_score("log_volume"), z_score("stale_share")).alias("outage"),
            greatest(z_score("log_volume"), z_score("log_peak")).alias("mass_edit"),
            z_score("bad_share").alias("bad_records"),
        )
    )
    max_score = greatest(*_ANOMALY_TYPES, lit(0.0))
    anomaly_type = coalesce(
        *(when(col(name) == max_score, name) for name in _ANOMALY_TYPES)
    )
    return metrics.join(scores, BATCH_KEY, "left").select(
        *metrics.columns,
        max_score.alias("anomaly_score"),
        (max_score >= ANOMALY_THRESHOLD).alias("is_anomaly"),
        when(max_score >= ANOMALY_THRESHOLD, anomaly_type).alias("anomaly"),
    )


def run_anomaly_model(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Score every batch against its entity's baselines, which are written to ``usual_batches``."""
    metrics = materialise_control_table(compute_batch_metrics(Inputs(spark, data_dir)))
    baselines = publish(
        fit_batch_baselines(metrics),
        resolve_output_folder(spark, out_dir) / "usual_batches",
    )
    return flag_anomalous_batches(metrics, baselines)
