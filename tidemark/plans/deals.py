"""Deal jobs: the typed table, contact links and stage history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    create_map,
    desc,
    explode,
    grouping_id,
    lit,
    row_number,
    struct,
    when,
)

from tidemark.entities import CONTACTS, DEALS, USERS
from tidemark.folders import resolve_output_folder
from tidemark.functions import records as R
from tidemark.functions.times import MICROS_PER_HOUR, to_micros
from tidemark.operators import owners
from tidemark.operators.medians import exact_medians
from tidemark.operators.merge import get_latest_by_key, union_by_name
from tidemark.operators.projection import drop_null_keys
from tidemark.operators.sequences import Sequences, lead_columns, lag_columns
from tidemark.operators.skew import skew_join
from tidemark.operators.staging import collect_control_rows, stage, stage_if_large
from tidemark.sinks.tables import publish
from tidemark.sources.inputs import Inputs

TOP_DEALS = 3

DEAL_DETAILS = (
    "deal_name",
    "stage",
    "deal_type",
    "lead_source",
    "amount",
    "seats",
    "closing_date",
    "contact_id",
    "account_id",
)

_TOTAL_TYPE = "decimal(38,2)"


def flatten_deals(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write a typed deal table. A missing or mistyped field makes only its own column null."""
    deals = Inputs(spark, data_dir).stored_details(DEALS, DEAL_DETAILS)
    typed_deals = deals.select("record_id", "owner_id", *DEAL_DETAILS)
    return publish(typed_deals, resolve_output_folder(spark, out_dir) / "deals_typed")


def deal_contact_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each deal's contact has been synced, and whether the two share an owner."""
    inputs = Inputs(spark, data_dir)
    deals = inputs.stored_details(DEALS, ["contact_id"]).select(
        "record_id", "contact_id", col("owner_id").alias("deal_owner_id")
    )
    contacts = inputs.table(CONTACTS.table).select(
        col("record_id").alias("contact_id"),
        col("owner_id").alias("contact_owner_id"),
        lit(True).alias("is_synced"),
    )
    link_state = (
        when(col("contact_id").isNull(), "none")
        .when(col("is_synced"), "linked")
        .otherwise("dangling")
    )
    return skew_join(stage_if_large(deals), contacts, "contact_id").select(
        "record_id",
        "contact_id",
        link_state.alias("link_state"),
        "deal_owner_id",
        "contact_owner_id",
        (col("deal_owner_id") == col("contact_owner_id")).alias("same_owner"),
    )


def deal_stage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deal counts and amounts by owner and stage, with subtotals and a grand total."""
    owner_stage_totals = (
        Inputs(spark, data_dir)
        .stored_details(DEALS, ["stage", "amount"])
        .groupBy("owner_id", "stage")
        .agg(
            count("*").alias("deals"),
            count("amount").alias("priced"),
            F.sum("amount").alias("amount"),
        )
    )
    return (
        owner_stage_totals.cube("owner_id", "stage")
        .agg(
            lit(["owner_stage", "owner", "stage", "all"])[grouping_id()].alias(
                "grouped_by"
            ),
            F.sum("deals").alias("deal_count"),
            F.sum("priced").alias("priced_count"),
            F.sum("amount").cast(_TOTAL_TYPE).alias("total_amount"),
        )
        .select(
            "grouped_by",
            "owner_id",
            "stage",
            "deal_count",
            "priced_count",
            "total_amount",
        )
    )


def top_deals_per_owner(
    spark: SparkSession, data_dir: str, *, top: int = TOP_DEALS
) -> DataFrame:
    """List each owner's largest open deals, with the owner's email.

    Spark pushes the rank limit below the shuffle, so even an owner with most of the deals
    shuffles only a few rows per task.
    """
    inputs = Inputs(spark, data_dir)
    deals = owners.owned(inputs.stored_details(DEALS, ["stage", "amount"]))
    is_open = R.is_won(col("stage")).isNull()
    rank_window = Window.partitionBy("owner_id").orderBy(desc("amount"), "record_id")
    ranked = (
        deals.where(is_open & col("amount").isNotNull())
        .withColumn("deal_rank", row_number().over(rank_window))
        .where(col("deal_rank") <= top)
    )
    return ranked.join(
        owners.profiles(inputs.table(USERS.table)), "owner_id", "left"
    ).select(
        "owner_id",
        "deal_rank",
        "record_id",
        "stage",
        "amount",
        col("email").alias("owner_email"),
    )


def _deal_versions(
    inputs: Inputs, detail_columns: list[str], typed_columns: list[str]
) -> DataFrame:
    """Union keyed feed rows with stored deals, which get null ``run_id`` and ``arrival_no``."""
    columns = ["record_id", *typed_columns, *detail_columns]
    feed_rows = drop_null_keys(inputs.feed([DEALS], columns)).select(
        *columns, "run_id", "arrival_no"
    )
    return union_by_name(
        [feed_rows, inputs.stored_details(DEALS, detail_columns).select(*columns)]
    )


def deal_stage_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between deal stages and measure the time spent in the source stage."""
    versions = (
        _deal_versions(Inputs(spark, data_dir), ["stage"], ["modified_time_utc"])
        .withColumn("at", to_micros(col("modified_time_utc")))
        .select("record_id", "at", "stage", "arrival_no")
        .dropna(subset=["at", "stage"])
    )
    versions = get_latest_by_key(
        versions, ["record_id", "at"], struct("arrival_no")
    ).drop("arrival_no")
    stage_changes = (
        Sequences.of(stage_if_large(versions), ["record_id"], col("at"))
        .look(before=lag_columns("stage"))
        .where(~col("stage").eqNullSafe(col("before.stage")))
        .look(last_stay=lag_columns("stage", "at"))
    )
    transitions = stage(
        stage_changes.rows.where(col("last_stay").isNotNull()).select(
            "record_id",
            col("last_stay.stage").alias("from_stage"),
            col("stage").alias("to_stage"),
            (col("at") - col("last_stay.at")).alias("length"),
        )
    )
    group_keys = ["from_stage", "to_stage"]
    totals = transitions.groupBy(*group_keys).agg(
        count("*").alias("transitions"),
        count_distinct("record_id").alias("deal_count"),
        (avg("length") / MICROS_PER_HOUR).alias("mean_hours"),
    )
    medians = exact_medians(transitions, group_keys, "length")
    return totals.join(
        medians.select(
            *group_keys, (col("median") / MICROS_PER_HOUR).alias("median_hours")
        ),
        group_keys,
    )


def deal_stages_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deal count and total amount in each stage after every run.

    To avoid replicating deals for each run, each version of a deal is valid for an interval of
    runs. It emits a positive delta at the start and a negative delta at the end, and a running
    sum gives the totals.
    """
    inputs = Inputs(spark, data_dir)
    versions = _deal_versions(inputs, ["stage", "amount"], [])
    latest_per_run = get_latest_by_key(
        versions, ["record_id", "run_id"], struct("arrival_no")
    ).drop("arrival_no")
    intervals = (
        Sequences.of(stage_if_large(latest_per_run), ["record_id"], col("run_id"))
        .look(successor=lead_columns("run_id"))
        .rows.withColumns({"since": col("run_id"), "until": col("successor.run_id")})
        .groupBy("stage", "since", "until")
        .agg(count("*").alias("deals"), F.sum("amount").alias("amount"))
    )

    boundaries = create_map(lit(1), col("since"), lit(-1), col("until"))
    deltas = (
        intervals.select("*", explode(boundaries).alias("sign", "run_id"))
        .where((col("sign") > 0) | col("run_id").isNotNull())
        .withColumns({name: col("sign") * col(name) for name in ("deals", "amount")})
    )
    run_ids = [
        run.run_id
        for run in collect_control_rows(inputs.table("sync_runs").select("run_id"))
    ]
    exploded_runs = explode(lit(run_ids).cast("array<bigint>")).alias("run_id")
    stage_run_grid = (
        intervals.select("stage")
        .distinct()
        .select("*", exploded_runs, lit(True).alias("is_run"))
    )

    # Window partitions stay small, with one row per run for each stage.
    running_window = Window.partitionBy("stage").orderBy("run_id")
    return (
        union_by_name([deltas, stage_run_grid])
        .groupBy("run_id", "stage")
        .agg(
            F.sum(F.sum("deals")).over(running_window).alias("deal_count"),
            F.sum(F.sum("amount")).over(running_window).alias("total_amount"),
            bool_or("is_run").alias("is_run"),
        )
        .where(col("is_run") & (col("deal_count") > 0))
        .withColumn("total_amount", coalesce("total_amount", lit(0)).cast(_TOTAL_TYPE))
        .drop("is_run")
    )
