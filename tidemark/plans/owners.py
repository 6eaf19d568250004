"""Jobs that report on contact and deal ownership."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from tidemark.entities import (
    ALL_ENTITIES,
    OWNED_ENTITIES,
    RECORD_KEY,
    USER_COLUMNS,
    USERS,
)
from tidemark.folders import resolve_output_folder
from tidemark.functions.times import MICROS_PER_SECOND, floor_time, to_micros
from tidemark.operators import owners
from tidemark.operators.merge import get_latest_by_key, union_by_name
from tidemark.operators.projection import drop_null_keys
from tidemark.operators.sequences import (
    Sequences,
    last_before,
    max_before,
    lag_columns,
    sum_before,
)
from tidemark.operators.skew import skew_join
from tidemark.operators.staging import stage_if_large
from tidemark.plans.history import build_record_sequences
from tidemark.sinks.tables import publish
from tidemark.sinks.warehouse import Warehouse
from tidemark.sources.inputs import Inputs

BURST_GAP_SECONDS = 300


def owner_mapping(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Publish a view mapping each contact or deal owner id to its resolved name and email.

    The stored tables are registered in place, without copying data. The view has one row per owner
    id and name, so the id is not a unique join key; use :func:`owner_directory` for joins.
    """
    tables = [entity.table for entity in ALL_ENTITIES]
    folder = resolve_output_folder(spark, out_dir)
    warehouse = Warehouse.starting_from(
        Inputs(spark, data_dir), tables, folder, namespace
    )
    warehouse.create()
    return warehouse.owner_view()


def owned_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored contacts and deals that have an owner."""
    records = owners.owned(Inputs(spark, data_dir).stored(OWNED_ENTITIES))
    return records.select(*RECORD_KEY, "owner_id", "owner_name")


def owner_user_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each (owner id, name) pair to the user with that id."""
    inputs = Inputs(spark, data_dir)
    pairs = owners.owner_pairs(inputs.stored(OWNED_ENTITIES))
    joined = pairs.join(owners.profiles(inputs.table(USERS.table)), "owner_id", "left")
    return joined.fillna({"is_known_user": False})


def owner_name_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each name in the owner view comes from the user or from the record."""
    name_source = when(col("full_name").isNotNull(), "user").when(
        col("owner_name").isNotNull(), "record"
    )
    return owner_user_join(spark, data_dir).select(
        "owner_id",
        col("owner_name").alias("name_on_record"),
        owners.best_name().alias("owner_name"),
        name_source.alias("name_source"),
    )


def distinct_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per (owner id, name) pair and distinct names per owner id."""
    records = owners.owned(Inputs(spark, data_dir).stored(OWNED_ENTITIES))
    pairs = stage_if_large(
        records.groupBy("owner_id", "owner_name").agg(*owners.record_counts())
    )
    name_counts = pairs.groupBy("owner_id").agg(count("*").alias("names_for_id"))
    return skew_join(pairs, name_counts, "owner_id")


def owner_directory(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write one row per owner id.

    The name comes from the user profile, falling back to the most frequent one on its records.
    """
    inputs = Inputs(spark, data_dir)
    name = col("owner_name")
    sort_key = when(name.isNotNull(), struct(-col("count"), name))
    most_frequent_names = (
        owners.owned(inputs.stored(OWNED_ENTITIES))
        .groupBy("owner_id", name)
        .count()
        .groupBy("owner_id")
        .agg(min_by(name, sort_key).alias("owner_name"))
    )
    directory = most_frequent_names.join(
        owners.profiles(inputs.table(USERS.table)), "owner_id", "left"
    )
    directory = directory.fillna({"is_known_user": False}).select(
        "owner_id",
        owners.best_name().alias("owner_name"),
        "email",
        "status",
        "is_known_user",
    )
    return publish(directory, resolve_output_folder(spark, out_dir) / "owner_directory")


def records_with_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every stored contact and deal with its owner's resolved name, email and status."""
    inputs = Inputs(spark, data_dir)
    records = inputs.stored(OWNED_ENTITIES).select(
        *RECORD_KEY, "owner_id", "owner_name", "modified_time_utc"
    )
    return owners.with_profile(records, inputs.table(USERS.table)).select(
        *RECORD_KEY,
        "owner_id",
        owners.best_name().alias("owner_name"),
        col("email").alias("owner_email"),
        col("status").alias("owner_status"),
        "modified_time_utc",
    )


def owner_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank users and unknown owners by record count, including users with no records."""
    inputs = Inputs(spark, data_dir)
    records_and_users = union_by_name(
        [
            owners.owned(inputs.stored(OWNED_ENTITIES)),
            owners.profiles(inputs.table(USERS.table).select("record_id")),
        ]
    )
    workloads = records_and_users.groupBy("owner_id").agg(
        (count("is_known_user") > 0).alias("is_known_user"),
        *owners.record_counts(),
        F.max("modified_time_utc").alias("last_modified_utc"),
    )
    workload = col("load")
    owner_count = col("count")
    workloads = stage_if_large(
        workloads.withColumn("load", col("contact_count") + col("deal_count"))
    )

    # Rank only the distinct workloads: N records produce at most about sqrt(2N) of them.
    histogram = workloads.groupBy(workload).count()
    ranked = (
        Sequences.overall(histogram, -workload)
        .look(heavier=sum_before(owner_count))
        .rows
    )
    share = try_divide(workload, ranked.agg(F.sum(workload * owner_count)).scalar())
    rank_lookup = ranked.select(
        workload,
        coalesce(share, lit(0.0)).alias("record_share"),
        (col("heavier") + 1).alias("load_rank"),
    )
    return skew_join(workloads, rank_lookup, "load").drop("load")


def owner_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ownership changes by entity, old owner and new owner, including null owners."""
    sequences = build_record_sequences(Inputs(spark, data_dir), ["owner_id"])
    previous = col("before")
    owner_changes = sequences.look(before=lag_columns("owner_id")).rows.where(
        previous.isNotNull() & ~previous["owner_id"].eqNullSafe(col("owner_id"))
    )
    owner_cols = previous["owner_id"].alias("from_owner_id"), col("owner_id").alias(
        "to_owner_id"
    )
    return owner_changes.groupBy("entity_name", *owner_cols).agg(
        count("*").alias("handovers"),
        count_distinct("record_id").alias("record_count"),
        F.max("seen_at").alias("last_handover_utc"),
    )


def owner_as_of_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each feed record with its owner's profile as of the fetch time.

    The as-of join builds a timeline per owner, with one row per timestamp at which a profile or
    record was fetched, and forward-fills the latest profile.
    """
    inputs = Inputs(spark, data_dir)
    join_keys = ["owner_id", "fetched_at"]
    records = owners.owned(
        drop_null_keys(inputs.feed(OWNED_ENTITIES, ["record_id", "owner_id"]))
    )
    records = stage_if_large(
        records.select("entity_name", "arrival_no", "record_id", *join_keys)
    )

    def select_profiles(users: DataFrame, source: str, *columns: str) -> DataFrame:
        profile = struct(lit(source).alias("source"), *USER_COLUMNS[1:]).alias(
            "profile"
        )
        return users.select(col("record_id").alias("owner_id"), profile, *columns)

    events = union_by_name(
        [
            select_profiles(
                drop_null_keys(inputs.feed([USERS])), "feed", "fetched_at", "arrival_no"
            ),
            select_profiles(inputs.table(USERS.table), "stored"),
            records.select(*join_keys),
        ]
    )
    deduplicated = stage_if_large(
        get_latest_by_key(events, join_keys, struct("arrival_no")).drop("arrival_no")
    )
    timeline = Sequences.of(deduplicated, ["owner_id"], to_micros(col("fetched_at")))
    as_of_profiles = timeline.look(earlier=last_before(col("profile"))).rows.select(
        *join_keys, coalesce("profile", "earlier").alias("profile")
    )
    return skew_join(records, as_of_profiles, join_keys).select(
        "entity_name",
        "arrival_no",
        "record_id",
        "owner_id",
        coalesce("profile.source", lit("none")).alias("profile_source"),
        *(col("profile")[name].alias(f"owner_{name}") for name in USER_COLUMNS[1:]),
    )


def owner_edit_bursts(
    spark: SparkSession, data_dir: str, *, gap_seconds: int = BURST_GAP_SECONDS
) -> DataFrame:
    """Sessionise edits to each owner's records into bursts, split at gaps over ``gap_seconds``.

    Edits in the same time bucket of width ``gap_seconds`` always share a burst, so sessionisation
    runs on the buckets. This first reduces a bulk update of any size to a few rows.
    """
    gap_micros = gap_seconds * MICROS_PER_SECOND
    modified = col("modified_time_utc")
    columns = ["record_id", "owner_id", "modified_time_utc"]
    bucket_keys = ["owner_id", "slot"]
    edits = (
        Inputs(spark, data_dir)
        .feed(OWNED_ENTITIES, columns)
        .select("entity_name", *columns)
    )
    edits = (
        edits.dropna()
        .distinct()
        .withColumn("slot", to_micros(floor_time(modified, gap_micros)))
    )
    edits = stage_if_large(edits)

    time_buckets = edits.groupBy(*bucket_keys).agg(
        F.min(modified).alias("first"), F.max(modified).alias("last")
    )
    is_same_burst = (
        to_micros(col("first")) - to_micros(col("before.last")) <= gap_micros
    )
    burst_start = when(is_same_burst, None).otherwise(col("first"))
    bursts = (
        Sequences.of(stage_if_large(time_buckets), ["owner_id"], col("slot"))
        .look(before=lag_columns("last"))
        .look(opened=max_before(burst_start))
        .rows.select(
            *bucket_keys, coalesce(burst_start, "opened").alias("burst_start_utc")
        )
    )
    return (
        skew_join(edits, bursts, bucket_keys)
        .groupBy("owner_id", "burst_start_utc")
        .agg(
            F.max(modified).alias("burst_end_utc"),
            count("*").alias("edit_count"),
            count_distinct(*RECORD_KEY).alias("record_count"),
        )
    )
