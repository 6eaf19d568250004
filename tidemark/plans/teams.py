"""Jobs that traverse the user reporting hierarchy, which may be deep and may contain cycles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from tidemark.entities import OWNED_ENTITIES, RECORD_KEY, USERS
from tidemark.functions.records import is_active
from tidemark.operators import owners
from tidemark.operators.hierarchy import Hierarchy
from tidemark.operators.skew import skew_join
from tidemark.operators.staging import stage, stage_if_large
from tidemark.sources.inputs import Inputs


def reporting_links(inputs: Inputs) -> DataFrame:
    """Return each user (``node``) with their ``status`` and manager (``parent``), if known."""
    users = inputs.stored_details(USERS, ["manager_id"]).select(
        col("record_id").alias("node"), "status", "manager_id"
    )
    manager_lookup = inputs.table(USERS.table).select(
        col("record_id").alias("manager_id"), col("record_id").alias("parent")
    )
    return stage(
        skew_join(stage_if_large(users), manager_lookup, "manager_id").drop(
            "manager_id"
        )
    )


def user_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the root of each user's reporting chain and flag users who are part of a cycle."""
    edges = reporting_links(Inputs(spark, data_dir))
    hierarchy = Hierarchy.of(edges)
    return (
        edges.join(hierarchy.tops(), "node")
        .join(hierarchy.loops(), "node", "left")
        .select(
            col("node").alias("record_id"),
            col("parent").alias("manager_id"),
            col("top").alias("top_id"),
            "depth",
            col("loop").isNotNull().alias("in_loop"),
        )
    )


def team_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up headcount, contacts and deals for each user and all direct and indirect reports."""
    inputs = Inputs(spark, data_dir)
    edges = reporting_links(inputs)
    owner_counts = (
        owners.owned(inputs.stored(OWNED_ENTITIES))
        .groupBy(col("owner_id").alias("node"))
        .agg(*owners.record_counts())
    )
    user_metrics = edges.join(owner_counts, "node", "left").select(
        "node",
        lit(1).alias("team_size"),
        coalesce("contact_count", lit(0)).alias("team_contacts"),
        coalesce("deal_count", lit(0)).alias("team_deals"),
    )
    return (
        Hierarchy.of(edges)
        .roll_up(stage(user_metrics))
        .withColumnRenamed("node", "record_id")
    )


def reassign_orphaned_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records without an active owner, proposing the nearest active manager as owner."""
    inputs = Inputs(spark, data_dir)
    is_active_user = is_active(col("status"))
    edges = reporting_links(inputs)

    # Null out the parent of each active user, so the nearest active manager becomes the root.
    roots = Hierarchy.of(
        edges.withColumn("parent", when(~is_active_user, col("parent")))
    ).tops()
    active_roots = edges.where(is_active_user).select(col("node").alias("top"))
    new_owners = skew_join(
        roots.where(col("depth") > 0), active_roots, "top", "left_semi"
    )
    owner_lookup = edges.join(new_owners, "node", "left").select(
        col("node").alias("owner_id"),
        lit(True).alias("is_known_user"),
        "status",
        col("top").alias("new_owner_id"),
        col("depth").alias("steps_up"),
    )
    records = inputs.stored(OWNED_ENTITIES).select(*RECORD_KEY, "owner_id")
    orphans = owners.without_active_owner(skew_join(records, owner_lookup, "owner_id"))
    return orphans.select(*RECORD_KEY, "owner_id", "reason", "new_owner_id", "steps_up")
