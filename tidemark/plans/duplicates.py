"""Jobs that detect duplicate contacts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    min_by,
    sort_array,
    struct,
    when,
)

from tidemark.entities import CONTACTS
from tidemark.functions.times import to_micros
from tidemark.operators.components import connected_components
from tidemark.operators.merge import union_by_name
from tidemark.operators.similarity import find_similar_records
from tidemark.operators.skew import skew_join
from tidemark.operators.staging import stage
from tidemark.sources.inputs import Inputs

# An email or phone number shared by more contacts than this is ignored as a placeholder.
MAX_CONTACTS_PER_VALUE = 50
MAX_NAME_EDITS = 2


def filter_shared_values(
    df: DataFrame, value_col: str, max_contacts: int = MAX_CONTACTS_PER_VALUE
) -> DataFrame:
    """Keep rows whose value is shared by 2 to ``max_contacts`` contacts.

    Adds ``first_holder``, the minimum ``record_id`` for the value. Counts are aggregated before
    the join, so a placeholder's rows are never collected into one partition.
    """
    shared_values = (
        df.groupBy(value_col)
        .agg(count("*").alias("holders"), F.min("record_id").alias("first_holder"))
        .where(col("holders").between(2, max_contacts))
    )
    return skew_join(df, shared_values.drop("holders"), value_col, "inner")


def merge_duplicate_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a merged record for each group of contacts that share an email.

    The oldest contact is the survivor, and each detail column takes its latest non-empty value.
    """
    detail_cols = ["owner_id", "phone", "title"]
    time_cols = ["created_time_utc", "modified_time_utc"]
    contacts = Inputs(spark, data_dir).stored_details(
        CONTACTS, ["match_email", "phone", "title"]
    )
    contacts = contacts.select("record_id", "match_email", *detail_cols, *time_cols)
    duplicates = filter_shared_values(
        stage(contacts.where(col("match_email").isNotNull())), "match_email"
    )

    created, modified = (to_micros(col(name)) for name in time_cols)
    oldest_first = struct(created.isNull(), created, "record_id")
    latest_first = struct(modified.isNull(), -modified, "record_id")

    def get_latest_non_empty(name: str) -> Column:
        return min_by(name, when(col(name) != "", latest_first)).alias(name)

    return duplicates.groupBy("match_email").agg(
        min_by("record_id", oldest_first).alias("survivor_id"),
        count("*").alias("member_count"),
        sort_array(collect_list("record_id")).alias("member_ids"),
        *map(get_latest_non_empty, detail_cols),
    )


def similar_contact_names(
    spark: SparkSession, data_dir: str, *, max_edits: int = MAX_NAME_EDITS
) -> DataFrame:
    """Find contact pairs in the same account with a name edit distance of at most ``max_edits``."""
    contacts = Inputs(spark, data_dir).stored_details(
        CONTACTS, ["account_id", "match_name"]
    )
    contacts = contacts.select("record_id", "account_id", "match_name").dropna()
    pairs = find_similar_records(contacts.toDF("record_id", "group", "text"), max_edits)
    return pairs.withColumnRenamed("group", "account_id")


def build_contact_links(contacts: DataFrame) -> DataFrame:
    """Link each contact to the ``first_holder`` of its ``match_email`` and of its ``match_phone``.

    This yields the same connected components as linking every pair that shares a value. Emails
    contain an @ and phone numbers only digits, so the two cannot collide.
    """
    match_value = explode(array_compact(array("match_email", "match_phone"))).alias(
        "value"
    )
    return filter_shared_values(
        stage(contacts.select("record_id", match_value)), "value"
    ).drop("value")


def contact_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster contacts that are transitively connected by shared emails or phone numbers."""
    inputs = Inputs(spark, data_dir)
    edges = build_contact_links(
        inputs.stored_details(CONTACTS, ["match_email", "match_phone"])
    )
    components = connected_components(edges, "record_id", "first_holder")
    members = components.toDF("record_id", "cluster_id")

    sizes = members.groupBy("cluster_id").agg((count("*") + 1).alias("cluster_size"))
    clustered = union_by_name(
        [
            skew_join(members, sizes, "cluster_id"),
            sizes.withColumn("record_id", col("cluster_id")),
        ]
    )
    return (
        inputs.table(CONTACTS.table)
        .join(clustered, "record_id", "left")
        .select(
            "record_id",
            coalesce("cluster_id", "record_id").alias("cluster_id"),
            coalesce("cluster_size", lit(1)).alias("cluster_size"),
        )
    )
