"""Contact jobs: the typed table, monthly growth and contact-to-deal conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lead,
    lit,
    months_between,
    sequence,
    when,
)

from tidemark.entities import CONTACTS, DEALS, OWNED_ENTITIES
from tidemark.folders import resolve_output_folder
from tidemark.functions.records import WON_STAGE
from tidemark.functions.times import MICROS_PER_DAY, month_start, to_micros
from tidemark.operators.merge import union_by_name
from tidemark.operators.skew import skew_join
from tidemark.operators.staging import stage_if_large
from tidemark.sinks.tables import publish
from tidemark.sources.inputs import Inputs

CONVERSION_DAYS = 90

CONTACT_DETAILS = (
    "first_name",
    "last_name",
    "contact_email",
    "phone",
    "title",
    "lead_source",
    "mailing_city",
    "account_id",
    "email_opt_out",
    "tags",
)


def flatten_contacts(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write a typed contact table. A missing or mistyped field makes only its own column null."""
    contacts = Inputs(spark, data_dir).stored_details(CONTACTS, CONTACT_DETAILS)
    typed_contacts = contacts.select("record_id", "owner_id", *CONTACT_DETAILS)
    typed_contacts = typed_contacts.withColumnRenamed("contact_email", "email")
    return publish(
        typed_contacts, resolve_output_folder(spark, out_dir) / "contacts_typed"
    )


def contact_conversion_cohorts(
    spark: SparkSession, data_dir: str, *, within_days: int = CONVERSION_DAYS
) -> DataFrame:
    """Compute contact-to-deal conversions and wins by creation month and lead source.

    Only deals created within ``within_days`` after the contact are counted.
    """
    inputs = Inputs(spark, data_dir)
    created_at = col("created_time_utc")
    cohort_keys = ["cohort_month", "lead_source"]
    contacts = stage_if_large(
        inputs.stored_details(CONTACTS, ["lead_source"])
        .where(created_at.isNotNull())
        .select(
            col("record_id").alias("contact_id"),
            to_micros(created_at).alias("contact_created"),
            month_start(created_at).alias("cohort_month"),
            "lead_source",
        )
    )
    deals = inputs.stored_details(DEALS, ["contact_id", "stage"]).select(
        "record_id",
        "contact_id",
        to_micros(created_at).alias("deal_created"),
        col("stage").eqNullSafe(WON_STAGE).alias("is_won"),
    )
    time_to_deal = col("deal_created") - col("contact_created")
    converted = (
        skew_join(stage_if_large(deals.dropna()), contacts, "contact_id", "inner")
        .where(time_to_deal.between(0, within_days * MICROS_PER_DAY))
        .groupBy(*cohort_keys, "contact_id")
        .agg(bool_or("is_won").alias("is_won"))
    )
    counts = (
        union_by_name([contacts, converted])
        .groupBy(*cohort_keys)
        .agg(
            count("contact_created").alias("contact_count"),
            count("is_won").alias("converted_count"),
            count_if("is_won").alias("won_count"),
        )
    )
    return counts.withColumn(
        "conversion_rate", col("converted_count") / col("contact_count")
    )


def record_growth_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count contacts and deals created per month, including empty months, with running totals."""
    month = col("month_start")
    monthly_counts = (
        Inputs(spark, data_dir)
        .stored(OWNED_ENTITIES)
        .where(col("created_time_utc").isNotNull())
        .groupBy(
            "entity_name", month_start(col("created_time_utc")).alias("month_start")
        )
        .agg(
            count("*").alias("created_count"),
            count_distinct("owner_id").alias("owner_count"),
        )
    )
    # Window partitions stay small, with one row per month. Each row is then exploded to fill in
    # the missing months before the next row.
    window = Window.partitionBy("entity_name").orderBy(month)
    gap = coalesce(months_between(lead(month).over(window), month).cast("int"), lit(1))
    offset = col("offset")
    return (
        monthly_counts.withColumns(
            {"running_count": F.sum("created_count").over(window), "gap": gap}
        )
        .withColumn("offset", explode(sequence(lit(0), col("gap") - 1)))
        .select(
            "entity_name",
            add_months(month, offset).alias("month_start"),
            *(
                when(offset == 0, col(n)).otherwise(0).alias(n)
                for n in monthly_counts.columns[2:]
            ),
            "running_count",
        )
    )
