"""Jobs for customer accounts, which are derived solely from references on contacts and deals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct, when

from tidemark.entities import CONTACTS, DEALS
from tidemark.folders import resolve_output_folder
from tidemark.functions import records as R
from tidemark.functions.times import to_micros
from tidemark.operators.merge import union_by_name
from tidemark.sinks.tables import publish
from tidemark.sources.inputs import Inputs, label

_ACCOUNT_COLUMNS = ["account_id", "account_name"]
_TOTAL_TYPE = "decimal(38,2)"


def account_overview(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write one row per account, with its contact count and open, won and lost deal totals.

    The account name comes from the most recently modified row that has one; null timestamps sort
    last, and ties go to the smallest name. A sum is null if none of its deals has an amount. Rows
    without an account are excluded.

    Both tables are unioned and aggregated once, with no join, so even the largest account shuffles
    just one row per task.
    """
    inputs = Inputs(spark, data_dir)
    entity_columns = {
        CONTACTS: _ACCOUNT_COLUMNS,
        DEALS: [*_ACCOUNT_COLUMNS, "stage", "amount"],
    }
    records = union_by_name(
        label(inputs.stored_details(e, names), e) for e, names in entity_columns.items()
    )

    name = col("account_name")
    modified_micros = to_micros(col("modified_time_utc"))
    name_sort_key = struct(modified_micros.isNull(), -modified_micros, name)
    is_deal = col("entity_name") == DEALS.name
    is_won = R.is_won(col("stage"))
    is_open = is_deal & is_won.isNull()
    accounts = (
        records.where(col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(
            F.min(when(name != "", name_sort_key)).account_name.alias("account_name"),
            count_if(~is_deal).alias("contact_count"),
            count_if(is_open).alias("open_deals"),
            count_if(is_won).alias("won_deals"),
            count_if(~is_won).alias("lost_deals"),
            F.sum(when(is_open, col("amount"))).cast(_TOTAL_TYPE).alias("open_amount"),
            F.sum(when(is_won, col("amount"))).cast(_TOTAL_TYPE).alias("won_amount"),
        )
    )
    return publish(accounts, resolve_output_folder(spark, out_dir) / "accounts")
