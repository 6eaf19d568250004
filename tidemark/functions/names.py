"""Helpers for column names supplied by the caller or derived from the data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that is not used in any of the DataFrames."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
