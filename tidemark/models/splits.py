"""Time-based train/test splits, so models are evaluated on records newer than the training data."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from tidemark.functions.times import utc_literal

TRAIN, TEST, SCORE = "train", "test", "score"

TEST_SPLIT_START = datetime(2023, 7, 1)


def data_split(has_label: Column, test_from: datetime) -> Column:
    """Assign ``data_split``: score if unlabelled, test if created since the cutoff, else train."""
    in_test_period = col("created_time_utc") >= utc_literal(test_from)
    labelled_split = when(in_test_period, TEST).otherwise(TRAIN)
    return when(has_label, labelled_split).otherwise(SCORE).alias("data_split")


def filter_split(df: DataFrame, split_name: str) -> DataFrame:
    """Return the rows in the given split."""
    return df.where(col("data_split") == split_name)
