"""An exact median that, unlike Spark's, does not collect a group's values into a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from tidemark.operators.sequences import Sequences, sum_before
from tidemark.operators.skew import skew_join
from tidemark.operators.staging import stage_if_large


def exact_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the exact ``median`` of an integer column for each key.

    Even-sized groups use the mean of the two middle values. Keys and values must be non-null.
    """
    frequency = col("count")
    preceding_count = col("below")
    histogram = stage_if_large(df.groupBy(*keys, value_col).count())
    group_sizes = histogram.groupBy(*keys).agg(F.sum(frequency).alias("size"))
    with_sizes = stage_if_large(skew_join(histogram, group_sizes, keys))
    ranked = (
        Sequences.of(with_sizes, keys, col(value_col))
        .look(below=sum_before(frequency))
        .rows
    )
    middle_values = ranked.where(
        col("size").between(2 * preceding_count, 2 * (preceding_count + frequency))
    )
    return middle_values.groupBy(*keys).agg(avg(value_col).alias("median"))
