"""Window functions over per-key sequences that may be too large for one task.

A plain window sends all rows of a key to one task. Here each hot key is range-partitioned into
slices by position. The window runs on each slice independently, and the result is combined with
aggregates of the other slices, computed with one row per slice. Other keys are not split.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from math import inf
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tidemark.operators.skew import SPLITS_PER_TASK, hot_key_condition, sample_for_skew
from tidemark.operators.staging import is_broadcastable, stage
from tidemark.session import get_shuffle_partitions

_UNSPLIT_SLICE = -1


class WindowFeature(NamedTuple):
    """A window expression computed from a row's preceding or following rows.

    ``scan`` is the window function, ``summarise`` aggregates a slice (given the value and the
    position) for use by other slices, and ``combine`` merges the in-slice and cross-slice results.
    """

    value: Column
    scan: Callable[[Column, WindowSpec], Column]
    summarise: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def lag_columns(*columns: str) -> WindowFeature:
    """Get the given columns of the previous row as a struct; null on a key's first row."""
    return WindowFeature(
        struct(*columns), lambda v, w: lag(v).over(w), max_by, coalesce
    )


def lead_columns(*columns: str) -> WindowFeature:
    """Get the given columns of the next row as a struct; null on a key's last row."""
    return WindowFeature(
        struct(*columns), lambda v, w: lead(v).over(w), min_by, coalesce
    )


def last_before(value: Column) -> WindowFeature:
    """Get the last non-null value in the preceding rows."""
    return WindowFeature(
        value,
        lambda v, w: last(v, ignorenulls=True).over(_preceding_frame(w)),
        lambda v, position: max_by(v, when(v.isNotNull(), position)),
        coalesce,
    )


def max_before(value: Column) -> WindowFeature:
    """Get the maximum value in the preceding rows; null if there is none."""
    return WindowFeature(
        value,
        lambda v, w: F.max(v).over(_preceding_frame(w)),
        lambda v, _: F.max(v),
        greatest,
    )


def sum_before(value: Column) -> WindowFeature:
    """Sum the values in the preceding rows; 0 if there are none."""
    return WindowFeature(
        value,
        lambda v, w: coalesce(F.sum(v).over(_preceding_frame(w)), lit(0)),
        lambda v, _: F.sum(v),
        lambda in_slice, cross_slice: in_slice + coalesce(cross_slice, lit(0)),
    )


@dataclass(frozen=True)
class Sequences:
    """Rows ordered within each key. All window features share a single shuffle of the rows."""

    _rows: DataFrame
    _keys: list[str]
    _is_sliced: bool

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], position: Column) -> Sequences:
        """Order rows by an integer position that is unique within each key, nulls first.

        The key columns must not be null. A large ``df`` is read more than once, so stage it if it
        is expensive to compute.
        """
        keys = list(keys)
        df = df.withColumn("_position", coalesce(position.cast("long"), lit(-(2**63))))
        if is_broadcastable(df):
            return cls(df, keys, False)

        sample = sample_for_skew(df)
        is_hot = hot_key_condition(sample, keys)
        if is_hot is None:
            return cls(df, keys, False)

        num_slices = SPLITS_PER_TASK * get_shuffle_partitions(df.sparkSession)
        probabilities = [index / num_slices for index in range(1, num_slices)]
        quantiles = sample.where(is_hot).approxQuantile(
            "_position", probabilities, 0.1 / num_slices
        )
        splits = [-inf, *sorted(set(quantiles) or {0.0}), inf]
        bucketizer = Bucketizer(splits=splits, inputCol="_position", outputCol="_slice")
        slice_id = when(is_hot, col("_slice").cast("int")).otherwise(_UNSPLIT_SLICE)
        return cls(bucketizer.transform(df).withColumn("_slice", slice_id), keys, True)

    @classmethod
    def overall(cls, df: DataFrame, position: Column) -> Sequences:
        """Order all rows as one global sequence, sliced like any other hot key."""
        return cls.of(stage(df.withColumn("_all", lit(True))), ["_all"], position)

    @property
    def rows(self) -> DataFrame:
        """The rows, with a column for each window feature added so far."""
        return self._rows.drop("_position", "_slice", "_all")

    def where(self, condition: Column) -> Sequences:
        """Filter the rows that subsequent window features are computed over."""
        return replace(self, _rows=self._rows.where(condition))

    def look(self, **features: WindowFeature) -> Sequences:
        """Add one column per window feature, named after its keyword argument."""
        partition_keys = [*self._keys, "_slice"] if self._is_sliced else self._keys
        window = Window.partitionBy(*partition_keys).orderBy("_position")
        in_slice = {
            name: feature.scan(feature.value, window)
            for name, feature in features.items()
        }
        if not self._is_sliced:
            return replace(self, _rows=self._rows.withColumns(in_slice))

        combined = {
            name: feature.combine(in_slice[name], col("_carried")[name])
            for name, feature in features.items()
        }
        joined = self._rows.join(self._carried(features), partition_keys, "left")
        return replace(self, _rows=joined.withColumns(combined).drop("_carried"))

    def _carried(self, features: dict[str, WindowFeature]) -> DataFrame:
        """For each slice of a hot key, compute every feature over the key's other slices."""
        position = col("_position")
        summaries = (
            self._rows.where(col("_slice") != _UNSPLIT_SLICE)
            .groupBy(*self._keys, "_slice")
            .agg(
                *(
                    feature.summarise(feature.value, position).alias(n)
                    for n, feature in features.items()
                )
            )
        )
        window = Window.partitionBy(*self._keys).orderBy("_slice")
        cross_slice = [
            feature.scan(col(name), window).alias(name)
            for name, feature in features.items()
        ]
        return summaries.select(
            *self._keys, "_slice", struct(*cross_slice).alias("_carried")
        )
