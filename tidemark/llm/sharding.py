"""Deterministic shuffling of a table into shards balanced by row count.

Rows are numbered from 0, and a keyed Feistel permutation maps each row number to a *position*.
The shard is the position modulo the shard count, and the slot is the quotient. The permutation is
invertible and needs no lookup table, so a data loader can locate any row for any seed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    sequence,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

from tidemark.functions.names import unique_column_name
from tidemark.llm.texts import lengths_to_offsets
from tidemark.llm.workers import prepare_workers
from tidemark.operators.staging import create_control_table
from tidemark.session import get_shuffle_partitions

FEISTEL_KEYS = 6
# Rows are numbered within hash ranges. One count per range is collected to the driver.
_RANGES_PER_TASK = 16
_MAX_RANGE_BITS = 20
_COPIES_PER_CHUNK = 10_000


def _splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


@dataclass(frozen=True)
class FeistelPermutation:
    """A keyed permutation of the integers in ``[0, size)``.

    The network's domain size is a power of four. Out-of-range values are permuted again until they
    are back in range (cycle walking), which takes fewer than four passes on average.
    """

    size: int
    seed: int = 0

    def forward(self, row_numbers: np.ndarray) -> np.ndarray:
        """Map row numbers to shuffled positions."""
        return self._walk(row_numbers, self._keys())

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Map positions (``slot * shards + shard``) back to row numbers."""
        return self._walk(positions, self._keys()[::-1])

    def _keys(self) -> np.ndarray:
        return _splitmix64_mix(
            _splitmix64_mix(np.arange(1, FEISTEL_KEYS + 1, dtype=np.uint64))
            + self.seed % 2**64
        )

    def _walk(self, numbers: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(numbers).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Only the numbers from 0 to {self.size - 1} are permuted")
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        mask = (1 << half_bits) - 1
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for key in round_keys:
                left, right = right, left ^ (_splitmix64_mix(right + key) & mask)
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def assign_shards(df: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot``. Shard sizes differ by at most one row, and slots are contiguous.

    The result depends on row content and the seed, not on row order or partitioning. Nulls and
    strings of any length are supported, each duplicate row gets its own slot, and empty input gives
    an empty result. Existing ``shard`` and ``slot`` columns are replaced. ``df`` is evaluated twice
    and must return the same rows both times.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    prepare_workers(df.sparkSession)
    df = df.drop("shard", "slot")
    position_col = unique_column_name("number", df)
    numbered, row_count = _number_rows(df.select(struct("*").alias("row")))
    permutation = FeistelPermutation(row_count, seed)

    @arrow_udf("bigint")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(row_numbers.to_numpy()))

    permuted = numbered.select("row.*", permute("number").alias(position_col))
    shard = (permuted[position_col] % shards).cast("int")
    slot = expr(f"{position_col} div {shards}")
    return permuted.withColumns({"shard": shard, "slot": slot}).drop(position_col)


def write_shards(df: DataFrame, path: str, shards: int, seed: int = 0) -> None:
    """Write a new Parquet dataset partitioned by ``shard`` and sorted by ``slot``.

    Each file holds a range of slots, so multiple tasks can write one shard in parallel.
    """
    sharded = assign_shards(df, shards, seed).repartitionByRange("shard", "slot")
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _number_rows(df: DataFrame) -> tuple[DataFrame, int]:
    """Return each ``row`` with its ``number``, ranked by two content hashes, and the row count."""
    spark = df.sparkSession
    num_partitions = get_shuffle_partitions(df.sparkSession)
    range_bits = min((num_partitions * _RANGES_PER_TASK).bit_length(), _MAX_RANGE_BITS)
    row_json = to_json("row", {"timeZone": "UTC"})
    sort_key = struct(xxhash64(row_json).alias("hash"), F.hash(row_json).alias("tie"))
    hashed = df.withColumn("order", sort_key)
    hashed = hashed.withColumn("range", shiftright("order.hash", 64 - range_bits))

    range_counts = hashed.groupBy("range").count().toArrow().sort_by("range")
    range_sizes = range_counts["count"].to_numpy()
    *offsets, row_count = lengths_to_offsets(range_sizes).tolist()
    range_offsets = zip(range_counts["range"].to_pylist(), offsets)
    range_offsets = broadcast(
        create_control_table(spark, range_offsets, "range bigint, first bigint")
    )
    range_window = Window.partitionBy("range").orderBy("order")

    if range_sizes.max(initial=0) <= max(
        row_count // num_partitions, _COPIES_PER_CHUNK
    ):
        row_number = col("first") + F.row_number().over(range_window) - 1
        return (
            hashed.join(range_offsets, "range").select(
                "row", row_number.alias("number")
            ),
            row_count,
        )

    # Only duplicate rows can skew a hash range. Count them, then expand them in parallel chunks.
    distinct = hashed.groupBy("range", "order", "row").agg(count("*").alias("copies"))
    running_total = F.sum("copies").over(
        range_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    spans = distinct.join(range_offsets, "range").withColumn(
        "last", col("first") + running_total - 1
    )
    chunk_starts = sequence(
        spans["last"] - spans.copies + 1, "last", lit(_COPIES_PER_CHUNK)
    )
    chunks = spans.select(
        "row", "last", explode(chunk_starts).alias("cut")
    ).repartition(num_partitions, "cut")
    row_numbers = sequence("cut", least("last", chunks.cut + _COPIES_PER_CHUNK - 1))
    return chunks.select("row", explode(row_numbers).alias("number")), row_count
