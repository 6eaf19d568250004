"""Key-based deduplication and upserts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    max_by,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from tidemark.operators.staging import is_broadcastable, stage_if_large

# Maximum size of the broadcast Bloom filter in 64-bit words (32 MB), and the maximum key count
# at which it still rules out about 75% of non-matching rows.
MAX_BLOOM_WORDS = 2**22
MAX_BLOOM_KEYS = 16 * MAX_BLOOM_WORDS

# Bloom filtering scans the target twice, so it only pays off when most rows are unmatched.
MAX_BLOOM_KEY_FRACTION = 0.2


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def get_latest_by_key(
    df: DataFrame, keys: Sequence[str], order_col: str | Column, *extra_aggs: Column
) -> DataFrame:
    """Return the row with the greatest ``order_col`` for each key, plus any extra aggregates.

    Uses an aggregation instead of a window: map-side partial aggregation leaves one row per key in
    each task, so a hot key costs no more to shuffle than any other. A row with a null ``order_col``
    is never selected; within a struct, nulls sort first.
    """
    value_columns = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        max_by(struct(*value_columns), order_col).alias("_row"), *extra_aggs
    )
    return latest.select(*keys, "_row.*", *latest.columns[len(keys) + 1 :])


def split_by_keys(target: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the target into rows that match ``keys`` and rows that do not, minimising the shuffle.

    Small key sets are broadcast. Spark needs their size at planning time, so potentially large
    ones are staged first. If the key set is too large to broadcast but small relative to the
    target, a size-capped Bloom filter rules out most rows and only the rest are shuffled.
    """
    join_keys = keys.columns
    candidates = target
    non_candidates = []
    if not is_broadcastable(target) and not is_broadcastable(
        keys := stage_if_large(keys)
    ):
        key_count = keys.count()
        if key_count <= min(MAX_BLOOM_KEYS, MAX_BLOOM_KEY_FRACTION * target.count()):
            *non_candidates, candidates = _split_by_bloom_filter(
                target, keys, words=min(key_count + 1, MAX_BLOOM_WORDS)
            )
    unmatched = union_by_name(
        [candidates.join(keys, join_keys, "left_anti"), *non_candidates]
    )
    return candidates.join(keys, join_keys, "left_semi"), unmatched


def semi_join_keys(target: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the target rows that match ``keys``. See :func:`split_by_keys`."""
    return split_by_keys(target, keys)[0]


def anti_join_keys(target: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the target rows that do not match ``keys``. See :func:`split_by_keys`."""
    return split_by_keys(target, keys)[1]


def prune_target(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prune the target to the changed keys, unless it is already small enough to broadcast."""
    return (
        target
        if is_broadcastable(target)
        else semi_join_keys(target, changes.select(*keys))
    )


def _split_by_bloom_filter(
    target: DataFrame, keys: DataFrame, words: int
) -> tuple[DataFrame, DataFrame]:
    """Split the target into definite non-matches and possible matches."""
    key_hash = xxhash64(*(col(n).cast(target.schema[n].dataType) for n in keys.columns))
    word_index = pmod(shiftright(key_hash, 6), lit(words)).alias("_word")
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )

    bitmap = keys.groupBy(word_index).agg(bit_or(bit_mask).alias("_bits"))
    joined = target.select("*", word_index).join(broadcast(bitmap), "_word", "left")
    may_match = coalesce("_bits", lit(0)).bitwiseAND(bit_mask) != 0
    non_candidates = joined.where(~may_match)
    candidates = joined.where(may_match)
    return non_candidates.select(*target.columns), candidates.select(*target.columns)


def upsert(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the target with matching rows fully replaced by the changes and new keys inserted."""
    return union_by_name(
        [changes.select(*target.columns), anti_join_keys(target, changes.select(*keys))]
    )


def with_stored_row(
    changes: DataFrame, target: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add a ``stored`` struct of ``columns`` from the matching target row, or null if unmatched.

    Both inputs must have one row per key. Unmatched target rows are kept out of the shuffle.
    """
    stored = target.select(*keys, struct(*columns).alias("stored"))
    changes = changes if is_broadcastable(stored) else stage_if_large(changes)
    return changes.join(prune_target(stored, changes, keys), list(keys), "left")


def filter_newer_than_stored(
    changes: DataFrame, target: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Drop changes (one per key) whose target row has an equal or greater ``order_col``.

    Reads only the target's keys and ``order_col``, and avoids shuffling it for small change sets.
    """
    incoming = changes.select(*keys, col(order_col).alias("_offered"))
    stale = target.join(incoming, list(keys)).where(col(order_col) >= col("_offered"))
    return changes.join(stale.select(*keys), list(keys), "left_anti")
