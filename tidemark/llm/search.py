"""Exact top-k search by integer inner product.

Queries and data are each partitioned into blocks of bounded size. A task builds cover trees for one
query block and one data block and runs a dual-tree search. The top matches from all block pairs
are then merged per query.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
)

from tidemark.llm.cover_tree import NO_SCORE, DualTreeSearch
from tidemark.llm.workers import prepare_workers
from tidemark.operators.staging import stage

BLOCK_ROWS = 16_384

_MATCH_COLUMNS = ["query_id", "vec_id", "score"]


def quantize(embedding: Column | str, scale: int = 256) -> Column:
    """Quantize each component to ``floor(scale * x)``; return null if any is null or non-finite."""
    doubles = transform(embedding, lambda x: x.cast("double"))
    all_finite = forall(doubles, lambda x: F.abs(x) < math.inf)
    return when(all_finite, transform(doubles, lambda x: floor(x * scale)))


def find_top_k_matches(
    queries: DataFrame, data: DataFrame, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` matches.

    Both inputs need ``vec_id`` and an integer ``vector``; other columns are ignored. A query never
    matches its own id, and ties are broken by the smaller id. Rows with a null id, vector or
    component are dropped, as are duplicate rows. Queries with the same id share one ranking.
    Shorter vectors are zero-padded, and scores that overflow 64 bits are clamped. If either input
    is empty, so is the result. ``block_rows`` affects performance only.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    prepare_workers(data.sparkSession)
    queries, data = _filter_valid_vectors(queries), _filter_valid_vectors(data)
    block_counts = {
        name: max(1, math.ceil(df.count() / block_rows))
        for name, df in {"query_block": queries, "data_block": data}.items()
    }

    def assign_tiles(df: DataFrame, hash_col: str, replica_col: str) -> DataFrame:
        df = df.withColumn(
            hash_col, pmod(F.hash("vec_id", "vector"), block_counts[hash_col])
        )
        df = df.withColumn(
            replica_col, explode(sequence(lit(0), lit(block_counts[replica_col] - 1)))
        )
        return df.withColumn("is_query", lit(hash_col == "query_block"))

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, k)

    tiles = (
        assign_tiles(queries, *block_counts)
        .unionByName(assign_tiles(data, *reversed(block_counts)))
        .groupBy(*block_counts)
    )
    matches = tiles.applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(col("vec_id").cast("long"), col("vector").cast("array<bigint>"))
    return stage(
        df.dropna().where(forall("vector", lambda x: x.isNotNull())).distinct()
    )


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    tile = tile.sort_by("vec_id")
    ids = tile["vec_id"].to_numpy()
    is_query = tile["is_query"].to_numpy()
    if is_query.all() or not is_query.any():
        return pa.table(dict.fromkeys(_MATCH_COLUMNS, ids[:0]))
    lengths = pc.list_value_length(tile["vector"]).to_numpy()
    vectors = np.zeros((len(tile), lengths.max()), np.int64)
    value_mask = np.arange(lengths.max()) < lengths[:, None]
    vectors[value_mask] = pc.list_flatten(tile["vector"]).to_numpy()

    top_k = DualTreeSearch(
        ids[is_query], vectors[is_query], ids[~is_query], vectors[~is_query], k
    )
    has_match = top_k.scores != NO_SCORE
    query_ids = np.repeat(ids[is_query], has_match.sum(axis=1))
    return pa.table(
        [query_ids, top_k.ids[has_match], top_k.scores[has_match]], _MATCH_COLUMNS
    )
