"""Hamming-distance similarity join on 64-bit fingerprints using pivot filtering.

By the triangle inequality, the difference between two fingerprints' distances to any pivot is a
lower bound on the distance between them. Pairs whose bound exceeds the threshold for any pivot are
pruned, and only the remaining candidates are compared.

To distribute the work without a cross join, fingerprints are partitioned into *cells* whose members
are equal under a bitmask. If the remaining bits are divided into ``max_distance + 1`` blocks, then
by the pigeonhole principle a matching pair also agrees on at least one whole block. Oversized cells
can therefore be split repeatedly without losing any matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    broadcast,
    col,
    explode,
    lit,
    xxhash64,
)

from tidemark.llm.workers import prepare_workers
from tidemark.operators.skew import skew_join
from tidemark.operators.staging import collect_control_rows, create_control_table, stage

NUM_PIVOTS = 32
MAX_CELL_ROWS = 4096

_CELL_KEY = ["mask", "bits"]


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    num_pivots: int = NUM_PIVOTS,
    max_cell_rows: int = MAX_CELL_ROWS,
) -> DataFrame:
    """Return edges (left, right) with the same connected components as all pairs within ``max_distance``.

    ``fingerprints`` must be unique on ``fingerprint``. Each task emits a spanning forest of the
    edges it finds, so a dense cluster does not produce all of its pairs. ``num_pivots`` and
    ``max_cell_rows`` affect performance but not the resulting components.
    """
    if not 0 <= max_distance < max_cell_rows.bit_length():
        raise ValueError("A cell must be able to hold 2 ** max_distance fingerprints")
    prepare_workers(fingerprints.sparkSession)
    cells = _partition_into_cells(
        _compute_pivot_distances(fingerprints, num_pivots),
        max_distance + 1,
        max_cell_rows,
    )
    sorted_cells = cells.repartition(*_CELL_KEY).sortWithinPartitions(
        *_CELL_KEY, col("distances")[0]
    )
    return sorted_cells.mapInArrow(
        partial(_find_partition_edges, max_distance=max_distance),
        "left long, right long",
    )


def _compute_pivot_distances(fingerprints: DataFrame, num_pivots: int) -> DataFrame:
    pivot_rows = (
        fingerprints.orderBy(xxhash64("fingerprint")).limit(num_pivots).collect()
    )
    distances = [
        bit_count(col("fingerprint").bitwiseXOR(pivot)).cast("tinyint")
        for pivot in [row.fingerprint for row in pivot_rows] or [0]
    ]
    return fingerprints.select("fingerprint", array(*distances).alias("distances"))


def _refine_mask(mask: int, num_blocks: int) -> list[int]:
    """Return signed 64-bit child masks, each extending ``mask`` with one block of its unset bits."""
    unset_bits = [
        1 << bit if bit < 63 else -(1 << bit)
        for bit in range(64)
        if not mask >> bit & 1
    ]
    return [mask + sum(unset_bits[block::num_blocks]) for block in range(num_blocks)]


def _partition_into_cells(
    pivot_distances: DataFrame, num_blocks: int, max_cell_rows: int
) -> DataFrame:
    """Replicate each row into its cells, splitting cells until none exceeds ``max_cell_rows``."""
    initial_masks = lit(_refine_mask(0, num_blocks)).cast("array<bigint>")
    pending = pivot_distances.withColumn("mask", explode(initial_masks))
    completed = []
    while True:
        cells = pending.withColumn("bits", col("fingerprint").bitwiseAND(col("mask")))
        cell_sizes = cells.groupBy(*_CELL_KEY).count()
        oversized = stage(
            cell_sizes.where(col("count") > max_cell_rows).select(*_CELL_KEY)
        )
        if not (masks := collect_control_rows(oversized.select("mask").distinct())):
            return reduce(DataFrame.unionByName, completed, cells)
        completed.append(skew_join(cells, oversized, _CELL_KEY, "left_anti"))

        child_masks = [
            (mask, child)
            for (mask,) in masks
            for child in _refine_mask(mask, num_blocks)
        ]
        child_masks = create_control_table(
            pivot_distances.sparkSession, child_masks, "mask long, finer long"
        )
        child_cells = skew_join(cells, oversized, _CELL_KEY, "left_semi").join(
            broadcast(child_masks), "mask"
        )
        child_cells = child_cells.select(
            "fingerprint", "distances", col("finer").alias("mask")
        )
        pending = stage(child_cells.distinct())


def _assign_cell_ids(batch: pa.RecordBatch) -> np.ndarray:
    mask = batch["mask"].to_numpy()
    bits = batch["bits"].to_numpy()
    return np.concatenate(
        [[0], np.cumsum((mask[1:] != mask[:-1]) | (bits[1:] != bits[:-1]))]
    )


def _align_batches_to_cells(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch the rows so that no cell is split across batches."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        combined = pa.concat_batches([*buffered, batch])
        cell_ids = _assign_cell_ids(combined)
        last_cell_start = int(np.searchsorted(cell_ids, cell_ids[-1]))
        yield combined.slice(0, last_cell_start)
        buffered = [combined.slice(last_cell_start)]
    yield from buffered


def _find_partition_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, _align_batches_to_cells(batches)):
        fingerprints = batch["fingerprint"].to_numpy()
        pivot_distances = (
            batch["distances"].flatten().to_numpy().reshape(len(batch), -1).T.copy()
        )
        nodes, node_ids = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(nodes))
        for left, right in generate_candidate_pairs(
            pivot_distances, _assign_cell_ids(batch), max_distance
        ):
            is_match = (
                np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
                )
                <= max_distance
            )
            roots = _union_components(
                roots, node_ids[left[is_match]], node_ids[right[is_match]]
            )
        non_root = roots != np.arange(len(nodes))
        yield pa.record_batch(
            {"left": nodes[non_root], "right": nodes[roots[non_root]]}
        )


def generate_candidate_pairs(
    pivot_distances: np.ndarray, cell_ids: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs that share a cell and pass every pivot filter.

    ``pivot_distances`` has a row per pivot and a column per fingerprint. Columns must be sorted by
    cell and distance to the first pivot, so that each column's candidates follow it contiguously.
    """
    sort_keys = cell_ids * 128 + pivot_distances[0]
    candidate_counts = (
        np.searchsorted(sort_keys, sort_keys + max_distance, "right")
        - np.arange(len(sort_keys))
        - 1
    )
    for offset in range(1, candidate_counts.max() + 1):
        left = np.flatnonzero(candidate_counts >= offset)
        for distances in pivot_distances[1:]:
            left = left[
                np.abs(distances[left] - distances[left + offset]) <= max_distance
            ]
            if not len(left):
                break
        else:
            yield left, left + offset


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Apply union-find to the given edges and return the smallest node in each node's component."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
