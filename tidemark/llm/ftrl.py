"""Sparse multinomial logistic regression, trained with follow-the-regularised-leader (FTRL).

The update is FTRL-Proximal with elastic-net penalties (McMahan et al., "Ad Click Prediction",
2013). Shards of the examples are trained in parallel from the same initial state, and their states
are averaged before the next pass (McDonald et al., "Distributed Training Strategies", 2010).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from tidemark.llm.texts import lengths_to_offsets, concat_ranges, build_struct_array

FEATURES_SCHEMA = "struct<indices: array<int>, values: array<float>>"


@dataclass(frozen=True)
class CsrMatrix:
    """A matrix in compressed sparse row (CSR) format."""

    offsets: np.ndarray
    indices: np.ndarray
    values: np.ndarray

    @classmethod
    def from_arrow(cls, features: pa.StructArray) -> CsrMatrix:
        """Build a matrix from an Arrow array of type ``FEATURES_SCHEMA``."""
        indices, values = features.flatten()
        offsets = lengths_to_offsets(indices.value_lengths().to_numpy())
        return cls(offsets, indices.flatten().to_numpy(), values.flatten().to_numpy())

    def to_arrow(self) -> pa.StructArray:
        """Convert to an Arrow array of type ``FEATURES_SCHEMA``."""
        offsets = pa.array(self.offsets, pa.int32())
        return build_struct_array(
            indices=pa.ListArray.from_arrays(offsets, self.indices.astype(np.int32)),
            values=pa.ListArray.from_arrays(offsets, self.values.astype(np.float32)),
        )

    @cached_property
    def lengths(self) -> np.ndarray:
        """The number of stored entries in each row."""
        return np.diff(self.offsets)

    def take(self, row_indices: np.ndarray) -> CsrMatrix:
        """Select rows by index."""
        entry_indices = concat_ranges(
            self.offsets[row_indices], self.lengths[row_indices]
        )
        offsets = lengths_to_offsets(self.lengths[row_indices])
        return CsrMatrix(
            offsets, self.indices[entry_indices], self.values[entry_indices]
        )

    def row_sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum ``entry_values``, which has one value per stored entry, by row."""
        sums = np.zeros(len(self.lengths))
        non_empty = self.lengths > 0
        sums[non_empty] = np.add.reduceat(entry_values, self.offsets[:-1][non_empty])
        return sums

    def logits(self, weights: np.ndarray) -> np.ndarray:
        """Compute (rows, classes) logits from (classes, features + 1) ``weights``, bias last."""
        products = [
            self.row_sums(self.values * row.take(self.indices)) for row in weights
        ]
        return np.stack(products, axis=1) + weights[:, -1]


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class Ftrl:
    """The FTRL optimiser and its hyperparameters. Each shard runs ``steps`` mini-batches per pass."""

    alpha: float
    beta: float
    l1: float
    l2: float
    passes: int
    steps: int
    batch_rows: int
    shard_rows: int

    def fit(self, examples: DataFrame, num_features: int, classes: int) -> np.ndarray:
        """Train on ``examples`` and return weights for :meth:`CsrMatrix.logits`.

        ``examples`` has ``features``, a ``target`` probability per class, and an ``order`` hash that
        determines shard assignment and training order, so the result is independent of partitioning.
        """
        num_shards = max(1, math.ceil(examples.count() / self.shard_rows))
        state = np.zeros((2, classes, num_features + 1), np.float32)
        for _ in range(self.passes):
            state = self._pass(
                examples.withColumn("shard", pmod("order", num_shards)),
                state,
                num_shards,
            )
        return self._weights(*state)

    def _pass(
        self, examples: DataFrame, state: np.ndarray, num_shards: int
    ) -> np.ndarray:
        state_bc = examples.sparkSession.sparkContext.broadcast(state)

        def train_shard(shard: pa.Table) -> pa.Table:
            delta_z, delta_n = (
                self._train(shard.sort_by("order"), state_bc.value) - state_bc.value
            ).reshape(2, -1)
            indices = np.flatnonzero((delta_z != 0) | (delta_n != 0))
            return pa.table(
                {"cell": indices, "z": delta_z[indices], "n": delta_n[indices]}
            )

        deltas = examples.groupBy("shard").applyInArrow(
            train_shard, "cell bigint, z float, n float"
        )
        totals = deltas.groupBy("cell").agg(F.sum("z"), F.sum("n")).toArrow()
        state_bc.unpersist()
        indices, *sums = (column.to_numpy() for column in totals.columns)
        state = state.copy()
        state.reshape(2, -1)[:, indices] += np.stack(sums) / num_shards
        return state

    def _weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        soft_thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def _train(self, shard: pa.Table, state: np.ndarray) -> np.ndarray:
        features = CsrMatrix.from_arrow(shard["features"].combine_chunks())
        targets = (
            shard["target"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(shard), -1)
        )
        state = state.copy()
        batch_size = min(self.batch_rows, len(shard))
        for step in range(self.steps):
            batch_indices = np.arange(step * batch_size, (step + 1) * batch_size) % len(
                shard
            )
            self._step(state, features.take(batch_indices), targets[batch_indices])
        return state

    def _step(self, state: np.ndarray, batch: CsrMatrix, targets: np.ndarray) -> None:
        """Update ``state`` in place for the bias and the features present in the batch."""
        active_features, local_indices = np.unique(batch.indices, return_inverse=True)
        columns = np.append(active_features, -1)
        z, n = state[:, :, columns]
        weights = self._weights(z, n)
        errors = (
            softmax(
                CsrMatrix(batch.offsets, local_indices, batch.values).logits(weights)
            )
            - targets
        )
        entry_gradients = np.repeat(errors.T, batch.lengths, axis=1) * batch.values
        feature_gradients = np.stack(
            [
                np.bincount(local_indices, row, len(active_features))
                for row in entry_gradients
            ]
        )
        gradient = np.column_stack([feature_gradients, errors.sum(axis=0)])
        updated_n = n + gradient**2
        sigma = (np.sqrt(updated_n) - np.sqrt(n)) / self.alpha
        state[:, :, columns] = z + gradient - sigma * weights, updated_n
