"""A linear-chain conditional random field (CRF), vectorized over batches of sequences."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tidemark.llm.texts import lengths_to_offsets, concat_ranges

_ADAM_DECAYS = 0.9, 0.99


@dataclass(frozen=True)
class _Batch:
    """Packed sequences, with tokens sorted by position and then by descending sequence length.

    Each time step is a contiguous slice, so no padding is needed. ``steps`` holds (previous,
    current) slice pairs that align each token with its predecessor.
    """

    order: np.ndarray
    steps: list[tuple[slice, slice]]

    @classmethod
    def of(cls, lengths: np.ndarray) -> _Batch:
        sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        seq_ids = np.argsort(-lengths, kind="stable")[
            concat_ranges(np.zeros_like(sizes), sizes)
        ]
        order = lengths_to_offsets(lengths)[seq_ids] + np.repeat(
            np.arange(len(sizes)), sizes
        )
        bounds = lengths_to_offsets(sizes).tolist()
        steps = [
            (slice(a, a + c - b), slice(b, c))
            for a, b, c in zip(bounds, bounds[1:], bounds[2:])
        ]
        return cls(order, steps)


@dataclass(frozen=True)
class Crf:
    """A CRF with emission weights per feature and label, and transition scores per label pair.

    ``features`` has one row per feature template and one column per token, and ``lengths`` gives
    the number of consecutive tokens in each sequence. ``lead`` is a fixed bias on label 0, making
    it the default for tokens unlike any seen in training.
    """

    weights: np.ndarray
    transitions: np.ndarray
    lead: float = 0.0

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        lengths: np.ndarray,
        labels: np.ndarray,
        shape: tuple[int, int],
        l2: float = 0.05,
        num_steps: int = 80,
        learning_rate: float = 0.3,
        default_label_bias: float = 12.0,
    ) -> Crf:
        """Maximize the L2-regularized likelihood with Adam. ``shape`` is (n_features, n_labels)."""
        batch = _Batch.of(lengths)
        features = features[:, batch.order]
        targets = np.eye(shape[1])[labels[batch.order]]
        params = np.zeros((sum(shape), shape[1]))
        first_moment = np.zeros_like(params)
        second_moment = np.zeros_like(params)
        for step in range(1, num_steps + 1):
            model = cls(*np.split(params, shape[:1]), default_label_bias)
            gradient = model._gradient(features, targets, batch) + l2 * params
            first_moment += (1 - _ADAM_DECAYS[0]) * (gradient - first_moment)
            second_moment += (1 - _ADAM_DECAYS[1]) * (gradient**2 - second_moment)
            scale = np.sqrt(second_moment / (1 - _ADAM_DECAYS[1] ** step)) + 1e-8
            params -= (
                learning_rate * first_moment / (1 - _ADAM_DECAYS[0] ** step) / scale
            )
        return cls(*np.split(params.astype(np.float32), shape[:1]), default_label_bias)

    def viterbi(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each token's label on its sequence's best path, breaking ties by smaller label."""
        batch = _Batch.of(lengths)
        scores = self._emissions(features).take(batch.order, axis=0).T.copy()
        for prev, curr in batch.steps:
            relative = scores[:, prev] - scores[0, prev]
            scores[:, curr] += (relative[:, None] + self.transitions[:, :, None]).max(
                axis=0
            )
        path = scores.argmax(axis=0)
        for prev, curr in reversed(batch.steps):
            path[prev] = (scores[:, prev] + self.transitions[:, path[curr]]).argmax(
                axis=0
            )
        labels = np.empty_like(path)
        labels[batch.order] = path
        return labels

    def _emissions(self, features: np.ndarray) -> np.ndarray:
        scores = self.weights.take(features[0], axis=0)
        for template in features[1:]:
            scores += self.weights.take(template, axis=0)
        scores[:, 0] += self.lead
        return scores

    def _gradient(
        self, features: np.ndarray, targets: np.ndarray, batch: _Batch
    ) -> np.ndarray:
        """Return expected minus observed counts, stacking feature rows above transition rows."""
        scores = self._emissions(features)
        trans = np.exp(self.transitions)
        probs = _normalize_rows(np.exp(scores - scores.max(axis=1, keepdims=True)))
        alpha = probs.copy()
        beta = np.ones_like(probs)
        trans_grad = np.zeros_like(trans)
        for prev, curr in batch.steps:
            alpha[curr] = _normalize_rows(alpha[prev] @ trans * probs[curr])
        for prev, curr in reversed(batch.steps):
            message = _normalize_rows(probs[curr] * beta[curr])
            beta[prev] = message @ trans.T
            norm = (alpha[prev] * beta[prev]).sum(axis=1, keepdims=True)
            trans_grad += (alpha[prev] / norm).T @ message * trans - targets[
                prev
            ].T @ targets[curr]
        errors = (_normalize_rows(alpha * beta) - targets).T.copy()
        feature_grads = [
            sum(
                np.bincount(template, error, len(self.weights)) for template in features
            )
            for error in errors
        ]
        return np.vstack([np.stack(feature_grads, axis=1), trans_grad])


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)
