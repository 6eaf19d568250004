"""A generative model of noisy, correlated labelling functions (LFs) given a latent binary label.

Each LF fires or abstains. Conditioned on the label, its vote depends on at most one other LF, so
redundant LFs are not double-counted. Expectation maximisation estimates the firing rates, and each
iteration selects the dependency structure as the Chow-Liu forest of the conditional mutual
information. Fitting requires only the document count for each vote pattern.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tidemark.llm.ftrl import softmax

STEPS = 100
# Two LFs are dependent if one explains this fraction of the other's entropy given the label.
# Allowing weaker dependencies would let the model explain all agreement without the label.
MIN_DEPENDENCE = 0.2
# Pseudocount added to every contingency table cell to avoid zero probabilities.
_SMOOTHING = 0.05


@dataclass(frozen=True)
class LabelModel:
    """The class prior, each LF's parent, and the conditional probability tables.

    ``chances`` is indexed by ``[label, LF, parent vote, vote]``. A root LF is its own parent.
    """

    prior: np.ndarray
    parents: np.ndarray
    chances: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        known_labels: np.ndarray,
        positive_probs: np.ndarray,
    ) -> LabelModel:
        """Fit the model to the vote patterns in ``votes``, each observed ``counts`` times.

        ``known_labels`` holds each pattern's label, or NaN if unlabelled. ``positive_probs`` is the
        initial probability of label 1 for unlabelled patterns. Labelled patterns, however few, are
        upweighted so that their total weight is at least that of the unlabelled ones.
        """
        is_labelled = ~np.isnan(known_labels)
        labelled_weight = max(
            1, counts[~is_labelled].sum() / max(counts[is_labelled].sum(), 1)
        )
        weights = counts * np.where(is_labelled, labelled_weight, 1)
        for _ in range(STEPS):
            soft_labels = np.where(is_labelled, known_labels, positive_probs)
            model = cls._estimate(
                votes, weights * np.stack([1 - soft_labels, soft_labels])
            )
            positive_probs = model.posterior(votes)
        return model

    @classmethod
    def _estimate(cls, votes: np.ndarray, weights: np.ndarray) -> LabelModel:
        lf_ids = np.arange(votes.shape[1])
        one_hot = np.stack([1 - votes, votes], axis=2).reshape(
            len(votes), 2 * len(lf_ids)
        )
        joint_counts = (
            np.stack([(one_hot.T * weight) @ one_hot for weight in weights])
            + _SMOOTHING
        )
        joint_counts = joint_counts.reshape(
            2, len(lf_ids), 2, len(lf_ids), 2
        ).transpose(0, 1, 3, 2, 4)
        row_totals = joint_counts.sum(axis=4, keepdims=True)
        col_totals = joint_counts.sum(axis=3, keepdims=True)
        expected_counts = (
            row_totals * col_totals / joint_counts.sum(axis=(3, 4), keepdims=True)
        )
        mutual_info = (joint_counts * np.log(joint_counts / expected_counts)).sum(
            axis=(0, 3, 4)
        )
        entropy = np.minimum.outer(mutual_info.diagonal(), mutual_info.diagonal())
        noise_floor = np.log1p(weights.sum())
        parents = _maximum_spanning_forest(
            mutual_info - np.maximum(MIN_DEPENDENCE * entropy, noise_floor)
        )

        # Back off to the LF's marginal rate when a parent vote is rarely observed.
        marginals = col_totals[:, lf_ids, lf_ids] / col_totals[:, lf_ids, lf_ids].sum(
            axis=3, keepdims=True
        )
        tables = (joint_counts[:, parents, lf_ids] - _SMOOTHING) * (parents != lf_ids)[
            :, None, None
        ] + marginals
        prior = weights.sum(axis=1) + _SMOOTHING
        return cls(
            prior / prior.sum(), parents, tables / tables.sum(axis=3, keepdims=True)
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each vote pattern."""
        likelihoods = self.chances[
            :, np.arange(votes.shape[1]), votes[:, self.parents], votes
        ]
        return softmax(np.log(likelihoods).sum(axis=2).T + np.log(self.prior))[:, 1]

    def accuracies(self, votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Estimate each LF's precision: the fraction of documents it fires on that have label 1."""
        return (counts * self.posterior(votes)) @ votes / np.maximum(counts @ votes, 1)


def _maximum_spanning_forest(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning forest of the positive-weight edges."""
    parents = np.zeros(len(weights), int)
    visited = np.arange(len(weights)) == 0
    while not visited.all():
        frontier = np.where(visited[:, None] & ~visited, weights, -np.inf)
        parent, child = np.unravel_index(frontier.argmax(), frontier.shape)
        parents[child], visited[child] = (
            parent if weights[parent, child] > 0 else child
        ), True
    return parents
