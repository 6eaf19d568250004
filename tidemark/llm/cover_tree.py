"""Exact maximum inner product search between two blocks of vectors, using dual cover trees.

The traversal and its bound follow Curtin and Ram, "Dual-Tree Fast Exact Max-Kernel Search" (2014).
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

LEAF_ROWS = 256
NO_SCORE = np.iinfo(np.int64).min

# The covering radius shrinks by this factor per level, unless that requires too many children.
_BASE = 1.3
_MAX_CHILDREN = 8
# Cap the depth: if one centre is nearest to almost all rows, each level splits off only a few.
_MAX_LEVELS = 24
# Relative tolerance added to bounds, well above any floating-point rounding error.
_TOLERANCE = 1e-9


@dataclass
class Node:
    """A cover tree node whose ``rows`` lie within ``radius`` of ``centre``, itself one of the rows.

    In the query tree, ``floor`` is the pruning threshold: the lowest k-th best score of its rows.
    """

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    longest: float
    children: list[Node] = field(default_factory=list)
    floor: int = NO_SCORE

    def __post_init__(self) -> None:
        self.centre_length = float(np.linalg.norm(self.centre))


def build_tree(vectors: np.ndarray, leaf_rows: int = LEAF_ROWS) -> Node:
    """Build a cover tree whose scales adapt to the data.

    The first child shares its parent's centre. The remaining centres are chosen by farthest-first
    traversal, so the distance between centres is at least the radius of any child.
    """
    points = vectors.astype(np.float64)
    norms = np.linalg.norm(points, axis=1)

    def make_node(
        rows: np.ndarray, centre: np.ndarray, dists: np.ndarray, level: int
    ) -> Node:
        node = Node(rows, centre, dists.max(), norms[rows].max())
        if len(rows) > leaf_rows and node.radius > 0 and level < _MAX_LEVELS:
            pending.append((node, dists, level))
        return node

    pending: list[tuple[Node, np.ndarray, int]] = []
    root = make_node(
        np.arange(len(points)), points[0], _distances(points, points[0]), 1
    )
    while pending:
        node, dists, level = pending.pop()
        members = points[node.rows]
        centres = [node.centre]
        nearest = np.zeros(len(dists), int)
        while dists.max() > node.radius / _BASE and len(centres) < _MAX_CHILDREN:
            centres.append(points[node.rows[dists.argmax()]])
            new_dists = _distances(members, centres[-1])
            nearest[new_dists < dists], dists = len(centres) - 1, np.minimum(
                dists, new_dists
            )
        for i, centre in enumerate(centres):
            mask = nearest == i
            node.children.append(
                make_node(node.rows[mask], centre, dists[mask], level + 1)
            )
    return root


def _distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    differences = points - centre
    return np.sqrt(np.einsum("ij,ij->i", differences, differences))


def upper_bound(queries: Node, data: Node) -> float:
    """Return an upper bound on the inner product of any query and data row in the two nodes."""
    margin = queries.radius * (data.centre_length + data.radius)
    margin += data.radius * queries.centre_length
    norm_bound = queries.longest * data.longest
    return (
        min(queries.centre @ data.centre + margin, norm_bound) + _TOLERANCE * norm_bound
    )


class DualTreeSearch:
    """Find the top ``k`` ``scores`` and ``ids`` for each query, breaking ties by smaller id.

    ``data`` must be sorted by id. Self-matches (equal ids) are excluded. Unfilled slots hold
    ``NO_SCORE``, and ``scored_pairs`` counts the pairs evaluated after pruning.
    """

    def __init__(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        data_ids: np.ndarray,
        data: np.ndarray,
        k: int,
        leaf_rows: int = LEAF_ROWS,
    ) -> None:
        query_root = build_tree(queries, leaf_rows)
        data_root = build_tree(data, leaf_rows)
        max_score = query_root.longest * data_root.longest * (1 + _TOLERANCE)
        # float64 is fastest and exact up to 2 ** 53. Larger scores need int64 or Python integers.
        dtype = (
            np.float64
            if max_score < 2**53
            else np.int64 if max_score < 2**63 else object
        )
        self._queries = queries.astype(dtype)
        self._data = data.astype(dtype)
        self._query_ids = query_ids
        self._data_ids = data_ids
        self._k = k
        self.scores = np.full((len(queries), k), NO_SCORE)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.scored_pairs = 0
        self._visit(query_root, data_root, np.inf)

    def _visit(self, queries: Node, data: Node, bound: float) -> None:
        if bound < queries.floor:
            return
        if queries.children and (not data.children or queries.radius >= data.radius):
            for child in queries.children:
                self._visit(child, data, upper_bound(child, data))
            queries.floor = min(child.floor for child in queries.children)
        elif data.children:
            bounds = [upper_bound(queries, child) for child in data.children]
            for i in np.argsort(bounds)[::-1]:
                self._visit(queries, data.children[i], bounds[i])
        else:
            # Score in batches, since a leaf of identical vectors can be arbitrarily large.
            for start in range(0, len(queries.rows), LEAF_ROWS):
                self._score(queries.rows[start : start + LEAF_ROWS], data.rows)
            queries.floor = self.scores[queries.rows, -1].min()

    def _score(self, query_rows: np.ndarray, data_rows: np.ndarray) -> None:
        scores = self._queries[query_rows] @ self._data[data_rows].T
        ids = self._data_ids[data_rows]
        if scores.dtype == object:
            scores = scores.clip(NO_SCORE + 1, -NO_SCORE - 1)
        scores = scores.astype(np.int64)
        scores[self._query_ids[query_rows, None] == ids] = NO_SCORE
        self.scored_pairs += scores.size

        can_improve = scores.max(axis=1) >= self.scores[query_rows, -1]
        query_rows = query_rows[can_improve]
        scores = scores[can_improve]
        top_scores = [self.scores[query_rows]]
        top_ids = [self.ids[query_rows]]
        row_indices = np.arange(len(query_rows))
        for _ in range(min(self._k, len(data_rows))):
            best_cols = scores.argmax(axis=1)
            top_scores.append(scores[row_indices, best_cols])
            top_ids.append(ids[best_cols])
            scores[row_indices, best_cols] = NO_SCORE
        top_scores = np.column_stack(top_scores)
        top_ids = np.column_stack(top_ids)
        order = np.lexsort((top_ids, ~top_scores))[:, : self._k]
        self.scores[query_rows] = np.take_along_axis(top_scores, order, axis=1)
        self.ids[query_rows] = np.take_along_axis(top_ids, order, axis=1)
