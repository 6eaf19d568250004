from __future__ import annotations

import math

import numpy as np
import pytest

from tests.llm.support import run_reference_sql, with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_rows
from tidemark.llm.cover_tree import DualTreeSearch, build_tree
from tidemark.llm.queries import nearest_embeddings
from tidemark.llm.search import quantize, find_top_k_matches
from tidemark.operators.staging import create_control_table


def generate_clustered_vectors(num_rows, spread=3, seed=0):
    rng = np.random.default_rng(seed)
    centres = rng.integers(-200, 200, (30, 8))
    return centres[rng.integers(0, 30, num_rows)] + rng.integers(
        -spread, spread + 1, (num_rows, 8)
    )


def brute_force_top_k(queries, data, k):
    for query_id, query in queries:
        scores = [
            (-sum(map(math.prod, zip(query, vec))), i)
            for i, vec in data
            if i != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], start=1):
            yield query_id, rank, vec_id, -score


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        create_control_table(spark, rows, "vec_id bigint, vector array<bigint>")
    )


def test_tree_satisfies_nesting_covering_and_separation_invariants():
    points = generate_clustered_vectors(2000)
    nodes = [build_tree(points, leaf_rows=4)]
    for node in nodes:
        nodes.extend(node.children)
        assert (
            np.linalg.norm(points[node.rows] - node.centre, axis=1).max()
            <= node.radius + 1e-9
        )
        if node.children:
            assert np.array_equal(node.children[0].centre, node.centre)
            assert sorted(row for child in node.children for row in child.rows) == list(
                node.rows
            )
            centres = np.array([child.centre for child in node.children])
            distances = np.linalg.norm(centres[:, None] - centres, axis=2)
            assert distances[distances > 0].min() >= max(
                child.radius for child in node.children
            )


@pytest.mark.parametrize("spread, scale", [(3, 1), (0, 1), (3, 1_000_001)])
def test_pruning_skips_most_pairs_and_returns_exact_results(spread, scale):
    data = generate_clustered_vectors(3000, spread) * scale
    ids = np.arange(3000)
    search = DualTreeSearch(ids[::10], data[::10], ids, data, k=5, leaf_rows=8)
    scores = data[::10] @ data.T
    scores[np.arange(300), ids[::10]] = -(2**62)
    expected_ids = np.argsort(-scores, kind="stable")[:, :5]
    assert np.array_equal(search.ids, expected_ids)
    assert np.array_equal(
        search.scores, np.take_along_axis(scores, expected_ids, axis=1)
    )
    assert search.scored_pairs < scores.size / 3


def test_hub_vector_does_not_degrade_tree():
    data = np.random.default_rng(0).choice([-9, 9], (12_000, 256))
    ids = np.arange(12_000)
    data[0] = 0
    search = DualTreeSearch(ids[1:2], data[1:2], ids, data, k=1)
    assert search.scores[0, 0] == (data[2:] @ data[1]).max()


def test_blocked_search_matches_brute_force_with_ties_and_edge_cases(spark):
    valid_rows = list(enumerate(generate_clustered_vectors(200, spread=0).tolist()))
    valid_rows += [(200, []), (205, [900]), (210, [0] * 8)]
    edge_cases = [(None, [1] * 8), (215, None), (220, [1, None]), *valid_rows[:20]]
    vectors_df = make_vectors_df(spark, valid_rows + edge_cases)
    result = find_top_k_matches(
        vectors_df.where("vec_id % 5 = 0"), vectors_df, k=9, block_rows=30
    )
    assert collect_sorted_rows(result) == list(
        brute_force_top_k([r for r in valid_rows if r[0] % 5 == 0], valid_rows, 9)
    )


def test_handles_fewer_than_k_rows_empty_input_and_score_overflow(spark):
    vectors_df = make_vectors_df(spark, [(1, [2**40]), (2, [-(2**40)])])
    empty_df = make_vectors_df(spark, [])
    assert collect_sorted_rows(find_top_k_matches(vectors_df, vectors_df, k=5)) == [
        (1, 1, 2, 1 - 2**63),
        (2, 1, 1, 1 - 2**63),
    ]
    assert (
        find_top_k_matches(vectors_df, empty_df, k=5).isEmpty()
        and find_top_k_matches(empty_df, vectors_df, k=5).isEmpty()
    )


def test_quantizes_only_finite_vectors(spark):
    rows = enumerate([[0.5, -0.001], [math.nan], [-math.inf], [1.0, None], None])
    embeddings_df = create_control_table(spark, rows, "n int, embedding array<float>")
    result = collect_sorted_rows(embeddings_df.select("n", quantize("embedding")))
    assert [vector for _, vector in result] == [[128, -1], None, None, None, None]


def test_job_matches_reference_sql(spark, sample_dir):
    expected = run_reference_sql(sample_dir, nearest_embeddings)
    assert_same_rows(nearest_embeddings(spark, sample_dir), expected)
