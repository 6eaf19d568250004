"""Test hierarchies, connected components and the similarity join against brute-force results."""

from __future__ import annotations

from collections import Counter
from itertools import combinations, pairwise, product
from random import Random

import pytest

from tests.support import collect_sorted_rows
from tidemark.operators.components import connected_components
from tidemark.operators.hierarchy import Hierarchy
from tidemark.operators.similarity import find_similar_texts
from tidemark.operators.staging import create_control_table


def generate_cyclic_parent_map() -> dict[str, str | None]:
    """Build a parent map with a long chain, cycles of varying length and attached random trees."""
    rng = Random(0)
    nodes = iter(rng.sample([f"n{i}" for i in range(600)], 600))
    parents = dict(pairwise([*(next(nodes) for _ in range(130)), None]))
    for length in (1, 2, 3, 8, 37):
        cycle = [next(nodes) for _ in range(length)]
        parents |= dict(pairwise([*(next(nodes) for _ in range(20)), *cycle, cycle[0]]))
    for node in nodes:
        parents[node] = rng.choice([None, *parents])
    return parents


def get_ancestor_chain(node: str, parents: dict) -> list[str]:
    chain = []
    while node is not None and node not in chain:
        chain.append(node)
        node = parents[node]
    return chain


def test_hierarchy(spark):
    parents = generate_cyclic_parent_map()
    chains = {node: get_ancestor_chain(node, parents) for node in parents}
    hierarchy = Hierarchy.of(
        create_control_table(spark, parents.items(), "node string, parent string")
    )

    assert collect_sorted_rows(hierarchy.tops()) == sorted(
        (node, None, None) if parents[chain[-1]] else (node, chain[-1], len(chain) - 1)
        for node, chain in chains.items()
    )
    assert collect_sorted_rows(hierarchy.loops()) == sorted(
        (node, min(chain))
        for node, chain in chains.items()
        if parents[chain[-1]] == node
    )
    unit_sizes_df = create_control_table(
        spark, product(parents, [1]), "node string, size long"
    )
    team_sizes = Counter(ancestor for chain in chains.values() for ancestor in chain)
    assert collect_sorted_rows(hierarchy.roll_up(unit_sizes_df)) == sorted(
        team_sizes.items()
    )


def test_connected_components(spark):
    rng = Random(0)
    path = rng.sample(range(200), 200)
    random_edges = [
        (rng.randrange(200, 500), rng.randrange(200, 500)) for _ in range(160)
    ]
    edges = [
        *pairwise(path),
        *random_edges,
        *((999, leaf) for leaf in range(600, 700)),
        (800, 800),
    ]

    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node |= dict.fromkeys(merged, merged)
    expected = sorted(
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    )

    components_df = connected_components(
        create_control_table(spark, edges, "a long, b long"), "a", "b"
    )
    assert collect_sorted_rows(components_df) == expected


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (x != y)))
    return row[-1]


@pytest.mark.parametrize(
    ("max_edits", "crowded_block"), [(2, 1000), (2, 3), (1, 3), (3, 20)]
)
def test_find_similar_texts(spark, max_edits, crowded_block):
    rng = Random(max_edits)

    def generate_text(max_length: int) -> str:
        return "".join(rng.choices("ab\N{GRINNING FACE}", k=rng.randint(0, max_length)))

    texts = {
        (
            rng.choice("gh"),
            rng.choice(
                [generate_text(7), f"{generate_text(2)}common {generate_text(3)}"]
            ),
        )
        for _ in range(400)
    }
    sorted_texts = sorted(texts, key=lambda item: (len(item[1]), item[1]))
    expected = sorted(
        (group, a, b, distance)
        for (group, a), (other_group, b) in combinations(sorted_texts, 2)
        if group == other_group and (distance := edit_distance(a, b)) <= max_edits
    )
    texts_df = create_control_table(spark, texts, "group string, text string")
    assert (
        collect_sorted_rows(find_similar_texts(texts_df, max_edits, crowded_block))
        == expected
    )
