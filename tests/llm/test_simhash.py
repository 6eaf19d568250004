from __future__ import annotations

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import (
    documents,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
)
from tests.support import collect_sorted_rows
from tidemark.llm.pivots import find_hamming_edges, generate_candidate_pairs
from tidemark.llm.queries import simhash_components
from tidemark.llm.simhash import drop_near_duplicates, near_duplicates
from tidemark.operators.staging import create_control_table

DOCS = [
    *((n, f"{generate_text(1, 400)} {generate_text(n, n % 9)}") for n in range(10, 40)),
    (None, generate_text(1, 400).upper()),
    (50, "two\twords"),
    (51, " Two  WORDS\n"),
    *make_edge_case_documents(),
]


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def simhash(text):
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(len(words) - 2, bool(words)))
    hashes = [xxh64_intdigest(b" ".join(words[n : n + 3]), 42) for n in shingle_starts]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def find_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def group_by_hamming_distance(fingerprints, max_distance=3):
    pairs = (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    )
    return find_components(fingerprints, pairs)


def brute_force_near_duplicates(docs):
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in docs]
    components = group_by_hamming_distance({value for _, value in fingerprints})
    with_ids = [(doc_id, value) for doc_id, value in fingerprints if doc_id is not None]
    return [
        (
            doc_id,
            value,
            min(
                (n for n, other in with_ids if other in components[value]), default=None
            ),
        )
        for doc_id, value in fingerprints
    ]


def test_components_match_brute_force(spark):
    expected = [
        (doc_id, to_signed_int64(value), component_id)
        for doc_id, value, component_id in brute_force_near_duplicates(DOCS)
    ]
    assert collect_sorted_rows(near_duplicates(documents(spark, DOCS))) == sort_rows(
        expected
    )


def test_deduplication_keeps_one_row_per_component(spark, as_if_large):
    docs = documents(spark, DOCS)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    rows = collect_sorted_rows(deduplicated_df, "doc_id", "text")
    component_ids = {
        value: component_id
        for _, value, component_id in brute_force_near_duplicates(DOCS)
    }
    components = group_by_hamming_distance(set(component_ids))
    assert (
        len(rows)
        == len({components[simhash(text)] for _, text in rows})
        == len(set(components.values()))
    )
    assert all(doc_id == component_ids[simhash(text)] for doc_id, text in rows)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(documents(spark, [])).isEmpty()
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("distance, max_cell_rows", [(3, 40), (5, 4096)])
def test_splitting_oversized_cells_preserves_components(spark, distance, max_cell_rows):
    rng = random.Random(4)
    centres = [rng.getrandbits(64), 0]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 5)))
        for _ in range(600)
    )
    fingerprints = {to_signed_int64(rng.choice(centres) ^ mask) for mask in flip_masks}
    fingerprints_df = create_control_table(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = find_hamming_edges(
        fingerprints_df, distance, max_cell_rows=max_cell_rows
    ).collect()
    assert find_components(fingerprints, edges) == group_by_hamming_distance(
        fingerprints, distance
    )


def test_pivots_prune_nearly_all_distant_pairs():
    rng = np.random.default_rng(0)
    fingerprints = rng.integers(0, 2**64, 1000, dtype=np.uint64)
    distances = np.bitwise_count(fingerprints[:32, None] ^ fingerprints).astype(np.int8)
    pairs = generate_candidate_pairs(
        distances[:, np.argsort(distances[0])], np.zeros(1000, int), 3
    )
    assert sum(len(left) for left, _ in pairs) < 10


def test_simhash_components_job_matches_brute_force(spark, sample_dir):
    expected = brute_force_near_duplicates(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    expected = [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in expected
    ]
    assert collect_sorted_rows(simhash_components(spark, sample_dir)) == sort_rows(
        expected
    )
