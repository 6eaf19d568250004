from __future__ import annotations

import re

import pytest

from tests.llm.support import (
    documents,
    run_reference_sql,
    sort_rows,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_same_rows, collect_sorted_rows
from tidemark.llm.decontamination import (
    WORD_PATTERN,
    drop_contaminated,
    find_contamination,
)
from tidemark.llm.queries import benchmark_contamination
from tidemark.operators.staging import create_control_table

PASSAGE = generate_text(1, 30).split()
BENCHMARK_ITEMS = [
    (1, " ".join(PASSAGE)),
    (2, " ".join(PASSAGE[5:17])),
    (2, " ".join(PASSAGE[5:17])),
    (3, "Short, ITEM of five words"),
    (4, "Éclair"),
    (5, "la " * 12),
    (6, None),
    (7, "?!"),
    (None, "nameless pair"),
]
DOCS = [
    (
        1,
        f"{generate_text(2, 20)} {' -- '.join(PASSAGE).upper()}\n{generate_text(3, 20)}",
    ),
    (2, " ".join(PASSAGE[:9])),
    (3, " ".join(PASSAGE[9:19])),
    (4, " ".join(reversed(PASSAGE))),
    (5, "a short item, of five words; éclair Éclair"),
    (6, "la " * 500),
    (7, "the nameless pair"),
    (7, "clean"),
    (None, " ".join(PASSAGE[:10])),
    *make_edge_case_documents(),
]


def items(spark, rows):
    return create_control_table(spark, rows, "item_id bigint, text string")


def brute_force_contamination(text, benchmark, width=10):
    def tokenize_words(text):
        return re.findall(WORD_PATTERN, (text or "").encode().lower().decode())

    words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize_words(text)) for item_id, text in benchmark
    ):
        size = min(width, len(item_words))
        ngrams = [
            item_words[i : i + size] for i in range(len(item_words) - size + 1) if size
        ]
        for start in range(len(words)):
            if words[start : start + size] in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return len(words), len(hit_positions), sorted(matched_ids - {None})


@pytest.mark.parametrize("width", [10, 2])
def test_contamination_matches_brute_force(spark, as_if_large, width):
    result = find_contamination(
        documents(spark, DOCS), items(spark, BENCHMARK_ITEMS), width
    )
    expected = [
        (doc_id, *brute_force_contamination(text, BENCHMARK_ITEMS, width))
        for doc_id, text in DOCS
    ]
    assert collect_sorted_rows(
        result, "doc_id", "n_words", "n_hit", "item_ids"
    ) == sort_rows(expected)
    assert collect_sorted_rows(result.where("doc_id = 5"), "spans") == [
        ([(1, 6), (7, 8)],)
    ]


def test_drops_only_contaminated_rows_and_preserves_columns(spark, as_if_large):
    docs = documents(spark, DOCS)
    clean_df = drop_contaminated(docs, items(spark, BENCHMARK_ITEMS))
    assert clean_df.columns == docs.columns
    expected = [
        row for row in DOCS if not brute_force_contamination(row[1], BENCHMARK_ITEMS)[1]
    ]
    assert collect_sorted_rows(clean_df, "doc_id", "text") == sort_rows(expected)


def test_handles_repeated_ngram_shared_by_many_items(spark):
    ngram = " ".join(PASSAGE[:10])
    docs = documents(spark, [(1, f"{ngram} gap " * 3000)])
    result = find_contamination(
        docs, items(spark, [(item_id, ngram) for item_id in range(3000)])
    )
    assert collect_sorted_rows(result, "n_words", "n_hit", "item_ids") == [
        (33_000, 30_000, list(range(3000)))
    ]


def test_empty_tables(spark):
    assert find_contamination(
        documents(spark, []), items(spark, BENCHMARK_ITEMS)
    ).isEmpty()
    unmatched_df = find_contamination(documents(spark, DOCS[1:2]), items(spark, []))
    assert collect_sorted_rows(unmatched_df) == [(2, 9, 0, [], [])]


def test_job_matches_reference_sql(spark, sample_dir):
    expected = run_reference_sql(sample_dir, benchmark_contamination)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(benchmark_contamination(spark, sample_dir), expected)
