"""Tests for PII handling. All names, addresses, numbers and credentials are synthetic."""

from __future__ import annotations

import re
from hashlib import sha256
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    documents,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
)
from tests.support import collect_sorted_rows
from tidemark.llm import pii
from tidemark.llm.crf import Crf
from tidemark.llm.pii_examples import create_examples_df, generate_examples
from tidemark.llm.queries import personal_data_report

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+){3}",
}


@pytest.fixture(scope="module")
def tagger(spark):
    return pii.fit_tagger(create_examples_df(spark))


def test_viterbi_finds_best_path_for_each_sequence():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 1, 6, 2, 6])
    crf = Crf(rng.normal(size=(9, 3)), rng.normal(size=(3, 3)) * 2)
    features = rng.integers(0, 9, (2, lengths.sum()))
    expected = []
    for emissions in np.split(
        crf.weights[features].sum(axis=0), np.cumsum(lengths)[:-1]
    ):
        paths = [
            np.array(path, int) for path in product(range(3), repeat=len(emissions))
        ]
        scores = [
            emissions[np.arange(len(emissions)), path].sum()
            + crf.transitions[path[:-1], path[1:]].sum()
            for path in paths
        ]
        expected.extend(paths[np.argmax(scores)])
    assert crf.viterbi(features, lengths).tolist() == expected


def test_tagger_accuracy_on_held_out_examples(tagger):
    texts, true_spans = zip(*generate_examples(1000, seed=1))
    predictions = tagger.tagged_spans(pa.array(texts))
    assert (
        np.mean([spans == expected for spans, expected in zip(predictions, true_spans)])
        > 0.95
    )


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.sampled_from(["a", "1", "1.", ".", "@", "a@b.c", "_", "-", " "])).map(
        "".join
    )
)
def test_regex_backtracking_guards_do_not_change_matches(text):
    for kind, reference_pattern in REFERENCE_PATTERNS.items():
        matches = pii.PATTERNS[kind][0].finditer(text)
        assert [m.span() for m in matches] == [
            m.span() for m in re.finditer(reference_pattern, text)
        ]


@pytest.mark.parametrize(
    "text, spans",
    [
        ("😀 a.b@c.example.", [("email", 2, 15)]),
        ("0010.0.0.255 and 1.2.3.256.4", [("ip", 0, 12)]),
        ("4111 1111-1111 1111", [("card", 0, 19)]),
        ("4111111111111112, 4111111111111111 0000", []),
        ("+1 (555) 010-0199, +1234567", [("phone", 0, 17)]),
        pytest.param("9" * 100_000 + ".1.1.1 @", [], id="long run"),
    ],
)
def test_matches_are_validated_and_not_retried(text, spans):
    assert pii.find_pattern_spans(text) == spans


def test_redaction_replaces_only_pii(spark, tagger):
    cases = {
        "Ask Dr. Jane Roe at 12 Mill Road.": "Ask Dr. [NAME] at [ADDRESS].",
        "é😀 password=hunter2x9\nor call 555-010-0199": "é😀 password=[SECRET]\nor call [PHONE]",
        f"{generate_text(1, 20_000)} jo@10.0.0.1": f"{generate_text(1, 20_000)} [EMAIL]",
    }
    clean_rows = [
        *make_edge_case_documents(),
        (1, "The Apache License, Version 2.0, dates from 2004-01-01."),
    ]
    docs = documents(spark, [*clean_rows, *((2, text) for text in cases)])
    redacted = pii.redact(docs, tagger)
    assert redacted.columns == docs.columns
    expected = [*clean_rows, *((2, text) for text in cases.values())]
    assert collect_sorted_rows(redacted, "doc_id", "text") == sort_rows(expected)


def test_empty_tables(spark, tagger):
    assert pii.detect_pii(documents(spark, []), tagger).collect() == []
    untrained_tagger = pii.fit_tagger(create_examples_df(spark, lines=0))
    result = pii.detect_pii(
        documents(spark, [(1, "Dr. Roe 1.2.3.4"), (2, None)]), untrained_tagger
    )
    assert collect_sorted_rows(result, "matched", "tagged") == [
        ([], []),
        ([("ip", 8, 15)], []),
    ]


def test_report_includes_all_pattern_matches_and_does_not_flag_prose(spark, sample_dir):
    texts = dict(read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    rows = personal_data_report(spark, sample_dir).collect()
    assert len(rows) == len(texts) and any(row.n_email for row in rows)
    for row in rows:
        matches = [
            ":".join(map(str, span))
            for span in pii.find_pattern_spans(texts[row.doc_id])
        ]
        assert row.base_sha256 == sha256(",".join(matches).encode()).hexdigest()
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(matches)
        assert set(matches) <= set(row.spans.split(","))
        assert re.search("[0-9@]", texts[row.doc_id]) or not row.spans
