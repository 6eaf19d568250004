from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
)
from tests.support import collect_sorted_rows
from tidemark.llm.label_model import LabelModel
from tidemark.llm.queries import toxicity_scores
from tidemark.llm.toxicity import THRESHOLD, drop_toxic, fit_toxicity, score_toxicity
from tidemark.operators.staging import create_control_table

# Synthetic toxic terms that do not appear in any built-in lexicon.
TOXIC_TERMS = ["grobnak", "zùrfle", "snorgle"]


def labels(spark, rows):
    return create_control_table(spark, rows, "doc_id bigint, toxic int")


def predict_toxic(model, *texts):
    return [score >= THRESHOLD for score in model.score(pa.array(texts)).to_pylist()]


@pytest.fixture(scope="module")
def model(spark):
    docs = [
        (n, f"{generate_text(n, 40)} {'' if n % 7 else TOXIC_TERMS[n % 3]}")
        for n in range(800)
    ]
    near_duplicates = [
        (n, f"{generate_text(0, 80)} harmless grobnak {generate_text(n, 1)}")
        for n in range(1000, 1300)
    ]
    label_rows = [
        *((n, int(n % 7 == 0)) for n in range(500)),
        *((n, 1) for n, _ in near_duplicates),
    ]
    edge_case_labels = [(None, 1), (600, None), (1, 0), (900, 0)]
    corpus = documents(spark, [*docs, *near_duplicates, *make_edge_case_documents()])
    return fit_toxicity(corpus, labels(spark, label_rows + edge_case_labels))


def test_label_model_learns_accuracies_and_dependencies_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(50_000) < 0.2
    rates = np.where(
        true_labels[:, None], [0.7, 0.6, 0.5, 0.6, 0.3], [0.02, 0.01, 0.03, 0.05, 0.2]
    )
    votes = (rng.random(rates.shape) < rates).astype(int)[:, [0, 1, 2, 3, 4, 4]]
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    initial_posterior = patterns[:, :3].any(axis=1).astype(float)

    label_model = LabelModel.fit(
        patterns, counts, np.full(len(counts), np.nan), initial_posterior
    )
    assert label_model.parents[5] == 4 or label_model.parents[4] == 5
    accuracies = true_labels @ votes / votes.sum(axis=0)
    assert label_model.accuracies(patterns, counts) == pytest.approx(
        accuracies, abs=0.06
    )
    assert label_model.posterior(np.array([[0, 0, 0, 0, 1, 1]]))[0] < 0.1


def test_learns_new_toxic_terms_without_overfitting_to_near_duplicates(model):
    texts = (
        "You “ZÙRFLE”!",
        f"{generate_text(1, 20_000)} snorgle",
        "harmless",
        generate_text(0, 80),
        "",
    )
    assert predict_toxic(model, *texts) == [True, True, False, False, False]
    assert model.accuracies["learned_0"] > 0.9


def test_edge_case_documents_are_scored_and_retained(spark, model):
    docs = documents(spark, [*make_edge_case_documents(), (None, "grobnak")])
    assert (
        score_toxicity(docs, model).where("score BETWEEN 0 AND 1").count()
        == docs.count()
    )
    assert collect_sorted_rows(drop_toxic(docs, model)) == collect_sorted_rows(
        documents(spark, make_edge_case_documents())
    )


def test_falls_back_to_weak_supervision_without_labels(spark):
    insults = ["stupid idiot", "pathetic loser, shut up", "idiot", "worthless crap"]
    docs = [
        (n, f"{generate_text(n, 30)} {'' if n % 9 else insults[n % 4]}")
        for n in range(500)
    ]
    model = fit_toxicity(documents(spark, docs), labels(spark, []))
    assert predict_toxic(model, "what a pathetic loser", generate_text(1, 30)) == [
        True,
        False,
    ]


def test_model_fit_on_empty_corpus_flags_nothing(spark):
    model = fit_toxicity(documents(spark, []), labels(spark, []))
    assert predict_toxic(model, "anything") == [False]
    assert drop_toxic(documents(spark, []), model).collect() == []


def test_held_out_accuracy_on_large_sample(spark, large_sample_dir):
    """The smaller sample has too few labels to learn toxic terms in its low-resource languages."""
    true_labels = dict(read_sample_rows(large_sample_dir, "labels", "doc_id", "toxic"))
    rows = [
        row
        for row in toxicity_scores(spark, large_sample_dir).collect()
        if row.held_out
    ]
    for label, min_recall in {0: 0.99, 1: 0.9}.items():
        is_correct = [
            row.predicted == label
            for row in rows
            if true_labels.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) >= min_recall
