from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tidemark.llm.language import fit_language_model, identify_languages
from tidemark.llm.queries import language_predictions
from tidemark.operators.staging import create_control_table

SYLLABLES = {
    "aa": "ka lo mi ren tu",
    "bb": "ka lo ben zu wich",
    "cc": "ки ло ми рен ту",
}


def labelled(spark, rows):
    return with_conflicting_columns(
        create_control_table(spark, rows, "text string, lang string")
    )


def generate_corpus(first_seed, size):
    languages = (list(SYLLABLES)[i % 3] for i in range(size))
    return [
        (generate_text(first_seed + i, 30, SYLLABLES[lang]), lang)
        for i, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, "aa"),
        ("123", "dd"),
        ("unlabelled", None),
        *generate_corpus(0, 1) * 200,
    ]
    return fit_language_model(labelled(spark, generate_corpus(0, 90) + edge_cases))


def test_sparse_model_classifies_unseen_texts(spark, model):
    predictions = identify_languages(labelled(spark, generate_corpus(1000, 60)), model)
    assert model.languages == list(SYLLABLES)
    assert predictions.where(
        "lang <> lang_pred OR score NOT BETWEEN 0.5 AND 1"
    ).isEmpty()
    num_seen_features = (model.idf < model.idf.max()).sum()
    assert (
        0 < np.count_nonzero(model.weights[:, :-1]) < num_seen_features * len(SYLLABLES)
    )


def test_returns_prediction_for_every_edge_case_document(spark, model):
    docs = documents(spark, [*make_edge_case_documents(), (1, "12 + 34 😀")])
    predictions = identify_languages(docs.withColumn("score", lit("old")), model)
    assert predictions.columns == [*docs.columns, "score", "lang_pred"]
    undetermined = collect_sorted_rows(
        predictions.where("lang_pred = 'und' AND score = 0"), "doc_id"
    )
    assert undetermined == [(None,), (1,), (900,), (901,), (902,)]
    assert predictions.where("score BETWEEN 0 AND 1").count() == docs.count()
    assert identify_languages(documents(spark, []), model).collect() == []


def test_model_fit_on_empty_table_predicts_undetermined(spark):
    predictions = identify_languages(
        documents(spark, [(1, "a")]), fit_language_model(labelled(spark, []))
    )
    assert collect_sorted_rows(predictions, "lang_pred", "score") == [("und", 0.0)]


@pytest.mark.parametrize("max_examples", [1, 30])
def test_learns_language_with_only_duplicate_examples(spark, max_examples):
    rows = [*generate_corpus(0, 3) * 500, *generate_corpus(3, 300)[::3]]
    fitted_model = fit_language_model(labelled(spark, rows), max_examples)
    predictions = identify_languages(
        labelled(spark, generate_corpus(0, 3)), fitted_model
    )
    assert collect_sorted_rows(predictions, "lang", "lang_pred") == list(
        zip(SYLLABLES, SYLLABLES)
    )


def test_calibrated_scores_match_accuracy_on_noisy_labels(spark):
    rows = [
        (text, lang if i % 4 else "aa")
        for i, (text, lang) in enumerate(generate_corpus(0, 1500))
    ]
    noisy_model = fit_language_model(labelled(spark, rows[:900]))
    predictions = identify_languages(labelled(spark, rows), noisy_model)
    mean_score, accuracy = predictions.selectExpr(
        "avg(score)", "avg(int(lang = lang_pred))"
    ).first()
    assert abs(mean_score - accuracy) < 0.07


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels = dict(read_sample_rows(sample_dir, "documents", "doc_id", "lang"))
    rows = language_predictions(spark, sample_dir).collect()
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert len(rows) == len(labels) and 0.2 < len(is_correct) / len(rows) < 0.3
    assert np.mean(is_correct) > 0.95
