"""Tests for the corpus pipeline. The texts, toxic term and email address are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.support import (
    documents,
    sort_rows,
    make_edge_case_documents,
    generate_text,
)
from tidemark.llm import bpe
from tidemark.llm.queries import load_default_vocabulary
from tidemark.operators.staging import create_control_table, stage

PASSAGE = generate_text(5000, 12)
CLEAN_DOCS = [(doc_id, generate_text(doc_id, 60)) for doc_id in range(200)]
TOXIC_DOCS = [
    (doc_id, f"{generate_text(doc_id, 60)} grobnak") for doc_id in range(200, 225)
]
DUPLICATE_DOCS = [(300, CLEAN_DOCS[0][1]), (301, CLEAN_DOCS[1][1].upper())]
CONTAMINATED_DOCS = [(310, f"{generate_text(310, 50)} {PASSAGE}")]
PII_DOCS = [(320, f"{generate_text(320, 50)} jo@mail.example")]


def write_corpus(spark, output_dir, docs, labels, benchmark_items):
    tables = {
        "documents": documents(spark, docs).withColumn(
            "n_chars", length("text").cast("long")
        ),
        "labels": create_control_table(spark, labels, "doc_id bigint, toxic int"),
        "benchmark": create_control_table(
            spark, benchmark_items, "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


@pytest.fixture
def data_dir(spark, tmp_path):
    docs = [
        *CLEAN_DOCS,
        *TOXIC_DOCS,
        *DUPLICATE_DOCS,
        *CONTAMINATED_DOCS,
        *PII_DOCS,
        *make_edge_case_documents(),
    ]
    labels = [(doc_id, int(doc_id >= 200)) for doc_id in range(220)]
    return write_corpus(spark, tmp_path, docs, labels, [(1, PASSAGE)])


def test_each_stage_changes_only_expected_rows(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    input_dtypes, changed_ids = docs.dtypes, {}
    for name, apply_stage in corpus_pipeline.STAGES:
        result = stage(apply_stage(spark, docs, data_dir))
        assert result.drop("token_ids", "n_tokens").dtypes == input_dtypes
        changed_df = docs.select("doc_id", "text").exceptAll(
            result.select("doc_id", "text")
        )
        changed_ids[name], docs = [
            doc_id for doc_id, _ in sort_rows(changed_df.collect())
        ], result

    assert changed_ids == {
        "toxicity": [doc_id for doc_id, _ in TOXIC_DOCS],
        "simhash_near_dedup": [None, 300, 301, 901, 902, 907],
        "decontamination": [310],
        "pii": [320],
        "bpe": [],
    }
    for row in bpe.decode(docs, load_default_vocabulary()).collect():
        assert row.decoded == (row.text or "") and "@" not in row.decoded
        assert (row.n_chars or 0, row.n_tokens) == (
            len(row.decoded),
            len(row.token_ids),
        )


def test_empty_tables_produce_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], [])).collect()
        == []
    )
