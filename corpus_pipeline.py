"""Convert raw documents to token ids: filter, deduplicate, decontaminate, redact and encode.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All but the last preserve the input columns. Null and empty texts form a single duplicate group,
from which one row is kept and encoded as zero tokens. Exact duplicate rows are reduced to one.
Long texts are not truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from tidemark.llm import bpe, pii, toxicity
from tidemark.llm.corpus import held_out, read_documents, read_table
from tidemark.llm.decontamination import drop_contaminated
from tidemark.llm.pii_examples import create_examples_df
from tidemark.llm.queries import load_default_vocabulary
from tidemark.llm.simhash import drop_near_duplicates
from tidemark.operators.staging import stage


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a weakly supervised toxicity model on ``docs`` and drop the documents it flags."""
    train_labels = read_table(spark, sf_dir, "labels").where(~held_out())
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, train_labels))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of SimHash near-duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``."""
    redacted = pii.redact(docs, pii.fit_tagger(create_examples_df(spark)))
    return redacted.withColumn("n_chars", length("text").cast("long"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids`` and their count, ``n_tokens``."""
    encoded = bpe.encode(docs, load_default_vocabulary())
    return encoded.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("pii", redact_personal_data),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, staging each result as Parquet for the next to read."""
    docs = read_documents(spark, sf_dir)
    for _, apply_stage in STAGES:
        docs = stage(apply_stage(spark, docs, sf_dir))
    return docs
