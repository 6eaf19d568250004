"""Predefined queries that apply one operator to an entire table and report per-row results."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from tidemark.folders import resolve_output_folder
from tidemark.llm import bpe, pii, toxicity, warc
from tidemark.llm.corpus import held_out, read_documents, read_table
from tidemark.llm.decontamination import find_contamination
from tidemark.llm.language import fit_language_model, identify_languages
from tidemark.llm.pii_examples import create_examples_df
from tidemark.llm.search import quantize, find_top_k_matches
from tidemark.llm.sharding import assign_shards
from tidemark.llm.simhash import near_duplicates
from tidemark.operators.staging import stage

TOKENIZER_FILE = "byte_bpe_50k.json"


def load_default_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the byte-level BPE vocabulary from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return bpe.Vocabulary.load(os.path.join(folder, TOKENIZER_FILE))


def _list_digest(values: Column) -> Column:
    return sha2(array_join(values, ","), 256)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the contaminated words and matching benchmark items for each document."""
    docs = read_documents(spark, data_dir)
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _list_digest(sort_array(col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        (col("n_hit") > 0).alias("contaminated"),
    )


def shard_manifest(
    spark: SparkSession, data_dir: str, shards: int = 8, seed: int = 0
) -> DataFrame:
    """Return each document's shard, slot, byte size (including a separator) and checksum.

    Shards are balanced by row count. Changing the shard count reassigns most rows, so
    ``grown_shard`` is null.
    """
    text = coalesce("text", lit(""))
    entries = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
    )
    return assign_shards(stage(entries), shards, seed).select(
        *entries.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate component."""
    components = near_duplicates(read_documents(spark, data_dir))
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    vocabulary = load_default_vocabulary(tokenizer_dir)
    encoded = bpe.encode(read_documents(spark, data_dir), vocabulary)
    return bpe.decode(encoded, vocabulary).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        _list_digest(col("token_ids").cast("array<string>")).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding held-out documents from training."""
    docs = read_documents(spark, data_dir)
    predicted = identify_languages(docs, fit_language_model(docs.where(~held_out())))
    return predicted.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding held-out labels from training."""
    docs = read_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    scored = toxicity.score_toxicity(
        docs, toxicity.fit_toxicity(docs, labels.where(~held_out()))
    )
    predicted = (scored.score >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII detected in each document.

    The counts and digest cover pattern matches only; ``spans`` also includes the tagger's output.
    """
    tagger = pii.fit_tagger(create_examples_df(spark))
    detections = pii.detect_pii(read_documents(spark, data_dir), tagger)
    kinds = lit(list(dict.fromkeys([*pii.PATTERNS, *tagger.kinds])))

    def count_matches(kind: str) -> Column:
        return size(F.filter("matched", lambda span: span.kind == kind)).cast("long")

    def to_sortable_entry(span: Column) -> Column:
        text = concat_ws(":", span.kind, span.start, span.end)
        return struct(array_position(kinds, span.kind), span.start, text.alias("text"))

    def format_spans(spans: Column) -> Column:
        return sort_array(transform(spans, to_sortable_entry)).text

    return detections.select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in pii.PATTERNS),
        _list_digest(format_spans(detections.matched)).alias("base_sha256"),
        array_join(format_spans(concat("matched", "tagged")), ",").alias("spans"),
    )


def archive_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC files, read them back and return a summary of each page."""
    folder = resolve_output_folder(spark, out_dir)
    warc.write_warc(
        warc.build_page_records(read_table(spark, data_dir, "pages")), folder
    )
    pages = warc.read_pages(
        spark,
        folder.uri(),
        payload_bytes=length("payload").cast("long"),
        payload_digest=sha2("payload", 256),
    )
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, query_step: int = 50
) -> DataFrame:
    """Find the top ``k`` matches for each embedding whose id is a multiple of ``query_step``."""
    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "vector", quantize("embedding")
    )
    return find_top_k_matches(
        vectors.where(vectors.vec_id % query_step == 0), vectors, k
    )
