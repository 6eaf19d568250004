"""Near-duplicate document detection using SimHash fingerprints."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from tidemark.functions.names import unique_column_name
from tidemark.llm.corpus import document_key
from tidemark.llm.pivots import find_hamming_edges
from tidemark.llm.texts import WHITE_SPACE_TABLE, TokenizedTexts
from tidemark.llm.workers import text_udf
from tidemark.operators.components import connected_components
from tidemark.operators.skew import skew_join
from tidemark.operators.staging import stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` per row of ``docs`` (doc_id, text).

    Text is split on ASCII whitespace, with A-Z lowercased. A fingerprint bit is set if it is set
    in the XXH64 hash of more than half of the text's shingles. A text with fewer than
    ``shingle_words`` words is a single shingle. Fingerprints within Hamming distance
    ``max_distance`` are connected, and each connected component is identified by its smallest id.

    Null and blank texts have fingerprint 0, which is matched like any other. Long texts are not
    truncated. Rows with a null or duplicate id are each clustered by their own text; a component
    with only null ids has a null ``component_id``. Empty input gives an empty result. Other columns
    are ignored.
    """
    fingerprinted, representatives = _cluster_fingerprints(
        docs, shingle_words, max_distance
    )
    return skew_join(fingerprinted, representatives, "fingerprint").select(
        "key.doc_id",
        "fingerprint",
        coalesce("leader", "key").doc_id.alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per :func:`near_duplicates` component, preserving all columns.

    The row with the smallest id is kept, with ties broken by a content hash.
    """
    fingerprinted, representatives = _cluster_fingerprints(
        docs, shingle_words, max_distance
    )
    clustered = skew_join(fingerprinted, representatives, "fingerprint", "inner")
    key_stats = clustered.groupBy("key").agg(
        bool_or(col("key") == col("leader")).alias("leads"), count("*").alias("repeats")
    )
    key_col = unique_column_name("key", docs)
    is_representative_col = unique_column_name("leads", docs)
    duplicate_keys = key_stats.where(~key_stats.leads | (key_stats.repeats > 1))
    duplicate_keys = stage(
        duplicate_keys.select("key", "leads").toDF(key_col, is_representative_col)
    )

    keyed_docs = docs.withColumn(key_col, document_key())
    unique_docs = skew_join(
        keyed_docs, duplicate_keys.select(key_col), key_col, "left_anti"
    )
    if (
        tied_keys := duplicate_keys.where(is_representative_col).select(key_col)
    ).isEmpty():
        return unique_docs.drop(key_col)
    tied_rows = skew_join(keyed_docs, tied_keys, key_col, "left_semi").select(
        key_col, struct("*").alias("row")
    )
    deduplicated = tied_rows.groupBy(key_col).agg(
        min_by("row", xxhash64(to_json("row"))).alias("row")
    )
    return unique_docs.drop(key_col).union(deduplicated.select("row.*").drop(key_col))


def fingerprints(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> pa.Array:
    """Compute each text's SimHash as a signed 64-bit integer."""
    text_indices, _, hashes = TokenizedTexts.split(texts, WHITE_SPACE_TABLE).shingles(
        shingle_words, keep_short=True
    )
    shingle_counts = np.bincount(text_indices, minlength=len(texts))
    result = np.empty((len(texts), 8), np.uint8)
    for byte_index, byte_values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        histograms = np.bincount(
            text_indices * 256 + byte_values, minlength=len(texts) * 256
        )
        bit_counts = histograms.reshape(-1, 256) @ _BITS_OF_BYTE
        result[:, byte_index] = np.packbits(2 * bit_counts > shingle_counts[:, None])
    return pa.array(result.view(np.int64).ravel())


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``key`` and ``fingerprint``, and a lookup table of cluster representatives.

    The lookup table maps ``fingerprint`` to ``leader`` and omits single-row clusters.
    """
    compute_fingerprints = partial(fingerprints, shingle_words=shingle_words)
    simhash_udf = text_udf(docs.sparkSession, compute_fingerprints, "bigint")
    fingerprinted = stage(
        docs.select(
            document_key().alias("key"), simhash_udf("text").alias("fingerprint")
        )
    )
    nulls_last = struct(col("key.doc_id").isNull().alias("nameless"), "key")
    distinct = stage(
        fingerprinted.groupBy("fingerprint").agg(
            F.min(nulls_last).alias("smallest"), count("*").alias("rows")
        )
    )
    edges = find_hamming_edges(distinct.select("fingerprint"), max_distance)
    components = connected_components(edges, "left", "right")
    endpoints = explode(array("node", "component")).alias("fingerprint")
    members = distinct.join(
        components.select(endpoints, "component").distinct(), "fingerprint", "left"
    )
    members = members.where(col("component").isNotNull() | (col("rows") > 1))
    members = stage(
        members.withColumn("component", coalesce("component", "fingerprint"))
    )
    representatives = members.groupBy("component").agg(
        F.min("smallest").key.alias("leader")
    )
    assignments = skew_join(
        members.select("fingerprint", "component"), representatives, "component"
    )
    return fingerprinted, stage(assignments.select("fingerprint", "leader"))
