"""Language identification using sparse logistic regression on TF-IDF character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    arrow_udf,
    broadcast,
    col,
    lit,
    row_number,
    when,
    xxhash64,
)

from tidemark.llm.corpus import draw
from tidemark.llm.ftrl import FEATURES_SCHEMA, Ftrl, CsrMatrix, softmax
from tidemark.llm.texts import code_points, build_struct_array
from tidemark.llm.workers import iter_chunks, prepare_workers, text_udf
from tidemark.operators.staging import (
    collect_control_rows,
    create_control_table,
    short_lived_staging,
    stage,
)

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
MAX_EXAMPLES = 16_000
MAX_LANGUAGES = 500
CALIBRATION_FRACTION = 0.2
OPTIMISER = Ftrl(
    alpha=1.0,
    beta=0.1,
    l1=0.02,
    l2=0.01,
    passes=2,
    steps=150,
    batch_rows=16,
    shard_rows=2000,
)

# N-grams are hashed to this many bits. The rest of each 32-bit key is the row index in the chunk.
_FEATURE_BITS = 18
_NUM_FEATURES = 1 << _FEATURE_BITS
_HASH_MULTIPLIER = 0x9E3779B1
_TEMPERATURE_GRID = np.geomspace(0.1, 10, 201)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier with one row of ``weights`` per language."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the most likely language of each text and its calibrated probability."""
        probs = softmax(
            _tf_idf(texts, self.idf).logits(self.weights) / self.temperature
        )
        predictions = pa.array(self.languages).take(probs.argmax(axis=1))
        return build_struct_array(language=predictions, score=probs.max(axis=1))


def fit_language_model(
    docs: DataFrame, max_examples: int = MAX_EXAMPLES, optimiser: Ftrl = OPTIMISER
) -> LanguageModel:
    """Train on the rows (text, lang) that have a non-null language and at least one letter.

    Document frequencies are computed over all such rows. The classifier uses a stratified sample
    of at most ``max_examples`` distinct texts, split evenly across languages with at least one per
    language. Duplicate texts do not count towards the quota. A fifth of the sample is held out for
    temperature scaling.
    """
    labelled = docs.select("text", "lang").where(
        col("lang").isNotNull() & _has_letter()
    )
    lang_stats = _collect_language_stats(labelled)
    idf = _inverse_document_frequencies(
        labelled, sum(stats.rows for stats in lang_stats)
    )
    if not lang_stats:
        return LanguageModel([], idf, np.empty((0, _NUM_FEATURES + 1)), 1.0)

    features_udf = text_udf(
        docs.sparkSession, lambda texts: _tf_idf(texts, idf).to_arrow(), FEATURES_SCHEMA
    )
    one_hot = array(
        *((col("label") == label).cast("float") for label in range(len(lang_stats)))
    )
    with short_lived_staging():
        sample = _stratified_sample(
            labelled, lang_stats, max(1, max_examples // len(lang_stats))
        )
        examples = sample.withColumns(
            {"features": features_udf("text"), "target": one_hot}
        )
        examples = stage(examples.drop("text"))
        weights = optimiser.fit(
            examples.where(~examples.calibrates), _NUM_FEATURES, len(lang_stats)
        )
        temperature = _fit_temperature(examples.where(examples.calibrates), weights)
    return LanguageModel(
        [stats.lang for stats in lang_stats], idf, weights, temperature
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred`` and ``score``, predicted only from the untruncated ``text``.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model
    has no languages. Ties are broken alphabetically. All rows and columns are preserved.
    """
    language, score = lit(UNDETERMINED), lit(0.0)
    if model.languages:
        model_bc = docs.sparkSession.sparkContext.broadcast(model)
        prediction = text_udf(
            docs.sparkSession,
            lambda texts: model_bc.value.predict(texts),
            "struct<language: string, score: double>",
        )("text")
        language = when(_has_letter(), prediction.language).otherwise(language)
        score = when(_has_letter(), prediction.score).otherwise(score)
    return docs.withColumns({"lang_pred": language, "score": score})


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _count_ngrams(texts: pa.Array) -> CsrMatrix:
    """Count the hashed n-grams in each text after lowercasing it and padding it with spaces."""
    codes, offsets = code_points(pc.utf8_lower(texts), " ", " ")
    row_prefixes = np.arange(len(texts) + 1, dtype=np.uint32) << _FEATURE_BITS
    row_bits = np.repeat(row_prefixes[:-1], np.diff(offsets))
    hashes, keys = np.zeros_like(codes), []
    for shift in range(MAX_NGRAM_LENGTH):
        count = len(codes[shift:])
        hashes = (hashes[:count] + codes[shift:]) * _HASH_MULTIPLIER
        keys.append(
            (row_bits[:count] | hashes >> 32 - _FEATURE_BITS)[
                row_bits[:count] == row_bits[shift:]
            ]
        )
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    feature_indices = (unique_keys % _NUM_FEATURES).astype(np.intp)
    return CsrMatrix(
        np.searchsorted(unique_keys, row_prefixes),
        feature_indices,
        counts.astype(np.float32),
    )


def _tf_idf(texts: pa.Array, idf: np.ndarray) -> CsrMatrix:
    """Compute L2-normalised TF-IDF vectors with logarithmic term frequencies."""
    counts = _count_ngrams(texts)
    values = (1 + np.log(counts.values)) * idf.take(counts.indices)
    values /= np.repeat(
        np.sqrt(counts.row_sums(values**2)).astype(np.float32), counts.lengths
    )
    return CsrMatrix(counts.offsets, counts.indices, values)


def _inverse_document_frequencies(docs: DataFrame, num_docs: int) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(_NUM_FEATURES, np.int64)
        for texts in (
            chunk for batch in batches for chunk in iter_chunks(batch["text"])
        ):
            doc_freqs += np.bincount(
                _count_ngrams(texts).indices, minlength=_NUM_FEATURES
            )
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
        )

    prepare_workers(docs.sparkSession)
    partial_counts = docs.select("text").mapInArrow(
        count_doc_freqs, "feature bigint, holders bigint"
    )
    totals = partial_counts.groupBy("feature").sum("holders").toArrow()
    doc_freqs = np.zeros(_NUM_FEATURES)
    doc_freqs[totals[0].to_numpy()] = totals[1].to_numpy()
    return (1 + np.log((1 + num_docs) / (1 + doc_freqs))).astype(np.float32)


def _collect_language_stats(labelled: DataFrame) -> list[Row]:
    """Collect each language's row count, approximate distinct text count and minimum sampling key.

    The result is sorted by language.
    """
    by_language = labelled.select("lang", draw("text").alias("draw")).groupBy("lang")
    lang_stats = by_language.agg(
        F.count("*").alias("rows"),
        approx_count_distinct("draw").alias("texts"),
        F.min("draw").alias("lowest_draw"),
    )
    return sorted(collect_control_rows(lang_stats, MAX_LANGUAGES))


def _stratified_sample(
    labelled: DataFrame, lang_stats: list[Row], quota: int
) -> DataFrame:
    """Sample up to ``quota`` distinct texts per language, never holding out the first for calibration.

    Only hashes are ranked within each language, so the texts stay distributed across tasks.
    """
    rates = [
        (stats.lang, label, max(quota / stats.texts, stats.lowest_draw))
        for label, stats in enumerate(lang_stats)
    ]
    rates = create_control_table(
        labelled.sparkSession, rates, "lang string, label int, rate double"
    )
    sampled = labelled.join(broadcast(rates), "lang").where(draw("text") <= col("rate"))
    sampled = sampled.select("text", "label", xxhash64("text", "label").alias("order"))
    deduplicated = stage(sampled.distinct())
    rank = row_number().over(Window.partitionBy("label").orderBy("order"))
    selected = deduplicated.select("order", rank.alias("place")).where(
        col("place") <= quota
    )
    is_calibration = (selected.place % round(1 / CALIBRATION_FRACTION) == 0).alias(
        "calibrates"
    )
    return deduplicated.join(
        broadcast(selected.select("order", is_calibration)), "order"
    )


def _fit_temperature(examples: DataFrame, weights: np.ndarray) -> float:
    """Grid-search for the temperature that minimises cross-entropy.

    Labels are smoothed as in Platt scaling; otherwise a perfectly classified calibration set would
    drive the temperature to zero.
    """
    weights_bc = examples.sparkSession.sparkContext.broadcast(weights)

    @arrow_udf("array<double>")
    def compute_logits(features: pa.Array) -> pa.Array:
        return pa.array(list(CsrMatrix.from_arrow(features).logits(weights_bc.value)))

    scored = examples.select(
        "label", compute_logits("features").alias("logits")
    ).toArrow()
    if not len(scored):
        return 1.0
    logits = np.stack(scored["logits"].to_numpy())
    labels = np.eye(len(weights))[scored["label"].to_numpy()]
    targets = (labels * len(labels) + 1) / (len(labels) + len(weights))
    losses = [
        -(targets * np.log(softmax(logits / t) + 1e-300)).sum()
        for t in _TEMPERATURE_GRID
    ]
    return float(_TEMPERATURE_GRID[np.argmin(losses)])
