"""Toxicity scoring with weak supervision.

1. Manual labels, if available, are used to learn corpus-specific lexicons of abusive terms, which
   are added to the labeling functions.
2. All labeling functions are applied to every document, and a generative label model estimates
   their accuracies and correlations from the vote pattern counts.
3. The label model's posteriors serve as soft labels for a logistic regression on words and stems.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    broadcast,
    col,
    count,
    exists,
    explode,
    first,
    greatest,
    lit,
    log,
    posexplode,
    size,
    try_divide,
    when,
    xxhash64,
)

from tidemark.llm.corpus import bounded_sample
from tidemark.llm.ftrl import FEATURES_SCHEMA, Ftrl, softmax
from tidemark.llm.label_model import LabelModel
from tidemark.llm.texts import build_struct_array
from tidemark.llm.voters import (
    DEFAULT_LABELING_FUNCTIONS,
    LabelingFunctionSet,
    vectorize_term_lists,
    vectorize_texts,
    extract_terms,
    tokenize_words,
)
from tidemark.llm.workers import text_udf
from tidemark.operators.skew import skew_join
from tidemark.operators.staging import collect_control_rows, short_lived_staging, stage

THRESHOLD = 0.3
MAX_EXAMPLES = 40_000
MAX_TERMS = 10_000
LEARNED_LEXICONS = 6
LEXICON_PASSES = 3
# Minimum precision, P(toxic | term), for a term to be used as a feature or added to a lexicon.
FEATURE_PRECISION, LEXICON_PRECISION = 0.5, 0.9
# Floor for soft labels. A label of 0 for texts with no votes would let the bias outweigh an insult.
MIN_LABEL = 0.01
# Minimum log-likelihood ratio for a discriminative term, reached by chance once in 160,000.
MIN_EVIDENCE = 12.0
OPTIMISER = Ftrl(
    alpha=2.0,
    beta=0.01,
    l1=0.05,
    l2=0.001,
    passes=2,
    steps=2000,
    batch_rows=256,
    shard_rows=20_000,
)

_NUM_SIGNATURES = 4
_PROFILE_SCHEMA = "struct<terms: array<string>, signatures: array<bigint>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier, with the labeling functions and label model used to train it."""

    panel: LabelingFunctionSet
    label_model: LabelModel
    accuracies: dict[str, float]
    vocabulary: pa.Array
    weights: np.ndarray

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic, or 0 if no weights were learned."""
        probabilities = softmax(
            vectorize_texts(texts, self.vocabulary).logits(self.weights)
        )
        return pa.array(probabilities[:, 1] * self.weights.any())


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    lf_set: LabelingFunctionSet = DEFAULT_LABELING_FUNCTIONS,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Train on ``docs`` (doc_id, text) and manual ``labels`` (doc_id, toxic) for any subset.

    Votes are counted over all documents. The lexicons are learned from at most ``max_examples``
    labeled ids and the classifier from at most as many texts, each with at most ``max_terms``
    learned terms. Near duplicates are removed from both samples. Null labels are ignored, and
    labels with the same id are averaged. Without labels, the labeling functions in ``lf_set`` are
    the only supervision. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    labels = labels.select("doc_id", col("toxic").cast("double")).dropna()
    with short_lived_staging():
        labels = stage(labels.groupBy("doc_id").agg(avg("toxic").alias("toxic")))
        sample = bounded_sample(labels, "doc_id", max_examples)
        labeled = _deduplicate_examples(docs.join(broadcast(sample), "doc_id"))
        lf_set = LabelingFunctionSet(
            {**lf_set.lexicons, **_learn_lexicons(labeled, max_terms)}, lf_set.patterns
        )

        vote_udf = text_udf(docs.sparkSession, lf_set.vote, "bigint")
        votes = stage(
            docs.select("doc_id", _text_hash(), vote_udf("text").alias("votes"))
        )
        label_model, accuracies = _fit_label_model(
            skew_join(votes, labels, "doc_id"), lf_set
        )

        @arrow_udf("double")
        def compute_posterior(vote_masks: pa.Array) -> pa.Array:
            return pa.array(label_model.posterior(lf_set.unpack(vote_masks.to_numpy())))

        sample = bounded_sample(votes.drop("doc_id"), "order", max_examples)
        sample = sample.select("order", compute_posterior("votes").alias("toxic"))
        examples = _deduplicate_examples(
            docs.select("text", _text_hash()).join(broadcast(sample), "order")
        )
        terms = lf_set.terms | set(
            _select_discriminative_terms(examples, max_terms, FEATURE_PRECISION)
        )
        vocabulary = pa.array(sorted(terms), pa.string())
        weights = _fit_classifier(examples, vocabulary)
    return ToxicityModel(lf_set, label_model, accuracies, vocabulary, weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``score``, based only on the full ``text``, preserving all rows and columns.

    Null and empty texts get the same score as a text with no vocabulary terms.
    """
    return docs.withColumn("score", _score(docs, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all columns."""
    return docs.where(_score(docs, model) < threshold)


def _score(docs: DataFrame, model: ToxicityModel) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return text_udf(
        docs.sparkSession, lambda texts: broadcast_model.value.score(texts), "double"
    )("text")


def _text_hash() -> Column:
    return xxhash64("text").alias("order")


def _compute_text_profiles(texts: pa.Array) -> pa.Array:
    """Compute each text's terms and LSH signatures.

    Each signature combines two MinHash values of the text's word bigrams, so near duplicates are
    very likely to share at least one.
    """
    words = tokenize_words(texts)
    text_indices, _, hashes = words.shingles(2, keep_short=True)
    minhashes = np.full((2 * _NUM_SIGNATURES, len(texts)), np.iinfo(np.uint64).max)
    for i, minhash_row in enumerate(minhashes):
        np.minimum.at(minhash_row, text_indices, hashes << 5 * i)
    signatures = (
        (minhashes[:_NUM_SIGNATURES] ^ minhashes[_NUM_SIGNATURES:]).view(np.int64).T
    )
    signatures = pa.array(signatures.tolist(), pa.list_(pa.int64()))
    return build_struct_array(terms=extract_terms(words), signatures=signatures)


def _deduplicate_examples(sample: DataFrame) -> DataFrame:
    """Remove near duplicates from a bounded sample and return ``order``, ``toxic`` and ``terms``.

    Otherwise, every word in a heavily duplicated toxic text would appear abusive.
    """
    profile_udf = text_udf(sample.sparkSession, _compute_text_profiles, _PROFILE_SCHEMA)
    texts = sample.groupBy(_text_hash()).agg(first("text"), avg("toxic"))
    texts = texts.toDF("order", "text", "toxic").withColumn(
        "profile", profile_udf("text")
    )
    texts = stage(texts.select("order", "toxic", "profile.*"))
    buckets = texts.select("order", posexplode("signatures")).groupBy("pos", "col")
    bucket_min_counts = (
        buckets.agg(F.min("order").alias("order")).groupBy("order").count()
    )
    representatives = bucket_min_counts.where(col("count") == _NUM_SIGNATURES)
    return texts.join(broadcast(representatives), "order", "left_semi").drop(
        "signatures"
    )


def _select_discriminative_terms(
    examples: DataFrame, limit: int, min_precision: float
) -> list[str]:
    """Return terms that meet the precision and log-likelihood ratio thresholds, strongest first."""
    term_count = size("terms")
    base_rate = examples.agg(
        try_divide(F.sum(term_count * examples.toxic), F.sum(term_count))
    ).first()[0]
    if base_rate is None or not 0 < base_rate < 1:
        return []
    by_term = examples.select(explode("terms").alias("word"), "toxic").groupBy("word")
    term_stats = by_term.agg(count("*").alias("texts"), avg("toxic").alias("share"))

    def relative_entropy(observed: Column, expected: float) -> Column:
        return when(observed > 0, observed * log(observed / expected)).otherwise(0)

    kl_divergence = relative_entropy(term_stats.share, base_rate) + relative_entropy(
        1 - term_stats.share, 1 - base_rate
    )
    llr = term_stats.texts * kl_divergence
    significant = term_stats.where(
        (llr >= MIN_EVIDENCE) & (term_stats.share >= min_precision)
    )
    return [
        row.word
        for row in significant.orderBy(llr.desc(), "word").limit(limit).collect()
    ]


def _learn_lexicons(labeled: DataFrame, max_terms: int) -> dict[str, list[str]]:
    """Select high-precision terms and assign them to lexicons round-robin, strongest first.

    Each pass excludes examples covered by earlier terms, so rarer terms can become significant.
    """
    terms: list[str] = []
    for _ in range(LEXICON_PASSES):
        uncovered = labeled.where(~exists("terms", lambda term: term.isin(terms)))
        if not (
            new_terms := _select_discriminative_terms(
                uncovered, max_terms - len(terms), LEXICON_PRECISION
            )
        ):
            break
        terms += new_terms
    num_lexicons = min(LEARNED_LEXICONS, len(terms))
    return {f"learned_{i}": terms[i::num_lexicons] for i in range(num_lexicons)}


def _fit_label_model(
    votes: DataFrame, lf_set: LabelingFunctionSet
) -> tuple[LabelModel, dict[str, float]]:
    """Fit the label model and return it with the accuracy of each labeling function.

    The initial estimate treats any lexicon match as toxic.
    """
    pattern_counts = votes.groupBy("votes", F.round("toxic").alias("label")).count()
    rows = collect_control_rows(pattern_counts.orderBy("votes", "label"))
    vote_patterns = lf_set.unpack(np.array([row.votes for row in rows], np.int64))
    counts, known_labels = (
        np.array([row[name] for row in rows], float) for name in ("count", "label")
    )
    initial_labels = (
        vote_patterns[:, : len(lf_set.lexicons) or None].any(axis=1).astype(float)
    )
    model = LabelModel.fit(vote_patterns, counts, known_labels, initial_labels)
    return model, dict(
        zip(lf_set.names, model.accuracies(vote_patterns, counts).tolist())
    )


def _fit_classifier(examples: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    @arrow_udf(FEATURES_SCHEMA)
    def vectorize(term_lists: pa.Array) -> pa.Array:
        return vectorize_term_lists(term_lists, vocabulary).to_arrow()

    label = greatest("toxic", lit(MIN_LABEL))
    target = array(1 - label, label).alias("target")
    training_data = stage(
        examples.select("order", vectorize("terms").alias("features"), target)
    )
    return OPTIMISER.fit(training_data, len(vocabulary), classes=2)
