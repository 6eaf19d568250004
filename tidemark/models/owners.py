"""Models for suggesting contact owners and segmenting owners by workload."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    array_position,
    avg,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    log1p,
    min_by,
    struct,
    to_json,
    when,
)

from tidemark.entities import CONTACTS, DEALS
from tidemark.folders import resolve_output_folder
from tidemark.functions.records import is_won
from tidemark.models.splits import (
    TEST,
    TEST_SPLIT_START,
    TRAIN,
    data_split,
    filter_split,
)
from tidemark.operators.merge import union_by_name
from tidemark.operators.owners import owned
from tidemark.operators.skew import skew_join
from tidemark.operators.staging import stage
from tidemark.sinks.tables import publish
from tidemark.sources.inputs import Inputs

# Feature combinations for which the most frequent owner is learnt. The empty one is the fallback.
CONTEXTS = (
    ("account_id",),
    ("mailing_city", "lead_source"),
    ("mailing_city",),
    ("lead_source", "title"),
    (),
)

# Pseudocount added to the confidence denominator to penalise rules with low support.
SMOOTHING_ROWS = 1

NUM_SEGMENTS = 4
MAX_KMEANS_ATTEMPTS = 10

_CONTACT_FEATURES = ["account_id", "mailing_city", "lead_source", "title"]
_WORKLOAD_COLUMNS = ["contact_count", "open_deals", "won_deals", "lost_deals"]


def _context_keys() -> Column:
    """Generate a ``context`` key, e.g. ``{"account_id":"7"}``, per combination with no nulls."""

    def build_context_key(columns: tuple[str, ...]) -> Column:
        if not columns:
            return lit("{}")
        return when(concat(*columns).isNotNull(), to_json(struct(*columns)))

    return explode(array_compact(array(*map(build_context_key, CONTEXTS)))).alias(
        "context"
    )


def learn_owner_rules(contacts: DataFrame) -> DataFrame:
    """Return the most frequent owner for each context, with a ``confidence`` score.

    The model is a lookup table because it has a class per owner and a rule per account.
    """
    contact_count = col("count")
    return (
        contacts.select("owner_id", _context_keys())
        .groupBy("context", "owner_id")
        .count()
        .groupBy("context")
        .agg(
            min_by("owner_id", struct(-contact_count, "owner_id")).alias(
                "suggested_owner_id"
            ),
            (F.max(contact_count) / (F.sum(contact_count) + SMOOTHING_ROWS)).alias(
                "confidence"
            ),
        )
    )


def suggest_owners(contacts: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``suggested_owner_id`` from the highest-confidence rule matching each contact."""
    best_rules = (
        skew_join(
            contacts.select("record_id", _context_keys()), rules, "context", "inner"
        )
        .groupBy("record_id")
        .agg(F.max(struct("confidence", "suggested_owner_id")).alias("best"))
    )
    return contacts.join(
        best_rules.select("record_id", "best.suggested_owner_id"), "record_id", "left"
    )


def owner_suggestion_model(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    test_from: datetime = TEST_SPLIT_START,
) -> DataFrame:
    """Train on contacts that have an owner and suggest an owner for every contact.

    Writes the model to the ``owner_rules`` table and its test accuracy to ``model_card``.
    """
    output_folder = resolve_output_folder(spark, out_dir)
    contacts = Inputs(spark, data_dir).stored_details(CONTACTS, _CONTACT_FEATURES)
    split = data_split(col("owner_id") != "", test_from)
    contacts = stage(
        contacts.select("record_id", split, "owner_id", *_CONTACT_FEATURES)
    )

    rules = publish(
        learn_owner_rules(filter_split(contacts, TRAIN)), output_folder / "owner_rules"
    )
    scored = stage(suggest_owners(contacts, rules).drop(*_CONTACT_FEATURES))
    is_correct = col("suggested_owner_id").eqNullSafe(col("owner_id"))
    test_metrics = filter_split(scored, TEST).agg(
        count("*").alias("test_rows"), avg(is_correct.cast("int")).alias("accuracy")
    )
    publish(test_metrics, output_folder / "model_card")
    return scored


def _workload_features() -> list[Column]:
    return [log1p(name) for name in _WORKLOAD_COLUMNS]


def _fit_segment_centroids(points: DataFrame, segments: int) -> list[list[float]]:
    """Fit k-means on distinct points weighted by ``count`` and return the best centroids.

    Tries several seeds, stopping early once no cluster is empty and at least half of the variance
    is explained.
    """
    sample = points.select(*_workload_features()).limit(segments + 1).collect()
    if len(sample) <= segments:
        return sorted(map(list, sample))

    weight = col("count")
    sums_of_squares = (
        F.sum(weight * x * x) - F.sum(weight * x) ** 2 / F.sum(weight)
        for x in _workload_features()
    )
    total_sum_of_squares = sum(points.agg(*sums_of_squares).first())
    vectors = points.select(
        array_to_vector(array(*_workload_features())).alias("features"), weight
    )
    attempts = []
    for seed in range(MAX_KMEANS_ATTEMPTS):
        model = KMeans(k=segments, seed=seed, weightCol="count", tol=1e-2).fit(vectors)
        empty_clusters = segments - sum(size > 0 for size in model.summary.clusterSizes)
        centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
        attempts.append((empty_clusters, model.summary.trainingCost, centroids))
        if (
            not empty_clusters
            and model.summary.trainingCost <= total_sum_of_squares / 2
        ):
            break
    return min(attempts)[2]


def owner_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    segments: int = NUM_SEGMENTS,
) -> DataFrame:
    """Cluster owners by their log-scaled counts of contacts and open, won and lost deals.

    Writes each segment's centroid and size to the ``segments`` table.
    """
    inputs = Inputs(spark, data_dir)
    won = is_won(col("stage"))
    deal_status = (
        when(won, "won_deals").when(~won, "lost_deals").otherwise("open_deals")
    )
    records = union_by_name(
        [
            inputs.table(CONTACTS.table).select(
                "owner_id", lit("contact_count").alias("kind")
            ),
            inputs.stored_details(DEALS, ["stage"]).select(
                "owner_id", deal_status.alias("kind")
            ),
        ]
    )
    counts = (count_if(col("kind") == name).alias(name) for name in _WORKLOAD_COLUMNS)
    workloads = stage(owned(records).groupBy("owner_id").agg(*counts))

    centroids = _fit_segment_centroids(
        workloads.groupBy(*_WORKLOAD_COLUMNS).count(), segments
    )
    distances = array(
        *(
            sum(
                (x - c) ** 2
                for x, c in zip(_workload_features(), centroid, strict=True)
            )
            for centroid in centroids
        )
    ).cast("array<double>")
    nearest_index = array_position(distances, array_min(distances)) - 1
    segmented = workloads.withColumn("segment", nearest_index.cast("int"))

    means = (avg(log1p(name)).alias(f"log_{name}") for name in _WORKLOAD_COLUMNS)
    summary = segmented.groupBy("segment").agg(count("*").alias("owners"), *means)
    publish(summary, resolve_output_folder(spark, out_dir) / "segments")
    return segmented
