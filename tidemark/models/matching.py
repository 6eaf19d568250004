"""An unsupervised record linkage model that predicts whether two contacts are the same person.

Follows Fellegi and Sunter, "A Theory for Record Linkage" (1969). Each field of a pair compares as
same, close or different. The probabilities of these outcomes for non-matches (u-probabilities) are
measured on random pairs, and those for matches (m-probabilities) are estimated by expectation
maximization (EM). Spark generates and compares the pairs; fitting needs only the pair count for
each of the few possible comparison vectors.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from math import exp, log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    lead,
    levenshtein,
    lit,
    lower,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)

from tidemark.entities import CONTACTS
from tidemark.folders import resolve_output_folder
from tidemark.functions.text import null_if_empty, strip
from tidemark.operators.similarity import find_similar_records
from tidemark.operators.skew import skew_join
from tidemark.operators.staging import collect_control_rows, create_control_table, stage
from tidemark.plans.duplicates import MAX_CONTACTS_PER_VALUE, MAX_NAME_EDITS
from tidemark.sinks.tables import publish
from tidemark.sources.inputs import Inputs

SAME = "same"
CLOSE = "close"
DIFFERENT = "different"

# The compared fields, each with the maximum edit distance for a close match.
CLOSE_MATCH_MAX_EDITS = {"name": MAX_NAME_EDITS + 1, "email": 2, "phone": 1, "place": 0}

# The prior outcome distribution for true matches, and its weight as a pseudo-count of pairs.
PRIOR_OUTCOMES = {SAME: 0.7, CLOSE: 0.2, DIFFERENT: 0.1}
PRIOR_PAIRS = 10

EM_ITERATIONS = 50
MERGE_PROBABILITY_THRESHOLD = 0.9

_PLACE_COLUMNS = ("account_id", "mailing_city")
_IDENTIFIER_COLUMNS = ("match_email", "match_phone")

# A comparison vector: one outcome per field, followed by the pair's discount.
Outcomes = tuple[str | float | None, ...]


class MatchModel(NamedTuple):
    """The prior log odds that a random pair matches, and a match weight per field and outcome.

    An exact email or phone match gets its full weight only if no other contact has that value. A
    pair's ``discount`` is a term frequency adjustment: for each shared email or phone, it subtracts
    ``log(n - 1)``, where ``n`` is the number of contacts with that value.
    """

    prior_log_odds: float
    weights: Mapping[tuple[str, str], float]

    def probability(self, outcomes: Outcomes) -> float:
        """Return the match probability of a comparison vector. Missing values add no weight."""
        *field_outcomes, discount = outcomes
        total_weight = sum(
            self.weights.get(key, 0.0)
            for key in zip(CLOSE_MATCH_MAX_EDITS, field_outcomes, strict=True)
        )
        return 1 / (1 + exp(discount - self.prior_log_odds - total_weight))

    def probability_column(self) -> Column:
        """Return :meth:`probability` as an expression over the outcome columns and ``discount``."""
        log_odds = self.prior_log_odds - col("discount")
        for (field, outcome), weight in self.weights.items():
            log_odds += when(col(field) == outcome, weight).otherwise(0.0)
        return 1 / (1 + F.exp(-log_odds))


def _estimate_outcome_probabilities(
    pair_weights: Mapping[Outcomes, float], pseudo_count: float
) -> dict:
    """Estimate each field's outcome probabilities from weighted pairs, smoothed by the prior."""
    probs = {}
    for index, field in enumerate(CLOSE_MATCH_MAX_EDITS):
        counts = Counter(
            {outcome: prob * pseudo_count for outcome, prob in PRIOR_OUTCOMES.items()}
        )
        for outcomes, weight in pair_weights.items():
            if outcomes[index]:
                counts[outcomes[index]] += weight
        probs |= {
            (field, outcome): weight / counts.total()
            for outcome, weight in counts.items()
        }
    return probs


def fit_match_model(
    candidate_counts: Mapping[Outcomes, int],
    random_counts: Mapping[Outcomes, int],
    num_contacts: int,
) -> MatchModel:
    """Fit the model to outcome counts using EM. Non-candidate pairs are treated as non-matches."""
    u_probs = _estimate_outcome_probabilities(random_counts, 1)
    u_probs |= dict.fromkeys(
        [("email", SAME), ("phone", SAME)], 1 / max(num_contacts - 1, 1)
    )
    total_pairs = max(num_contacts * (num_contacts - 1) / 2, 1)
    expected_matches = {
        outcomes: count / 2 for outcomes, count in candidate_counts.items()
    }
    for _ in range(EM_ITERATIONS):
        m_probs = _estimate_outcome_probabilities(expected_matches, PRIOR_PAIRS)
        weights = {key: log(m_probs[key] / u_probs[key]) for key in u_probs}
        model = MatchModel(
            log((sum(expected_matches.values()) + 1) / total_pairs), weights
        )
        expected_matches = {
            key: count * model.probability(key)
            for key, count in candidate_counts.items()
        }
    return model


def _prepare_contacts(inputs: Inputs) -> DataFrame:
    """Load each contact's comparison fields, with frequencies for non-unique emails and phones.

    Colleagues share both account and city, so the two are compared as a single ``place`` field.
    """
    detail_cols = ["match_name", "match_email", "match_phone", *_PLACE_COLUMNS]
    contacts = inputs.stored_details(CONTACTS, detail_cols).select(
        "record_id", *detail_cols
    )
    city = null_if_empty(lower(strip(col("mailing_city"))))
    contacts = stage(contacts.withColumn("mailing_city", city))
    for name in _IDENTIFIER_COLUMNS:
        value_counts = (
            contacts.dropna(subset=name)
            .groupBy(name)
            .agg(F.count("*").alias(f"{name}_holders"))
        )
        contacts = stage(
            skew_join(contacts, value_counts.where(col(f"{name}_holders") > 1), name)
        )
    return contacts


def _generate_candidate_pairs(contacts: DataFrame, max_holders: int) -> DataFrame:
    """Generate candidate pairs using the blocking rules in :func:`contact_match_model`."""

    def blocking_key(*names: str) -> Column:
        key = to_json(struct(*names))
        return when(concat(*names).isNotNull(), key)

    def find_pairs(
        blocking_keys: list[Column], text: Column, max_edits: int
    ) -> DataFrame:
        group_col = explode(array(*blocking_keys)).alias("group")
        keyed_contacts = contacts.select(
            "record_id", group_col, text.alias("text")
        ).dropna()
        return find_similar_records(keyed_contacts, max_edits).select(
            "left_id", "right_id"
        )

    rare_keys = [
        when(col(f"{name}_holders") <= max_holders, blocking_key(name))
        for name in _IDENTIFIER_COLUMNS
    ]
    frequent_keys = [
        when(col(f"{name}_holders") > max_holders, blocking_key(name))
        for name in _IDENTIFIER_COLUMNS
    ]
    exact_pairs = find_pairs(
        [*rare_keys, blocking_key("match_name", "mailing_city")], lit(""), 0
    )
    fuzzy_pairs = find_pairs(
        [*frequent_keys, blocking_key("account_id")], col("match_name"), MAX_NAME_EDITS
    )
    return exact_pairs.union(fuzzy_pairs).distinct()


def _compare_fields(left: Column, right: Column) -> list[Column]:
    def compare_text(name: str, max_edits: int) -> Column:
        a, b = left[name], right[name]
        is_close = levenshtein(a, b, max_edits) >= 0
        return when(a == b, SAME).when(
            a != b, when(is_close, CLOSE).otherwise(DIFFERENT)
        )

    same_account, same_city = (left[name] == right[name] for name in _PLACE_COLUMNS)
    place_outcome = (
        when(same_account, SAME)
        .when(same_city, CLOSE)
        .when(~same_account | ~same_city, DIFFERENT)
    )
    text_outcomes = (
        compare_text(f"match_{f}", CLOSE_MATCH_MAX_EDITS[f]).alias(f)
        for f in ("name", "email", "phone")
    )
    discount = sum(
        when(left[name] == right[name], F.log(left[f"{name}_holders"] - 1)).otherwise(0)
        for name in _IDENTIFIER_COLUMNS
    )
    return [
        *text_outcomes,
        place_outcome.alias("place"),
        F.round(discount, 1).alias("discount"),
    ]


def _compare_candidates(contacts: DataFrame, max_holders: int) -> DataFrame:
    pairs = _generate_candidate_pairs(contacts, max_holders)
    for side in ("left", "right"):
        details = contacts.select(
            col("record_id").alias(f"{side}_id"), struct("*").alias(side)
        )
        pairs = skew_join(stage(pairs), details, f"{side}_id", "inner")
    return pairs.select(
        "left_id", "right_id", *_compare_fields(col("left"), col("right"))
    )


def _compare_random_pairs(contacts: DataFrame, num_contacts: int) -> DataFrame:
    """Compare each contact with the next in hash order, within buckets of about 1,000 contacts."""
    id_hash = xxhash64("record_id")
    window = Window.partitionBy(pmod(id_hash, lit(num_contacts // 1000 + 1))).orderBy(
        id_hash
    )
    contact = struct(*contacts.columns)
    pairs = contacts.select(
        contact.alias("left"), lead(contact).over(window).alias("right")
    )
    return pairs.select(*_compare_fields(col("left"), col("right")))


def _count_outcomes(comparisons: DataFrame) -> dict[Outcomes, int]:
    counts = collect_control_rows(
        comparisons.groupBy(*CLOSE_MATCH_MAX_EDITS, "discount").count()
    )
    return {tuple(row[:-1]): row[-1] for row in sorted(counts, key=str)}


def contact_match_model(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    merge_from: float = MERGE_PROBABILITY_THRESHOLD,
    max_holders: int = MAX_CONTACTS_PER_VALUE,
) -> DataFrame:
    """Score candidate contact pairs and propose merging likely duplicates.

    A pair is a candidate if it shares an email or phone, shares a name and city, or shares an
    account and has similar names. An email or phone shared by more than ``max_holders`` contacts is
    treated like an account: it only pairs contacts with similar names. The more frequent a shared
    email or phone is, the less weight it gets.

    Each row includes the comparison outcomes for name, email, phone and place. The fitted weights
    are written to the ``match_weights`` table.
    """
    contacts = _prepare_contacts(Inputs(spark, data_dir))
    comparisons = stage(_compare_candidates(contacts, max_holders))
    num_contacts = contacts.count()
    random_counts = _count_outcomes(_compare_random_pairs(contacts, num_contacts))
    model = fit_match_model(_count_outcomes(comparisons), random_counts, num_contacts)

    weights = [
        ("prior", None, model.prior_log_odds),
        *((*k, w) for k, w in model.weights.items()),
    ]
    weights_df = create_control_table(
        spark, weights, "field string, outcome string, log_odds double"
    )
    publish(weights_df, resolve_output_folder(spark, out_dir) / "match_weights")

    probability = model.probability_column()
    return comparisons.select(
        "left_id",
        "right_id",
        *(col(field).alias(f"{field}_match") for field in CLOSE_MATCH_MAX_EDITS),
        probability.alias("match_probability"),
        (probability >= merge_from).alias("propose_merge"),
    )
