"""Tests for model quality on held-out data. All people and addresses here are synthetic."""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from random import Random
from string import ascii_lowercase

import numpy as np
import pytest

from tests.support import collect_sorted_rows, make_stored_row, write_tables
from tidemark.entities import DEALS
from tidemark.models.deals import (
    deal_amount_model,
    deal_win_model,
    load_model,
    with_win_probability,
)
from tidemark.models.matching import contact_match_model
from tidemark.models.owners import owner_segments, owner_suggestion_model
from tidemark.models.runs import run_anomaly_model
from tidemark.plans.deals import DEAL_DETAILS
from tidemark.sinks.tables import read_published
from tidemark.sources.inputs import Inputs

RECENT = datetime(2023, 7, 1)
PORTFOLIO_COLUMNS = ["contact_count", "open_deals", "won_deals", "lost_deals"]


def test_win_model_meets_auc_threshold_and_can_be_reloaded(
    spark, large_sample_dir, folder
):
    scored_pdf = deal_win_model(spark, large_sample_dir, out_dir=folder.path).toPandas()
    test_pdf = scored_pdf[scored_pdf.data_split == "test"]
    is_won = test_pdf.is_won.astype(bool)
    auc = (test_pdf.win_probability.rank()[is_won].mean() - (is_won.sum() + 1) / 2) / (
        ~is_won
    ).sum()

    assert auc >= 0.7
    assert scored_pdf.win_probability.between(0, 1).all()
    assert read_published(
        folder / "model_card"
    ).first().area_under_roc == pytest.approx(auc, 0.01)

    deals_df = Inputs(spark, large_sample_dir).stored_details(DEALS, DEAL_DETAILS)
    reloaded_scores = collect_sorted_rows(
        with_win_probability(deals_df, load_model(folder)),
        "record_id",
        "win_probability",
    )
    assert reloaded_scores == sorted(
        zip(scored_pdf.record_id, scored_pdf.win_probability, strict=True)
    )


def test_amount_model_beats_median_baseline_on_held_out_deals(
    spark, sample_dir, folder
):
    scored_pdf = deal_amount_model(spark, sample_dir, out_dir=folder.path).toPandas()
    train_pdf, test_pdf = (
        scored_pdf[scored_pdf.data_split == split] for split in ("train", "test")
    )
    log_amounts = np.log(test_pdf.amount.astype(float))
    log_mae = (np.log(test_pdf.predicted_amount) - log_amounts).abs().mean()

    assert (
        log_mae
        <= 0.7
        * (np.log(train_pdf.amount.astype(float).median()) - log_amounts).abs().mean()
    )
    assert read_published(
        folder / "model_card"
    ).first().mean_log_error == pytest.approx(log_mae)


def test_owner_suggestions_meet_accuracy_threshold_on_held_out_contacts(
    spark, sample_dir, folder
):
    scored_pdf = owner_suggestion_model(
        spark, sample_dir, out_dir=folder.path
    ).toPandas()
    test_pdf = scored_pdf[scored_pdf.data_split == "test"]
    accuracy = (test_pdf.suggested_owner_id == test_pdf.owner_id).mean()

    assert accuracy >= 0.25
    assert set(scored_pdf.suggested_owner_id) <= set(
        scored_pdf[scored_pdf.data_split == "train"].owner_id
    )
    assert read_published(folder / "model_card").first().accuracy == pytest.approx(
        accuracy
    )


@pytest.mark.parametrize(
    "job", [deal_win_model, deal_amount_model, owner_suggestion_model]
)
def test_no_data_leakage_from_test_split(spark, tmp_path, job):
    def get_train_predictions(subdir, owner, **fields):
        train_rows = [
            make_stored_row(f"old{n}", "u1", Stage="Closed Won", Amount=n + 1)
            for n in range(3)
        ]
        rows = [
            *train_rows,
            *(make_stored_row(f"new{n}", owner, RECENT, **fields) for n in range(9)),
        ]
        scored_df = job(
            spark, write_tables(tmp_path / subdir, deals_raw=rows, contacts_raw=rows)
        )
        assert scored_df.where(scored_df[scored_df.columns[-1]].isNull()).isEmpty()
        return [
            row[-1]
            for row in collect_sorted_rows(scored_df.where("data_split = 'train'"))
        ]

    baseline = get_train_predictions(
        "one", "u2", Stage="Closed Won", Amount=5, Seats=999999999
    )
    assert get_train_predictions(
        "other", "u3", Stage="Closed Lost", Amount=5e9
    ) == pytest.approx(baseline)


@pytest.mark.parametrize(
    "job",
    [deal_win_model, deal_amount_model, owner_suggestion_model, owner_segments]
    + [contact_match_model, run_anomaly_model],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_segments_explain_at_least_half_of_variance(spark, sample_dir, folder):
    owners_pdf = owner_segments(spark, sample_dir, out_dir=folder.path).toPandas()
    features_pdf = np.log1p(owners_pdf[PORTFOLIO_COLUMNS])
    within_cluster_sse = (
        (
            (features_pdf - features_pdf.groupby(owners_pdf.segment).transform("mean"))
            ** 2
        )
        .sum()
        .sum()
    )

    assert (
        within_cluster_sse
        <= ((features_pdf - features_pdf.mean()) ** 2).sum().sum() / 2
    )
    segment_sizes = collect_sorted_rows(
        read_published(folder / "segments"), "segment", "owners"
    )
    assert segment_sizes == [
        (segment, (owners_pdf.segment == segment).sum()) for segment in range(4)
    ]


def test_one_segment_per_distinct_point_when_fewer_than_k(spark, tmp_path):
    contacts = [
        make_stored_row(str(n), owner)
        for n, owner in enumerate(["", "b", "c", "c", None])
    ]
    segments_df = owner_segments(spark, write_tables(tmp_path, contacts_raw=contacts))
    assert collect_sorted_rows(segments_df, "owner_id", "segment") == [
        ("", 0),
        ("b", 0),
        ("c", 1),
    ]


def test_match_model_detects_injected_duplicates_with_few_false_positives(
    spark, tmp_path
):
    rng = Random(0)

    def generate_word() -> str:
        return "".join(rng.choices(ascii_lowercase, k=6))

    def generate_person() -> dict:
        account_id = rng.randrange(150)
        return {
            "First_Name": generate_word(),
            "Last_Name": generate_word(),
            "Email": rng.choice(
                [f"{generate_word()}@firm.example"] * 9 + ["unknown@firm.example"]
            ),
            "Phone": f"555{rng.randrange(10**7):07d}",
            "Account_Name": {"id": account_id},
            "Mailing_City": f"city {account_id % 12}",
        }

    people = {f"p{n}": generate_person() for n in range(1000)}
    duplicate_pairs = set()
    for n in range(150):
        original, unrelated = people[f"p{n}"], generate_person()
        typo = {"Last_Name": original["Last_Name"][1:] + "x"}
        changes = [typo, {"Email": None}, {"Phone": unrelated["Phone"]}]
        people[f"q{n}"] = (
            original | [*changes, typo | {"Email": None, "Phone": None}][n % 4]
        )
        duplicate_pairs.add((f"p{n}", f"q{n}"))
    for n in range(150, 170):
        original = people[f"p{n}"]
        shared_fields = [("Phone",), ("First_Name", "Last_Name", "Mailing_City")][n % 2]
        people[f"r{n}"] = generate_person() | {
            name: original[name] for name in shared_fields
        }

    contacts = [make_stored_row(key, **fields) for key, fields in people.items()]
    scored_df = contact_match_model(
        spark, write_tables(tmp_path, contacts_raw=contacts)
    )
    proposed_pairs = set(
        collect_sorted_rows(scored_df.where("propose_merge"), "left_id", "right_id")
    )

    assert len(proposed_pairs & duplicate_pairs) >= 0.95 * len(duplicate_pairs)
    assert len(proposed_pairs - duplicate_pairs) <= 4


def test_anomaly_model_flags_injected_incidents_but_not_weekends(spark, tmp_path):
    rng, runs, feed = Random(0), [], []
    for run_id in range(1, 22):
        started_at = datetime(2024, 3, run_id, 1)
        runs.append((run_id, "timer", started_at, None, None))
        baseline_count = 60 if started_at.weekday() in (6, 0) else 300
        minutes_ago = [
            rng.randrange(1440) for _ in range(baseline_count + rng.randrange(20))
        ]
        incidents = {6: [], 8: [5000] * 300, 13: minutes_ago + [95] * 200}
        minutes_ago = incidents.get(run_id, minutes_ago)
        for minutes in minutes_ago:
            fields = {
                "id": len(feed),
                "Modified_Time": str(started_at - timedelta(minutes=minutes)),
            }
            is_malformed = run_id == 20 and minutes < 200
            feed.append(
                (
                    len(feed),
                    run_id,
                    started_at,
                    "{" if is_malformed else json.dumps(fields),
                )
            )

    scored_df = run_anomaly_model(
        spark, write_tables(tmp_path, sync_runs=runs, deal_feed=feed)
    )

    assert scored_df.count() == 3 * len(runs)
    assert collect_sorted_rows(
        scored_df.where("is_anomaly"), "run_id", "entity_name", "anomaly"
    ) == [
        (6, "deals", "outage"),
        (8, "deals", "outage"),
        (13, "deals", "mass_edit"),
        (20, "deals", "bad_records"),
    ]


def test_match_model_scores_candidate_pairs_and_downweights_common_values(
    spark, tmp_path
):
    phone_by_id = {
        "a": "5550100",
        "b": "5550100",
        "c": "5550100",
        "x": "5550111",
        "y": "5550111",
    }
    contacts = [make_stored_row(key, Phone=phone) for key, phone in phone_by_id.items()]
    contacts += [make_stored_row(f"s{n}", Phone="5550000") for n in range(60)]
    contacts += [
        make_stored_row(key, Phone="5550000", First_Name="Ann", Last_Name=name)
        for key, name in {"t": "Lee", "u": "Lea"}.items()
    ]
    scored_df = contact_match_model(
        spark, write_tables(tmp_path, contacts_raw=contacts)
    )
    probability_by_pair = {
        a + b: p
        for a, b, p in collect_sorted_rows(
            scored_df, "left_id", "right_id", "match_probability"
        )
    }
    assert set(probability_by_pair) == {"ab", "ac", "bc", "xy", "tu"}
    assert probability_by_pair["bc"] < probability_by_pair["xy"]
