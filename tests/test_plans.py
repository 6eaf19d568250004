"""Tests for physical plan properties that affect performance at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import col, lit, nullif

from tests.support import (
    make_feed_rows,
    max_partition_fraction,
    get_physical_plan,
    record,
    collect_sorted_rows,
    make_stored_row,
    make_scheduled_runs,
    write_tables,
)
from tidemark.jobs import get_all_jobs
from tidemark.operators.merge import upsert, anti_join_keys
from tidemark.operators.similarity import find_similar_records
from tidemark.plans.deals import top_deals_per_owner
from tidemark.plans.history import snapshot_as_of
from tidemark.plans.owners import owner_mapping
from tidemark.plans.projections import project_records
from tidemark.plans.upserts import last_arrival, merge_match
from tidemark.session import settings


def get_formatted_plan(df) -> str:
    query_execution = df._jdf.queryExecution()
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        query_execution, "formatted"
    )


def get_scanned_columns(df) -> set[str]:
    schemas = re.findall(r"ReadSchema: (.*)", get_formatted_plan(df))
    return set(re.findall(r"(\w+):", " ".join(schemas)))


def test_projection_parses_each_feed_once_in_jvm_without_shuffle(spark, awkward_dir):
    plan = get_physical_plan(project_records(spark, awkward_dir))
    assert plan.count("from_json(") == plan.count("FileScan") == 2
    assert "Exchange" not in plan and "Python" not in plan


def test_owner_mapping_prunes_payload_column(spark, awkward_dir):
    columns = get_scanned_columns(owner_mapping(spark, awkward_dir))
    assert columns == {"owner_id", "owner_name", "record_id", "full_name", "email"}


def test_merge_match_prunes_unused_columns(spark, awkward_dir):
    assert "created_time_utc" not in get_scanned_columns(
        merge_match(spark, awkward_dir)
    )


def test_partial_aggregation_and_window_limit_run_before_shuffle(spark, awkward_dir):
    plan_stages = get_physical_plan(last_arrival(spark, awkward_dir)).split("Exchange")
    assert len(plan_stages) == 2 and "partial_max_by" in plan_stages[1]
    top_deals_plan = get_physical_plan(top_deals_per_owner(spark, awkward_dir))
    assert re.search(r"WindowGroupLimit .* 3, Partial", top_deals_plan)


def test_small_upsert_does_not_shuffle_large_table(spark):
    plan = get_physical_plan(upsert(spark.range(10**10), spark.range(10), ["id"]))
    assert "Exchange hashpartitioning" not in plan


def test_anti_join_shuffles_few_rows_when_keys_exceed_broadcast_threshold(
    spark, as_if_large
):
    target_df = spark.range(20_000).select(nullif("id", lit(1)).alias("key"), "id")
    keys_df = spark.range(0, 30_000, 20).select(col("id").cast("int").alias("key"))

    unmatched_df = anti_join_keys(target_df, keys_df)
    assert collect_sorted_rows(unmatched_df, "key", "id") == collect_sorted_rows(
        target_df.join(keys_df, "key", "left_anti"), "key", "id"
    )

    unmatched_df.collect()
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([\d.E+]+)", get_formatted_plan(unmatched_df)
    )
    assert 0 < max(map(float, shuffle_row_counts)) < 3_000


def count_shuffled_rows(spark, job_group: str, action) -> int:
    """Run an action in its own job group and return the total shuffle records written."""
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    action()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    shuffle_rows_by_stage = {}
    for job in map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group)):
        # Long-running sessions evict skipped stages from the status store.
        # Every completed stage must still be available.
        retained_stages = [
            status_store.lastStageAttempt(stage_id)
            for stage_id in job.stageIds
            if tracker.getStageInfo(stage_id)
        ]
        completed_stages = [
            stage for stage in retained_stages if stage.status().name() == "COMPLETE"
        ]
        assert len(completed_stages) >= status_store.job(job.jobId).numCompletedStages()
        shuffle_rows_by_stage |= {
            stage.stageId(): stage.shuffleWriteRecords() for stage in retained_stages
        }
    return sum(shuffle_rows_by_stage.values())


@pytest.mark.parametrize("broadcast_limit", ["100k", "-1"])
@pytest.mark.parametrize(
    "name",
    "upsert_changed_only upsert_newest_wins merge_match record_history field_changes".split()
    + ["incremental_full_drift"],
)
def test_small_feed_avoids_full_shuffle_of_stored_table(
    spark, tmp_path, name, broadcast_limit
):
    data_dir = write_tables(
        tmp_path,
        contacts_raw=[make_stored_row(str(n)) for n in range(50_000)],
        contact_feed=make_feed_rows(
            [record("0", "11:00")], [record(n, "09:00") for n in range(100)]
        ),
        sync_runs=make_scheduled_runs(2),
    )

    def run_job():
        get_all_jobs()[name](spark, data_dir).write.format("noop").mode("append").save()

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        shuffle_row_count = count_shuffled_rows(spark, name + broadcast_limit, run_job)
    assert 0 < shuffle_row_count < (1_000 if broadcast_limit == "100k" else 10_000)


def test_similarity_join_spreads_skewed_key_across_partitions(spark):
    records_df = spark.range(2000).selectExpr(
        "id AS record_id", "'a' AS group", "'ann lee' AS text"
    )
    pairs_df = find_similar_records(records_df, 2).select("left_id", "right_id")
    assert pairs_df.count() == pairs_df.distinct().count() == 2000 * 1999 // 2
    assert max_partition_fraction(pairs_df) < 0.3
