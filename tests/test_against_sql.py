"""Check that every job with reference SQL matches it in column names, types and rows."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import NO_BROADCAST_CONF, assert_same_rows, run_sql
from tidemark.jobs import get_all_jobs
from tidemark.session import settings
from tidemark.statements import RESERIALIZED_PAYLOAD_JOBS, build_job_sql

JOBS = {name: job for name, job in get_all_jobs().items() if build_job_sql(job)}

# Maps each scenario to its data directory fixture and Spark config overrides.
SCENARIOS = {
    "sample": ("sample_dir", {}),
    "awkward_as_if_large": ("awkward_dir", NO_BROADCAST_CONF),
    "empty": ("empty_dir", {}),
}


def compare(spark, name: str, data_dir: str, changes: dict[str, str]) -> int:
    expected = run_sql(data_dir, build_job_sql(JOBS[name]))
    session = spark.newSession()
    with settings(session, changes):
        assert_same_rows(
            JOBS[name](session, data_dir), expected, name in RESERIALIZED_PAYLOAD_JOBS
        )
    return expected.num_rows


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, as each job uses one core on tables this small."""
    selected_cases = [
        i.callspec.params for i in request.session.items if i.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    futures = {}
    for case in selected_cases:
        fixture_name, conf_overrides = SCENARIOS[case["situation"]]
        futures[case["name"], case["situation"]] = pool.submit(
            compare,
            spark,
            case["name"],
            request.getfixturevalue(fixture_name),
            conf_overrides,
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("situation", SCENARIOS)
def test_job_matches_reference_sql(comparisons, name, situation):
    rows_compared = comparisons[name, situation].result()
    assert rows_compared > 0 or situation == "empty"
