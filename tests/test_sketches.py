"""Compare sketch-based estimates with exact results from DuckDB."""

from __future__ import annotations

from math import ceil, floor

import pytest
from pyspark.sql.functions import (
    col,
    hll_sketch_estimate,
    hll_union_agg,
    struct,
    to_json,
    when,
)

from tests.support import run_sql
from tidemark.plans import sketches
from tidemark.sinks.tables import read_published
from tidemark.statements import with_shared_ctes


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_values(data_dir: str, query: str) -> dict:
    """Run a query in DuckDB and return its rows keyed by the first two columns."""
    rows = [
        list(row.values())
        for row in run_sql(data_dir, with_shared_ctes(query)).to_pylist()
    ]
    return {tuple(row[:2]): row[2:] for row in rows}


def collect_estimates(df) -> dict:
    return {row[:2]: list(row[2:]) for row in df.collect()}


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_approx_distinct_keys(spark, data_dir):
    exact = query_exact_values(
        data_dir,
        """SELECT entity_name, run_id, count(*) AS n, count(DISTINCT record_id) AS keys,
               (SELECT count(DISTINCT record_id) FROM feed
                WHERE entity_name = f.entity_name AND run_id <= f.run_id) AS so_far
           FROM feed AS f WHERE record_id IS NOT NULL GROUP BY entity_name, run_id""",
    )
    assert collect_estimates(sketches.approx_distinct_keys(spark, data_dir)) == {
        batch: [rows, approx_count(keys), approx_count(cumulative_keys)]
        for batch, (rows, keys, cumulative_keys) in exact.items()
    }


def test_persisted_sketches_merge_without_rereading_feed(spark, sample_dir, folder):
    sketches.approx_distinct_keys(spark, sample_dir, out_dir=folder.path)
    predicate = "entity_name = 'deals' AND run_id IN (2, 9, 18)"
    query = (
        f"SELECT 0 AS a, 0 AS b, count(DISTINCT record_id) FROM feed WHERE {predicate}"
    )

    sketches_df = read_published(folder / "key_sketches").where(predicate)
    (estimate,) = sketches_df.agg(
        hll_sketch_estimate(hll_union_agg("key_sketch"))
    ).first()
    assert estimate == approx_count(*query_exact_values(sample_dir, query)[0, 0])


def test_approx_field_cardinality(spark, data_dir):
    exact = query_exact_values(
        data_dir,
        """SELECT entity_name, field_name, count(*) AS n, count(DISTINCT text) AS texts
           FROM all_stored JOIN payloads USING (payload_json) JOIN fields USING (payload_no)
           WHERE text IS NOT NULL GROUP BY ALL""",
    )
    assert collect_estimates(sketches.approx_field_cardinality(spark, data_dir)) == {
        field: [row_count, approx_count(cardinality)]
        for field, (row_count, cardinality) in exact.items()
    }


def test_approx_sync_lag(spark, data_dir):
    exact = query_exact_values(
        data_dir,
        """SELECT entity_name, run_id,
               list_sort(list((epoch_us(fetched_at) - epoch_us(modified_time_utc)) / 1e6))
           FROM record_feed WHERE modified_time_utc IS NOT NULL GROUP BY ALL""",
    )
    estimates = collect_estimates(sketches.approx_sync_lag(spark, data_dir))
    assert estimates.keys() == exact.keys()
    for batch, (count, *quantiles, max_lag) in estimates.items():
        (lags,) = exact[batch]
        assert (count, max_lag) == (len(lags), lags[-1])
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = floor((probability - 0.01) * count)
            max_rank = ceil((probability + 0.01) * count) + 1
            assert (
                lags[max(min_rank, 1) - 1] <= estimate <= lags[min(max_rank, count) - 1]
            )


def test_approx_hot_records(spark, data_dir):
    exact = query_exact_values(
        data_dir,
        """SELECT entity_name, record_id, count(*) AS n,
               sum(count(*)) OVER (PARTITION BY entity_name)::BIGINT AS total
           FROM keyed_feed GROUP BY entity_name, record_id""",
    )
    estimates = collect_estimates(sketches.approx_hot_records(spark, data_dir))
    assert {
        key for key, (row_count, total) in exact.items() if row_count >= 0.002 * total
    } <= estimates.keys()
    for key, (estimate, total) in estimates.items():
        assert exact[key] == [pytest.approx(estimate, abs=0.001 * total), total]
        assert exact[key][0] >= 0.001 * total


def test_finds_hot_records_when_key_count_exceeds_sketch_capacity(spark, tmp_path):
    row_id = col("id")
    key = (
        when(row_id % 3 == 0, -1)
        .when(row_id % 300 == 1, -2)
        .when(row_id % 1200 == 2, -3)
    )
    feed_df = spark.range(120_000).select(
        row_id.alias("arrival_no"),
        to_json(struct(key.otherwise(row_id).alias("id"))).alias("payload_json"),
    )
    feed_df.write.parquet(str(tmp_path / "contact_feed.parquet"))
    feed_df.limit(0).write.parquet(str(tmp_path / "deal_feed.parquet"))

    assert collect_estimates(sketches.approx_hot_records(spark, str(tmp_path))) == {
        ("contacts", "-1"): [pytest.approx(40_000, abs=120), 120_000],
        ("contacts", "-2"): [pytest.approx(400, abs=120), 120_000],
    }
