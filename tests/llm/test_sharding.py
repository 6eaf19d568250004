from __future__ import annotations

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import greatest, lit

from tests.llm.support import (
    documents,
    sort_rows,
    make_edge_case_documents,
    read_sample_rows,
)
from tests.support import max_partition_fraction, collect_sorted_rows
from tidemark.llm.__main__ import main
from tidemark.llm.queries import shard_manifest
from tidemark.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tidemark.session import settings

DOCS = [*((n, f"text {n % 7}") for n in range(100)), *make_edge_case_documents()]


def collect_positions(sharded_df, num_shards):
    return sorted(
        slot * num_shards + shard
        for shard, slot in sharded_df.select("shard", "slot").collect()
    )


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 65_537])
def test_permutation_is_bijective_and_invertible(size):
    permutation = FeistelPermutation(size, seed=-3)
    indices = np.arange(size)
    permuted = permutation.forward(indices)
    assert np.array_equal(np.sort(permuted), indices)
    assert np.array_equal(permutation.backward(permuted), indices)


def test_permutation_shuffles_without_lookup_table():
    indices = np.arange(10_000)
    assert (
        abs(np.corrcoef(indices, FeistelPermutation(10_000).forward(indices))[0, 1])
        < 0.05
    )
    large_permutation = FeistelPermutation(10**15)
    assert np.array_equal(
        large_permutation.backward(large_permutation.forward(indices)), indices
    )
    with pytest.raises(ValueError):
        FeistelPermutation(5).forward([5])


def test_assign_shards_gives_unique_positions_and_preserves_columns(spark):
    docs = documents(spark, DOCS)
    sharded_df = assign_shards(docs.withColumn("shard", lit("old")), 5)
    assert sharded_df.columns == [*docs.columns, "shard", "slot"]
    assert collect_sorted_rows(sharded_df.drop("shard", "slot")) == collect_sorted_rows(
        docs
    )
    assert collect_positions(sharded_df, 5) == list(range(len(DOCS)))
    assert assign_shards(documents(spark, []), 5).isEmpty()


def test_shard_assignment_depends_on_seed_not_partitioning(spark):
    baseline = collect_sorted_rows(assign_shards(documents(spark, DOCS), 5))
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            collect_sorted_rows(
                assign_shards(documents(spark, DOCS[::-1]).repartition(7), 5)
            )
            == baseline
        )
    assert (
        collect_sorted_rows(assign_shards(documents(spark, DOCS), 5, seed=1))
        != baseline
    )


def test_duplicate_rows_do_not_skew_partitions(spark):
    skewed_df = spark.range(150_000).select(
        greatest("id", lit(140_000)).alias("doc_id")
    )
    sharded_df = assign_shards(skewed_df, 8)
    assert collect_positions(sharded_df, 8) == list(range(150_000))
    assert max_partition_fraction(sharded_df) < 0.4


def test_shards_are_written_in_slot_order(spark, tmp_path):
    write_shards(
        documents(spark, DOCS).select("doc_id", "text"), str(tmp_path / "out"), 2
    )
    slots = pq.read_table(tmp_path / "out" / "shard=1")["slot"].to_pylist()
    assert slots == list(range(len(DOCS) // 2))


def test_manifest_covers_all_sample_documents(spark, sample_dir):
    manifest = shard_manifest(spark, sample_dir)
    docs = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in docs
    ]
    assert collect_sorted_rows(manifest, "doc_id", "size", "text_crc32") == sort_rows(
        expected
    )
    assert collect_positions(manifest, 8) == list(range(len(docs)))


def test_cli_writes_manifest(spark, sample_dir, tmp_path):
    main(["shard_manifest", "--data", sample_dir, "--out", str(tmp_path / "out")])
    written_df = spark.read.parquet(str(tmp_path / "out"))
    assert collect_sorted_rows(written_df) == collect_sorted_rows(
        shard_manifest(spark, sample_dir)
    )
