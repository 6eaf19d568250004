"""Retrying a task that fails midway must not lose, duplicate or reassign any rows."""

from __future__ import annotations

import pytest
from pyspark import TaskContext

from tests.llm.support import generate_text
from tests.support import collect_sorted_rows
from tidemark.llm.decontamination import find_contamination
from tidemark.llm.search import find_top_k_matches
from tidemark.llm.sharding import assign_shards
from tidemark.llm.simhash import near_duplicates
from tidemark.llm.warc import build_page_records, read_pages, write_warc
from tidemark.operators.staging import create_control_table

TEXTS = [(doc_id, generate_text(doc_id % 40, 30)) for doc_id in range(60)]


def inject_task_failures(df, attempts=1):
    """Pass rows through, but fail each task's first ``attempts`` attempts after half a batch."""

    def fail_initial_attempts(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() < attempts:
                yield from (batch.slice(i, 1) for i in range(len(batch) // 2))
                raise OSError("This attempt fails on purpose")
            yield batch

    return df.mapInArrow(fail_initial_attempts, df.schema)


def shards(docs):
    return assign_shards(docs, shards=7)


def contamination(docs):
    benchmark = create_control_table(
        docs.sparkSession, TEXTS[:3], "item_id bigint, text string"
    )
    return find_contamination(docs, benchmark)


def neighbours(docs):
    vectors = docs.selectExpr(
        "doc_id AS vec_id", "array(length(text), hash(text) % 9) AS vector"
    )
    return find_top_k_matches(vectors, vectors, k=3, block_rows=25)


@pytest.fixture
def docs(spark):
    return create_control_table(spark, TEXTS, "doc_id bigint, text string").coalesce(2)


@pytest.fixture
def records(docs):
    return build_page_records(
        docs.selectExpr("doc_id AS page_id", "'u' AS url", "text AS html")
    )


@pytest.mark.parametrize(
    "operator", [shards, near_duplicates, contamination, neighbours]
)
def test_task_retry_produces_same_result(docs, operator):
    assert collect_sorted_rows(
        operator(inject_task_failures(docs))
    ) == collect_sorted_rows(operator(docs))


def test_archive_excludes_files_from_failed_attempts(spark, records, folder):
    file_names = write_warc(inject_task_failures(records), folder, file_bytes=1000)
    assert folder.names() == sorted(file_names)
    assert (
        collect_sorted_rows(read_pages(spark, folder.path), "page_id", "html") == TEXTS
    )


def test_archive_write_can_be_retried_after_job_failure(records, folder):
    with pytest.raises(Exception, match="on purpose"):
        write_warc(inject_task_failures(records, attempts=100), folder, file_bytes=1000)
    assert folder.names() == []
    assert write_warc(records, folder)
