"""Jobs that process stored API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    max_by,
    octet_length,
    when,
)

from tidemark.entities import ALL_ENTITIES, BATCH_KEY, USERS
from tidemark.folders import Folder, resolve_output_folder
from tidemark.functions import json_values as J
from tidemark.functions.records import with_parsed_record
from tidemark.operators.projection import project
from tidemark.operators.sequences import Sequences, sum_before
from tidemark.operators.skew import skew_join
from tidemark.operators.staging import stage
from tidemark.sinks.tables import publish
from tidemark.sources import pages
from tidemark.sources.inputs import Inputs
from tidemark.sources.page_files import land_pages, read_landed_pages
from tidemark.sources.pages import EXTRACT_KEY, PAGE_KEY

# The HTTP statuses that the fetcher retries, and its maximum total attempts per page.
RETRYABLE_STATUSES = (429, 500, 502, 503, 504)
MAX_ATTEMPTS = 3


def _scan_complete_extracts(responses: DataFrame, folder: Folder) -> DataFrame:
    """Return the records of complete extracts and write failed extracts to ``broken_extracts``."""
    page_index = stage(pages.build_page_index(responses))
    verdicts = pages.compute_extract_verdicts(page_index)
    publish(pages.broken_extracts(verdicts), folder / "broken_extracts")
    return pages.extract_page_records(responses, page_index, verdicts)


def scan_record_pages(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Explode the complete extracts of every module into one row per record, in page order."""
    records = _scan_complete_extracts(
        Inputs(spark, data_dir).replies(), resolve_output_folder(spark, out_dir)
    )
    source_id = J.text(col("record.id")).alias("source_id")
    return with_parsed_record(records, ["id"]).select(
        *PAGE_KEY, "pos", source_id, "payload_json"
    )


def scan_user_pages(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Explode complete user extracts into typed rows, without filtering on time, status or key."""
    responses = pages.filter_replies_by_entities(
        Inputs(spark, data_dir).replies(), [USERS]
    )
    users = project(
        _scan_complete_extracts(responses, resolve_output_folder(spark, out_dir)),
        [USERS],
    )
    return users.select(
        "run_id", "extract_id", "page_no", "pos", *USERS.typed_columns, "payload_json"
    )


def concat_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate pages into a feed, numbering each batch's records from 1 in arrival order.

    Offsets come from running totals over extracts and pages, which avoids sorting the records.
    """
    responses = pages.filter_replies_by_entities(
        Inputs(spark, data_dir).replies(), ALL_ENTITIES
    )
    page_index = stage(pages.build_page_index(responses, count_records=True))
    valid_pages = stage(
        pages.get_complete_extract_pages(
            page_index, pages.compute_extract_verdicts(page_index)
        )
    )

    count = col("record_count")
    extracts = valid_pages.groupBy(*EXTRACT_KEY).agg(F.sum(count).alias("record_count"))
    extracts = Sequences.of(extracts, ["run_id", "module_api_name"], col("extract_id"))
    extract_offsets = extracts.look(before_extract=sum_before(count)).rows.drop(
        "record_count"
    )
    page_sequences = Sequences.of(valid_pages, EXTRACT_KEY, col("page_no"))
    page_offsets = page_sequences.look(before_page=sum_before(count))
    offsets = skew_join(page_offsets.rows, extract_offsets, EXTRACT_KEY).select(
        "reply_id", (col("before_extract") + col("before_page")).alias("before")
    )

    bodies = responses.dropDuplicates(["reply_id"]).join(offsets, "reply_id")
    records = pages.unpack(bodies, "before").select(
        pages.entity_name_for_module(ALL_ENTITIES), "*"
    )
    record_no = col("before") + col("pos") + 1
    return records.select(*BATCH_KEY, record_no.alias("record_no"), "payload_json")


def page_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each extract's stop page and reason, with counts of records read and pages ignored."""
    page_index = stage(
        pages.build_page_index(Inputs(spark, data_dir).replies(), count_records=True)
    )
    pages_with_verdict = pages.with_verdict(
        page_index, pages.compute_extract_verdicts(page_index)
    )
    records_read = F.sum(when(col("is_read"), col("record_count")))
    return pages_with_verdict.groupBy(*EXTRACT_KEY, "verdict", "stop_page").agg(
        coalesce(records_read, lit(0)).alias("record_count"),
        count_if(col("page_no") > col("stop_page")).alias("pages_ignored"),
    )


def scan_page_files(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write successful responses as JSON files, then read them back and return page metadata.

    Each call uses a new landing folder. Corrupt pages are also written to ``corrupt_pages``.
    """
    folder = resolve_output_folder(spark, out_dir)
    landing_folder = folder.unique_child("pages")
    land_pages(Inputs(spark, data_dir).table("api_pages"), landing_folder)

    is_corrupt = col("is_corrupt")
    landed = pages.with_page_metadata(
        read_landed_pages(landing_folder), count_records=True
    )
    landed = stage(landed.withColumn("body_text", when(is_corrupt, col("body_text"))))
    publish(
        landed.where(is_corrupt).select(*PAGE_KEY, "body_text"),
        folder / "corrupt_pages",
    )
    return landed.select(*PAGE_KEY, "is_corrupt", "record_count", "more_records")


def fetch_retry_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure throttling, timeouts, retries and transferred bytes per run and module."""
    status = col("http_status")
    is_retryable = status.isin(*RETRYABLE_STATUSES).eqNullSafe(True)
    body_bytes = coalesce(octet_length("body_text"), lit(0)).alias("size")
    responses = Inputs(spark, data_dir).table("api_pages")
    page_stats = (
        responses.select(*PAGE_KEY, "reply_id", "http_status", body_bytes)
        .distinct()
        .groupBy(*PAGE_KEY)
        .agg(
            F.count("*").alias("replies"),
            count_if(is_retryable).alias("retryable"),
            count_if(status.isNull()).alias("timeouts"),
            max_by(is_retryable, "reply_id").alias("gave_up"),
            F.sum("size").alias("size"),
        )
    )
    attempts = col("replies")
    return page_stats.groupBy("run_id", "module_api_name").agg(
        F.sum(attempts).alias("replies"),
        F.count("*").alias("pages"),
        F.sum("retryable").alias("retryable_replies"),
        F.sum("timeouts").alias("timeouts"),
        count_if(attempts > 1).alias("retried_pages"),
        count_if((attempts >= MAX_ATTEMPTS) & col("gave_up")).alias("exhausted_pages"),
        F.sum("size").alias("body_bytes"),
    )
