"""Extract records from stored replies of the paginated API.

An *extract* is one paginated scan of a module. A page may have been requested several times, and
only its latest reply is used. Pages are read in order from page 1 until one ends the extract, which
is then *complete*, or until a page is missing or invalid, which leaves it *broken*.

The end of an extract is computed purely by aggregating page metadata, so no task ever holds a
whole extract. Each body is parsed once for its metadata and once for its records.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    inline,
    lit,
    max_by,
    min_by,
    posexplode,
    struct,
    when,
)

from tidemark.entities import USERS, Entity
from tidemark.functions import json_values as J
from tidemark.operators.merge import get_latest_by_key, split_by_keys, union_by_name
from tidemark.operators.skew import skew_join
from tidemark.operators.staging import is_broadcastable

REPLY_SCHEMA = (
    "reply_id bigint, run_id bigint, module_api_name string, extract_id bigint, page_no int, "
    "http_status int, fetched_at timestamp_ntz, body_text string"
)

EXTRACT_KEY = ["run_id", "module_api_name", "extract_id"]
PAGE_KEY = [*EXTRACT_KEY, "page_no"]

OK, NO_CONTENT, NOT_MODIFIED = 200, 204, 304
COMPLETE = "complete"


def _is_user_page() -> Column:
    return col("module_api_name") == USERS.module


def _parse_record_array(envelope: Column) -> Column:
    return J.as_array(
        when(_is_user_page(), envelope["users"]).otherwise(envelope["data"])
    )


@cache
def _parse_envelope(*fields: str) -> Column:
    return J.parse_fields_lossy(col("body_text"), fields)


@cache
def _record_json_strings() -> Column:
    users, records = (
        J.extract_array_elements(col("body_text"), name) for name in ("users", "data")
    )
    return when(_is_user_page(), users).otherwise(records)


def entity_name_for_module(entities: Sequence[Entity]) -> Column:
    """Map the row's module to ``entity_name``, or null if it matches none of the entities."""
    module = col("module_api_name")
    return coalesce(*(when(module == e.module, e.name) for e in entities)).alias(
        "entity_name"
    )


def filter_replies_by_entities(
    replies: DataFrame, entities: Sequence[Entity]
) -> DataFrame:
    """Filter replies to the modules of the given entities."""
    return replies.where(
        col("module_api_name").isin([entity.module for entity in entities])
    )


def get_earliest_replies(replies: DataFrame) -> DataFrame:
    """Return the earliest reply for each page, dropping retries.

    A downstream filter on the run is pushed down to the scan, so only that run's replies are
    compared.
    """
    first_reply_id = F.min("reply_id").over(Window.partitionBy(*PAGE_KEY))
    flagged = replies.withColumn(
        "is_retry", (col("reply_id") > first_reply_id).eqNullSafe(True)
    )
    return flagged.where(~col("is_retry")).drop("is_retry")


def with_page_metadata(replies: DataFrame, count_records: bool = False) -> DataFrame:
    """Add ``is_corrupt``, ``more_records`` and, optionally, ``record_count`` from each body.

    A body that is not a JSON object is corrupt, and its other metadata columns are null.
    """
    fields = ["info", "data", "users"] if count_records else ["info"]
    envelope = col("envelope")
    has_more = J.boolean(J.member(envelope["info"], "more_records")).eqNullSafe(True)
    metadata = {
        "is_corrupt": envelope.isNull(),
        "more_records": when(envelope.isNotNull(), has_more),
    }
    if count_records:
        count = coalesce(array_size(_parse_record_array(envelope)), lit(0)).cast("long")
        metadata["record_count"] = when(envelope.isNotNull(), count)
    parsed = J.with_column_evaluated_once(replies, "envelope", _parse_envelope(*fields))
    return parsed.withColumns(metadata).drop("envelope")


def stop_reason() -> Column:
    """Return why pagination stops at a page, or null if it continues. Requires page metadata."""
    status = col("http_status")
    is_exhausted = (status == NO_CONTENT) | (
        (status == NOT_MODIFIED) & ~_is_user_page()
    )
    return (
        when(is_exhausted, COMPLETE)
        .when(~status.eqNullSafe(OK), "bad_status")
        .when(col("is_corrupt"), "bad_body")
        .when(~col("more_records"), COMPLETE)
    )


def build_page_index(replies: DataFrame, count_records: bool = False) -> DataFrame:
    """Build one narrow row per page, with its ``reply_count`` and its latest reply's metadata."""
    metadata = with_page_metadata(replies, count_records).drop(
        "body_text", "fetched_at"
    )
    return get_latest_by_key(
        metadata, PAGE_KEY, "reply_id", F.count("*").alias("reply_count")
    )


def compute_extract_verdicts(page_index: DataFrame) -> DataFrame:
    """Compute each extract's ``verdict`` and the ``stop_page`` at which pagination ends.

    To detect gaps, a ``missing_page`` candidate is generated for page 1 and for each page's
    successor. An existing page overrides that candidate with its own stop reason, which may be
    null. The lowest page with a non-null stop reason determines the verdict.
    """

    def build_candidate(page: Column, verdict: Column, exists: bool) -> Column:
        return struct(
            page.cast("long").alias("page"),
            verdict.alias("verdict"),
            lit(exists).alias("exists"),
        )

    page = col("page_no").cast("long")
    missing = lit("missing_page")
    candidates = array(
        build_candidate(page, stop_reason(), True),
        build_candidate(page + 1, missing, False),
        build_candidate(lit(1), missing, False),
    )
    stop_pages = (
        page_index.select(*EXTRACT_KEY, inline(candidates))
        .where(col("page") >= 1)
        .groupBy(*EXTRACT_KEY, "page")
        .agg(max_by("verdict", "exists").alias("verdict"))
        .where(col("verdict").isNotNull())
    )
    return stop_pages.groupBy(*EXTRACT_KEY).agg(
        min_by("verdict", "page").alias("verdict"),
        F.min("page").cast("int").alias("stop_page"),
    )


def broken_extracts(verdicts: DataFrame) -> DataFrame:
    """Filter verdicts to incomplete extracts."""
    return verdicts.where(col("verdict") != COMPLETE)


def with_verdict(page_index: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Join pages to their extract's verdict, flagging OK pages up to the stop as ``is_read``."""
    is_read = col("page_no").between(1, col("stop_page")) & col(
        "http_status"
    ).eqNullSafe(OK)
    return skew_join(page_index, verdicts, EXTRACT_KEY, "inner").withColumn(
        "is_read", is_read
    )


def get_complete_extract_pages(page_index: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the indexed pages that contain the records of complete extracts."""
    complete = verdicts.where(col("verdict") == COMPLETE)
    return (
        with_verdict(page_index, complete).where("is_read").select(*page_index.columns)
    )


def get_replies_for_pages(replies: DataFrame, pages: DataFrame) -> DataFrame:
    """Return each indexed page's reply, including its body, deduplicated by ``reply_id``."""
    matched = replies.join(pages.select("reply_id"), "reply_id", "left_semi")
    return matched.dropDuplicates(["reply_id"])


def unpack(replies: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode parseable pages into one row per array element, with ``pos`` and ``payload_json``."""
    return J.with_column_evaluated_once(
        replies, "texts", _record_json_strings()
    ).select(
        *PAGE_KEY,
        *passthrough_columns,
        posexplode("texts").alias("pos", "payload_json"),
    )


def extract_page_records(
    replies: DataFrame, page_index: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Return all records of complete extracts, identified by page and ``pos``.

    Nearly every page has a single reply and is included. For large tables, only the remaining
    pages are shuffled to filter and deduplicate their replies.
    """
    valid_pages = get_complete_extract_pages(page_index, verdicts)
    if is_broadcastable(replies):
        return unpack(get_replies_for_pages(replies, valid_pages))
    has_one_reply = col("reply_count") == 1
    slow_path_keys = page_index.select(*PAGE_KEY).join(
        valid_pages.where(has_one_reply), PAGE_KEY, "left_anti"
    )
    slow_path_replies, fast_path_replies = split_by_keys(
        replies.dropna(subset=PAGE_KEY), slow_path_keys
    )
    return unpack(
        union_by_name(
            [
                fast_path_replies,
                get_replies_for_pages(
                    slow_path_replies, valid_pages.where(~has_one_reply)
                ),
            ]
        )
    )


def arrival_order() -> Column:
    """Return a sort key that orders unpacked records by arrival, earliest first."""
    return struct("run_id", "extract_id", "page_no", "pos")
