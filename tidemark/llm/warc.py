"""Read and write web pages as WARC archives, deduplicating identical payloads."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    create_map,
    length,
    lit,
    md5,
    regexp_replace,
    sha2,
    spark_partition_id,
    struct,
    to_json,
    when,
)

from tidemark.folders import Folder
from tidemark.llm.warc_format import encode_record
from tidemark.llm.warc_source import SCHEMA, WarcDataSource, resolve_filesystem
from tidemark.llm.workers import prepare_workers
from tidemark.operators.skew import skew_join
from tidemark.operators.staging import stage
from tidemark.session import run_concurrently

MIN_REVISIT_BYTES = 100
TARGET_FILE_BYTES = 128 << 20

_HTTP_RESPONSE_HEADER = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def read_warc(
    spark: SparkSession,
    path: str,
    predicate: Column | str | None = None,
    schema: str = SCHEMA,
) -> DataFrame:
    """Read the WARC records at ``path`` that match ``predicate``; see :class:`WarcDataSource`.

    Header filters in ``predicate`` are pushed down and evaluated before payloads are decoded.
    Filters on the returned DataFrame are evaluated by Spark. A folder with no archives yields no
    rows, and a corrupt archive fails the job.
    """
    prepare_workers(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    reader = (
        spark.read.format("warc")
        .schema(schema)
        .option("partitionBytes", partition_bytes)
    )
    records = reader.option("pushDown", True).load(path)
    # The non-deterministic filter blocks pushdown of later filters, so every scan of this load
    # pushes down the same predicates.
    return records.where("true" if predicate is None else predicate).where(
        spark_partition_id() >= 0
    )


def write_warc(
    records: DataFrame, folder: Folder, file_bytes: int = TARGET_FILE_BYTES
) -> list[str]:
    """Write records to WARC files of about ``file_bytes`` each and return the file names.

    ``records`` needs the columns ``headers`` (a map) and ``block``. The folder must not already
    contain archives. Tasks write to a hidden staging folder and only files from successful
    attempts are committed, so losing an executor does not duplicate records.
    """
    if any(not name.startswith((".", "_")) for name in folder.names()):
        raise FileExistsError(folder.path)
    prepare_workers(records.sparkSession)
    staging_folder = folder.unique_child("_attempts")
    staging_uri = staging_folder.uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve_filesystem(staging_uri)
        for _, members in groupby(
            _encode_gzip_members(batches), lambda item: item[0] // file_bytes
        ):
            name = f"{uuid.uuid4().hex}.warc.gz"
            with file_system.open_output_stream(
                f"{root}/{name}", None, 1 << 20
            ) as file:
                file.writelines(member for _, member in members)
            yield pa.record_batch({"name": [name]})

    try:
        written_files = (
            records.select("headers", "block")
            .mapInArrow(write_partition, "name string")
            .collect()
        )
        run_concurrently(
            folder.spark,
            [partial(staging_folder.move, name, folder) for (name,) in written_files],
        )
    finally:
        staging_folder.remove()
    return [name for (name,) in written_files]


def _encode_gzip_members(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, bytes]]:
    """Yield ``(byte offset, gzip member)`` for each record."""
    offset = 0
    for row in (row for batch in batches for row in batch.to_pylist()):
        member = encode_record(row["headers"] or [], row["block"] or b"")
        yield offset, member
        offset += len(member)


def build_page_records(
    pages: DataFrame,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Build a record for :func:`write_warc` from each row of ``pages`` (page_id, url, html).

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    ID becomes the response record and the rest become revisit records that refer to it. Null IDs
    sort last, and duplicate rows produce duplicate records. Null html becomes an empty payload,
    the header for a null ID or URL is omitted, and pages are never truncated. Other columns are
    ignored.
    """
    payload = coalesce("html", lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"))
    pages = pages.withColumn("digest", sha2("payload", 256)).withColumn(
        "id", _record_id()
    )
    pages_by_digest = pages.where(length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    first_page = F.min(struct(pages.page_id.isNull(), "page_id", "id", "url")).alias(
        "first"
    )
    duplicate_digests = stage(
        pages_by_digest.agg(first_page, count("*").alias("copies")).where("copies > 1")
    )

    is_revisit = col("first.id") != col("id")
    headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("id"),
        "WARC-Date": lit(
            f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%FT%TZ}"
        ),
        "WARC-Target-URI": col("url"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, col("first.id")),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("first.url")),
        "Page-ID": col("page_id").cast("string"),
        "Content-Type": lit("application/http; msgtype=response"),
    }
    map_args = (arg for name, value in headers.items() for arg in (lit(name), value))
    block = concat(
        lit(_HTTP_RESPONSE_HEADER), when(is_revisit, lit(b"")).otherwise(col("payload"))
    )
    records = skew_join(pages, duplicate_digests, "digest")
    return records.select(create_map(*map_args).alias("headers"), block.alias("block"))


def _record_id() -> Column:
    """Build a deterministic, name-based UUID so that retried tasks write identical records."""
    name_hash = md5(to_json(struct("page_id", "url", "digest")))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(name_hash, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def read_pages(spark: SparkSession, path: str, **payload_exprs: Column) -> DataFrame:
    """Read archived pages as ``page_id``, ``url``, ``record_type`` and ``refers_to`` (a page ID).

    Each keyword argument adds a column derived from ``payload``; the default is ``html``. A revisit
    record gets the values of its response record, or nulls if that is missing. Only the derived
    columns are joined, so selecting a digest or a length avoids shuffling the payloads.
    """
    payload_exprs = payload_exprs or {"html": col("payload").cast("string")}
    derived_cols = [expr.alias(name) for name, expr in payload_exprs.items()]
    base_cols = ["page_id", col("target_uri").alias("url"), "record_type"]

    def read_records(record_type: str, extra_fields: str) -> DataFrame:
        schema = (
            f"page_id bigint, target_uri string, record_type string, {extra_fields}"
        )
        return read_warc(spark, path, col("record_type") == record_type, schema)

    responses = read_records("response", "record_id string, payload binary")
    responses = stage(responses.select(*base_cols, "record_id", *derived_cols))
    revisits = read_records("revisit", "refers_to string")
    revisits = stage(revisits.select(*base_cols, col("refers_to").alias("record_id")))
    originals = responses.join(
        revisits.select("record_id").distinct(), "record_id", "left_semi"
    )
    originals = originals.select(
        "record_id", col("page_id").alias("refers_to"), *payload_exprs
    )
    resolved = skew_join(
        revisits, stage(originals.dropDuplicates(["record_id"])), "record_id"
    )
    return resolved.unionByName(responses, allowMissingColumns=True).drop("record_id")
