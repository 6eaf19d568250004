"""Read and write API replies as JSON files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, regexp_extract

from tidemark.folders import Folder
from tidemark.operators.merge import get_latest_by_key
from tidemark.sources.pages import OK, PAGE_KEY

# One reply per line. The body is stored as a string, so a corrupt body cannot affect other lines.
_LINE_SCHEMA = (
    "reply_id bigint, module_api_name string, extract_id bigint, page_no int, body_text string, "
    "module string, run_id bigint"
)
_RAW_PAGE_SCHEMA = "value string, module string, run bigint, extract bigint"


def land_pages(replies: DataFrame, folder: Folder) -> None:
    """Write each page's latest reply, if OK, as JSON Lines under ``module=<name>/run_id=<run>``.

    Files are sized by Spark: a small batch gets one, and a large batch is written by many tasks.
    The module is also stored in each line, because partition paths cannot represent every name.
    """
    latest_replies = get_latest_by_key(replies.drop("fetched_at"), PAGE_KEY, "reply_id")
    lines = latest_replies.where(col("http_status") == OK).drop("http_status")
    lines = lines.withColumn("module", col("module_api_name"))
    (
        lines.hint("rebalance", "module", "run_id")
        .write.mode("append")
        .partitionBy("module", "run_id")
        .json(folder.path)
    )


def read_landed_pages(folder: Folder) -> DataFrame:
    """Read the replies written by :func:`land_pages`, failing on any malformed line."""
    reader = folder.spark.read.options(mode="FAILFAST", maxStringLen=2**31 - 1)
    lines = reader.schema(_LINE_SCHEMA).json(folder.path)
    return lines.select(
        "reply_id", *PAGE_KEY, lit(OK).alias("http_status"), "body_text"
    )


def read_raw_pages(folder: Folder) -> DataFrame:
    """Read replies from files named ``module=<name>/run=<n>/extract=<n>/page-<n>.json``.

    Each file holds one raw response body, and a reply without content is stored as ``{}``.
    Filters on module and run benefit from partition pruning.
    """
    files = (
        folder.spark.read.schema(_RAW_PAGE_SCHEMA)
        .option("pathGlobFilter", "page-*.json")
        .text(folder.path, wholetext=True)
    )
    page_no = regexp_extract("_metadata.file_name", r"page-(\d+)", 1).try_cast("int")
    return files.select(
        # The path is unique and stable across scans, which suffices for pages without retries.
        col("_metadata.file_path").alias("reply_id"),
        col("run").alias("run_id"),
        col("module").alias("module_api_name"),
        col("extract").alias("extract_id"),
        page_no.alias("page_no"),
        lit(OK).alias("http_status"),
        col("value").alias("body_text"),
    )
