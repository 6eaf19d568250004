"""A streaming job that assembles paginated API responses into extracts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession

from tidemark.entities import ALL_ENTITIES
from tidemark.folders import Folder, resolve_output_folder
from tidemark.operators.merge import get_latest_by_key, filter_newer_than_stored
from tidemark.operators.projection import derive
from tidemark.operators.skew import skew_join
from tidemark.operators.staging import cached, collect_control_rows
from tidemark.sinks.tables import KeyedTable
from tidemark.sources import pages
from tidemark.sources.inputs import Inputs
from tidemark.sources.pages import EXTRACT_KEY, PAGE_KEY, REPLY_SCHEMA
from tidemark.streaming.runner import ReplaySource, StreamJob, replay

_BODY_PARTITION_COLUMNS = ["run_id", "module_api_name"]


class PageIngest(StreamJob):
    """Publishes an extract's records as long as the responses received so far show it is complete.

    Pages are buffered in a table because operator state would require an extract to fit in one
    task. Each micro-batch re-evaluates the affected extracts from that table, so a late retry
    updates or retracts records, and reprocessing a micro-batch is idempotent.
    Response bodies are partitioned by run and module, and only the affected partitions are read.
    """

    input_schema = REPLY_SCHEMA

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.bodies = folder / "bodies"
        self.pages = KeyedTable(
            folder / "pages",
            "run_id bigint, module_api_name string, extract_id bigint, page_no int, "
            "reply_id bigint, http_status int, is_corrupt boolean, more_records boolean",
            PAGE_KEY,
        )
        self.released = KeyedTable(
            folder / "released_records",
            "run_id bigint, module_api_name string, extract_id bigint, page_no int, pos int, "
            "record_id string, payload_json string",
            PAGE_KEY,
        )

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        replies = pages.filter_replies_by_entities(rows, ALL_ENTITIES).dropna(
            subset=EXTRACT_KEY
        )
        with cached(
            get_latest_by_key(pages.with_page_metadata(replies), PAGE_KEY, "reply_id")
        ) as latest_pages:
            if not (
                partitions := collect_control_rows(
                    latest_pages.select(*_BODY_PARTITION_COLUMNS).distinct()
                )
            ):
                return
            latest_pages.write.partitionBy(*_BODY_PARTITION_COLUMNS).parquet(
                self.bodies.path, "append"
            )
            self.pages.upsert(
                filter_newer_than_stored(
                    latest_pages, self.pages.read(), PAGE_KEY, "reply_id"
                )
            )
            self._release(
                latest_pages.select(*EXTRACT_KEY).distinct(),
                self._read_bodies(partitions),
            )
        self.pages.expire_own_versions()
        self.released.expire_own_versions()

    def _read_bodies(self, partitions: Sequence[Row]) -> DataFrame:
        folders = (
            self.bodies / f"run_id={run_id}/module_api_name={module}"
            for run_id, module in partitions
        )
        reader = self.spark.read.schema(REPLY_SCHEMA).option(
            "basePath", self.bodies.path
        )
        return reader.parquet(*(folder.path for folder in folders))

    def _release(self, extract_keys: DataFrame, bodies: DataFrame) -> None:
        with cached(
            skew_join(self.pages.read(), extract_keys, EXTRACT_KEY, "left_semi")
        ) as page_index:
            complete_pages = pages.get_complete_extract_pages(
                page_index, pages.compute_extract_verdicts(page_index)
            )
            records = pages.unpack(pages.get_replies_for_pages(bodies, complete_pages))
            self.released.upsert(
                derive(records, ["record_id"]), replaced_keys=page_index
            )

    def result(self) -> DataFrame:
        records = self.released.read()
        return records.select(pages.entity_name_for_module(ALL_ENTITIES), "*").drop(
            "module_api_name"
        )


def stream_page_ingest(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Stream the API responses in any order, and return the records of the complete extracts."""
    job = PageIngest(resolve_output_folder(spark, out_dir))
    return replay(
        job, [ReplaySource(Inputs(spark, data_dir), "api_pages")], ["reply_id"]
    )
