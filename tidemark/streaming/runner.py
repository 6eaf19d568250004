"""Start, stop and resume streaming jobs, and replay archived tables through them."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, struct, xxhash64
from pyspark.sql.streaming import StreamingQuery

from tidemark.entities import Entity
from tidemark.folders import Folder
from tidemark.operators.merge import union_by_name
from tidemark.operators.staging import short_lived_staging
from tidemark.session import prepare
from tidemark.sources.inputs import FEED_SCHEMA, Inputs, label

# All feeds share one stream, with each row labelled by entity.
LABELLED_FEED_SCHEMA = f"entity_name string, {FEED_SCHEMA}"

# Maximum bytes of Parquet input per cluster core in one micro-batch.
MICRO_BATCH_BYTES_PER_CORE = 256 * 1024 * 1024

REPLAY_BATCH_COUNT = 3


class StreamJob(ABC):
    """A streaming job that stores its tables and its checkpoint in one folder.

    A new job created with the same folder resumes from the existing checkpoint.
    """

    input_schema = LABELLED_FEED_SCHEMA

    def __init__(self, folder: Folder):
        self.spark = prepare(folder.spark)
        self.folder = folder
        self.checkpoint = folder / "checkpoint"

    @abstractmethod
    def apply(self, rows: DataFrame, batch_id: int) -> None:
        """Process a micro-batch. Must be idempotent, as the batch is retried after a failure."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has written so far."""

    def read_inbox(self, input_folder: Folder) -> DataFrame:
        """Return a stream that reads Parquet files recursively from a folder."""
        max_batch_bytes = (
            MICRO_BATCH_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        return (
            self.spark.readStream.schema(self.input_schema)
            .option("recursiveFileLookup", "true")
            .option("maxBytesPerTrigger", max_batch_bytes)
            .parquet(input_folder.path)
        )

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``.

        Without an interval, the query processes all available input and then stops.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = stream.writeStream.foreachBatch(short_lived_staging()(self.apply))
        return (
            writer.option("checkpointLocation", self.checkpoint.path)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, input_folder: Folder) -> None:
        """Process all new files in the folder, then stop."""
        self.start(self.read_inbox(input_folder)).awaitTermination()


class ReplaySource(NamedTuple):
    """A stored table to replay as a stream. Feed rows are labelled with ``entity``."""

    inputs: Inputs
    name: str
    entity: Entity | None = None

    @property
    def location(self) -> Folder:
        """The table's storage location."""
        return self.inputs.location(self.name)

    def labelled(self, rows: DataFrame) -> DataFrame:
        """Set ``entity_name`` on the rows if this source has an entity."""
        return label(rows.drop("entity_name"), self.entity) if self.entity else rows


def replay(
    job: StreamJob, sources: Sequence[ReplaySource], keys: Sequence[str]
) -> DataFrame:
    """Stream stored tables through a job, and return the job's result.

    A table stored as a folder of files is streamed in place. A single file would produce only one
    micro-batch, so its rows are delivered to the job's inbox in batches, and the job stops and
    resumes after each. Either way, each row is delivered exactly once, even across repeated calls
    with the same job folder.
    """
    input_folder = job.folder / "inbox"
    input_folder.create()
    file_sources = [source for source in sources if source.location.is_file()]
    folder_streams = [
        s.labelled(job.read_inbox(s.location)) for s in sources if s not in file_sources
    ]

    def process_available() -> None:
        job.start(
            union_by_name([job.read_inbox(input_folder), *folder_streams])
        ).awaitTermination()

    staging_folder = job.folder.unique_child("waiting")
    try:
        if file_sources:
            rows = union_by_name(
                s.labelled(s.inputs.to_parse(s.name)) for s in file_sources
            )
            _write_replay_batches(
                _filter_undelivered(rows, input_folder, keys), keys, staging_folder
            )
        batch_dirs = [
            name for name in staging_folder.names() if name.startswith("instalment=")
        ]
        for name in batch_dirs:
            staging_folder.move(name, input_folder.unique_child("replay"))
            process_available()
        if not batch_dirs:
            process_available()
    finally:
        staging_folder.remove()
    return job.result()


def replay_feeds(
    job: StreamJob, inputs: Inputs, entities: Sequence[Entity]
) -> DataFrame:
    """Stream the feeds of the given entities through a job with :func:`replay`."""
    sources = [ReplaySource(inputs, entity.feed, entity) for entity in entities]
    return replay(job, sources, ["entity_name", "arrival_no"])


def _filter_undelivered(
    rows: DataFrame, input_folder: Folder, keys: Sequence[str]
) -> DataFrame:
    if not input_folder.names():
        return rows
    reader = rows.sparkSession.read.schema(rows.schema).option(
        "recursiveFileLookup", "true"
    )
    join_key = struct(*keys).alias("identity")
    delivered_keys = reader.parquet(input_folder.path).select(join_key)
    return (
        rows.select("*", join_key)
        .join(delivered_keys, "identity", "left_anti")
        .drop("identity")
    )


def _write_replay_batches(rows: DataFrame, keys: Sequence[str], folder: Folder) -> None:
    """Write the rows in hash-partitioned batches, so rows with the same key share a batch."""
    batched_rows = rows.withColumn(
        "instalment", pmod(xxhash64(*keys), lit(REPLAY_BATCH_COUNT))
    )
    batched_rows.write.mode("append").partitionBy("instalment").parquet(folder.path)
