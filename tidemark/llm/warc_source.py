"""The ``warc`` data source: reads records as rows, filtering on headers before payload decoding."""

from __future__ import annotations

import io
import operator
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import datasource
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.llm.warc_format import Record, scan

PARTITION_BYTES = 128 << 20

# Maps each string column to the header it is read from.
HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "date": "warc-date",
    "target_uri": "warc-target-uri",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
    "content_type": "content-type",
}
SCHEMA = (
    "".join(f"{name} string, " for name in HEADER_COLUMNS)
    + "content_length bigint, headers map<string, string>, file string, offset bigint, "
    + "payload binary"
)

_BATCH_BYTES = 4 << 20
_HEADER_BYTES = 1024
# Maps Hadoop URI schemes to their Arrow equivalents, where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_COMPARISONS: dict[type, Callable] = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
    datasource.In: lambda value, values: value in values
    or (None if None in values else False),
}
_NULL_TESTS = (datasource.IsNull, datasource.IsNotNull, datasource.EqualNullSafe)


def to_arrow_uri(location: str) -> str:
    """Convert an unescaped Spark path to a percent-encoded URI for Arrow."""
    scheme, separator, rest = location.partition(":/")
    if not separator:
        return f"file:{quote(os.path.abspath(location))}"
    return f"{_ARROW_SCHEMES.get(scheme, scheme)}:/{quote(rest, safe='/:@')}"


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem for a location and the path within that filesystem."""
    return fs.FileSystem.from_uri(to_arrow_uri(location))


class WarcDataSource(datasource.DataSource):
    """Reads a single file, or all ``.warc`` and ``.warc.gz`` files under a folder recursively.

    With a custom schema, only the requested columns are produced; omitting ``payload`` skips block
    decoding. Additional string or integer columns are read from the header of the same name, with
    ``_`` replaced by ``-``. The ``partitionBytes`` option limits how many bytes of small files are
    packed into one partition.

    The ``pushDown`` option enables filter pushdown on headers. Spark 4.1 applies the filters most
    recently pushed to a loaded Python data source to all of its scans, so the option is only safe
    if every scan of a load uses the same filters. :func:`tidemark.llm.warc.read_warc` ensures this.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        partition_bytes = int(self.options.get("partitionBytes", PARTITION_BYTES))
        pushdown_enabled = self.options.get("pushDown", "false").lower() == "true"
        reader_cls = FilteringWarcReader if pushdown_enabled else WarcReader
        return reader_cls(self.options["path"], schema, partition_bytes)


@dataclass
class WarcFilePartition(datasource.InputPartition):
    """The files read by one task. Files are not split, since a payload can look like a record."""

    paths: list[str]


class WarcReader(datasource.DataSourceReader):
    """Packs WARC files into input partitions and reads them as Arrow batches."""

    def __init__(self, location: str, schema: StructType, partition_bytes: int) -> None:
        self._location = location
        self._partition_bytes = partition_bytes
        self._schema = to_arrow_schema(schema)
        self._filters: list[datasource.Filter] = []

    def partitions(self) -> list[WarcFilePartition]:
        partitions = [WarcFilePartition([])]
        current_bytes = 0
        for file in sorted(self._files(), key=lambda file: (-file.size, file.path)):
            if current_bytes and current_bytes + file.size > self._partition_bytes:
                partitions.append(WarcFilePartition([]))
                current_bytes = 0
            partitions[-1].paths.append(file.path)
            current_bytes += file.size
        return partitions

    def read(self, partition: WarcFilePartition) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for row in (row for path in partition.paths for row in self._rows(path)):
            rows.append(row)
            buffered_bytes += _HEADER_BYTES + len(row.get("payload", b""))
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self._schema)
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _files(self) -> list[fs.FileInfo]:
        """List the archives, skipping files and folders whose names start with ``.`` or ``_``."""
        file_system, root = resolve_filesystem(self._location)
        if (root_info := file_system.get_file_info(root)).is_file:
            return [root_info]
        return [
            file
            for file in file_system.get_file_info(fs.FileSelector(root, recursive=True))
            if file.is_file
            and file.path.endswith((".warc", ".warc.gz"))
            and not any(
                name.startswith((".", "_"))
                for name in file.path[len(root) :].split("/")
            )
        ]

    def _rows(self, path: str) -> Iterator[dict]:
        file_system, _ = resolve_filesystem(self._location)
        with io.BufferedReader(file_system.open_input_file(path), 1 << 20) as archive:
            try:
                for record in scan(archive):
                    row = self._header_values(record, path)
                    if all(
                        _evaluate_filter(predicate, row) for predicate in self._filters
                    ):
                        yield (
                            row | {"payload": record.read_payload()}
                            if "payload" in row
                            else row
                        )
            except ValueError as error:
                raise ValueError(f"{path}: {error}") from error

    def _header_values(self, record: Record, path: str) -> dict:
        row = {"headers": record.headers, "file": path, "offset": record.offset}
        for name, dtype in zip(self._schema.names, self._schema.types):
            if name not in row:
                value = record.headers.get(
                    HEADER_COLUMNS.get(name, name.lower().replace("_", "-"))
                )
                row[name] = (
                    int(value)
                    if value is not None and pa.types.is_integer(dtype)
                    else value
                )
        return row


class FilteringWarcReader(WarcReader):
    """Pushes down header filters and returns the remaining filters for Spark to evaluate."""

    def pushFilters(self, filters: list[datasource.Filter]) -> list[datasource.Filter]:
        self._filters = [
            predicate for predicate in filters if _is_header_filter(predicate)
        ]
        return [predicate for predicate in filters if not _is_header_filter(predicate)]


def _is_header_filter(predicate: datasource.Filter) -> bool:
    if isinstance(predicate, datasource.Not):
        return _is_header_filter(predicate.child)
    is_supported = isinstance(predicate, (*_COMPARISONS, *_NULL_TESTS))
    return (
        is_supported
        and len(predicate.attribute) == 1
        and predicate.attribute[0] != "payload"
    )


def _evaluate_filter(predicate: datasource.Filter, row: dict) -> bool | None:
    """Evaluate a filter on a row using SQL three-valued logic, where None means unknown."""
    if isinstance(predicate, datasource.Not):
        child_result = _evaluate_filter(predicate.child, row)
        return None if child_result is None else not child_result
    value = row[predicate.attribute[0]]
    if isinstance(predicate, datasource.EqualNullSafe):
        return value == predicate.value
    if isinstance(predicate, _NULL_TESTS):
        return (value is None) == isinstance(predicate, datasource.IsNull)
    return (
        None if value is None else _COMPARISONS[type(predicate)](value, predicate.value)
    )
