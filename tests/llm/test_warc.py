from __future__ import annotations

import gzip
import io
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from tests.llm.support import (
    run_reference_sql,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows
from tidemark.llm.queries import archive_round_trip
from tidemark.llm.warc import build_page_records, read_pages, read_warc, write_warc
from tidemark.llm.warc_format import encode_record, scan
from tidemark.llm.warc_source import WarcReader, to_arrow_uri
from tidemark.operators.staging import create_control_table

LONG_TEXT = generate_text(1, 20_000)
# A synthetic page body that mimics a WARC record boundary.
EMBEDDED_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
MEMBERS = [
    encode_record([("WARC-Type", "request"), ("Page-ID", "1")], LONG_TEXT.encode()),
    encode_record(
        [("WARC-Type", "resource"), ("WARC-Target-URI", "a\r\nb")],
        EMBEDDED_WARC_HEADER.encode(),
    ),
]


def pages(spark, rows):
    return with_conflicting_columns(
        create_control_table(spark, rows, "page_id bigint, url string, html string")
    )


def scan_records(content):
    return scan(io.BufferedReader(io.BytesIO(content)))


def test_pages_round_trip_with_deduplicated_payloads(spark, folder, as_if_large):
    expected = [
        (5, "u5", "é" * 50, "revisit", 3),
        (3, None, "é" * 50, "response", None),
        (None, "u", "é" * 50, "revisit", 3),
        (6, "u6", "x" * 99, "response", None),
        (7, "u7", "x" * 99, "response", None),
        (8, "u8", "", "response", None),
        (9, "u9", EMBEDDED_WARC_HEADER, "response", None),
        *[(10, "u10", LONG_TEXT, "response", None)] * 2,
        *((n, "copy", LONG_TEXT, "revisit", 10) for n in range(11, 60)),
    ]
    rows = [(page_id, url, html or None) for page_id, url, html, *_ in expected]
    file_names = write_warc(
        build_page_records(pages(spark, rows)), folder, file_bytes=1000
    )

    pages_df = read_pages(spark, folder.path)
    assert collect_sorted_rows(
        pages_df, "page_id", "url", "html", "record_type", "refers_to"
    ) == sort_rows(expected)
    assert folder.names() == sorted(file_names)
    decompressed = b"".join(
        gzip.decompress(Path(folder.path, name).read_bytes()) for name in file_names
    )
    assert decompressed.count(LONG_TEXT.encode()) == 2
    with pytest.raises(FileExistsError):
        write_warc(build_page_records(pages(spark, [])), folder)


def test_supports_special_characters_in_paths(spark, folder):
    archive = folder / "crawl é #1 %20"
    write_warc(build_page_records(pages(spark, [(1, "u", "text")])), archive)
    assert collect_sorted_rows(read_warc(spark, archive.uri()), "payload") == [
        (b"text",)
    ]
    assert to_arrow_uri("s3a://bucket/a b") == "s3://bucket/a%20b"
    assert to_arrow_uri("hdfs://host:8020/a") == "hdfs://host:8020/a"


def test_empty_input_produces_empty_archive(spark, folder):
    assert write_warc(build_page_records(pages(spark, [])), folder) == []
    assert read_pages(spark, folder.path).collect() == []


def test_predicate_pushdown_skips_decoding_filtered_payloads(spark, tmp_path):
    # Corrupt the first payload so that any attempt to decompress it fails.
    corrupted = MEMBERS[0][:20_000] + bytes(100) + MEMBERS[0][20_100:]
    (tmp_path / "a.warc.gz").write_bytes(corrupted + MEMBERS[1])
    path = str(tmp_path)
    for predicate in (
        "record_type IN ('resource', 'x') AND content_length < 1000",
        "NOT (target_uri <=> NULL) AND target_uri NOT LIKE 'b%' AND length(payload) > 0",
    ):
        actual = collect_sorted_rows(
            read_warc(spark, path, predicate), "target_uri", "offset", "payload"
        )
        assert actual == [("a%0D%0Ab", len(corrupted), EMBEDDED_WARC_HEADER.encode())]
    assert collect_sorted_rows(read_warc(spark, path, schema="page_id bigint")) == [
        (None,),
        (1,),
    ]
    with pytest.raises(Exception, match="a.warc.gz"):
        read_warc(spark, path).collect()


def test_filters_on_shared_dataframe_are_independent(spark, tmp_path):
    (tmp_path / "a.warc.gz").write_bytes(b"".join(MEMBERS))
    records = read_warc(spark, str(tmp_path), "content_length > 0").select(
        "record_type"
    )
    requests, resources = (
        records.where(records.record_type == kind) for kind in ("request", "resource")
    )
    assert (
        collect_sorted_rows(requests.union(resources))
        == collect_sorted_rows(records)
        == [("request",), ("resource",)]
    )


@pytest.mark.parametrize("packing", ["plain", "member per record", "one member"])
def test_reads_third_party_archives(packing):
    records = [gzip.decompress(member) for member in MEMBERS]
    content = {
        "plain": b"".join(records),
        "member per record": b"".join(map(gzip.compress, records)),
        "one member": gzip.compress(b"".join(records)),
    }[packing]
    assert [record.read_payload().decode() for record in scan_records(content)] == [
        LONG_TEXT,
        EMBEDDED_WARC_HEADER,
    ]
    assert [record.headers["warc-type"] for record in scan_records(content)] == [
        "request",
        "resource",
    ]
    with pytest.raises(ValueError, match="cut short"):
        list(scan_records(content[:10_000]))


def test_small_files_share_a_partition_and_hidden_files_are_skipped(tmp_path):
    (tmp_path / "_attempts").mkdir()
    sizes = {
        "a.warc": 150,
        "b.warc.gz": 60,
        "c.warc": 30,
        "d.txt": 5,
        "_attempts/e.warc": 5,
    }
    for name, size in sizes.items():
        (tmp_path / name).write_bytes(bytes(size))
    partitions = WarcReader(
        str(tmp_path), StructType(), partition_bytes=100
    ).partitions()
    file_names = [
        [Path(path).name for path in partition.paths] for partition in partitions
    ]
    assert file_names == [["a.warc"], ["b.warc.gz", "c.warc"]]


def test_archive_round_trip_matches_reference_sql(spark, sample_dir):
    expected = run_reference_sql(sample_dir, archive_round_trip)
    assert_same_rows(archive_round_trip(spark, sample_dir), expected)
