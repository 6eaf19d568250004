from __future__ import annotations

from itertools import batched

import pytest

from tests.support import (
    json_value,
    page,
    record,
    make_response_row,
    collect_sorted_rows,
    write_tables,
)
from tidemark.plans.scans import (
    concat_pages,
    page_cutoff,
    scan_page_files,
    scan_record_pages,
)
from tidemark.sinks.tables import read_published

TWO_RECORDS = [record("a"), record("b")]

# Each case pairs an extract's ordered API responses, as (page, status, body), with the expected
# (verdict, stop_page, record_count, pages_ignored). The malformed bodies are synthetic.
EXTRACTS = [
    (
        [(1, 200, page(TWO_RECORDS, True)), (2, 200, page(TWO_RECORDS))],
        ("complete", 2, 4, 0),
    ),
    ([(1, 200, page([], True)), (2, 200, page(TWO_RECORDS))], ("complete", 2, 2, 0)),
    (
        [(1, 200, page(TWO_RECORDS)), (2, 500, None), (7, 200, page(TWO_RECORDS))],
        ("complete", 1, 2, 2),
    ),
    (
        [(1, 200, '{"data": [1], "info": {"more_records": "true"}}')],
        ("complete", 1, 1, 0),
    ),
    ([(1, 200, page(TWO_RECORDS, True)), (2, 200, "{}")], ("complete", 2, 2, 0)),
    (
        [(1, 200, page(TWO_RECORDS, True)), (2, 204, page(TWO_RECORDS, True))],
        ("complete", 2, 2, 0),
    ),
    ([(1, 304, None)], ("complete", 1, 0, 0)),
    (
        [(1, 429, None), (1, None, None), (1, 200, page(TWO_RECORDS))],
        ("complete", 1, 2, 0),
    ),
    ([(1, 200, page(TWO_RECORDS)), (1, 503, None)], ("bad_status", 1, 0, 0)),
    ([(1, 200, page(TWO_RECORDS, True))], ("missing_page", 2, 2, 0)),
    (
        [(1, 200, page(TWO_RECORDS, True)), (3, 200, page(TWO_RECORDS))],
        ("missing_page", 2, 2, 1),
    ),
    (
        [(0, 200, page(TWO_RECORDS)), (2**31 - 1, 200, page(TWO_RECORDS, True))],
        ("missing_page", 1, 0, 1),
    ),
    ([(1, 200, page(TWO_RECORDS)[:-3])], ("bad_body", 1, 0, 0)),
    ([(1, 200, f"[{page(TWO_RECORDS)}]")], ("bad_body", 1, 0, 0)),
]


@pytest.fixture(scope="module")
def extracts_dir(tmp_path_factory):
    response_rows = [
        make_response_row(
            100 * extract_id + n, body, page_no, status=status, extract_id=extract_id
        )
        for extract_id, (responses, _) in enumerate(EXTRACTS)
        for n, (page_no, status, body) in enumerate(responses)
    ]
    return write_tables(
        tmp_path_factory.mktemp("extracts"),
        api_pages=response_rows[::-1] + response_rows,
    )


def test_page_cutoff_reports_where_pagination_stops(spark, extracts_dir):
    columns = ["extract_id", "verdict", "stop_page", "record_count", "pages_ignored"]
    expected = [
        (extract_id, *outcome) for extract_id, (_, outcome) in enumerate(EXTRACTS)
    ]
    assert collect_sorted_rows(page_cutoff(spark, extracts_dir), *columns) == expected


def test_incomplete_extracts_are_reported_and_excluded(spark, extracts_dir, folder):
    records_df = scan_record_pages(spark, extracts_dir, out_dir=folder.path)
    incomplete_ids = [
        (n,) for n, (_, outcome) in enumerate(EXTRACTS) if outcome[0] != "complete"
    ]

    assert (
        collect_sorted_rows(read_published(folder / "broken_extracts"), "extract_id")
        == incomplete_ids
    )
    assert not set(collect_sorted_rows(records_df, "extract_id")) & set(incomplete_ids)


def test_corrupt_pages_are_quarantined(spark, extracts_dir, folder):
    scan_page_files(spark, extracts_dir, out_dir=folder.path)
    corrupt_bodies = collect_sorted_rows(
        read_published(folder / "corrupt_pages"), "body_text"
    )
    assert corrupt_bodies == [(f"[{page(TWO_RECORDS)}]",), (page(TWO_RECORDS)[:-3],)]


def test_concat_pages_is_independent_of_page_size(spark, tmp_path):
    records = [record(i % 4, extra=[i]) for i in range(11)]
    response_rows = [
        make_response_row(
            100 * page_size + n,
            page(chunk, more=n * page_size < len(records)),
            page_no=n,
            run_id=page_size,
        )
        for page_size in (1, 4, 200)
        for n, chunk in enumerate(batched(records, page_size), start=1)
    ]
    feed_df = concat_pages(spark, write_tables(tmp_path, api_pages=response_rows))
    assert (
        collect_sorted_rows(
            feed_df.groupBy("record_no", "payload_json").count(), "count"
        )
        == [(3,)] * 11
    )


def test_scan_preserves_exact_element_values(spark, tmp_path):
    pages = [
        ['{"z":1,"id":7318020000000003780,"a":null}', '"{\\"id\\": 1}"', "null", "[1]"],
        ['{"rate":0.12345678901234567891,"sum":123456789012345678.25}'],
    ]
    response_rows = [
        make_response_row(n, '{"data": [' + ", ".join(elements) + "]}", extract_id=n)
        for n, elements in enumerate(pages)
    ]
    records_df = scan_record_pages(
        spark, write_tables(tmp_path, api_pages=response_rows)
    )
    rows = records_df.orderBy("extract_id", "pos").collect()

    assert [json_value(row.payload_json) for row in rows] == list(
        map(json_value, sum(pages, []))
    )
    assert rows[0].payload_json == pages[0][0]
    assert [row.source_id for row in rows] == [
        "7318020000000003780",
        None,
        None,
        None,
        None,
    ]


def test_scan_preserves_numeric_literals_on_mixed_type_page(spark, tmp_path):
    elements = [
        '{"id":' + "7" * 40 + "}",
        '{"lat":0.123456789,"tags":["1.5","a\\",","",-0],"text":"[\\"x\\", 1.50]"}',
        '{"a":1234567890123456789e1,"b":1e-400,"c":1E+400,"d":2.50}',
        *("1.10", "-0", '"1.10"', '""', "true"),
    ]
    body = '{"data": [\n  ' + " ,\n  ".join(elements) + "\n]}"
    records_df = scan_record_pages(
        spark, write_tables(tmp_path, api_pages=[make_response_row(1, body)])
    )
    assert collect_sorted_rows(records_df, "pos", "payload_json") == list(
        enumerate(elements)
    )
    assert collect_sorted_rows(records_df.dropna(subset="source_id"), "source_id") == [
        ("7" * 40,)
    ]


def test_full_page_of_max_size_records_is_not_truncated(spark, tmp_path):
    records = [record(i, Description="é" + "x" * 135_000) for i in range(200)]
    data_dir = write_tables(tmp_path, api_pages=[make_response_row(1, page(records))])

    assert collect_sorted_rows(scan_page_files(spark, data_dir), "record_count") == [
        (200,)
    ]
    assert (
        scan_record_pages(spark, data_dir)
        .where("length(payload_json) > 135000")
        .count()
        == 200
    )
