from __future__ import annotations

from datetime import UTC, datetime, timedelta, timezone

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from tests.support import evaluate
from tidemark.functions import times
from tidemark.session import settings

VALID_TIMESTAMPS = {
    "2024-03-10T10:00:00Z": "2024-03-10 10:00",
    "\xa0 2024-03-10T10:00:00Z\t": "2024-03-10 10:00",
    "2024-03-10T10:00:00+05:30": "2024-03-10 04:30",
    "2024-03-10T10:00:00+0530": "2024-03-10 04:30",
    "2024-03-10T10:00+05:30": "2024-03-10 04:30",
    "2024-03-10T10:00:00+05": "2024-03-10 05:00",
    "2024-02-29T23:00:00-08:00": "2024-03-01 07:00",
    "2024-03-10T02:30:00": "2024-03-10 02:30",
    "2024-11-03T01:30:00": "2024-11-03 01:30",
    "2024-03-10 10:00": "2024-03-10 10:00",
    "2024-03-10T10": "2024-03-10 10:00",
    "20240310T100000": "2024-03-10 10:00",
    "20240310 1005Z": "2024-03-10 10:05",
    "2024-03-10": "2024-03-10 00:00",
    "20240310": "2024-03-10 00:00",
    "2024-03-10T10:00:00.1234567": "2024-03-10 10:00:00.123456",
    "2024-03-10T10:00:00,5": "2024-03-10 10:00:00.5",
    "0001-01-01T00:00:00": "0001-01-01 00:00",
    "9999-12-31T23:59:59.999999": "9999-12-31 23:59:59.999999",
    "10-03-2024 10:00": "2024-03-10 10:00",
    "10-03-2024 10:00:07": "2024-03-10 10:00:07",
    "1-3-2024 9:5": "2024-03-01 09:05",
}

INVALID_TIMESTAMPS = [
    *(None, "", "  ", "now", "2024", "2024-03", "2024-3-1", "10:00:00", "2024-W10-7"),
    *(
        "10-03-2024",
        "10-03-24 10:00",
        "31-02-2024 10:00",
        "1-1-0000 10:00",
        "0000-01-01",
    ),
    *(
        "2024-03-10T10:00:60",
        "2024-03-10T10:00:60Z",
        "2024-03-10T24:00:00Z",
        "2023-02-29",
    ),
    *(
        "2024-03-10T10:00 UTC",
        "2024-03-10T10:00:00+05:60",
        "2024-03-10T10:00.5",
        "2024-03-10\nx",
    ),
]

ZONES = ["UTC", "America/New_York", "Asia/Kathmandu"]


@pytest.fixture(params=ZONES)
def any_zone(spark, request):
    with settings(spark, {"spark.sql.session.timeZone": request.param}):
        yield


def test_parses_iso_and_day_first_formats_to_utc(spark, any_zone):
    expected = [datetime.fromisoformat(text) for text in VALID_TIMESTAMPS.values()]
    assert evaluate(spark, list(VALID_TIMESTAMPS), times.parse_time) == expected


def test_invalid_timestamps_parse_to_null(spark):
    assert evaluate(spark, INVALID_TIMESTAMPS, times.parse_time) == [None] * len(
        INVALID_TIMESTAMPS
    )


def test_timestamp_arithmetic_is_exact_in_dst_gap(spark, any_zone):
    inputs = [
        "2024-03-10T02:30:00.000001",
        "1969-12-31T23:59:59.5",
        "9999-12-31T23:59:59.999999",
    ]
    timestamps = [datetime.fromisoformat(text) for text in inputs]

    micros = evaluate(spark, inputs, lambda col: times.to_micros(times.parse_time(col)))
    hours = evaluate(
        spark,
        inputs,
        lambda col: times.floor_time(times.parse_time(col), times.MICROS_PER_HOUR),
    )

    assert micros == [
        (ts - datetime(1970, 1, 1)) // timedelta(microseconds=1) for ts in timestamps
    ]
    assert hours == [ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps]


@pytest.mark.parametrize(
    ("write", "whole", "fractional"),
    [
        (times.report_time, "2024-03-10T02:30:00", "2024-03-10T02:30:00.050000"),
        (times.iso_micros, "2024-03-10T02:30:00.000000", "2024-03-10T02:30:00.050000"),
        (times.request_time, "2024-03-10T02:30:00+00:00", "2024-03-10T02:30:00+00:00"),
    ],
)
def test_timestamp_output_formats(spark, any_zone, write, whole, fractional):
    inputs = ["2024-03-10T02:30", "2024-03-10T02:30:00.05", None]
    assert evaluate(spark, inputs, lambda col: write(times.parse_time(col))) == [
        whole,
        fractional,
        None,
    ]


OFFSETS = st.integers(-14 * 60, 14 * 60).map(
    lambda minutes: timezone(timedelta(minutes=minutes))
)
AWARE_DATETIMES = st.datetimes(
    datetime(2, 1, 1), datetime(9998, 1, 1), timezones=OFFSETS
)


@examples(max_examples=5, deadline=None, derandomize=True)
@given(timestamps=st.lists(AWARE_DATETIMES, min_size=30, max_size=40))
def test_iso_timestamps_round_trip(spark, timestamps):
    parsed = evaluate(spark, [ts.isoformat() for ts in timestamps], times.parse_time)
    assert parsed == [ts.astimezone(UTC).replace(tzinfo=None) for ts in timestamps]
