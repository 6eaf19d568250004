"""Test that an attempt's work scales with its own run and excludes data it cannot write."""

from __future__ import annotations

from unittest.mock import Mock

from tests.support import evaluate, record
from tidemark.functions import json_values as J
from tidemark.operators.staging import create_control_table, stage
from tidemark.sinks.tables import KeyedTable


def test_row_count_is_cached_until_next_write(spark, folder):
    reader, writer = (KeyedTable(folder, "key string", ["key"]) for _ in range(2))
    reader.read = Mock(wraps=reader.read)
    for keys, expected_count in [("ab", 2), ("bc", 3)]:
        writer.upsert(create_control_table(spark, zip(keys), "key string"))
        assert [reader.row_count(), reader.row_count()] == [
            expected_count,
            expected_count,
        ]
    assert reader.read.call_count == 2


def test_parses_huge_integer_at_any_offset_in_long_json(spark):
    digits = "7" * 1001
    texts = [
        f'{{\n"pad": "{"é" * length}", "n": {digits}}}' for length in range(0, 1100, 37)
    ]
    actual = evaluate(
        spark, texts, lambda text: J.text(J.parse_fields(text, ["n"])["n"])
    )
    assert actual == [digits] * len(texts)
