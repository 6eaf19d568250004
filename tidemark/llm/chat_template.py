"""Render canonical turns as ChatML with a loss mask and parse them back, using only Spark SQL.

Every control token starts with ``<|``. Message text is escaped by inserting a backslash between any
``<`` and ``|`` separated by zero or more backslashes. This prevents turn injection, is reversible,
and leaves other backslashes unchanged.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    concat,
    flatten,
    length,
    lit,
    regexp_replace,
    repeat,
    split,
    struct,
    substr,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Escape control tokens in the text."""
    return regexp_replace(text, r"<(?=\\*+\|)", r"<\\")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    return regexp_replace(text, r"<\\(?=\\*+\|)", "<")


def format_chats(chats: DataFrame, trained_role: str = TRAINED_ROLE) -> DataFrame:
    """Add or replace ``formatted``, ``segments`` and ``loss_mask`` for the canonical ``turns``.

    ``formatted`` is the concatenation of ``segments`` (text, loss), where ``loss`` flags the
    message text of ``trained_role``. ``loss_mask`` encodes that flag as a 0 or 1 per code point.
    Roles are percent-encoded. Null roles and texts are treated as empty, an empty ``turns`` array
    yields an empty string, and a null array yields nulls. Nothing is truncated. All rows and
    columns are preserved.
    """

    def make_segment(text: Column, loss: Column | bool = False) -> Column:
        return struct(text.alias("text"), lit(loss).alias("loss"))

    def render_turn(turn: Column) -> Column:
        role = coalesce(turn.role, lit(""))
        text = coalesce(turn.text, lit(""))
        return array(
            make_segment(concat(lit(TURN_START), url_encode(role), lit("\n"))),
            make_segment(escape(text), role == trained_role),
            make_segment(lit(TURN_END)),
        )

    def build_mask(segment: Column) -> Column:
        return repeat(when(segment.loss, "1").otherwise("0"), length(segment.text))

    return chats.withColumn(
        "segments", flatten(transform("turns", render_turn))
    ).withColumns(
        {
            "formatted": array_join("segments.text", ""),
            "loss_mask": array_join(transform("segments", build_mask), ""),
        }
    )


def parse_turns(formatted: Column | str) -> Column:
    """Parse ChatML text into canonical turns."""

    def parse_turn(raw_turn: Column) -> Column:
        header = substring_index(raw_turn, "\n", 1)
        role = url_decode(substr(header, lit(len(TURN_START) + 1)))
        text = unescape(substr(raw_turn, length(header) + 2))
        return struct(role.alias("role"), text.alias("text"))

    return transform(
        array_remove(split(formatted, re.escape(TURN_END)), ""), parse_turn
    )


def extract_loss_text(segments: Column | str) -> Column:
    """Concatenate the unescaped text of all segments that contribute to the loss."""
    loss_segments = F.filter(segments, lambda segment: segment.loss)
    return array_join(
        transform(loss_segments, lambda segment: unescape(segment.text)), ""
    )
