"""String functions whose semantics differ from Spark's defaults."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, encode, lit, nullif, octet_length

# The code points with the Unicode White_Space property.
_WHITE_SPACE_POINTS = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_POINTS))


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` only removes ASCII spaces."""
    return btrim(text, lit(WHITE_SPACE))


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def exceeds_utf16_length(text: Column, limit: int) -> Column:
    """Check whether a string exceeds a database limit in UTF-16 code units. False for null."""
    # The UTF-8 byte length is an upper bound on the UTF-16 length, so few values need re-encoding.
    may_exceed_limit = text.isNotNull() & (octet_length(text) > limit)
    return may_exceed_limit & (octet_length(encode(text, "UTF-16LE")) > 2 * limit)
