"""Normalize JSON records in various chat layouts to canonical turns, using only Spark SQL.

A record's *fingerprint* is a hash of its nested field paths, such as ``messages[].role``. Each
layout declares the paths it reads, so its fingerprints are known in advance and a record's
fingerprint selects the layout that converts it. Fields that no layout reads are excluded from the
hash, so extra metadata does not affect layout detection.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    create_map,
    flatten,
    lit,
    map_entries,
    nullif,
    sha2,
    sort_array,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from tidemark.functions.names import unique_column_name
from tidemark.session import prepare

TURNS_SCHEMA = "array<struct<role: string, text: string>>"

# Maps layout-specific role names to canonical roles.
ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}


def _get_field(value: Column, path: str, data_type: str) -> Column:
    return try_variant_get(value, f"$.{path}" if path else "$", data_type)


def _extract_text(value: Column, path: str) -> Column:
    """Extract the text at a path, concatenating the texts of array elements."""
    array_path, separator, subpath = path.partition("[].")
    if not separator:
        return _get_field(value, path, "string")
    parts = transform(
        _get_field(value, array_path, "array<variant>"),
        lambda x: _extract_text(x, subpath),
    )
    return array_join(parts, "")


def _make_turn(role: Column, text: Column) -> Column:
    role = coalesce(role, lit(""))
    text = coalesce(text, lit(""))
    return struct(role.alias("role"), text.alias("text"))


@dataclass(frozen=True)
class Turn:
    """A single turn with a fixed role. A non-empty ``addition`` is appended after a blank line."""

    role: str
    text: str
    addition: str | None = None
    optional: bool = False

    def paths(self) -> dict[str, bool]:
        """Map each source field path to whether it is optional."""
        return {self.text: self.optional} | (
            {self.addition: True} if self.addition else {}
        )

    def turns(self, record: Column) -> Column:
        """Return the turn in an array, or an empty array if it is optional and its text is null."""
        text = _extract_text(record, self.text)
        if self.addition:
            text = concat_ws(
                "\n\n", text, nullif(_extract_text(record, self.addition), lit(""))
            )
        is_omitted = text.isNull() & lit(self.optional)
        return when(is_omitted, F.array()).otherwise(
            F.array(_make_turn(lit(self.role), text))
        )


@dataclass(frozen=True)
class TurnList:
    """One turn per array element. The ``role`` and ``text`` paths are relative to the element."""

    array: str
    role: str
    text: str

    def paths(self) -> dict[str, bool]:
        """Map each source field path to whether it is optional."""
        return {
            f"{self.array}[].{self.role}": False,
            f"{self.array}[].{self.text}": False,
        }

    def turns(self, record: Column) -> Column:
        """Return the turns in array order."""
        elements = _get_field(record, self.array, "array<variant>")
        return transform(
            elements,
            lambda x: _make_turn(
                _extract_text(x, self.role), _extract_text(x, self.text)
            ),
        )


@dataclass(frozen=True)
class Layout:
    """A chat record layout: which fields hold its turns, and whether to resolve role aliases."""

    name: str
    parts: Sequence[Turn | TurnList]
    renames_roles: bool = False

    def shapes(self) -> Iterator[frozenset[str]]:
        """Yield every set of field paths that a record of this layout can have."""
        paths = {
            path: optional
            for part in self.parts
            for path, optional in part.paths().items()
        }
        optional = [path for path in paths if paths[path]]
        for count in range(len(optional) + 1):
            yield from (
                frozenset(paths) - set(absent)
                for absent in combinations(optional, count)
            )

    def turns(self, record: Column) -> Column:
        """Extract the canonical turns from a record."""
        turns = concat(*(part.turns(record) for part in self.parts))
        if not self.renames_roles:
            return turns
        aliases = create_map(
            *(lit(name) for pair in ROLE_ALIASES.items() for name in pair)
        )
        return transform(
            turns, lambda x: _make_turn(coalesce(aliases[x.role], x.role), x.text)
        )


_SYSTEM = Turn("system", "system", optional=True)

LAYOUTS = (
    Layout("messages", [_SYSTEM, TurnList("messages", "role", "content")]),
    Layout("message_parts", [_SYSTEM, TurnList("messages", "role", "content[].text")]),
    Layout(
        "speakers",
        [_SYSTEM, TurnList("conversations", "from", "value")],
        renames_roles=True,
    ),
    Layout(
        "contents", [TurnList("contents", "role", "parts[].text")], renames_roles=True
    ),
    Layout("thread", [TurnList("thread.posts", "author.role", "body")]),
    Layout(
        "prompt", [_SYSTEM, Turn("user", "prompt"), Turn("assistant", "completion")]
    ),
    Layout(
        "question", [Turn("user", "question", "context"), Turn("assistant", "answer")]
    ),
    Layout(
        "instruction",
        [_SYSTEM, Turn("user", "instruction", "input"), Turn("assistant", "output")],
    ),
)


def field_paths(value: Column, depth: int) -> Column:
    """Return the distinct leaf paths of a variant, truncated to ``depth`` steps.

    A step is ``.name`` or ``[]``. Empty objects and arrays have no leaves.
    """
    leaf = F.array(lit(""))
    if depth == 0:
        return leaf
    fields = map_entries(_get_field(value, "", "map<string, variant>"))
    elements = _get_field(value, "", "array<variant>")

    def make_child(step: Column, child_value: Column) -> Column:
        return struct(step.alias("step"), child_value.alias("inner"))

    def get_child_paths(child: Column) -> Column:
        subpaths = field_paths(child.inner, depth - 1)
        return transform(subpaths, lambda subpath: concat(child.step, subpath))

    children = coalesce(
        transform(
            fields, lambda field: make_child(concat(lit("."), field.key), field.value)
        ),
        transform(elements, lambda element: make_child(lit("[]"), element)),
    )
    return coalesce(array_distinct(flatten(transform(children, get_child_paths))), leaf)


def normalize_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Add or replace ``fingerprint``, ``layout`` and ``turns`` for the JSON text in ``record``.

    Null roles and texts become empty strings. Records that are null, invalid, have no turns or
    match no single known layout get a null layout and null turns. If layouts share a fingerprint,
    the first takes precedence. All rows and columns are preserved.
    """
    shapes = {
        layout.name: [{f".{p}" for p in s} for s in layout.shapes()]
        for layout in layouts
    }
    known_paths = sorted(
        {path for group in shapes.values() for shape in group for path in shape}
    )
    depth = 1 + max(path.count(".") + path.count("[]") for path in known_paths)
    parsed = unique_column_name("parsed", records)

    paths = array_intersect(lit(known_paths), field_paths(col(parsed), depth))
    layout_name = lit(None).cast("string")
    turns = lit(None).cast(TURNS_SCHEMA)
    for layout in reversed(layouts):
        hashes = [
            sha256(",".join(sorted(s)).encode()).hexdigest()
            for s in shapes[layout.name]
        ]
        layout_name = when(col("fingerprint").isin(hashes), layout.name).otherwise(
            layout_name
        )
        turns = when(col("layout") == layout.name, layout.turns(col(parsed))).otherwise(
            turns
        )

    prepare(records.sparkSession)
    return (
        records.withColumn(parsed, try_parse_json("record"))
        .withColumn("fingerprint", sha2(array_join(paths, ","), 256))
        .withColumn("layout", layout_name)
        .withColumn("turns", turns)
        .drop(parsed)
    )


def aggregate_turns(df: DataFrame) -> DataFrame:
    """Aggregate one row per turn (conv_id, turn, role, text) into ``conv_id`` and ``turns``.

    Turns are sorted by turn number (nulls last), then by role and text. Null roles and texts become
    empty strings, duplicates are kept, and rows with a null id form a single conversation. Each
    conversation is one value, so it must fit in a task's memory. Other columns are ignored.
    """
    message = _make_turn(col("role"), col("text")).alias("said")
    sorted_turns = sort_array(
        collect_list(struct(col("turn").isNull(), "turn", message))
    )
    return df.groupBy("conv_id").agg(sorted_turns.said.alias("turns"))
