"""Strict parsing and typed accessors for schemaless JSON.

Fields are parsed as variants, which preserve their JSON type. This distinguishes ``1.5`` from
``"1.5"``, ``{}`` from ``{"x": 1}``, and an object from a string containing a serialized object.

Variants cannot round-trip ``-0`` or very long integers. These are parsed as tagged strings, which
the functions in this module treat as numbers. Other numbers are exact up to 38 digits; longer
ones and those in scientific notation are compared as doubles.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    element_at,
    explode_outer,
    flatten,
    from_json,
    get,
    lit,
    map_entries,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    schema_of_variant,
    size,
    struct,
    substring,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from tidemark.functions.text import null_if_empty, strip
from tidemark.session import prepare

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# Prefix for tokens that are encoded as strings to pass through Spark's parser unchanged.
_TAG = "tidemark_token_5f0c9b7e41d2_"

_MAX_PARSED_DIGITS = 1000

_STRING_CONTENT = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
_VALUE_END_LOOKAHEAD = r"(?=\s*+(?:[,\]}]|\z))"
_LOSSY_INTEGER = rf"(?:-0|-?[1-9]\d{{18,}}+){_VALUE_END_LOOKAHEAD}"
_LOSSY_NUMBER = rf"(?:{_LOSSY_INTEGER}|-?\d++[.eE][-+\deE]++)"

_PATH_ESCAPES = (("~", "~0"), ("/", "~1"))

_JSON_TOKEN = r'"(?:[^"\\]++|\\.)*+"|[-\d][-\d.E]*+|[^-"\d]++'
_RENDERED_DOUBLE = r"\.(?:0|\d+E-?\d+)(?:[,\]}]|\z)"


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return get(transform(array(value), func), 0)


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, ensuring it is evaluated only once per row.

    Predicate pushdown inlines a regular column's expression into every downstream filter that
    references it. Generator output is never inlined, so this uses a single-element ``explode``.
    """
    prepare(df.sparkSession)
    return df.withColumn(name, array(expr)).withColumn(name, explode_outer(name))


def _next_token_pattern(token_pattern: str) -> str:
    """Build a regex capturing the text up to the next unquoted matching token, then the token."""
    skip_pattern = rf'[^-"\d]++|"{_STRING_CONTENT}"|(?!{token_pattern})[-+.\deE]++'
    return rf"\G((?:{skip_pattern})*+)({token_pattern})"


def _tag_tokens(json_str: Column, token_pattern: str) -> Column:
    return regexp_replace(json_str, _next_token_pattern(token_pattern), f'$1"{_TAG}$2"')


def _tag_oversized_integers(json_str: Column) -> Column:
    """Tag integers that have too many digits for the parser."""
    oversized_pattern = (
        rf"-?[1-9]\d{{{_MAX_PARSED_DIGITS - 1},}}+{_VALUE_END_LOOKAHEAD}"
    )
    # Cheap pre-check: probes spaced at half the digit limit cannot miss an oversized integer.
    probe_pattern = rf"(?s)\A(?:.{{{_MAX_PARSED_DIGITS // 2}}})*?\d{{100}}"
    needs_scan = (octet_length(json_str) >= _MAX_PARSED_DIGITS) & json_str.rlike(
        probe_pattern
    )
    return when(needs_scan, _tag_tokens(json_str, oversized_pattern)).otherwise(
        json_str
    )


def _parse(json_str: Column, names: Sequence[str] | None) -> Column:
    """Parse a string as exactly one JSON value, or return null. ``names`` selects the fields.

    Spark's parser ignores anything after the first value. To detect trailing content, the input is
    wrapped in an array between two sentinels. They contain its hash, so it cannot forge them.
    """
    data_type = "variant"
    sentinel = xxhash64(json_str).cast("string")
    if names:
        data_type = _build_fields_schema(names)
        sentinel = concat(lit(f'{{"{_TAG}":'), sentinel, lit("}"))
    items = concat(
        sentinel, lit(","), _tag_oversized_integers(json_str), lit(","), sentinel
    )
    wrapped = concat(lit('{"items":['), items, lit("]}"))

    def unwrap_if_valid(parsed: Column) -> Column:
        first, value, last = (get(parsed["items"], index) for index in range(3))
        is_well_formed = parsed["corrupt"].isNull() & (size(parsed["items"]) == 3)
        start_hash, end_hash = (
            s[_TAG] if names else as_type(s, "bigint") for s in (first, last)
        )
        return when(
            is_well_formed
            & (start_hash == end_hash)
            & (start_hash == xxhash64(json_str)),
            value,
        )

    schema = f"items array<{data_type}>, corrupt string"
    return bind(from_json(wrapped, schema, _STRICT_JSON_OPTIONS), unwrap_if_valid)


def _may_have_lossy_integer(json_str: Column) -> Column:
    return concat(lit(":"), json_str).rlike(rf"[:,\[]\s*+{_LOSSY_INTEGER}")


def _parse_with_tagged_integers(valid_json: Column) -> Column:
    return try_parse_json(_tag_tokens(valid_json, _LOSSY_INTEGER))


def _build_fields_schema(names: Sequence[str]) -> str:
    """Build a DDL struct type with one variant per field name, plus a sentinel field."""
    return (
        "struct<"
        + "".join(f"`{name}`: variant, " for name in names)
        + f"{_TAG}: bigint>"
    )


def parse_fields(json_str: Column, names: Iterable[str]) -> Column:
    """Parse the named fields into a struct of variants; null unless the input is a JSON object."""
    names = list(dict.fromkeys(names))

    def reparse_if_lossy(fields: Column) -> Column:
        types = concat_ws(" ", *(schema_of_variant(fields[name]) for name in names))
        # Both checks are only an optimization: they skip a redundant second parse for most rows.
        may_be_lossy = types.rlike("BIGINT|DECIMAL|DOUBLE") & _may_have_lossy_integer(
            json_str
        )
        reparsed = as_type(
            _parse_with_tagged_integers(json_str), _build_fields_schema(names)
        )
        return when(may_be_lossy, reparsed).otherwise(fields)

    return bind(_parse(json_str, names), reparse_if_lossy)


def parse_fields_lossy(json_str: Column, names: Iterable[str]) -> Column:
    """Parse faster than :func:`parse_fields`. May round numbers, so use for non-numeric data."""
    return _parse(json_str, list(dict.fromkeys(names)))


def parse_variant(json_str: Column) -> Column:
    """Parse a JSON string into a variant, or return null if it is invalid."""

    def reparse_if_lossy(value: Column) -> Column:
        may_be_lossy = value.isNotNull() & _may_have_lossy_integer(json_str)
        return when(may_be_lossy, _parse_with_tagged_integers(json_str)).otherwise(
            value
        )

    return bind(_parse(json_str, None), reparse_if_lossy)


def shape(json_str: Column) -> Column:
    """Infer a schema string, equal for payloads with the same fields and types at every depth."""
    return schema_of_variant(_parse(json_str, None))


def replace_values_with_placeholders(json_str: Column) -> Column:
    """Replace plain string values with empty strings, and short numbers with 15 or 1.5.

    Field names and JSON types are preserved, and invalid JSON stays invalid. Strings that may start
    with a date are left unchanged, as are numbers with over nine digits or six decimal places.
    """
    unescaped = r'[^"\\\x00-\x1f]*+'
    well_formed = rf'{unescaped}(?:\\(?:["\\/bfnrt]|u\p{{XDigit}}{{4}}){unescaped})*+'
    plain_string = rf'"(?!\d{{1,4}}-|{_TAG}|\w*+\\u00[2-7]){well_formed}"'
    skip_pattern = (
        rf'[^"]++|"{_STRING_CONTENT}"\s*+:|(?!{plain_string})"{_STRING_CONTENT}"'
    )
    strings_masked = regexp_replace(
        json_str, rf"\G((?:{skip_pattern})*+){plain_string}", '$1""'
    )
    short_number = (
        rf"(?!-0(?!\.))-?(?:0|[1-9]\d{{0,8}})(?:(\.)\d{{1,6}})?{_VALUE_END_LOOKAHEAD}"
    )
    # The last capture group is the number's decimal point, if it has one.
    masked = regexp_replace(
        strings_masked, _next_token_pattern(short_number), r"$1\1$4\5"
    )
    # Skip very large payloads: shrinking one could bring it within the parser's limits.
    return when(octet_length(json_str) <= 2**20, masked).otherwise(json_str)


def extract_array_elements(valid_object: Column, name: str) -> Column:
    """Extract an array field's elements as compact JSON strings; null if there is no such array.

    Field order and number formatting are preserved. Spark's parser would round numbers and unquote
    string elements, so both are tagged before parsing and restored afterwards.
    """
    # A string that is neither a field name nor a field value is an array element. Its trailing
    # comma or bracket is copied into the tag to distinguish it from a tagged number.
    field_pattern = rf'"{_STRING_CONTENT}"\s*+:\s*+(?:"{_STRING_CONTENT}")?+'
    skip_pattern = rf'{field_pattern}|[^-"\d]++|(?!{_LOSSY_NUMBER})[-+.\deE]++'
    token_pattern = rf'({_LOSSY_NUMBER})|"({_STRING_CONTENT})"(?=\s*+([,\]]))'
    tagged = regexp_replace(
        valid_object,
        rf"\G((?:{skip_pattern})*+)(?:{token_pattern})",
        f'$1"{_TAG}$2$4$3"',
    )

    def restore_element(element: Column) -> Column:
        is_scalar = element.startswith(_TAG)
        quoted = when(is_scalar, to_json(element.cast("variant"))).otherwise(element)
        untagged = regexp_replace(quoted, rf'"{_TAG}([-\d][^"]*+)"|{_TAG}[,\]]', "$1")
        return coalesce(when(element.contains(_TAG), untagged), element, lit("null"))

    return transform(
        from_json(tagged, f"`{name}` array<string>")[name], restore_element
    )


def as_type(value: Column, data_type: str) -> Column:
    """Cast a variant to a Spark type, or return null if the cast fails."""
    return try_variant_get(value, "$", data_type)


def as_object(value: Column) -> Column:
    """Cast a JSON object to a map of field name to variant; null for other types."""
    return as_type(value, "map<string, variant>")


def parse_top_level_fields(json_str: Column) -> Column:
    """Parse a payload's top-level fields into a map of variants; empty if it is malformed."""
    return coalesce(
        as_object(parse_variant(json_str)), create_map().cast("map<string, variant>")
    )


def as_array(value: Column) -> Column:
    """Cast a JSON array to an array of variants; null for other types."""
    return as_type(value, "array<variant>")


def is_object(value: Column) -> Column:
    """Check whether a value is a JSON object, without copying its fields."""
    return as_type(value, "struct<>").isNotNull()


def member(value: Column, name: str) -> Column:
    """Return an object's field, or null if it is missing or the value is not an object."""
    return try_variant_get(value, f"$.{name}", "variant")


def json_type(value: Column) -> Column:
    """Return the type name (string, number, boolean, object, array, null); SQL null if missing."""
    type_names = {
        "STR": "string",
        "BIG": "number",
        "DEC": "number",
        "DOU": "number",
        "BOO": "boolean",
        "ARR": "array",
        "VOI": "null",
    }
    type_by_prefix = create_map(
        *(lit(part) for pair in type_names.items() for part in pair)
    )
    scalar_or_array = type_by_prefix[substring(schema_of_variant(value), 1, 3)]
    special_cases = when(is_object(value), "object").when(_is_tagged(value), "number")
    return special_cases.otherwise(scalar_or_array)


def to_path_segment(name: Column) -> Column:
    """Convert a field name to an escaped segment of a JSON Pointer such as ``/Owner/id``."""
    for character, escape in _PATH_ESCAPES:
        name = replace(name, lit(character), lit(escape))
    return concat(lit("/"), name)


def flatten_fields(root: Column) -> Column:
    """Flatten an object into ``(field_path, value)`` structs, with paths relative to ``root``.

    Nested objects are included and traversed recursively; arrays are treated as leaves.
    """

    def get_children(path: Column, parent: Column) -> Column:
        def to_path_entry(field: Column) -> Column:
            field_path = concat(path, to_path_segment(field["key"]))
            return struct(field_path.alias("field_path"), field["value"].alias("value"))

        return transform(map_entries(as_object(parent)), to_path_entry)

    def append_next_level(levels: Column, _: Column) -> Column:
        frontier = element_at(levels, -1)
        objects = F.filter(frontier, lambda field: is_object(field["value"]))
        children = flatten(
            transform(objects, lambda o: get_children(o["field_path"], o["value"]))
        )
        return when(size(frontier) > 0, concat(levels, array(children))).otherwise(
            levels
        )

    # The number of opening braces is an upper bound on the nesting depth.
    max_depth = regexp_count(to_json(root), lit(r"\{"))
    initial = array(get_children(lit(""), root)).cast(
        "array<array<struct<field_path: string, value: variant>>>"
    )
    return flatten(
        aggregate(array_repeat(lit(0), max_depth - 1), initial, append_next_level)
    )


def get_at_path(node: Column, field_path: str) -> Column:
    """Return the value at a path produced by :func:`flatten_fields`, or null if it is missing."""
    subpath = ""
    for name in split_path(field_path):
        if re.fullmatch(r"[\w $-]+", name):
            subpath += f"['{name}']"
        else:
            # Spark's path syntax has no escaping, so use a map lookup for all other names.
            node = as_object(try_variant_get(node, f"${subpath}", "variant"))[name]
            subpath = ""
    return try_variant_get(node, f"${subpath}", "variant")


def split_path(field_path: str) -> list[str]:
    """Split a path from :func:`flatten_fields` into unescaped field names, outermost first."""
    names = field_path.split("/")[1:]
    for character, escape in reversed(_PATH_ESCAPES):
        names = [name.replace(escape, character) for name in names]
    return names


def _is_tagged(value: Column) -> Column:
    return (schema_of_variant(value) == "STRING") & as_type(value, "string").startswith(
        _TAG
    )


def string(value: Column) -> Column:
    """Return the content of a JSON string; null for other types."""
    content = as_type(value, "string")
    return when(
        (schema_of_variant(value) == "STRING") & ~content.startswith(_TAG), content
    )


def with_string_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add a :func:`string` column per named variant, in two steps so each is evaluated once."""

    def extract_string(value: Column) -> Column:
        is_string = ~is_object(value) & (schema_of_variant(value) == "STRING")
        return when(is_string, as_type(value, "string"))

    df = df.withColumns(
        {name: extract_string(value) for name, value in columns.items()}
    )
    return df.withColumns({n: when(~col(n).startswith(_TAG), col(n)) for n in columns})


def text(value: Column) -> Column:
    """Return a string's content or an integer's original text; null for other types."""
    content = replace(as_type(value, "string"), lit(_TAG))
    return when(schema_of_variant(value).isin("STRING", "BIGINT"), content)


def number(value: Column, data_type: str) -> Column:
    """Cast a JSON number to a Spark type; null if the cast fails or the value is not a number."""
    is_numeric = substring(schema_of_variant(value), 1, 3).isin("BIG", "DEC", "DOU")
    numeric_case = when(is_numeric, as_type(value, data_type))
    return numeric_case.when(_is_tagged(value), text(value).try_cast(data_type))


def boolean(value: Column) -> Column:
    """Return a JSON boolean; null for other types, including the strings "true" and "false"."""
    return when(schema_of_variant(value) == "BOOLEAN", as_type(value, "boolean"))


def as_identifier(value: Column) -> Column:
    """Normalize a string or integer to a key by stripping whitespace; null if it is blank."""
    return null_if_empty(strip(text(value)))


def link(value: Column) -> Column:
    """Extract the foreign key from a ``{"id": ..., "name": ...}`` reference."""
    return as_identifier(member(value, "id"))


def is_truthy(value: Column) -> Column:
    """Check that a value is not missing, null, false, zero or an empty string, array or object."""
    return coalesce(
        ~to_canonical_json(value).isin("null", "false", "0", '""', "[]", "{}"),
        lit(False),
    )


def to_canonical_json(value: Column) -> Column:
    """Serialize a variant to canonical JSON, so that equal values produce identical strings.

    Variant serialization sorts fields and normalizes whitespace, escapes and trailing zeros. Any
    numbers written in scientific notation are then expanded to plain decimal notation.
    """

    def normalize_token(token: Column) -> Column:
        expanded = call_function(
            "format_number", token.cast("double") + 0, lit("0." + "#" * 340)
        )
        return when(token.rlike(r"\A-?\d+" + _RENDERED_DOUBLE), expanded).otherwise(
            token
        )

    def expand_exponents(json_str: Column) -> Column:
        tokens = regexp_extract_all(json_str, lit(_JSON_TOKEN), 0)
        normalized = array_join(transform(tokens, normalize_token), "")
        return when(json_str.rlike(_RENDERED_DOUBLE), normalized).otherwise(json_str)

    untagged = regexp_replace(to_json(value), rf'"{_TAG}(?:-(?=0))?([-\d]+)"', "$1")
    return bind(untagged, expand_exponents)


def equal_values(left: Column, right: Column) -> Column:
    """Check whether two variants hold the same JSON value; null if either is missing."""
    return coalesce(
        string(left) == string(right),
        to_canonical_json(left) == to_canonical_json(right),
    )


def equal_payloads(valid_json: Column, other: Column) -> Column:
    """Check whether a payload is semantically equal to a known-valid one. Never returns null.

    Canonical serialization is by far the slowest step, so it only runs for the few pairs whose raw
    JSON differs but whose ``Modified_Time`` strings match.
    """

    def get_modified_time(payload: Column) -> Column:
        return bind(
            parse_fields(payload, ["Modified_Time"]),
            lambda r: string(r["Modified_Time"]),
        )

    return (
        when(other.isNull(), False)
        .when(valid_json == other, True)
        .when(
            ~get_modified_time(valid_json).eqNullSafe(get_modified_time(other)), False
        )
        .otherwise(
            to_canonical_json(parse_variant(valid_json)).eqNullSafe(
                to_canonical_json(parse_variant(other))
            )
        )
    )
