from __future__ import annotations

import json
from collections import Counter

from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import evaluate, make_feed_rows, collect_sorted_rows, write_tables
from tidemark.functions import json_values as J
from tidemark.operators.shapes import distinct_payload_schemas, fields_at_any_depth
from tidemark.operators.staging import create_control_table
from tidemark.plans.projections import retain_payload

# Synthetic payloads: deliberately malformed JSON, or valid JSON that is not an object.
INVALID_PAYLOADS = [
    *(
        None,
        "",
        " ",
        "null",
        "7",
        '"x"',
        '[{"id": 1}]',
        '{"id": 1',
        '{"id": 1,}',
        "{'id': 1}",
    ),
    *('{"id": NaN}', '{"id": 01}', '{"id": 1, "x": "\\q"}', '{"id": "a\tb"}'),
    *('{"id": 1} x', '{"id": 1}{"id": 2}', '{"id": 1},{"id": 2}', '{"id": 1}]}'),
    *(
        '{"id":"a"},null]} junk',
        '{"id":"a"}],"items":[{"id":"b"}',
        "{-0: 1}",
        '{"id": -01}',
    ),
    '{"id":"a"}],"items":[null,{"id":"b"}',
]

FIELD_NAMES = st.text('ab~/.`" :,<é', max_size=3)
JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers(-9, 9)
    | st.sampled_from([0.5, 1e30])
    | FIELD_NAMES,
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(FIELD_NAMES, children, max_size=3),
    max_leaves=8,
)
PAYLOADS = st.lists(
    st.dictionaries(FIELD_NAMES, JSON_VALUES, max_size=3), min_size=10, max_size=20
)


def test_parse_fields_accepts_only_a_single_valid_object(spark):
    payloads = [*INVALID_PAYLOADS, "{}", ' {\n"other": [1] }\n']
    is_parsed = evaluate(
        spark, payloads, lambda col: J.parse_fields(col, ["id"]).isNotNull()
    )
    assert is_parsed == [False] * len(INVALID_PAYLOADS) + [True, True]


def test_text_extracts_only_strings_and_integers(spark):
    cases = {
        '" a "': " a ",
        '"1.5"': "1.5",
        '"\\u00e9"': "é",
        "0": "0",
        "-12": "-12",
        "9999999999999999999": "9999999999999999999",
        "7318020000000003780.0": None,
        "12345678901234567890.0": None,
        '":-0,"': ":-0,",
        **{
            digits: digits
            for digits in ("-0", "1" + "0" * 37, "7" * 39, "-" + "7" * 2000)
        },
        **dict.fromkeys(["1.0", "1.5", "1e2", "true", "null", "[1]", "{}"]),
    }
    actual = evaluate(spark, list(cases), lambda col: J.text(J.parse_variant(col)))
    assert actual == list(cases.values())

    def extract_owner_id(col):
        return J.text(J.member(J.parse_fields(col, ["Owner"])["Owner"], "id"))

    nested_payloads = [
        f'{{"Owner": 1, "Owner": {{"id": {value} }}}}' for value in cases
    ]
    assert evaluate(spark, nested_payloads, extract_owner_id) == actual


def test_keys_are_case_sensitive_and_duplicates_use_last_value(spark):
    payloads = [
        '{"ID":1}',
        '{"id":1,"id":2}',
        '{"id":1,"id":null}',
        '{"id":3,"x":1,"x":2}',
    ]
    ids_from_selected_fields = evaluate(
        spark, payloads, lambda col: J.text(J.parse_fields(col, ["id"])["id"])
    )
    ids_from_all_fields = evaluate(
        spark, payloads, lambda col: J.text(J.parse_top_level_fields(col)["id"])
    )
    assert ids_from_selected_fields == ids_from_all_fields == [None, "2", None, "3"]


def test_payload_equality_ignores_only_serialization_differences(spark):
    equal_pairs = [
        ('{"a": 1, "b": {"c": "é", "d": []}}', '{"b":{"d":[],"c":"\\u00e9"},"a":1}'),
        ('{"a": 100}', '{"a": 100.00}'),
        ('{"a": [100, 0.00001, 0]}', '{"a": [1e2, 1E-5, -0e0]}'),
        ('{"a": 100000000000000000000}', '{"a": 1e20}'),
        ('{"a": 2}', '{"a": 1, "a": 2}'),
        ('{"a": -0}', '{"a": 0}'),
    ]
    unequal_pairs = [
        ('{"a": [1, 2]}', '{"a": [2, 1]}'),
        ('{"a": null}', "{}"),
        ('{"a": 1}', '{"a": "1"}'),
        ('{"a": 1}', '{"a": true}'),
        (f'{{"a": {10**50}}}', f'{{"a": {10**50 + 1}}}'),
        (f'{{"a": {10**50}}}', f'{{"a": "{10**50}"}}'),
        ('{"a": "1.0,"}', '{"a": "1,"}'),
        ('{"a": 7318020000000003780}', '{"a": 7318020000000003781}'),
        ('{"a": 0.12345678901234567891}', '{"a": 0.12345678901234567892}'),
        ('{"Modified_Time": "2024-03-10"}', '{"Modified_Time": "20240310"}'),
        ('{"a": 1}', '{"a": 1} x'),
        ("{}", None),
    ]
    pairs_df = create_control_table(
        spark, equal_pairs + unequal_pairs, "a string, b string"
    )
    matched_df = pairs_df.where(J.equal_payloads(F.col("a"), F.col("b")))
    assert collect_sorted_rows(matched_df) == sorted(equal_pairs)


def test_retained_payloads_are_unchanged_and_share_a_digest_if_equal(spark, tmp_path):
    payloads = ['{"a": 1, "b": null}', '{ "b":null, "a":1.0 }', '{"a": 1}']
    data_dir = write_tables(tmp_path, deal_feed=make_feed_rows([*payloads, "[]", None]))

    rows = retain_payload(spark, data_dir).orderBy("arrival_no").collect()

    assert [(row.payload_json, row.field_count) for row in rows] == list(
        zip(payloads, [2, 2, 1])
    )
    assert rows[0].content_digest == rows[1].content_digest != rows[2].content_digest


@examples(max_examples=5, deadline=None, derandomize=True)
@given(elements=st.lists(JSON_VALUES, min_size=10, max_size=20))
def test_array_elements_are_extracted_regardless_of_whitespace(spark, elements):
    edge_cases = [
        "1.5",
        "-0",
        ",",
        "]",
        '":',
        "\\",
        ["a", ["1e3"]],
        {"1.5": "2.5", "b": ["c"]},
    ]
    elements = [*edge_cases, *elements, 10**40, "last"]
    document = {"before": ["x", 0.5], "data": elements, "after": "y"}
    format_options = [
        {"separators": (",", ":")},
        {"separators": (" , ", " : ")},
        {"indent": 2},
    ]
    bodies = [json.dumps(document, **options) for options in format_options]
    expected = [
        json.dumps(element, separators=(",", ":"), ensure_ascii=False)
        for element in elements
    ]
    assert (
        evaluate(spark, bodies, lambda body: J.extract_array_elements(body, "data"))
        == [expected] * 3
    )


def walk_fields(obj: dict, path: tuple = ()):
    json_types = {
        str: "string",
        bool: "boolean",
        list: "array",
        dict: "object",
        type(None): "null",
    }
    for name, value in obj.items():
        yield (*path, name), json_types.get(type(value), "number")
        if isinstance(value, dict):
            yield from walk_fields(value, (*path, name))


@examples(max_examples=5, deadline=None, derandomize=True)
@given(payloads=PAYLOADS)
def test_fields_from_payload_schemas_match_recursive_traversal(spark, payloads):
    edge_cases = [
        {"a": 1, "b": 1},
        {"a: BIGINT, b": 1},
        {"a": {"b": {"c": {"d": {"e": {}}}}}},
    ]
    payloads = [*payloads, *edge_cases]
    payloads_df = create_control_table(
        spark, [(json.dumps(p),) for p in payloads], "payload_json string"
    )

    field_counts = Counter()
    for field in (
        fields_at_any_depth(distinct_payload_schemas(payloads_df), "rows")
        .drop("value")
        .collect()
    ):
        field_counts[
            tuple(J.split_path(field.field_path)), field.json_type
        ] += field.rows

    assert field_counts == Counter(
        field for payload in payloads for field in walk_fields(payload)
    )
