"""Tests for strict JSON line parsing. The malformed lines are synthetic."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from storepulse.functions.json_fields import integer_field, text_field
from storepulse.operators.raw_lines import (
    record_summary_columns,
    records,
    select_records_and_rejects,
)
from tests.support import SPARK_EXAMPLES, make_raw_lines, collect_sorted_rows

MALFORMED_LINES = [
    *(
        '{"a": 1}{"a": 2}',
        '{"a": 1} x',
        '{"a": 1},',
        '{"a": 1}]',
        '{"a": 1},0]',
        '{"a": 1},{}',
        '{"a": [1',
        "1 2",
    ),
    *(
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": -Infinity}',
        '{"a": 01}',
        '{"a": 1,}',
        "{a: 1}",
        '{"a": "tab\there"}',
    ),
    *(
        '{"a": "\\x"}',
        '{"a": 1} // note',
        '{"a": .5}',
        '{"a": +1}',
        '{"a": 1.}',
        "\ufeff{}",
        "nul",
        ",",
    ),
]

texts = st.text(st.characters(exclude_categories=["Cs"]), max_size=4)
values = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | texts,
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(st.just("appId") | texts, inner, max_size=3),
    max_leaves=6,
)


@st.composite
def nearly_json(draw):
    line = json.dumps(draw(values), ensure_ascii=False)
    offset = draw(st.integers(0, len(line)))
    return (
        line[:offset]
        + draw(st.sampled_from(["", "", *'{}[],:" 0\x1f']))
        + line[offset + draw(st.integers(0, 1)) :]
    )


def parse_with_python(line):
    def reject_constant(constant):
        raise ValueError(constant)

    if not line.strip():
        return "blank", None, None
    try:
        value = json.loads(line.strip(), parse_constant=reject_constant)
    except ValueError:
        return "malformed", None, None
    if not isinstance(value, dict):
        return "not_object", None, None
    return (
        "record",
        len(value),
        value["appId"] if isinstance(value.get("appId"), str) else None,
    )


def parse_with_spark(spark, lines):
    summary_df = select_records_and_rejects(
        make_raw_lines(spark, lines), record_summary_columns()
    )
    return [
        row[1:]
        for row in collect_sorted_rows(
            summary_df, "seq", "status", "key_count", "appId"
        )
    ]


def test_invalid_json_lines_are_classified_as_malformed(spark):
    assert parse_with_spark(spark, MALFORMED_LINES) == [
        ("malformed", None, None)
    ] * len(MALFORMED_LINES)


@settings(SPARK_EXAMPLES, max_examples=15)
@given(lines=st.lists(nearly_json(), min_size=20, max_size=40))
def test_line_parsing_matches_python_json(spark, lines):
    assert parse_with_spark(spark, lines) == [parse_with_python(line) for line in lines]


def test_duplicate_key_keeps_last_value(spark):
    lines = [
        '{"appId": "a", "n": {"x": 1, "x": 2}, "appId": "b"}',
        '{"appId": "a", "app\\u0049d": null}',
    ]
    assert parse_with_spark(spark, lines) == [("record", 2, "b"), ("record", 1, None)]
    parsed = records(
        make_raw_lines(spark, ['{"n": "first", "n": 7}', '{"n": 1, "n": 2}'])
    )
    assert collect_sorted_rows(parsed.select(integer_field("n"), text_field("n"))) == [
        (2, "2"),
        (7, "7"),
    ]
