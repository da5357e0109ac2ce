"""Tests for column expressions against hand-computed cases and Python and NumPy equivalents."""

import sys
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from storepulse.functions.json_fields import (
    float_field,
    integer_field,
    text_field,
    time_field,
)
from storepulse.functions.numbers import round_half_even
from storepulse.functions.text import WHITESPACE, strip, word_bigrams, words
from storepulse.functions.times import (
    days_between,
    parse_time,
    standardize_time_text,
    time_text,
)
from storepulse.operators.raw_lines import records
from tests.support import frame, make_raw_lines, collect_sorted_rows, session_settings

# (JSON value, expected integer, expected double)
NUMBER_CASES = [
    ("null", None, None),
    ("true", 1, 1.0),
    ("false", 0, 0.0),
    ('"true"', None, None),
    ("4.7", 4, 4.7),
    ("-4.7", -4, -4.7),
    ("1E2", 100, 100.0),
    ('"4.7"', None, 4.7),
    ('"10,000,000,000+"', 10**10, 1e10),
    ('"4,5"', 45, 45.0),
    ('"\\u00a0-3 "', -3, -3.0),
    ('"1e+3"', None, 1000.0),
    ('".99"', None, 0.99),
    ('"+"', None, None),
    ('"$1.99"', None, None),
    ('"1d"', None, None),
    ('"nan"', None, None),
    ('"Infinity"', None, None),
    ('"\\u0663"', None, None),
    ("9223372036854775807", 2**63 - 1, 2.0**63),
    ("9223372036854775808", None, 2.0**63),
    ("9.223372036854775808e18", None, 2.0**63),
    ("1e400", None, None),
    ("[1]", None, None),
    ('{"value": 1}', None, None),
]

TIMESTAMP_CASES = [
    ('"2024-01-05T10:20:30"', "2024-01-05 10:20:30"),
    ('"2024-01-05T23:20:30.999+02:00"', "2024-01-05 23:20:30"),
    ('"2024-01-05T10:20+02:00"', "2024-01-05 10:20:00"),
    ('"2024-01-05 10Z"', "2024-01-05 10:00:00"),
    ('"2024-01-05T10:20:30,5-0500"', "2024-01-05 10:20:30"),
    ('"2024-01-05"', "2024-01-05 00:00:00"),
    ('"2024-03-10T02:30:00"', "2024-03-10 02:30:00"),
    ('"0001-01-01"', "0001-01-01 00:00:00"),
    ('"2024-01-05Z"', "2024-01-05Z"),
    ('"2024-01-05T10:20.5"', "2024-01-05T10:20.5"),
    ('"2024-01-05T24:00"', "2024-01-05T24:00"),
    ('" 2024-01-05"', " 2024-01-05"),
    ('"2024-02-30"', "2024-02-30"),
    ('"2024"', "2024"),
    ('"0"', "0"),
    ('"[]"', "[]"),
    ("1704450030", "1704450030"),
    ("true", "true"),
    *(
        (empty, None)
        for empty in ('""', "0", "0.0", "-0e0", "false", "null", "[]", "{ }")
    ),
]


def read_values(spark, field_reader, values):
    lines = make_raw_lines(spark, (f'{{"key": {value}}}' for value in values))
    return [
        value
        for _, value in collect_sorted_rows(
            records(lines).select("seq", field_reader("key"))
        )
    ]


def evaluate(spark, expression, data_type, values):
    df = frame(spark, f"place int, value {data_type}", enumerate(values))
    return [
        value
        for _, value in collect_sorted_rows(
            df.select("place", expression(F.col("value")))
        )
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_numeric_fields_are_coerced_by_json_type(spark, ansi):
    values, expected_integers, expected_doubles = zip(*NUMBER_CASES, strict=True)
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert read_values(spark, integer_field, values) == list(expected_integers)
        assert read_values(spark, float_field, values) == list(expected_doubles)


def test_timestamp_normalization_preserves_wall_clock_time(spark):
    values, expected = zip(*TIMESTAMP_CASES, strict=True)
    assert read_values(spark, time_field, values) == list(expected)
    assert evaluate(spark, standardize_time_text, "string", expected) == list(expected)


def test_text_field_serializes_non_string_values_as_json(spark):
    values = [
        '" a\\u00e9\\n"',
        '"null"',
        "null",
        "12",
        "5.0",
        "true",
        '{"b": 1, "a": [2]}',
    ]
    assert read_values(spark, text_field, values) == [
        " aé\n",
        "null",
        None,
        "12",
        "5.0",
        "true",
        '{"b":1,"a":[2]}',
    ]


def test_strip_matches_python(spark):
    assert set(WHITESPACE) == {
        chr(code) for code in range(sys.maxunicode + 1) if chr(code).isspace()
    }
    padding_chars = [*WHITESPACE, "", "\u200b", "é", "\U0001f44d", "\x7f", "\x00"]
    texts = [
        left + body + right
        for left in padding_chars
        for right in padding_chars
        for body in ("", "a b")
    ]
    assert evaluate(spark, strip, "string", texts) == [text.strip() for text in texts]


@pytest.mark.parametrize("places", [1, 2, 4])
def test_round_half_even_matches_numpy(spark, places):
    values = [i / 1000 for i in range(5000)] + [129 / 32, -0.575]
    rounded = evaluate(
        spark, lambda value: round_half_even(value, places), "double", values
    )
    assert rounded == np.round(values, places).tolist()


def test_parse_time_accepts_only_valid_timestamps_in_standard_format(spark):
    invalid = [
        "2024-02-30 00:00:00",
        "2024-01-01T00:00:00",
        "2024-01-01 00:00:00\n",
        "0000-01-01 00:00:00",
        "2024",
        None,
    ]
    assert evaluate(spark, parse_time, "string", invalid) == [None] * len(invalid)
    assert evaluate(spark, parse_time, "string", ["2024-03-10 02:30:00"]) == [
        datetime(2024, 3, 10, 2, 30)
    ]


def test_dst_does_not_affect_timestamps_or_durations(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 0, 999_999)
    assert evaluate(spark, time_text, "timestamp_ntz", [dst_gap_time]) == [
        "2024-03-10 02:30:00"
    ]
    start = F.lit("2024-03-09 03:00:00").cast("timestamp_ntz")
    end_times = [dst_gap_time, datetime(2024, 3, 10, 3)]
    assert evaluate(
        spark, lambda end: days_between(start, end), "timestamp_ntz", end_times
    ) == [0, 1]


def test_bigrams_span_punctuation(spark):
    bigrams = evaluate(
        spark,
        lambda text: word_bigrams(words(text)),
        "string",
        ["Très 2 BON. Oui", "one", "", None],
    )
    assert bigrams == [["très bon", "bon oui"], [], [], []]
