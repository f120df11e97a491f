"""Tests for column expressions, covering edge cases that Spark's built-in functions would mishandle."""

from __future__ import annotations

import math
import re
from datetime import UTC, datetime

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.types import BooleanType, LongType

from laurelbeat.functions import numbers, parsing, text

NAMES = [
    *(f"{space}A{space}{space}b{space}" for space in text.WHITESPACE),
    *(
        "",
        "İpek",
        "ΟΔΥΣΣΕΑΣ Σ",
        "- a",
        "a -",
        'O\'Neil-Ray "x"',
        "zero​width",
        "﻿mark",
        "𝒜 ;b",
        ";x",
    ),
]


@pytest.fixture
def apply(spark):
    def evaluate(function, values):
        df = spark.createDataFrame(pa.table({"value": list(values)}))
        return [row[0] for row in df.select(function(col("value"))).collect()]

    return evaluate


def test_whitespace_constant_covers_all_unicode_whitespace():
    assert set(text.WHITESPACE) == set(filter(str.isspace, map(chr, range(0x110000))))


def test_normalize_key_collapses_only_whitespace(apply):
    all_chars = "".join(
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    )
    key = apply(text.normalize_key, [".".join(all_chars)])[0]
    assert key.count(" ") == len(text.WHITESPACE)


def test_key_normalization_matches_python_string_semantics(apply):
    assert apply(text.normalize_key, NAMES) == [
        " ".join(name.lower().split()) for name in NAMES
    ]
    assert apply(text.primary_name, NAMES) == [
        name.partition(";")[0].strip() for name in NAMES
    ]
    unpunctuated = [
        name.strip().lower().translate(dict.fromkeys(b"'\"-")) for name in NAMES
    ]
    assert apply(text.loose_key, NAMES) == [
        " ".join(re.split(r"\s+", name)) for name in unpunctuated
    ]


@pytest.mark.parametrize(
    "function", [text.normalize_key, text.loose_key, text.primary_name]
)
def test_null_name_becomes_empty_string(apply, function):
    assert apply(function, [None, "a"]) == ["", "a"]


def test_accents_are_stripped_from_latin_letters_only(apply):
    assert apply(text.without_accents, ["zévö ñ", "йод"]) == ["zevo n", "йод"]


def test_parse_integer_truncates_without_rounding(apply):
    expected = {
        "2019": 2019,
        " +2019.7 ": 2019,
        "-7.9": -7,
        "-.5": 0,
        "5.": 5,
        "2017.99999999999999999999999": 2017,
        "2.5e2": 250,
        "1e-999999999": 0,
        "2147483647.9": 2147483647,
        "-2147483648.9": -2147483648,
        **dict.fromkeys(["2147483648", "3e9", "1e999999999"]),
        **dict.fromkeys(
            ["tbd", "NaN", "1d", "0x10", "1 2", "١٢", "12\n", "", ".", None]
        ),
    }
    assert apply(parsing.parse_integer, expected) == list(expected.values())


def test_parse_integer_preserves_long_precision(apply):
    values = [
        "9007199254740993",
        "9007199254740993.5",
        "9.007199254740993e15",
        "9223372036854775808",
    ]
    assert apply(lambda value: parsing.parse_integer(value, LongType()), values) == [
        2**53 + 1
    ] * 3 + [None]


def test_parse_double_accepts_only_plain_finite_numbers(apply):
    invalid_cases = dict.fromkeys(["1e999", "inf", "Infinity", "NaN", "1f", "3:41"])
    expected = {"4e-06": 4e-06, " .5 ": 0.5, "-3": -3.0, **invalid_cases}
    assert apply(parsing.parse_double, expected) == list(expected.values())


def test_parse_flag_is_strict(apply):
    assert apply(parsing.parse_flag, ["True", "False", "yes", "TRUE", "1", None]) == [
        True,
        False,
        *[None] * 4,
    ]
    assert apply(lambda value: parsing.parse_flag(value, LongType()), [1, 0, 2]) == [
        True,
        False,
        None,
    ]
    assert apply(
        lambda value: parsing.parse_flag(value, BooleanType()), [True, False, None]
    ) == [True, False, None]


def test_value_type_inference(apply):
    expected = {
        "N/A": "missing",
        " N/A": "text",
        " -12 ": "integer",
        "9223372036854775808": "decimal",
        "1e999": "decimal",
        "tRUE": "boolean",
        " true": "text",
    }
    assert apply(parsing.value_kind, expected) == list(expected.values())


def test_rounds_half_away_from_zero(apply):
    assert apply(
        lambda numerator: numbers.rounded_ratio(numerator, lit(200), 2), [201, -201, 1]
    ) == [1.01, -1.01, 0.01]
    just_below_half = 1005 * 10**12 - 1
    assert apply(
        lambda numerator: numbers.rounded_ratio(numerator, lit(10**15), 2),
        [just_below_half],
    ) == [1.0]
    assert apply(
        lambda value: numbers.round_measure(value, 3), [0.12349999999999, -0.0005]
    ) == [0.124, -0.001]


def test_finite_replaces_nan_and_infinity_with_null(apply):
    assert apply(numbers.finite, [1.5, math.nan, math.inf, -math.inf, None]) == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_utc_day_number_handles_pre_epoch_timestamps(apply):
    timestamps = [
        datetime(1970, 1, 1, 23, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, tzinfo=UTC),
    ]
    assert apply(numbers.utc_day_number, timestamps) == [0, -1]
