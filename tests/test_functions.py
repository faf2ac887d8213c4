"""Tests for the shared column expressions, using inputs with known results."""

import contextlib
import itertools
import math

import numpy as np
from pyspark.sql import functions as F

from tablewright.functions import text
from tablewright.functions.kinds import type_code_to_name, infer_type_code
from tablewright.functions.pairs import zip_keep_last, get_last_value
from tablewright.functions.rounding import exact_price, round_money, round_score
from tests.awkward_data import make_df


def evaluate_column_function(spark, column_fn, values, sql_type="string"):
    df = make_df(spark, f"value {sql_type}", [(value,) for value in values])
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def test_infers_value_types(spark):
    values_by_type = {
        "int": ["1", "007", " -3\t", "+4", "9223372036854775807"],
        "float": [
            "1.5",
            "7.",
            ".5",
            "1e3",
            "2E-5",
            "NaN",
            "-inf",
            " Infinity ",
            "1e999",
            "9" * 19,
        ],
        "str": [
            "",
            " ",
            ".",
            "1,2",
            "1d",
            "1f",
            "0x1p3",
            "1_000",
            "٣",
            "1 2",
            "1\x85",
            "e5",
        ],
        None: [None],
    }
    for type_name, values in values_by_type.items():
        actual = evaluate_column_function(
            spark, lambda value: type_code_to_name(infer_type_code(value)), values
        )
        assert actual == [type_name] * len(values)


def test_type_inference_matches_python_on_short_strings(spark):
    def infer_python_type(value):
        for parse in (int, float):
            with contextlib.suppress(ValueError):
                return type(parse(value)).__name__
        return "str"

    tokens = ["", " ", "+", "-", "07", ".", "e", "E", "d", "iNf", "nan"]
    values = sorted(
        {"".join(combination) for combination in itertools.product(tokens, repeat=5)}
    )
    actual = evaluate_column_function(
        spark, lambda value: type_code_to_name(infer_type_code(value)), values
    )
    assert dict(zip(values, actual)) == {
        value: infer_python_type(value) for value in values
    }


def test_to_number_parses_only_finite_decimal_numbers(spark):
    expected = {
        "7": 7.0,
        " 7. ": 7.0,
        "-.5": -0.5,
        "1e3": 1000.0,
        "\v2\f": 2.0,
        "1.7e308": 1.7e308,
    }
    assert evaluate_column_function(spark, text.to_number, expected) == list(
        expected.values()
    )
    invalid = [
        None,
        "",
        "nan",
        "Infinity",
        "1e999",
        "-1e999",
        "6d",
        "85%",
        "0x10",
        "1\x00",
    ]
    assert evaluate_column_function(spark, text.to_number, invalid) == [None] * len(
        invalid
    )


def test_whitespace_is_ascii_only(spark):
    values = [None, "", text.WHITESPACE, "\xa0", "\x1f", " x "]
    assert evaluate_column_function(spark, text.is_blank, values) == [
        True,
        True,
        True,
        False,
        False,
        False,
    ]
    assert evaluate_column_function(spark, text.strip, values) == [
        None,
        "",
        "",
        "\xa0",
        "\x1f",
        "x",
    ]


def test_substring_functions_split_on_first_separator(spark):
    values = ["", "=", "a", "a=", "=b", "a=b=c", "ß€=\U0001f600=ü"]
    expected_parts = [value.partition("=") for value in values]
    before = evaluate_column_function(
        spark, lambda value: text.substring_before(value, "="), values
    )
    after = evaluate_column_function(
        spark, lambda value: text.substring_after(value, "="), values
    )
    assert list(zip(before, after)) == [
        (left, right) for left, _, right in expected_parts
    ]


def test_all_match_validates_every_element_of_long_lists(spark):
    numbers = ";".join(["12"] * 200_000)
    values = [numbers, numbers + ";x", numbers + ";", ""]
    actual = evaluate_column_function(
        spark,
        lambda value: text.all_match(value, ";", text.SMALL_INTEGER_PATTERN),
        values,
    )
    assert actual == [True, False, False, False]


def test_round_score_matches_numpy(spark):
    values = [step / 2000 for step in range(-4000, 4000)]
    for scale in (0, 2):
        rounded = evaluate_column_function(
            spark, lambda value: round_score(value, scale), values, "double"
        )
        assert rounded == np.round(values, scale).tolist()
        assert all(math.copysign(1, value) == 1 for value in rounded if value == 0)


def test_round_money_rounds_half_away_from_zero(spark):
    values = [1.005, 2.675, -0.125, 0.00495]
    rounded = evaluate_column_function(
        spark, lambda value: round_money(exact_price(value), 2), values, "double"
    )
    assert rounded == [1.01, 2.68, -0.13, 0.01]


def test_key_value_functions_match_python_dict_zip(spark):
    key_lists = [
        keys for size in range(1, 5) for keys in itertools.product("ab", repeat=size)
    ]
    rows = [
        (":".join(keys), ":".join("12345"[:size]))
        for keys in key_lists
        for size in (1, 3, 5)
    ]
    keys = F.split("keys", ":")
    values = F.split("values", ":")
    df = make_df(spark, "keys string, values string", rows).select(
        "*",
        F.map_from_entries(zip_keep_last(keys, values)),
        get_last_value(keys, values, "b"),
    )
    for raw_keys, raw_values, actual_map, value_of_b in df.collect():
        expected = dict(zip(raw_keys.split(":"), raw_values.split(":")))
        assert (actual_map, value_of_b) == (expected, expected.get("b"))
