"""Tests for strict numeric parsing and for round-tripping literals through SQL."""

from math import inf, nan

from pyspark.sql import functions as F

from millrace.functions.columns import (
    column,
    constant,
    to_sql_double_literal,
    to_sql_string_literal,
)
from millrace.functions.numbers import finite, nan_to_null, parse_as, integer_divide
from tests.support import assert_rows

# Each case is (input string, expected int, expected bigint, expected double).
PARSE_CASES = [
    (" 3 ", 3, 3, 3.0),
    ("+007", 7, 7, 7.0),
    ("-2147483648", -(2**31), -(2**31), -(2.0**31)),
    ("2147483648", None, 2**31, 2.0**31),
    ("9223372036854775808", None, None, 2.0**63),
    (".512", None, None, 0.512),
    ("5.", None, None, 5.0),
    ("1.200e+01", None, None, 12.0),
]
INVALID_NUMBERS = [
    None,
    "",
    " ",
    ".",
    "NA",
    "NaN",
    "inf",
    "1e999",
    "12d",
    "1f",
    "0x1p3",
    "41%",
]
INVALID_NUMBERS += ["1,204", "1 2", "\t1", "1\n", "٣", "1e", "--1"]


def test_parse_as_accepts_only_plain_finite_numbers(frame):
    expected = PARSE_CASES + [(text, None, None, None) for text in INVALID_NUMBERS]
    df = frame("text string", [row[:1] for row in expected])
    parsed_cols = (
        parse_as("text", data_type) for data_type in ("int", "bigint", "double")
    )
    assert_rows(df.select("text", *parsed_cols), expected)


def test_parse_as_avoids_catastrophic_backtracking_on_long_input(frame):
    df = frame("text string", [("1" * 200_000 + "x",)])
    assert_rows(df.select(parse_as("text", "double")), [(None,)])


def test_finite_and_nan_to_null(frame):
    df = frame("x double", [(1.5,), (nan,), (-inf,), (None,)])
    result = df.select(finite("x"), nan_to_null("x"))
    assert_rows(result, [(1.5, 1.5), (None, None), (None, -inf), (None, None)])


def test_integer_divide_is_exact_beyond_double_precision(frame):
    assert_rows(
        frame("x bigint", [(2**62 + 3,)]).select(integer_divide(F.col("x"), 2)),
        [(2**61 + 1,)],
    )


def test_column_names_and_literals_support_special_characters(frame):
    name, text = "a.b `c`", "it's a \\ ${user.name}"
    result = (
        frame("x int", [(1,)])
        .toDF(name)
        .select(
            column(name),
            F.expr(to_sql_string_literal(text)),
            F.expr(to_sql_double_literal(0.1 + 0.2)),
            constant({text: [1, 2]}, "map<string,array<int>>"),
        )
    )
    assert tuple(result.first()) == (1, text, 0.1 + 0.2, {text: [1, 2]})
