import math

from pyspark.sql import functions as F

from stayscore.functions.numbers import (
    clip,
    finite_or_null,
    parse_decimal,
    parse_integer,
    safe_divide,
)
from tests.support.frames import evaluate_expression


def test_parse_decimal_accepts_sign_point_exponent_and_surrounding_spaces(spark):
    texts = [
        "29.85",
        " 12.5 ",
        "+3",
        ".5",
        "7.",
        "1.2E+03",
        "-4e-1",
        "0007",
        "1e-999",
        "1e308",
    ]
    assert evaluate_expression(
        spark, parse_decimal(F.col("x")), texts, "string"
    ) == list(map(float, texts))


def test_parse_decimal_returns_null_for_invalid_input(spark):
    blanks = [None, "", " ", "\t1", "1\n", "1.5\n", "1\N{NO-BREAK SPACE}"]
    accepted_by_cast = ["NaN", "inf", "-Infinity", "1d", "1.5f", "0x1p3"]
    overflowing = ["1e999", "9" * 400 + ".0"]
    malformed = ["1,204.50", "$5", ".", "+", "e5", "1e", "1 2", "--1", "١٢"]
    texts = blanks + accepted_by_cast + overflowing + malformed
    assert evaluate_expression(spark, parse_decimal(F.col("x")), texts, "string") == [
        None
    ] * len(texts)


def test_parse_integer_returns_null_for_out_of_range_or_malformed_input(spark):
    texts = ["+7", "-2147483648", "2147483648", "9223372036854775808", " 1", "1.0", ""]
    as_int = evaluate_expression(
        spark, parse_integer(F.col("x"), "int"), texts, "string"
    )
    as_bigint = evaluate_expression(spark, parse_integer(F.col("x")), texts, "string")
    assert as_int == [7, -(2**31), None, None, None, None, None]
    assert as_bigint == [7, -(2**31), 2**31, None, None, None, None]


def test_non_finite_values_become_null(spark):
    numbers = [1.5, -1e308, None, math.nan, math.inf, -math.inf]
    actual = evaluate_expression(spark, finite_or_null(F.col("x")), numbers, "double")
    assert actual == [1.5, -1e308, None, None, None, None]


def test_clip_returns_null_for_null_and_nan(spark):
    numbers = [0.0, 5.0, math.inf, -math.inf, math.nan, None]
    clipped = evaluate_expression(spark, clip(F.col("x"), 1.0, 9.0), numbers, "double")
    assert clipped == [1, 5, 9, 1, None, None]
    assert evaluate_expression(spark, clip(F.col("x"), 1.0), [0.0, 99.0], "double") == [
        1,
        99,
    ]


def test_safe_divide_returns_zero_for_zero_or_null_denominator(spark):
    assert evaluate_expression(
        spark, safe_divide(F.lit(1), F.col("x")), [4, 0, None], "int"
    ) == [0.25, 0, 0]
