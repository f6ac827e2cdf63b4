import math

import pytest
from pyspark.sql import functions as F

from stayscore.functions.risk import (
    is_above_zero,
    label,
    log_loss,
    logistic,
    prediction,
)
from tests.support.frames import evaluate_expression


def test_positive_label_requires_exact_match(spark):
    outcomes = ["Yes", "No", None, "yes", "Yes ", ""]
    assert evaluate_expression(spark, label("x"), outcomes, "string") == [
        1,
        0,
        0,
        0,
        0,
        0,
    ]


def test_label_supports_numeric_target(spark):
    assert evaluate_expression(spark, label("x", "1"), [1, 0, None], "int") == [1, 0, 0]


def test_probability_at_threshold_predicts_negative_class(spark):
    assert evaluate_expression(
        spark, prediction(F.col("x")), [0.5, 0.5000001], "double"
    ) == [0, 1]


def test_is_above_zero_ignores_floating_point_error(spark):
    log_odds = [0.1 + 0.2 - 0.3, 0.0, 1e-8]
    assert evaluate_expression(
        spark, is_above_zero(F.col("x")), log_odds, "double"
    ) == [False, False, True]


def test_extreme_log_odds_do_not_overflow(spark):
    log_odds = [-1e4, 0.0, 1e4]
    losses = evaluate_expression(
        spark, log_loss(F.col("x"), F.lit(1)), log_odds, "double"
    )
    assert evaluate_expression(spark, logistic(F.col("x")), log_odds, "double") == [
        0,
        0.5,
        1,
    ]
    assert losses == pytest.approx([1e4, math.log(2), 0])
