from fractions import Fraction

import pytest

from stayscore.execution import create_local_dataframe
from stayscore.functions.metrics import metric, metric_interval, format_metric


def make_confusion_counts(spark, *rows):
    return create_local_dataframe(
        spark, rows, "tp bigint, fp bigint, fn bigint, tn bigint"
    )


def test_metrics_use_positive_class_and_are_zero_if_undefined(spark):
    counts = make_confusion_counts(spark, (3, 1, 2, 4), (0, 0, 0, 2), (0, 0, 0, 0))
    actual = counts.select(
        *map(metric, ["accuracy", "precision", "recall", "f1"])
    ).collect()
    assert actual == [(0.7, 0.75, 0.6, 6 / 9), (1, 0, 0, 0), (0, 0, 0, 0)]


@pytest.mark.parametrize("percent", [True, False])
def test_format_metric_rounds_exact_ratio_half_to_even(spark, percent):
    cases = [
        (tp, total)
        for total in (3, 8, 32, 200, 20_000)
        for tp in range(min(total, 40) + 1)
    ]
    counts = make_confusion_counts(
        spark, *[(tp, total - tp, 0, 0) for tp, total in cases]
    )
    scale, suffix = (100, "%") if percent else (1, "")
    expected = [
        f"{float(round(Fraction(*case) * scale, 2)):.2f}{suffix}" for case in cases
    ]
    actual = counts.select(format_metric("precision", percent=percent)).collect()
    assert [row[0] for row in actual] == expected


def test_intervals_match_published_values(spark):
    # Examples from Newcombe (1998), "Two-sided confidence intervals for the single proportion".
    counts = make_confusion_counts(spark, (81, 182, 0, 0), (0, 20, 0, 0), (1, 28, 0, 0))
    expected = [(0.2553, 0.3662), (0.0, 0.1611), (0.0061, 0.1718)]
    actual = counts.select(*metric_interval("precision", 0.95)).collect()
    assert [tuple(row) for row in actual] == [
        pytest.approx(row, abs=5e-5) for row in expected
    ]
