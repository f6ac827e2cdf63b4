"""Tests against hand-calculated results, to catch bugs shared by a job and its reference SQL."""

from datetime import date
from math import log

import pytest
from pytest import approx

from stayscore.plans import evaluation, exploration
from tests.support.frames import sorted_rows
from tests.support.tables import customer, score, write_tables


@pytest.fixture(scope="module")
def five_scores(tmp_path_factory):
    """Write a score log with five valid scores, plus duplicate and invalid rows.

    By descending probability: one positive, a tied negative and positive, and two negatives.
    """
    valid = [
        score(1, 0.9, "Yes"),
        score(2, 0.57, "No"),
        score(3, 0.57, "Yes"),
        score(4, 0.3, "yes"),
        score(5, 0.0, None),
    ]
    ignored = [
        valid[0],
        score(6, None, "Yes"),
        score(7, 1.2, "Yes"),
        score(8, float("nan")),
    ]
    return write_tables(tmp_path_factory.mktemp("five"), score_log=valid + ignored)


def test_lift_by_decile(spark, five_scores):
    assert sorted_rows(evaluation.lift_by_decile(spark, five_scores)) == [
        (1, 1, 1, 1, 2.5, 0.5),
        (1, 3, 1, 0, 0.0, 0.5),
        (1, 5, 1, 1, 2.5, 1.0),
        (1, 7, 1, 0, 0.0, 1.0),
        (1, 9, 1, 0, 0.0, 1.0),
    ]


def test_threshold_sweep(spark, five_scores):
    rows = (
        evaluation.threshold_sweep(spark, five_scores)
        .orderBy("threshold_pct")
        .collect()
    )
    tp_fp_counts = [(rows[percent].tp, rows[percent].fp) for percent in range(101)]
    assert tp_fp_counts == [(2, 2)] * 30 + [(2, 1)] * 27 + [(1, 0)] * 33 + [(0, 0)] * 11
    assert (rows[50].precision, rows[50].recall, rows[50].f1) == approx((2 / 3, 1, 0.8))
    assert (rows[90].precision, rows[90].fn, rows[90].tn) == (0, 2, 3)


def test_best_f1_threshold(spark, five_scores):
    assert evaluation.best_f1_threshold(spark, five_scores).collect() == [
        (1, 0.57, 2, 1, 0, 0.8)
    ]


def test_ranking_quality(spark, five_scores):
    (row,) = evaluation.ranking_quality(spark, five_scores).collect()
    assert tuple(row) == approx((1, 2, 3, 5.5 / 6, (1 + 2 / 3) / 2))


def test_roc_points(spark, five_scores):
    assert sorted_rows(
        evaluation.roc_points(spark, five_scores), "cutoff", "tpr", "fpr"
    ) == [
        (0.0, 1.0, 1.0),
        (0.3, 1.0, 2 / 3),
        (0.57, 1.0, 1 / 3),
        (0.9, 0.5, 0.0),
    ]


def test_confusion_matrix(spark, five_scores):
    assert sorted_rows(
        evaluation.confusion_matrix(spark, five_scores).drop("model_id")
    ) == [
        (0, 0, 2, 2 / 3),
        (0, 1, 1, 1 / 3),
        (1, 0, 0, 0.0),
        (1, 1, 2, 1.0),
    ]


def test_calibration_bins(spark, five_scores):
    bins = {
        row[1]: row[2:]
        for row in evaluation.calibration_bins(spark, five_scores).collect()
    }
    assert sorted(bins) == [0, 3, 5, 9]
    assert bins[5] == approx((2, 0.57, 0.5, (0.57**2 + 0.43**2) / 2))


def test_compare_models_pairwise(spark, tmp_path):
    log_rows = [
        score(1, 0.1, "Yes", customer_id=1, model_id=1, hours=1),
        score(2, 0.9, "Yes", customer_id=1, model_id=1, hours=2),
        score(3, 0.5, "Yes", customer_id=1, model_id=2),
        score(4, 0.8, "No", customer_id=2, model_id=1),
        score(5, 0.7, "Yes", customer_id=2, model_id=2),
        score(6, 0.9, "Yes", customer_id=3, model_id=3),
        score(7, 0.9, "Yes", customer_id=None, model_id=1),
        score(8, 0.1, "Yes", customer_id=None, model_id=2),
    ]
    pairs = evaluation.compare_models_pairwise(
        spark, write_tables(tmp_path, score_log=log_rows)
    )
    assert pairs.collect() == [(1, 2, 2, 1, 1, 1)]


def test_retention_curves(spark, tmp_path):
    observations = [(1, "Yes"), (2, "No"), (3, "Yes"), (3, "No")]
    rows = [
        customer(n, tenure=tenure, churn=churn)
        for n, (tenure, churn) in enumerate(observations)
    ]
    curve = exploration.retention_curves(
        spark, write_tables(tmp_path, subscribers=rows)
    )
    expected = [(1, 4, 3 / 4), (2, 3, 3 / 4), (3, 2, 3 / 8)]
    assert sorted_rows(curve, "tenure_month", "at_risk", "retained") == expected


def test_category_information_value(spark, tmp_path):
    rows = [customer(1, contract="a", churn="Yes"), customer(2, contract=None)]
    result_df = exploration.category_information_value(
        spark, write_tables(tmp_path, subscribers=rows)
    )
    actual = {row.feature: row[1:] for row in result_df.collect()}
    # With additive smoothing of 0.5, each category holds 3/4 of one class and 1/4 of the other.
    assert actual["contract"] == approx((2, 2 * (3 / 4 - 1 / 4) * log(3)))
    assert actual["gender"] == approx((1, 0))


def test_score_drift_by_month(spark, tmp_path):
    rows = [
        score(1, 0.05),
        score(2, 0.09, hours=24 * 31),
        score(3, 1.0, hours=24 * 100),
    ]
    drift = evaluation.score_drift_by_month(
        spark, write_tables(tmp_path, score_log=rows)
    )
    # With one score and ten bins smoothed by 0.5, the occupied bin holds 1/4 and each empty bin 1/12.
    assert sorted_rows(drift) == [
        (1, date(2025, 1, 1), 1, None),
        (1, date(2025, 2, 1), 1, approx(0)),
        (1, date(2025, 4, 1), 1, approx(2 * (1 / 4 - 1 / 12) * log(3))),
    ]
