import numpy as np
import pytest
from pyspark.sql import functions as F

from stayscore.execution import create_local_dataframe
from stayscore.models import grouped
from stayscore.plans.evaluation import recalibrate_models
from stayscore.plans.modelling import market_models
from tests.support import exact_fits


def fit_ridge(labels, *features):
    """Fit L2-regularised logistic regression on one group and return its intercept, weights and objective."""
    x = np.column_stack([np.ones(len(labels)), *features]).astype(float)
    y = np.asarray(labels)
    weights = exact_fits.minimise(x, y, l2=np.array([0] + [1] * len(features)) / len(y))
    loss = np.sum(np.logaddexp(0, x @ weights) - y * (x @ weights))
    return [*weights, loss + (weights[1:] ** 2).sum() / 2]


def assert_close(actual_df, expected):
    by_group = {group: values for group, *values in actual_df.collect()}
    assert by_group.keys() == expected.keys()
    for group, values in by_group.items():
        assert values == pytest.approx(expected[group], rel=1e-6, abs=1e-8)


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir", "empty_dir"])
def test_market_models_match_independent_fits(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    customers_pdf = exact_fits.prepare_labelled_records(
        exact_fits.read(data_dir, "subscribers")
    )
    expected = {}
    for market_id, group_pdf in customers_pdf.dropna(
        subset=["tenure", "monthly_charges"]
    ).groupby("market_id"):
        if group_pdf.label.nunique() == 2:
            features = (
                group_pdf.contract == "Month-to-month",
                group_pdf.tenure,
                group_pdf.monthly_charges,
            )
            expected[market_id] = [
                len(group_pdf),
                *fit_ridge(group_pdf.label, *features),
            ]
    assert_close(market_models(spark, data_dir), expected)


def test_recalibration_matches_independent_fits(spark, odd_dir):
    scores_pdf = exact_fits.read(odd_dir, "score_log").drop_duplicates("score_id")
    expected = {}
    for model_id, group_pdf in scores_pdf[scores_pdf.probability.between(0, 1)].groupby(
        "model_id"
    ):
        labels = (group_pdf.churn == "Yes").astype(int)
        p = group_pdf.probability.clip(1e-6, 1 - 1e-6)
        if labels.nunique() == 2:
            expected[model_id] = [
                len(group_pdf),
                *fit_ridge(labels, np.log(p / (1 - p)))[:2],
            ]
    assert_close(recalibrate_models(spark, odd_dir), expected)


def test_fits_multiple_batches_and_nearly_separable_groups(spark, monkeypatch):
    monkeypatch.setattr(grouped, "GROUPS_PER_TURN", 2)
    groups = {
        "separable": ([0, 0, 1], [1.0, 2.0, 30.0]),
        "constant": ([0, 1, 1], [5.0, 5.0, 5.0]),
        "rare leaver": ([1] + [0] * 60, [9.0] + [0.0] * 59 + [8.0]),
    }
    rows = [(name, *row) for name, columns in groups.items() for row in zip(*columns)]
    df = create_local_dataframe(spark, rows, "name string, label int, x double")
    fitted_df = grouped.fit_per_group(df, "name", {"weight": F.col("x")})
    assert_close(
        fitted_df.drop("rows"),
        {name: fit_ridge(*columns) for name, columns in groups.items()},
    )
