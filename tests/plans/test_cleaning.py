from statistics import NormalDist

import numpy as np
import pytest

from stayscore.columns import NUMERIC_COLUMNS
from stayscore.plans import cleaning
from tests.support import exact_fits
from tests.support.frames import as_dict, sorted_rows
from tests.support.tables import customer, write_tables


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_approx_fill_values_are_training_values_near_median(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    training = exact_fits.prepare_labelled_records(
        exact_fits.read(data_dir, "subscribers")
    ).query("is_training")
    rows = cleaning.approx_median_fill(spark, data_dir).collect()
    assert [row.feature for row in rows] == list(NUMERIC_COLUMNS)
    for feature, n_non_null, n_missing, fill_value in rows:
        values = training[feature].dropna().to_numpy()
        assert (n_non_null, n_missing) == (len(values), len(training) - len(values))
        assert fill_value in values
        assert (values < fill_value).sum() <= 0.501 * n_non_null and (
            values <= fill_value
        ).sum() >= 0.499 * n_non_null


def test_fill_values_are_null_for_empty_input(spark, empty_dir):
    rows = sorted_rows(cleaning.approx_median_fill(spark, empty_dir))
    assert rows == [(feature, 0, 0, None) for feature in sorted(NUMERIC_COLUMNS)]


def test_noise_is_gaussian_and_independent_of_input(spark, medium_dir):
    actual = (
        cleaning.perturb_total_charges(spark, medium_dir)
        .toPandas()
        .sort_values("noise")
    )
    n_non_null = exact_fits.prepare_labelled_records(
        exact_fits.read(medium_dir, "subscribers")
    ).total_charges.count()
    cdf_values = actual.noise.map(NormalDist(0, 200).cdf)
    assert len(actual) == n_non_null
    assert np.abs(cdf_values - np.arange(n_non_null) / n_non_null).max() < 2 / np.sqrt(
        n_non_null
    )
    for column in ("total_charges", "customer_id"):
        assert abs(actual.noise.corr(actual[column])) < 4 / np.sqrt(n_non_null)
    assert (
        actual.perturbed == (actual.total_charges + actual.noise).clip(lower=18.8)
    ).all()


def test_noise_is_deterministic_per_customer_id(spark, odd_dir, tmp_path):
    noise = as_dict(
        cleaning.perturb_total_charges(spark, odd_dir), "customer_id", "noise"
    )
    customer_id = max(noise)
    data_dir = write_tables(
        tmp_path, subscribers=[customer(customer_id), customer(0, total_charges=" ")]
    )
    actual = as_dict(
        cleaning.perturb_total_charges(spark, data_dir), "customer_id", "noise"
    )
    assert actual == {customer_id: noise[customer_id]}
