from datetime import date

import numpy as np
import pandas as pd
import pytest

from stayscore.columns import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from stayscore.plans import backtest
from stayscore.plans.backtest import backtest_by_month
from tests.support import exact_fits
from tests.support.tables import at, customer, update, write_tables

HOURS_PER_DAY = 24


def get_customers_as_of(customers, updates, cutoff, known_by=pd.Timestamp.max):
    """Return active customers as of `cutoff`, labelled by that month's updates received before `known_by`."""
    prior_updates = updates[
        (updates.changed_at < cutoff) & (updates.received_at < cutoff)
    ]
    versions = pd.concat(
        [customers, prior_updates.sort_values(["changed_at", "update_id"])]
    )
    latest = versions.drop_duplicates("customer_id", keep="last").query(
        "change_kind != 'delete'"
    )
    records = exact_fits.prepare_labelled_records(latest).dropna(
        subset=["tenure", "monthly_charges"]
    )
    month_updates = updates[
        updates.changed_at.dt.to_period("M") == cutoff.to_period("M")
    ]
    churned = month_updates.query(
        "change_kind != 'delete' and churn == 'Yes' and received_at < @known_by"
    )
    records = records[records.label == 0]
    return records.assign(
        label=records.customer_id.isin(churned.customer_id).astype(int)
    )


def ridge_probabilities(training, test):
    fill_value = training.total_charges.quantile(0.5, interpolation="lower")
    slots = [
        (name, value)
        for name in CATEGORICAL_COLUMNS
        for value in set(training[name].dropna())
    ]

    def build_design_matrix(records):
        numeric_features = (
            records[list(NUMERIC_COLUMNS)].fillna(fill_value).assign(intercept=1)
        )
        return np.column_stack(
            [*[records[name] == value for name, value in slots], numeric_features]
        )

    x = build_design_matrix(training).astype(float)
    l2 = np.append(np.ones(x.shape[1] - 1), 0) / len(x)
    return exact_fits.sigmoid(
        build_design_matrix(test)
        @ exact_fits.minimise(x, training.label.to_numpy(), l2)
    )


def test_monthly_backtest_matches_pandas_reference(spark, small_dir):
    customers = exact_fits.read(small_dir, "subscribers")
    updates = exact_fits.read(small_dir, "subscriber_updates")
    cutoffs = sorted(updates.changed_at.dt.to_period("M").dt.start_time.unique())
    rows = sorted(backtest_by_month(spark, small_dir).collect())
    assert [row.month_start for row in rows] == [
        cutoff.date() for cutoff in cutoffs[1:]
    ]
    for month, row in enumerate(rows, start=1):
        snapshots = [
            get_customers_as_of(customers, updates, cutoff, cutoffs[month])
            for cutoff in cutoffs[:month]
        ]
        training = pd.concat(snapshots)
        test = get_customers_as_of(customers, updates, cutoffs[month])
        assert row[1:5] == (
            len(training),
            training.label.sum(),
            len(test),
            test.label.sum(),
        )
        probabilities = ridge_probabilities(training, test)
        assert row.expected_leavers == pytest.approx(probabilities.sum(), rel=1e-3)
        expected_auc = (
            exact_fits.roc_auc(test.label, probabilities) if row.leavers else None
        )
        assert row.auc == pytest.approx(expected_auc, abs=1e-3)


def test_late_arriving_labels_are_used_for_evaluation_but_not_training(spark, tmp_path):
    updates = [
        update(1, 1, 5 * HOURS_PER_DAY, churn="Yes")
        | {"received_at": at(31 * HOURS_PER_DAY)},
        update(2, 2, 6 * HOURS_PER_DAY, "delete"),
        update(3, 2, 2 * HOURS_PER_DAY) | {"received_at": at(40 * HOURS_PER_DAY)},
        update(4, 3, 35 * HOURS_PER_DAY, churn="Yes")
        | {"received_at": at(200 * HOURS_PER_DAY)},
        update(5, 9, 100 * HOURS_PER_DAY),
    ]
    customers = [customer(n, total_charges=" ") for n in range(1, 6)]
    data_dir = write_tables(
        tmp_path, subscribers=customers, subscriber_updates=updates * 2
    )
    assert sorted(backtest_by_month(spark, data_dir).collect()) == [
        (date(2025, 2, 1), 5, 0, 4, 1, None, None),
        (date(2025, 4, 1), 9, 1, 3, 0, pytest.approx(3 / 9, abs=1e-4), None),
    ]


def test_backtest_is_empty_without_updates(spark, empty_dir):
    assert backtest_by_month(spark, empty_dir).collect() == []


def test_unchanged_record_collapses_to_one_training_row_across_months(
    spark, tmp_path, monkeypatch
):
    input_row_counts = []
    original_train = backtest.train_with_encodings

    def train_spy(df, candidates):
        input_row_counts.append(df.count())
        return original_train(df, candidates)

    monkeypatch.setattr(backtest, "train_with_encodings", train_spy)
    # Customer 0 churns in January. Customer 1 churns in February and March; both updates arrive in May.
    updates = [
        update(1, 0, 5 * HOURS_PER_DAY, churn="Yes"),
        update(2, 1, 35 * HOURS_PER_DAY, churn="Yes")
        | {"received_at": at(125 * HOURS_PER_DAY)},
        update(3, 1, 65 * HOURS_PER_DAY, churn="Yes")
        | {"received_at": at(125 * HOURS_PER_DAY)},
        *[update(day, 99, day * HOURS_PER_DAY, "delete") for day in (95, 125, 155)],
    ]
    customers = [customer(n) for n in range(20)]
    data_dir = write_tables(tmp_path, subscribers=customers, subscriber_updates=updates)
    actual = sorted(backtest_by_month(spark, data_dir).collect())
    expected_counts = [
        (20, 1, 19, 1),
        (39, 1, 19, 1),
        (58, 1, 19, 0),
        (77, 1, 19, 0),
        (96, 3, 18, 0),
    ]
    assert [row[1:5] for row in actual] == expected_counts
    expected = [
        n_test * n_churned / n_train
        for n_train, n_churned, n_test, _ in expected_counts
    ]
    assert [row.expected_leavers for row in actual] == pytest.approx(expected, rel=1e-3)
    assert input_row_counts == [18 + 1 + 5]
