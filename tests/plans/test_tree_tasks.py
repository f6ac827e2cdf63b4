"""Tests that partition sizes stay bounded during tree training, regardless of input size."""

import pytest
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.sql import functions as F

from stayscore.models import training
from stayscore.plans import modelling, selection

TASK_BYTES = 400_000
SMALL_TREE_PARAMS = {"trees": 2, "depth": 2}


@pytest.fixture
def assert_bounded(monkeypatch, medium_split):
    """Return a helper that asserts the tree fit count and that each fit used all rows in bounded partitions."""
    monkeypatch.setattr(training, "TREE_BYTES_PER_TASK", TASK_BYTES, raising=False)
    fit_calls, original_fit = [], GBTClassifier.fit

    def fit_spy(estimator, features_df):
        partition_sizes = [
            count
            for _, count in features_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        ]
        n_bootstrap_weights = (
            estimator.getNumTrees()
            if isinstance(estimator, RandomForestClassifier)
            else 0
        )
        fit_calls.append(
            (
                partition_sizes,
                4 * (len(features_df.first().features) + n_bootstrap_weights),
            )
        )
        return original_fit(estimator, features_df)

    def assert_fit_calls(models):
        assert len(fit_calls) == models
        for partition_sizes, row_bytes in fit_calls:
            assert sum(partition_sizes) == len(medium_split[0])
            assert max(partition_sizes) * row_bytes <= TASK_BYTES

    for estimator_cls in (GBTClassifier, RandomForestClassifier):
        monkeypatch.setattr(estimator_cls, "fit", fit_spy)
    return assert_fit_calls


def test_boosted_trees_train_on_bounded_partitions(
    spark, medium_dir, medium_split, assert_bounded
):
    scores = modelling.boosted_trees_holdout(spark, medium_dir, **SMALL_TREE_PARAMS)
    assert scores.count() == len(medium_split[1])
    assert_bounded(models=1)


def test_large_forest_partition_size_accounts_for_bootstrap_weights(
    spark, medium_dir, assert_bounded
):
    modelling.random_forest_holdout(spark, medium_dir, trees=100, depth=1)
    assert_bounded(models=1)


def test_model_comparison_trains_trees_on_bounded_partitions(
    spark, medium_dir, medium_split, assert_bounded
):
    metrics_df = selection.compare_model_families(
        spark, medium_dir, {"forest": SMALL_TREE_PARAMS, "boosted": SMALL_TREE_PARAMS}
    )
    holdout_counts = [row.tp + row.fp + row.fn + row.tn for row in metrics_df.collect()]
    assert holdout_counts == [len(medium_split[1])] * 3
    assert_bounded(models=2)
