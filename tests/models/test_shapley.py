"""Compare tree explanations with brute-force Shapley values computed over all coalitions."""

import math
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from stayscore.models.classifiers import boosted_trees
from stayscore.models.features import COMPACT_FEATURES, prepare_examples
from stayscore.models.shapley import read_leaves, with_tree_effects
from stayscore.models.training import train
from stayscore.sources.tables import read_table
from tests.support.frames import as_dict


@pytest.fixture(scope="module")
def examples(spark, odd_dir):
    return prepare_examples(read_table(spark, odd_dir, "subscribers"))


@pytest.fixture(scope="module")
def model(examples):
    return train(examples, COMPACT_FEATURES, boosted_trees(trees=3, depth=4))


def coalition_value(leaves, values, coalition):
    """Return a row's expected log-odds given only the features in ``coalition``."""

    def get_branch_probability(branch):
        if branch.column not in coalition:
            return branch.training_share
        return (branch.low < values[branch.column] <= branch.high) == branch.inside

    return sum(
        leaf.log_odds * math.prod(map(get_branch_probability, leaf.path))
        for leaf in leaves
    )


def brute_force_shapley_values(leaves, values):
    orderings = list(permutations(range(len(values))))
    contributions = [0.0] * len(values)
    for ordering in orderings:
        coalition_values = [
            coalition_value(leaves, values, ordering[:size])
            for size in range(len(ordering) + 1)
        ]
        for i, column in enumerate(ordering):
            contributions[column] += (
                coalition_values[i + 1] - coalition_values[i]
            ) / len(orderings)
    return contributions


def test_effects_match_brute_force_shapley_values(spark, examples, model):
    leaves = read_leaves(spark, model)
    encoding = model.encoding
    for row in with_tree_effects(examples, model).take(25):
        indexes = [
            [*categories, row[name]].index(row[name])
            for name, categories in encoding.vocabulary.items()
        ]
        total_charges = (
            encoding.fills["total_charges"]
            if row.total_charges is None
            else row.total_charges
        )
        expected = brute_force_shapley_values(
            leaves, [*indexes, row.tenure, row.monthly_charges, total_charges]
        )
        assert [row[f"{name}_effect"] for name in encoding.features] == pytest.approx(
            expected
        )


def test_effects_sum_to_mllib_prediction(examples, model):
    actual, expected = (
        as_dict(df, "customer_id", "probability")
        for df in (with_tree_effects(examples, model), model.score(examples))
    )
    assert actual == pytest.approx(expected)


def test_base_value_equals_mean_training_log_odds(examples, model):
    log_odds = F.log(F.col("probability") / (1 - F.col("probability")))
    explained_df = with_tree_effects(examples, model)
    mean_log_odds, base_value = explained_df.agg(
        F.avg(log_odds), F.max("base_value")
    ).first()
    assert mean_log_odds == pytest.approx(base_value)
