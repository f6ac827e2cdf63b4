"""Fit a small ridge logistic regression per group, even when group sizes are skewed.

Using one task per group would leave the largest group on a single core. Instead, all groups run
Newton iterations together: one distributed aggregation per iteration sums each group's loss,
gradient and Hessian, and only those small aggregates are collected and solved on the driver.
"""

import math
from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayscore.errors import TrainingDataError
from stayscore.execution import cached, collect_if_small, create_local_dataframe
from stayscore.functions.risk import log_loss, logistic

# Maximum number of groups whose weights are broadcast at once; more are fitted in batches.
GROUPS_PER_TURN = 100_000
MAX_STEPS = 100
# A fit has converged once the predicted relative decrease in its objective falls below this value.
RELATIVE_TOLERANCE = 1e-12


def fit_per_group(
    labelled_df: DataFrame, group: str, features: Mapping[str, Column]
) -> DataFrame:
    """Fit ``label`` on ``features`` for each non-null group that contains both classes.

    The objective is the summed log loss plus half the squared L2 norm of the weights; the intercept
    is not penalised. Returns ``group, rows, intercept``, one weight column per feature, and
    ``objective``.
    """
    rows = labelled_df.filter(F.col(group).isNotNull()).select(
        F.col(group).alias("group"),
        "label",
        *[feature.cast("double").alias(name) for name, feature in features.items()],
    )
    with cached(rows):
        models_df = _fit_in_batches(rows, list(features))
    weights = [
        F.col("weights")[i].alias(name)
        for i, name in enumerate(["intercept", *features])
    ]
    return models_df.select(F.col("group").alias(group), "rows", *weights, "objective")


def _fit_in_batches(
    rows: DataFrame, features: Sequence[str], depth: int = 0
) -> DataFrame:
    group_counts_df = (
        rows.groupBy("group")
        .agg(F.count("*").alias("rows"), F.sum("label").alias("positives"))
        .filter((F.col("positives") > 0) & (F.col("positives") < F.col("rows")))
    )
    groups = collect_if_small(group_counts_df, GROUPS_PER_TURN)
    if groups is not None:
        return _fit_batch(rows, features, groups)
    in_first_half = F.xxhash64("group", F.lit(depth)) < 0
    halves = [rows.filter(in_first_half), rows.filter(~in_first_half)]
    return reduce(
        DataFrame.union, [_fit_in_batches(half, features, depth + 1) for half in halves]
    )


def _fit_batch(rows: DataFrame, features: Sequence[str], groups: Sequence) -> DataFrame:
    """Run damped Newton iterations, halving and retrying steps that raise a group's objective."""
    derivatives = _Derivatives(rows, features, [stats.group for stats in groups])
    weights = np.zeros((len(groups), 1 + len(features)))
    weights[:, 0] = [
        math.log(stats.positives / (stats.rows - stats.positives)) for stats in groups
    ]
    steps = np.zeros_like(weights)
    objectives = np.full(len(groups), np.inf)
    active = np.arange(len(groups))
    for _ in range(MAX_STEPS):
        if not active.size:
            break
        objective, gradient, hessian = derivatives.at(
            active, weights[active] + steps[active]
        )
        improved = objective <= objectives[active] * (1 + RELATIVE_TOLERANCE)
        steps[active[~improved]] /= 2
        accepted = active[improved]
        gradient = gradient[improved]
        weights[accepted] += steps[accepted]
        objectives[accepted] = objective[improved]
        steps[accepted] = -np.linalg.solve(hessian[improved], gradient[..., None])[
            ..., 0
        ]
        predicted_decrease = -(gradient * steps[accepted]).sum(axis=1) / 2
        converged = accepted[
            predicted_decrease < RELATIVE_TOLERANCE * objectives[accepted]
        ]
        weights[converged] += steps[converged]
        active = np.setdiff1d(active, converged)
    if active.size:
        raise TrainingDataError(
            f"the model of group {groups[active[0]].group} did not converge"
        )
    models = [
        (stats.group, stats.rows, group_weights, objective)
        for stats, group_weights, objective in zip(
            groups, weights.tolist(), objectives.tolist()
        )
    ]
    schema = f"{derivatives.group_field}, rows bigint, weights array<double>, objective double"
    return create_local_dataframe(rows.sparkSession, models, schema)


class _Derivatives:
    """Computes each group's objective, gradient and Hessian in a single pass over the rows."""

    def __init__(
        self, rows: DataFrame, features: Sequence[str], group_keys: Sequence
    ) -> None:
        self._rows, self._keys = rows, group_keys
        self.group_field = f"group {rows.schema['group'].dataType.simpleString()}"
        self._penalised = np.array([0.0] + [1.0] * len(features))
        self._upper = np.triu_indices(1 + len(features))

        inputs = [F.lit(1.0), *map(F.col, features)]
        self._log_odds = sum(
            value * F.col("weights")[i] for i, value in enumerate(inputs)
        )
        label = F.col("label")
        probability = F.col("probability")
        residual = probability - label
        curvature = probability * (1 - probability)
        self._sums = [
            F.sum(log_loss(F.col("log_odds"), label)),
            F.array(*[F.sum(residual * value) for value in inputs]),
            F.array(
                *[
                    F.sum(curvature * inputs[i] * inputs[j])
                    for i, j in zip(*self._upper)
                ]
            ),
        ]

    def at(self, indices: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, ...]:
        """Evaluate each group at its row of ``weights``. Group ``indices`` must be ascending."""
        weights_df = create_local_dataframe(
            self._rows.sparkSession,
            [(self._keys[i], i, w) for i, w in zip(indices.tolist(), weights.tolist())],
            f"{self.group_field}, place int, weights array<double>",
        )
        sums_df = (
            self._rows.join(F.broadcast(weights_df), "group")
            .withColumn("log_odds", self._log_odds)
            .withColumn("probability", logistic(F.col("log_odds")))
            .groupBy("place")
            .agg(*self._sums)
        )
        _, loss, gradient, upper_triangle = map(
            np.array, zip(*sorted(sums_df.collect()))
        )
        hessian = np.zeros(weights.shape + weights.shape[1:])
        row_indices, col_indices = self._upper
        hessian[:, row_indices, col_indices] = hessian[:, col_indices, row_indices] = (
            upper_triangle
        )
        return (
            loss + (self._penalised * weights**2).sum(axis=1) / 2,
            gradient + self._penalised * weights,
            hessian + np.diag(self._penalised),
        )
