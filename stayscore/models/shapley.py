"""Exact Shapley values of a gradient-boosted tree model, per input column.

Uses the value function of path-dependent TreeSHAP (Lundberg et al., 2020): at a split on a column
outside the coalition, both branches are weighted by their share of the training rows. All one-hot
slots of a categorical column count as one player. A leaf's contribution depends only on which of
the few columns on its path satisfy their split conditions, so it is precomputed once per leaf and
looked up for whole Arrow batches.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscore.functions.categories import index_of
from stayscore.functions.risk import logistic
from stayscore.models.features import FeatureEncoding
from stayscore.models.training import ChurnModel
from stayscore.operators.cleaning import fill_missing
from stayscore.sources.storage import scratch_folder


class Branch(NamedTuple):
    """One edge of a decision path, taken when ``(low < column <= high) == inside``."""

    column: int
    low: float
    high: float
    inside: bool
    training_share: float


class Leaf(NamedTuple):
    """A leaf's log-odds contribution and its decision path from the root."""

    log_odds: float
    path: tuple[Branch, ...]


def read_leaves(spark: SparkSession, model: ChurnModel) -> list[Leaf]:
    """Return the leaves of all trees. MLlib exposes tree nodes to Python only in a saved model."""
    trees = defaultdict(dict)
    with scratch_folder(spark) as temp_dir:
        model.classifier.save(temp_dir)
        for row in spark.read.parquet(f"{temp_dir}/data").collect():
            trees[row.treeID][row.nodeData.id] = row.nodeData
    sources = _slot_sources(model.encoding)
    # MLlib's GBT margin is half the log-odds, so double the tree weights.
    return [
        leaf
        for tree_id, weight in enumerate(model.classifier.treeWeights)
        for leaf in _iter_leaves(trees[tree_id], 0, (), 2 * weight, sources)
    ]


def _slot_sources(encoding: FeatureEncoding) -> list[tuple[int, int | None]]:
    """Return each slot's input column index and category index (``None`` for numeric slots)."""
    sizes = [len(values) for values in encoding.vocabulary.values()]
    indicators = [
        (column, index) for column, size in enumerate(sizes) for index in range(size)
    ]
    return indicators + [
        (column, None) for column in range(len(sizes), len(encoding.features))
    ]


def _iter_leaves(
    nodes: dict, node_id: int, path: tuple, scale: float, sources: Sequence
) -> Iterator[Leaf]:
    node = nodes[node_id]
    if node.leftChild < 0:
        yield Leaf(scale * node.prediction, path)
        return
    column, index = sources[node.split.featureIndex]
    split_values = node.split.leftCategoriesOrThreshold
    if index is None:
        low = -np.inf
        high = split_values[0]
        left_is_inside = True
    else:
        low = index - 1
        high = index
        left_is_inside = 1.0 in split_values
    for child, inside in (
        (node.leftChild, left_is_inside),
        (node.rightChild, not left_is_inside),
    ):
        branch = Branch(
            column, low, high, inside, nodes[child].rawCount / node.rawCount
        )
        yield from _iter_leaves(nodes, child, (*path, branch), scale, sources)


def _build_shapley_table(leaf: Leaf, players: Sequence[int]) -> np.ndarray:
    """Tabulate a leaf's Shapley values by player (rows) and bitmask of failed players (columns).

    A coalition's value is a product with one factor per player: for members, 1 if they satisfy
    their splits and 0 if they fail any; for non-members, their training share. The Shapley value is
    then the integral of a polynomial along the diagonal (Owen, 1972), which Gauss-Legendre
    quadrature evaluates exactly.
    """
    n_players = len(players)
    shares = np.ones(n_players)
    for branch in leaf.path:
        shares[players.index(branch.column)] *= branch.training_share
    satisfied = 1 - (np.arange(2**n_players) >> np.arange(n_players)[:, None] & 1)
    deltas = satisfied - shares[:, None]
    points, weights = np.polynomial.legendre.leggauss(n_players)
    factors = shares[:, None, None] + deltas[:, :, None] * (points + 1) / 2
    return leaf.log_odds * deltas * ((factors.prod(axis=0) / factors) @ (weights / 2))


def with_tree_effects(records: DataFrame, model: ChurnModel) -> DataFrame:
    """Add ``probability``, ``base_value`` and ``<feature>_effect`` to valid, cleaned records.

    ``base_value`` is the mean training log-odds. Adding a row's effects to it gives its log-odds.
    """
    encoding = model.encoding
    leaves = read_leaves(records.sparkSession, model)
    base_value = sum(
        leaf.log_odds * float(np.prod([branch.training_share for branch in leaf.path]))
        for leaf in leaves
    )
    # Use plain tuples and arrays so that executors only need NumPy and pandas.
    tables = []
    for leaf in filter(lambda leaf: leaf.path, leaves):
        players = sorted({branch.column for branch in leaf.path})
        tables.append(
            (
                players,
                [tuple(branch) for branch in leaf.path],
                _build_shapley_table(leaf, players),
            )
        )
    effect_cols = [f"{feature}_effect" for feature in encoding.features]

    @F.pandas_udf(", ".join(f"`{name}` double" for name in effect_cols))
    def shapley_values(inputs: pd.DataFrame) -> pd.DataFrame:
        values = np.ascontiguousarray(inputs.to_numpy(float).T)
        effects = np.zeros_like(values)
        for players, path, table in tables:
            failed_mask = np.zeros(len(inputs), np.int32)
            for column, low, high, inside, _ in path:
                fails_split = (
                    (values[column] > low) & (values[column] <= high)
                ) != inside
                failed_mask |= fails_split.astype(np.int32) << players.index(column)
            for player, contributions in zip(players, table):
                effects[player] += contributions[failed_mask]
        return pd.DataFrame(dict(zip(effect_cols, effects)))

    indexes = [
        index_of(F.col(name), values).alias(name)
        for name, values in encoding.vocabulary.items()
    ]
    inputs = F.struct(*indexes, *encoding.number_columns.values())
    explained = fill_missing(records, encoding.fills).withColumn(
        "effects", shapley_values(inputs)
    )
    log_odds = sum((F.col("effects")[name] for name in effect_cols), F.lit(base_value))
    return explained.select(
        *records.columns,
        logistic(log_odds).alias("probability"),
        F.lit(base_value).alias("base_value"),
        "effects.*",
    )
