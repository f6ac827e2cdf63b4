"""Logistic models as scorecards (points per feature), scored and explained with column expressions.

Stored scorecards and newly trained logistic models share this representation. Scoring needs no
feature vector, join or shuffle.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from stayscore.columns import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from stayscore.errors import InputError
from stayscore.execution import collect_if_small, add_codegen_boundary
from stayscore.functions.categories import (
    all_known,
    typed_array,
    array_literal,
    index_of,
    lookup,
)
from stayscore.functions.risk import (
    LOG_ODDS_DECIMALS,
    quantize_log_odds,
    is_above_zero,
    logistic,
)
from stayscore.sources.tables import read_table

# Terms are model parameters and are held in driver memory, like any other model's coefficients.
MAX_TERMS = 500_000
EFFECT_TOLERANCE = 1 / 10**LOG_ODDS_DECIMALS


@dataclass(frozen=True)
class Scorecard:
    """A logistic model over cleaned records. Values without a weight add no points."""

    intercept: float
    category_weights: Mapping[str, Mapping[str, float]]
    number_weights: Mapping[str, float]
    fills: Mapping[str, float]

    @property
    def features(self) -> list[str]:
        """The input column names, categorical columns first."""
        return [*self.category_weights, *self.number_weights]

    @property
    def features_in_use(self) -> list[str]:
        """The input columns with a non-zero weight. All other columns can be pruned."""
        categorical = [
            name
            for name, weights in self.category_weights.items()
            if any(weights.values())
        ]
        return categorical + [
            name for name, weight in self.number_weights.items() if weight
        ]

    def points(self, feature: str, value: Column | None = None) -> Column:
        """Return a feature's log-odds contribution for ``value``, which defaults to its column."""
        value = F.col(feature) if value is None else value
        if feature in self.category_weights:
            return F.coalesce(lookup(value, self.category_weights[feature]), F.lit(0.0))
        if feature in self.fills:
            value = F.coalesce(value, F.lit(self.fills[feature]))
        return value * self.number_weights[feature]

    def log_odds(self, without: Sequence[str] = ()) -> Column:
        """Return the intercept plus the points of all features except those in ``without``."""
        included = [
            feature for feature in self.features_in_use if feature not in without
        ]
        return sum(map(self.points, included), F.lit(self.intercept))

    def all_seen(self) -> Column:
        """Return whether every categorical value in a record has a weight."""
        return all_known(self.category_weights)


def read_scorecards(
    spark: SparkSession, data_dir: str, max_terms: int = MAX_TERMS
) -> dict[int, Scorecard]:
    """Read the stored scorecards, keyed by id. Terms for non-feature columns are ignored.

    Raises ``InputError`` above ``max_terms`` terms in total, since they are collected to the driver.
    """
    return _load_scorecards(
        read_table(spark, data_dir, "scorecards"), data_dir, max_terms
    )


def read_latest_scorecard(
    spark: SparkSession, data_dir: str, max_terms: int = MAX_TERMS
) -> Scorecard:
    """Read the scorecard with the highest id. Only its terms are loaded and count to the limit."""
    latest = (
        read_table(spark, data_dir, "scorecards")
        .orderBy(F.desc("scorecard_id"))
        .limit(1)
    )
    cards = _load_scorecards(latest, data_dir, max_terms)
    if not cards:
        raise InputError(f"there is no scorecard in {data_dir}")
    return cards[max(cards)]


def _load_scorecards(
    cards: DataFrame, data_dir: str, max_terms: int
) -> dict[int, Scorecard]:
    terms = read_table(cards.sparkSession, data_dir, "scorecard_terms")
    rows = collect_if_small(cards.join(terms, "scorecard_id", "left"), max_terms)
    if rows is None:
        raise InputError(
            f"the scorecards that this job needs have over {max_terms:,} terms; "
            "raise max_terms if memory allows"
        )
    terms_by_card = defaultdict(list)
    for row in rows:
        terms_by_card[row.scorecard_id].append(row)
    return {
        card_id: _build_scorecard(terms_by_card[card_id])
        for card_id in sorted(terms_by_card)
    }


def _build_scorecard(terms: Sequence[Row]) -> Scorecard:
    category_weights = {name: {} for name in CATEGORICAL_COLUMNS}
    number_weights = dict.fromkeys(NUMERIC_COLUMNS, 0.0)
    for term in terms:
        if term.feature in number_weights:
            number_weights[term.feature] += float(term.weight)
        elif term.feature in category_weights and term.category is not None:
            weights = category_weights[term.feature]
            weights[term.category] = weights.get(term.category, 0.0) + float(
                term.weight
            )
    fills = {"total_charges": float(terms[0].total_charges_fill)}
    return Scorecard(float(terms[0].intercept), category_weights, number_weights, fills)


def score_with_scorecards(
    records: DataFrame,
    cards: Mapping[int | str, Scorecard],
    card_col: str,
    keep_cols: Sequence[str],
) -> DataFrame:
    """Return ``(*keep_cols, <card_col>, log_odds, probability)`` per record and card, in one scan.

    Each categorical value is indexed once per record, and the scorecards form a literal lookup
    table of points by index, so the generated code does not grow with the number of scorecards.
    """
    vocab, numeric_cols = _get_scorecard_inputs(cards.values())
    indexes = [
        index_of(F.col(feature), values).alias(feature)
        for feature, values in vocab.items()
    ]
    table = [
        {"key": key} | _terms_to_arrays(card, vocab, numeric_cols)
        for key, card in cards.items()
    ]
    key_type = "string" if any(isinstance(key, str) for key in cards) else "bigint"
    card_type = (
        f"struct<key: {key_type}, intercept: double, points: array<array<double>>, "
        "weights: array<double>, fills: array<double>>"
    )
    card, inputs = F.col("card"), F.col("inputs")
    points = [card["points"][i][inputs[feature]] for i, feature in enumerate(vocab)] + [
        card["weights"][i] * F.coalesce(inputs[feature], card["fills"][i])
        for i, feature in enumerate(numeric_cols)
    ]
    return (
        add_codegen_boundary(records)
        .select(*keep_cols, F.struct(*indexes, *numeric_cols).alias("inputs"))
        .withColumn("card", F.explode(array_literal(table, f"array<{card_type}>")))
        .select(
            *keep_cols,
            card["key"].alias(card_col),
            sum(points, card["intercept"]).alias("log_odds"),
        )
        .withColumn("probability", logistic(F.col("log_odds")))
    )


def _get_scorecard_inputs(
    cards: Iterable[Scorecard],
) -> tuple[dict[str, list[str]], list[str]]:
    """Return the categorical vocabularies and numeric columns used by any of the scorecards."""
    vocab, numeric_cols = defaultdict(dict), {}
    for card in cards:
        for feature in card.features_in_use:
            if feature in card.category_weights:
                vocab[feature].update(card.category_weights[feature])
            else:
                numeric_cols[feature] = None
    return {feature: list(values) for feature, values in vocab.items()}, list(
        numeric_cols
    )


def _terms_to_arrays(
    card: Scorecard, vocab: Mapping[str, Sequence[str]], numeric_cols: Sequence[str]
) -> dict:
    """Convert a scorecard's terms to arrays. A column's last entry is for null and unseen values."""
    points = []
    for feature, values in vocab.items():
        weights = card.category_weights.get(feature, {})
        points.append([weights.get(value, 0.0) for value in values] + [0.0])
    return {
        "intercept": card.intercept,
        "points": points,
        "weights": [card.number_weights.get(feature, 0.0) for feature in numeric_cols],
        "fills": [card.fills.get(feature, 0.0) for feature in numeric_cols],
    }


def _compute_means(records: DataFrame, columns: Mapping) -> dict:
    """Compute each expression's mean in one pass, keyed like ``columns``; 0 for empty input."""
    if not columns:
        return {}
    means = (
        records.agg(F.array(*map(F.avg, columns.values())).alias("means")).first().means
    )
    return {key: mean or 0.0 for key, mean in zip(columns, means)}


def _mean_points(records: DataFrame, card: Scorecard) -> dict[str, float]:
    return _compute_means(
        records, {feature: card.points(feature) for feature in card.features_in_use}
    )


def _compute_effects(
    records: DataFrame, card: Scorecard
) -> tuple[float, dict[str, Column]]:
    """Return the mean log-odds over ``records`` and the effect of each feature in use.

    A categorical value has the same effect in every row, so it is precomputed and looked up.
    """
    means = _mean_points(records, card)
    effects = {}
    for feature, mean in means.items():
        if feature in card.number_weights:
            effect = card.points(feature) - mean
            effects[feature] = F.when(F.abs(effect) <= EFFECT_TOLERANCE, 0.0).otherwise(
                effect
            )
        else:
            weights = card.category_weights[feature]
            centred = {
                value: _zero_if_negligible(weight - mean)
                for value, weight in weights.items()
            }
            effects[feature] = F.coalesce(
                lookup(F.col(feature), centred), F.lit(_zero_if_negligible(-mean))
            )
    return card.intercept + sum(means.values()), effects


def _zero_if_negligible(effect: float) -> float:
    return effect if abs(effect) > EFFECT_TOLERANCE else 0.0


def with_effects(records: DataFrame, card: Scorecard) -> DataFrame:
    """Add ``base_value`` and ``<feature>_effect``, which together sum to the log-odds.

    An effect is a feature's points minus their mean over ``records``, which is its exact Shapley
    value in a linear model. Effects within floating-point tolerance of zero are set to 0.
    """
    base_value, effects = _compute_effects(records, card)
    columns = {
        f"{feature}_effect": effects.get(feature, F.lit(0.0))
        for feature in card.features
    }
    return add_codegen_boundary(records).withColumns(
        {"base_value": F.lit(base_value)} | columns
    )


def top_reasons(records: DataFrame, card: Scorecard, key: str, top_n: int) -> DataFrame:
    """Rank the ``top_n`` features with the largest positive effects for each predicted churner.

    Returns ``key, reason_rank, feature, effect``. Ties are broken by feature name.
    """
    means = _mean_points(records, card)
    points = add_codegen_boundary(records).select(
        key, *[card.points(name).alias(name) for name in means]
    )
    effects = {feature: F.col(feature) - mean for feature, mean in means.items()}
    reasons = [
        F.struct(
            -quantize_log_odds(effect),
            F.lit(feature).alias("feature"),
            effect.alias("effect"),
        )
        for feature, effect in effects.items()
    ]
    reason_type = "struct<col1: double, feature: string, effect: double>"
    ranked = F.sort_array(typed_array(reasons, reason_type))
    # As a filter, this predicate would be pushed below the projection and compute the points twice.
    is_churner = is_above_zero(sum(map(F.col, means), F.lit(card.intercept)))
    top_ranked = F.when(is_churner, F.slice(ranked, 1, top_n))
    return (
        points.select(key, F.posexplode(top_ranked).alias("place", "reason"))
        .filter(is_above_zero(F.col("reason.effect")))
        .select(
            key,
            (F.col("place") + 1).alias("reason_rank"),
            "reason.feature",
            "reason.effect",
        )
    )


def mean_absolute_effects(
    records: DataFrame, cards: Mapping[int, Scorecard]
) -> dict[tuple[int, str], float]:
    """Compute the mean absolute log-odds effect per scorecard and feature, in two passes total."""
    points = {
        (card_id, feature): card.points(feature)
        for card_id, card in cards.items()
        for feature in card.features_in_use
    }
    means = _compute_means(records, points)
    abs_effects = _compute_means(
        records, {key: F.abs(col - means[key]) for key, col in points.items()}
    )
    return {
        (card_id, feature): abs_effects.get((card_id, feature), 0.0)
        for card_id, card in cards.items()
        for feature in card.features
    }
