"""Supported classifiers. Each is trained on all features."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier

from stayscore.errors import ConfigurationError

FOREST_TREES, FOREST_DEPTH = 24, 7
BOOSTED_TREES = 12
BOOSTED_DEPTH = 3
BOOSTING_STEP = 0.35
TREE_SEED = 1234
# MLlib indexes tree nodes with 32-bit integers.
MAX_TREE_DEPTH = 30


@dataclass(frozen=True)
class Logistic:
    """Logistic regression with an unpenalised intercept and no regularisation by default.

    ``strength`` and ``l1_share`` add an elastic net penalty on the standardised weights to the mean
    log loss. Alternatively, ``ridge`` adds ``ridge / 2`` times the squared L2 norm of the
    unstandardised weights to the summed log loss. ``weight_column`` holds sample weights; rows with
    weight 0 are ignored.
    """

    strength: float = 0.0
    l1_share: float = 0.0
    ridge: float = 0.0
    weight_column: str | None = None
    label_column: str = "label"

    def __post_init__(self) -> None:
        if min(self.strength, self.ridge) != 0 or not 0 <= self.l1_share <= 1:
            raise ConfigurationError(
                "choose a positive strength or a positive ridge, and an l1_share from 0 to 1"
            )


Classifier = Logistic | Estimator


def random_forest(
    trees: int = FOREST_TREES, depth: int = FOREST_DEPTH, seed: int = TREE_SEED
) -> RandomForestClassifier:
    """Create a random forest. All trees are trained together, with one data pass per level."""
    _validate_tree_params(trees, depth, seed)
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed)


def boosted_trees(
    trees: int = BOOSTED_TREES,
    depth: int = BOOSTED_DEPTH,
    seed: int = TREE_SEED,
    step: float = BOOSTING_STEP,
) -> GBTClassifier:
    """Create a gradient-boosted tree classifier. Each level of each tree takes one data pass."""
    _validate_tree_params(trees, depth, seed)
    if not 0 < step <= 1:
        raise ConfigurationError(f"step must be above 0 and at most 1, not {step}")
    return GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=step, seed=seed)


def _validate_tree_params(trees: int, depth: int, seed: int) -> None:
    if any(type(value) is not int for value in (trees, depth, seed)):
        raise ConfigurationError("trees, depth and seed must be whole numbers")
    if trees < 1 or not 1 <= depth <= MAX_TREE_DEPTH:
        raise ConfigurationError(
            f"trees must be at least 1, and depth from 1 to {MAX_TREE_DEPTH}"
        )


FAMILIES = {"logistic": Logistic, "forest": random_forest, "boosted": boosted_trees}


def build_classifier(family: str, settings: Mapping) -> Classifier:
    """Build a classifier from one of the ``FAMILIES`` with user-supplied settings."""
    if family not in FAMILIES:
        raise ConfigurationError(
            f"there is no model {family!r}; choose {', '.join(FAMILIES)}"
        )
    try:
        return FAMILIES[family](**settings)
    except TypeError as error:
        raise ConfigurationError(
            f"a {family} model cannot take the settings {settings}"
        ) from error


def build_classifiers(
    families: Iterable[str], settings: Mapping[str, Mapping] | None
) -> dict[str, Classifier]:
    """Build one classifier per family, using defaults for families missing from ``settings``."""
    defaults = dict.fromkeys(families, {})
    if unknown := sorted((settings or {}).keys() - defaults.keys()):
        raise ConfigurationError(
            f"this job fits no {unknown[0]} model, only {', '.join(defaults)}"
        )
    return {
        family: build_classifier(family, params)
        for family, params in (defaults | dict(settings or {})).items()
    }
