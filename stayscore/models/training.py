"""Churn model training, scoring and persistence."""

from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from typing import TypeVar

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscore.execution import (
    MIN_ROWS_PER_TASK,
    cached,
    add_codegen_boundary,
    run_concurrently,
    repartition_if_oversized,
    repartition_for_parallelism,
)
from stayscore.functions.risk import logistic, prediction
from stayscore.models.classifiers import Classifier, Logistic
from stayscore.models.features import (
    FULL_FEATURES,
    FeatureEncoder,
    FeatureEncoding,
    FeatureSpec,
)
from stayscore.models.logistic import Convergence, FitProblem, fit_logistic
from stayscore.models.scorecard import Scorecard

Name = TypeVar("Name")

# Column metadata that marks the label as binary, saving MLlib a pass to count the classes.
BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}
# MLlib's trees cache each partition as one block and scan it in full for every level. A row takes
# one integer per slot, even for zeros, plus object overhead: over 20 times its size in Parquet.
TREE_BYTES_PER_TASK = 64 * 2**20
TREE_BYTES_PER_INTEGER = 4
TREE_BYTES_AROUND_ROW = 64


@dataclass(frozen=True)
class ChurnModel:
    """A fitted two-stage pipeline: the feature encoding and a classifier.

    ``convergence`` holds the solver status of a logistic fit. It is not saved with the model.
    """

    pipeline: PipelineModel
    convergence: Convergence | None = None

    @classmethod
    def load(cls, path: str) -> "ChurnModel":
        """Load a model written by :meth:`save`."""
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Write the medians, vocabularies and classifier to a new directory."""
        self.pipeline.save(path)

    @property
    def encoding(self) -> FeatureEncoding:
        return self.pipeline.stages[0]

    @property
    def classifier(self) -> Model:
        return self.pipeline.stages[1]

    def score(self, records: DataFrame) -> DataFrame:
        """Add the churn ``probability`` and the 0/1 ``prediction`` to valid, cleaned records.

        A logistic model skips the feature vector and is evaluated as a scorecard, with the same
        result as ``pipeline.transform``.
        """
        if hasattr(self.classifier, "coefficients"):
            churn_probability = logistic(self.scorecard().log_odds())
            scored = add_codegen_boundary(records).withColumn(
                "probability", churn_probability
            )
        else:
            churn_probability = vector_to_array("probability")[1].alias("probability")
            scored = self.pipeline.transform(records).select(
                *records.columns, churn_probability
            )
        return scored.withColumn("prediction", prediction(F.col("probability")))

    def scorecard(self) -> Scorecard:
        """Convert a logistic model to a scorecard of weights by feature and category."""
        category_weights = {name: {} for name in self.encoding.vocabulary}
        number_weights = {}
        weights = self.classifier.coefficients.toArray().tolist()
        for slot, weight in zip(self.encoding.slots, weights, strict=True):
            if slot.category is None:
                number_weights[slot.feature] = weight
            else:
                category_weights[slot.feature][slot.category] = weight
        intercept = self.classifier.intercept
        return Scorecard(
            intercept, category_weights, number_weights, self.encoding.fills
        )

    def importances(self) -> dict[str, float]:
        """Return a tree model's impurity-based importance per input column, summed over slots."""
        feature_importances = dict.fromkeys(self.encoding.features, 0.0)
        slot_importances = self.classifier.featureImportances.toArray().tolist()
        for slot, importance in zip(self.encoding.slots, slot_importances, strict=True):
            feature_importances[slot.feature] += importance
        return feature_importances


def train(
    training: DataFrame,
    spec: FeatureSpec = FULL_FEATURES,
    classifier: Classifier | None = None,
) -> ChurnModel:
    """Fit the medians, vocabularies and a classifier on labelled, cleaned training rows.

    The classifier defaults to unpenalised logistic regression.
    """
    return train_classifiers(training, spec, {"only": classifier or Logistic()})["only"]


def train_classifiers(
    training: DataFrame, spec: FeatureSpec, classifiers: Mapping[Name, Classifier]
) -> dict[Name, ChurnModel]:
    """Fit several classifiers, reading the input and fitting the feature encoding only once."""
    target_cols = sorted(
        {name for clf in classifiers.values() for name in _target_columns(clf)}
    )
    with cached(training.select(*spec.inputs, *target_cols)) as rows:
        encoding = FeatureEncoder(spec).fit(rows)
        models = train_with_encodings(
            rows, [(encoding, clf) for clf in classifiers.values()]
        )
    return dict(zip(classifiers, models))


def train_with_encodings(
    training: DataFrame, candidates: Sequence[tuple[FeatureEncoding, Classifier]]
) -> list[ChurnModel]:
    """Fit classifiers concurrently, using feature encodings that are already fitted.

    Logistic models share passes over the data; other classifiers share cached feature vectors.
    """
    max_rows = max(encoding.training_rows for encoding, _ in candidates)
    rows = repartition_for_parallelism(
        training, max_rows, max(1, MIN_ROWS_PER_TASK // len(candidates))
    )
    problems = [
        FitProblem(*pair) for pair in candidates if isinstance(pair[1], Logistic)
    ]
    with ExitStack() as caches:
        fit_jobs = [partial(fit_logistic, rows, problems)]
        vectors = {}
        for encoding, estimator in candidates:
            if isinstance(estimator, Estimator):
                key = encoding.uid, *_target_columns(estimator)
                if key not in vectors:
                    tree_input = repartition_if_oversized(
                        rows, max_rows, _tree_rows_per_task(candidates)
                    )
                    encoded = encoding.transform(tree_input).select(
                        *_target_columns(estimator), "features"
                    )
                    encoded = encoded.withMetadata("label", BINARY_LABEL_METADATA)
                    vectors[key] = caches.enter_context(cached(encoded))
                    # Materialise the cache now: tree training starts by fetching one row, which
                    # would populate it from a single task.
                    vectors[key].count()
                fit_jobs.append(partial(estimator.fit, vectors[key]))
        logistic_fits, *other_fits = run_concurrently(
            training.sparkSession, fit_jobs, max_rows
        )

    models = []
    for encoding, classifier in candidates:
        is_logistic = isinstance(classifier, Logistic)
        fitted, convergence = (
            logistic_fits.pop(0) if is_logistic else (other_fits.pop(0), None)
        )
        models.append(ChurnModel(PipelineModel([encoding, fitted]), convergence))
    return models


def _tree_rows_per_task(
    candidates: Sequence[tuple[FeatureEncoding, Classifier]],
) -> int:
    """Return how many rows fit in ``TREE_BYTES_PER_TASK`` for the tree model with the widest rows."""
    ints_per_row = max(
        len(encoding.slots) + _bootstrap_counts_per_row(classifier)
        for encoding, classifier in candidates
        if isinstance(classifier, Estimator)
    )
    row_bytes = ints_per_row * TREE_BYTES_PER_INTEGER + TREE_BYTES_AROUND_ROW
    return max(1, TREE_BYTES_PER_TASK // row_bytes)


def _bootstrap_counts_per_row(estimator: Estimator) -> int:
    """Return the number of bootstrap sample counts stored per row: one per random forest tree."""
    return estimator.getOrDefault("numTrees") if estimator.hasParam("numTrees") else 0


def _target_columns(classifier: Classifier) -> list[str]:
    """Return the label column and, if set, the sample weight column."""
    if isinstance(classifier, Logistic):
        return list(filter(None, [classifier.label_column, classifier.weight_column]))
    is_weighted = classifier.hasParam("weightCol") and classifier.isDefined("weightCol")
    return ["label", classifier.getOrDefault("weightCol")] if is_weighted else ["label"]
