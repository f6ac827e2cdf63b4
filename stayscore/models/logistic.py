"""Fit multiple logistic regression models to convergence, sharing passes over the data.

Newton's method needs about ten passes where L-BFGS needs about a hundred. In each pass, tasks sum
every model's loss, gradient and Hessian per partition, Spark aggregates the partial sums, and the
driver solves for the next step. The Hessian grows quadratically with the number of feature slots,
so wide models fall back to MLlib's L-BFGS. Both solvers minimise the same objective, use the same
gradient tolerance and return a ``LogisticRegressionModel``.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayscore.errors import TrainingDataError
from stayscore.execution import cached
from stayscore.models.classifiers import Logistic
from stayscore.models.features import FeatureEncoding, explode_nonzero_slots
from stayscore.session import ARROW_BATCH_SETTINGS, session_defaults

NEWTON_SLOTS = 1_000
NEWTON_MAX_PASSES = 100
LBFGS_MAX_STEPS = 500
# A fit has converged once every gradient component of the mean objective is below this. Numeric
# features are scaled by IQR: with standard deviations, one outlier could mask a large gradient.
GRADIENT_TOLERANCE = 1e-6
# Newton's method keeps iterating while a step is predicted to reduce the objective by this much.
GAIN_TOLERANCE = 1e-7
# A column's one-hot indicators are collinear with the intercept. Damping the Hessian diagonal picks
# the minimum-norm step. This is not regularisation: the objective and its minimum are unchanged.
DAMPING = 1e-12
# Replaces the infinite intercept of a model trained on a single class.
SATURATION_LOG_ODDS = 40.0
CELLS_PER_BLOCK = 2**19
# Maximum combined cardinality when bundling categorical columns, so that the joint histogram of two
# bundles fits in the CPU cache.
BUNDLE_CODES = 256


class Convergence(NamedTuple):
    """Iteration count and convergence status of a logistic regression fit."""

    iterations: int
    converged: bool


class FitProblem(NamedTuple):
    """Feature encoding and settings for one model to fit."""

    encoding: FeatureEncoding
    settings: Logistic

    def row_weight(self) -> Column:
        name = self.settings.weight_column
        return F.col(name).cast("double") if name else F.lit(1.0)


class WeightedSums(NamedTuple):
    """Weighted sums over the rows. ``curvature`` is the Hessian; the intercept is the last slot."""

    rows: float
    positives: float
    loss: float
    gradient: np.ndarray
    curvature: np.ndarray


Fit = tuple[LogisticRegressionModel, Convergence]
Scales = dict[str, tuple[float, float]]
# Categorical columns encoded together as one integer code, each mapped to its vocabulary.
Bundle = dict[str, list[str]]


def fit_logistic(rows: DataFrame, problems: Sequence[FitProblem]) -> list[Fit]:
    """Fit models on cleaned, labelled rows. They may differ in rows, labels, slots and penalty."""
    if not problems:
        return []
    scales = _robust_scales(rows, problems)
    if (
        len({slot[:2] for problem in problems for slot in problem.encoding.slots})
        > NEWTON_SLOTS
    ):
        return [_fit_lbfgs(rows, problem, scales) for problem in problems]
    design = _DesignMatrix(rows, problems, scales)
    solvers = [_NewtonSolver(problem, scales) for problem in problems]
    with session_defaults(rows.sparkSession, ARROW_BATCH_SETTINGS), cached(
        design.table
    ):
        for _ in range(NEWTON_MAX_PASSES):
            trials = {
                i: solver.trial()
                for i, solver in enumerate(solvers)
                if not solver.converged
            }
            if not trials:
                break
            for i, sums in design.sums(trials).items():
                solvers[i].advance(sums)
    return [solver.result() for solver in solvers]


def _robust_scales(rows: DataFrame, problems: Sequence[FitProblem]) -> Scales:
    """Return each numeric feature's approximate median and IQR. Scaling does not alter the model."""
    names = sorted(
        {name for problem in problems for name in problem.encoding.number_columns}
    )
    scales = {}
    for name, quartiles in zip(
        names, rows.approxQuantile(names, [0.25, 0.5, 0.75], 0.01)
    ):
        q1, median, q3 = quartiles or (0.0, 0.0, 0.0)
        scales[name] = median, q3 - q1 or abs(median) or 1.0
    return scales


def _slot_scales(encoding: FeatureEncoding, scales: Scales) -> np.ndarray:
    """Return a row of centres and a row of ranges, one column per slot with the intercept last."""
    pairs = [
        scales[slot.feature] if slot.category is None else (0, 1)
        for slot in encoding.slots
    ]
    return np.array([*pairs, (0, 1)], float).T


def _penalty_factors(
    settings: Logistic, rows: float, variances: np.ndarray, ranges: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the L1 (``|w|``) and L2 (``w**2 / 2``) factors for features scaled by ``ranges``."""
    sample_var = variances * rows / max(rows - 1, 1)
    ridge = settings.ridge / rows * (variances > 0) / ranges**2
    l1 = settings.strength * settings.l1_share * np.sqrt(sample_var)
    return l1, settings.strength * (1 - settings.l1_share) * sample_var + ridge


def _soft_threshold(values: np.ndarray, threshold: np.ndarray) -> np.ndarray:
    return values - np.clip(values, -threshold, threshold)


def _max_abs_subgradient(
    weights: np.ndarray, gradient: np.ndarray, l1: np.ndarray
) -> float:
    subgrad = np.where(
        weights == 0, _soft_threshold(gradient, l1), gradient + l1 * np.sign(weights)
    )
    return float(np.abs(subgrad).max())


def _bundles(problems: Sequence[FitProblem]) -> list[Bundle]:
    """Bin-pack the categorical columns of all problems into bundles, highest cardinality first."""
    vocabulary: dict[str, dict] = {}
    for problem in problems:
        for name, values in problem.encoding.vocabulary.items():
            vocabulary.setdefault(name, {}).update(values)
    bundles = []
    for name in sorted(vocabulary, key=lambda name: -len(vocabulary[name])):
        column = {name: list(vocabulary[name])}
        if candidates := [
            b for b in bundles if math.prod(_bundle_shape(b | column)) <= BUNDLE_CODES
        ]:
            candidates[0].update(column)
        else:
            bundles.append(column)
    return bundles


def _bundle_shape(bundle: Bundle) -> list[int]:
    """Return each column's cardinality, including a final bucket for null and unseen values."""
    return [len(values) + 1 for values in bundle.values()]


def _indicators(bundle: Bundle) -> np.ndarray:
    """Return a matrix mapping each bundle code to its columns' concatenated one-hot encodings."""
    shape = _bundle_shape(bundle)
    codes = np.arange(math.prod(shape))
    indexes = [
        codes // math.prod(shape[i + 1 :]) % size for i, size in enumerate(shape)
    ]
    return np.hstack([np.eye(size)[index] for size, index in zip(shape, indexes)])


def _pack_rows(
    rows: DataFrame, bundles: Sequence[Bundle], doubles: Sequence[Column]
) -> DataFrame:
    """Serialise blocks of rows as two binary matrices: 16-bit bundle codes and the ``doubles``.

    Otherwise every pass would send the cached table to Python cell by cell, which would cost more
    than the aggregation itself.
    """
    names = [name for bundle in bundles for name in bundle]
    rows_per_block = CELLS_PER_BLOCK // (len(bundles) + len(doubles))

    # These closures use only NumPy and Arrow, so executors do not need this package installed.
    def pack_block(batches: Sequence[pa.RecordBatch]) -> pa.RecordBatch:
        columns = iter(pa.Table.from_batches(batches).columns)
        codes = [0] * len(bundles)
        for i, bundle in enumerate(bundles):
            for values, column in zip(bundle.values(), columns):
                index = pc.index_in(column, pa.array(values, column.type)).fill_null(
                    len(values)
                )
                codes[i] = codes[i] * (len(values) + 1) + index.to_numpy()
        matrices = np.array(codes, np.uint16), np.array(
            [col.to_numpy() for col in columns], float
        )
        return pa.record_batch(
            [[matrix.tobytes()] for matrix in matrices], ["codes", "doubles"]
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in filter(len, batches):
            buffer.append(batch)
            if sum(map(len, buffer)) >= rows_per_block:
                yield pack_block(buffer)
                buffer = []
        if buffer:
            yield pack_block(buffer)

    aliased = [
        column.alias(f"c{i}") for i, column in enumerate([*map(F.col, names), *doubles])
    ]
    return rows.select(*aliased).mapInArrow(
        pack_partition, "codes binary, doubles binary"
    )


class _DesignMatrix:
    """Design matrix stored as category codes and scaled numeric features.

    The one-hot indicators are sparse, so they are never materialised per row. Their sums come from
    histograms of the codes, whose cost per row scales with the number of columns rather than slots.
    """

    def __init__(
        self, rows: DataFrame, problems: Sequence[FitProblem], scales: Scales
    ) -> None:
        self._bundles = _bundles(problems)
        vocabularies = [column for bundle in self._bundles for column in bundle.items()]
        levels = [
            (name, value) for name, values in vocabularies for value in (*values, None)
        ]
        slot_index = {
            key: i
            for i, key in enumerate([*levels, *[(name, None) for name in scales]])
        }
        self._slots = [
            [*[slot_index[s[:2]] for s in p.encoding.slots], -1] for p in problems
        ]
        self._fills = [
            [
                (p.encoding.fills.get(name, 0) - median) / iqr
                for name, (median, iqr) in scales.items()
            ]
            for p in problems
        ]
        # Models with the same row weights and labels, e.g. one fold's penalty grid, share a column.
        targets = [
            (p.settings.weight_column, p.settings.label_column) for p in problems
        ]
        signed_weights = {
            target: problem.row_weight()
            * (2 * F.col(problem.settings.label_column) - 1)
            for target, problem in zip(targets, problems)
        }
        self._targets = [list(signed_weights).index(target) for target in targets]
        scaled = [
            (F.col(name) - median) / iqr for name, (median, iqr) in scales.items()
        ]
        self.table = _pack_rows(
            rows, self._bundles, [*scaled, *signed_weights.values()]
        )

    def sums(self, trials: dict[int, np.ndarray]) -> dict[int, WeightedSums]:
        """Aggregate all models' sums in one pass, given trial weights keyed by model index."""
        slots = self._slots
        targets = self._targets
        fills = np.array(self._fills)
        indicators = list(map(_indicators, self._bundles))
        offsets = np.cumsum([0, *[onehot.shape[1] for onehot in indicators]])
        spans = list(map(slice, offsets, offsets[1:]))
        dense_span = slice(offsets[-1], None)
        n_numeric = fills.shape[1]
        width = offsets[-1] + n_numeric + 1

        # These closures use only NumPy and Arrow, so executors do not need this package installed.
        def sum_block(
            i: int, codes: np.ndarray, x: np.ndarray, signed_w: np.ndarray
        ) -> np.ndarray:
            weights = np.zeros(width)
            gradient = np.zeros(width)
            hessian = np.zeros((width, width))
            weights[slots[i]] = trials[i]
            bundles = list(zip(codes, indicators, spans))
            log_odds = weights[dense_span] @ x
            for code, onehot, span in bundles:
                log_odds += (onehot @ weights[span]).take(code)
            row_weight = np.abs(signed_w)
            sign = np.sign(signed_w)
            loss = np.logaddexp(0, -sign * log_odds)
            abs_error = -np.expm1(-loss)
            row_grad = -signed_w * abs_error
            row_hess = row_weight * abs_error * (1 - abs_error)
            weighted_x = x * row_hess
            gradient[dense_span], hessian[dense_span, dense_span] = (
                x @ row_grad,
                weighted_x @ x.T,
            )
            for code, onehot, span in bundles:
                gradient[span] = np.bincount(code, row_grad, len(onehot)) @ onehot
                hist = np.column_stack(
                    [np.bincount(code, col, len(onehot)) for col in weighted_x]
                )
                hessian[span, dense_span] = onehot.T @ hist
                hessian[span, span] = (onehot.T * hist[:, -1]) @ onehot
            for (code, onehot, span), (code2, onehot2, span2) in combinations(
                bundles, 2
            ):
                joint_hist = np.bincount(
                    code * len(onehot2) + code2, row_hess, len(onehot) * len(onehot2)
                )
                hessian[span, span2] = (
                    onehot.T @ joint_hist.reshape(len(onehot), -1) @ onehot2
                )
            scalars = [row_weight.sum(), row_weight[sign > 0].sum(), row_weight @ loss]
            triangle = np.triu(hessian)[np.ix_(slots[i], slots[i])]
            return np.concatenate([scalars, gradient[slots[i]], triangle.ravel()])

        def accumulate_block(codes: bytes, doubles: bytes, totals: dict) -> None:
            values = np.frombuffer(doubles).reshape(n_numeric + max(targets) + 1, -1)
            code_matrix = np.frombuffer(codes, np.uint16).reshape(
                len(indicators), values.shape[1]
            )
            for target in {targets[i] for i in trials}:
                active = np.flatnonzero(values[n_numeric + target])
                active_codes = code_matrix.take(active, axis=1).astype(np.intp)
                scaled = values[:n_numeric].take(active, axis=1)
                signed_w = values[n_numeric + target, active]
                x = np.ones((n_numeric + 1, len(active)))
                for i in [i for i in trials if targets[i] == target]:
                    x[:-1] = np.where(np.isnan(scaled), fills[i][:, None], scaled)
                    totals[i] = totals.get(i, 0) + sum_block(
                        i, active_codes, x, signed_w
                    )

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = {}
            for batch in batches:
                for codes, doubles in zip(*batch.columns):
                    accumulate_block(codes.as_py(), doubles.as_py(), totals)
            for i, total in totals.items():
                cells = np.flatnonzero(total)
                columns = [np.full_like(cells, i), cells, total[cells]]
                yield pa.record_batch(columns, ["model", "cell", "sum"])

        partial_sums = self.table.mapInArrow(
            sum_partition, "model bigint, cell bigint, sum double"
        )
        aggregated = partial_sums.groupBy("model", "cell").sum("sum").toArrow()
        models, cells, values = (column.to_numpy() for column in aggregated.columns)
        results = {}
        for i, weights in trials.items():
            size = len(weights)
            total = np.zeros(3 + size + size**2)
            total[cells[models == i]] = values[models == i]
            scalars, gradient, triangle = np.split(total, [3, 3 + size])
            # The Hessian is symmetric, so tasks emit each pair of slots once and it is mirrored here.
            triangle = triangle.reshape(size, size)
            results[i] = WeightedSums(
                *scalars, gradient, np.where(triangle == 0, triangle.T, triangle)
            )
        return results


class _NewtonSolver:
    """Newton solver for one model, with backtracking: a step that raises the objective is halved."""

    def __init__(self, problem: FitProblem, scales: Scales) -> None:
        self._settings = problem.settings
        self._centres, self._ranges = _slot_scales(problem.encoding, scales)
        self._weights, self._step = np.zeros((2, len(self._ranges)))
        self._objective = math.inf
        self._passes = 0
        self.converged = False

    def trial(self) -> np.ndarray:
        return self._weights + self._step

    def advance(self, sums: WeightedSums) -> None:
        """Choose the next step from the sums evaluated at :meth:`trial`."""
        self._passes += 1
        if sums.positives in (0, sums.rows):
            self._weights[-1] = (
                SATURATION_LOG_ODDS if sums.positives else -SATURATION_LOG_ODDS
            )
            self.converged = True
            return
        if self._passes == 1:
            self._measure_features(sums)
        weights = self.trial()
        l1 = self._l1
        l2 = self._l2
        free = self._free
        objective = sums.loss / sums.rows + l1 @ np.abs(weights) + l2 @ weights**2 / 2
        if not objective <= self._objective * (1 + 1e-12):
            self._step /= 2
            return
        self._weights, self._objective = weights, objective
        gradient = (sums.gradient / sums.rows + l2 * weights) * free
        hessian = (sums.curvature / sums.rows + np.diag(l2 + self._damping))[
            np.ix_(free, free)
        ]
        self._step[free] = _solve_newton_step(
            weights[free], gradient[free], hessian, l1[free]
        )
        gain = (
            l1 @ (np.abs(weights) - np.abs(self.trial())) - gradient @ self._step
        ) / 2
        is_stationary = _max_abs_subgradient(weights, gradient, l1) < GRADIENT_TOLERANCE
        self.converged = bool(is_stationary and gain < GAIN_TOLERANCE)

    def _measure_features(self, initial: WeightedSums) -> None:
        """Set the free slots, damping and penalties from the feature variances.

        With all weights at 0, the Hessian is a quarter of the features' second moments.
        """
        if not np.isfinite(initial.curvature).all():
            raise TrainingDataError(
                "a number feature has a value too large to be squared"
            )
        moments = 4 * initial.curvature / initial.rows
        variances = np.diag(moments) - moments[-1] ** 2
        variances[variances <= 1e-12 * np.diag(moments)] = 0
        self._free = np.append(variances[:-1] > 0, True)
        self._damping = DAMPING * np.minimum(variances, 1)
        self._l1, self._l2 = _penalty_factors(
            self._settings, initial.rows, variances, self._ranges
        )

    def result(self) -> Fit:
        weights = self._weights / self._ranges
        model = _build_mllib_model(
            weights[:-1], weights[-1] - self._centres @ weights, self._settings
        )
        return model, Convergence(self._passes, self.converged)


def _solve_newton_step(
    weights: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, l1: np.ndarray
) -> np.ndarray:
    """Return the step that minimises the local quadratic approximation plus the L1 penalty.

    With an L1 penalty, use FISTA (Beck and Teboulle, 2009) with a tolerance of 1e-3 relative to the
    initial subgradient.
    """
    scale = 1 / np.sqrt(np.diag(hessian))
    hessian = hessian * scale * scale[:, None]
    gradient = gradient * scale
    if not l1.any():
        return -np.linalg.solve(hessian, gradient) * scale
    x0 = weights / scale
    l1 = l1 * scale
    step_size = 1 / np.linalg.eigvalsh(hessian)[-1]
    tolerance = 1e-3 * step_size * _max_abs_subgradient(x0, gradient, l1)
    x, y, momentum_steps = x0, x0, 0
    for _ in range(10_000):
        x_next = _soft_threshold(
            y - step_size * (gradient + hessian @ (y - x0)), step_size * l1
        )
        if np.abs(x_next - y).max() <= tolerance:
            break
        momentum_steps = 0 if (y - x_next) @ (x_next - x) > 0 else momentum_steps + 1
        x, y = x_next, x_next + momentum_steps / (momentum_steps + 3) * (x_next - x)
    return x_next * scale - weights


def _fit_lbfgs(rows: DataFrame, problem: FitProblem, scales: Scales) -> Fit:
    """Run L-BFGS until it stops improving, then check convergence using the final gradient."""
    encoding, settings = problem
    columns = problem.row_weight().alias("weight"), F.col(settings.label_column).alias(
        "label"
    )
    weighted = (
        encoding.transform(rows).select(*columns, "features").filter("weight > 0")
    )
    with cached(weighted) as vectors:
        weight_sum = vectors.agg(F.sum("weight")).first()[0]
        fitted = LogisticRegression(
            regParam=settings.strength or settings.ridge / weight_sum,
            elasticNetParam=settings.l1_share if settings.strength else 0.0,
            standardization=not settings.ridge,
            weightCol="weight",
            tol=GRADIENT_TOLERANCE**2,
            maxIter=LBFGS_MAX_STEPS,
        ).fit(vectors)
        intercept = fitted.intercept
        if math.isinf(intercept):
            intercept = math.copysign(SATURATION_LOG_ODDS, intercept)
        model = _build_mllib_model(fitted.coefficients.toArray(), intercept, settings)
        gradient, means, squares = _slot_sums(model, vectors) / weight_sum

    centres, ranges = _slot_scales(encoding, scales)
    l1, l2 = _penalty_factors(
        settings, weight_sum, np.maximum(squares - means**2, 0) / ranges**2, ranges
    )
    weights = np.append(model.coefficients.toArray(), 0) * ranges
    scaled_gradient = (gradient - centres * gradient[-1]) / ranges + l2 * weights
    max_subgrad = _max_abs_subgradient(weights, scaled_gradient, l1)
    return model, Convergence(
        fitted.summary.totalIterations, max_subgrad < GRADIENT_TOLERANCE
    )


def _slot_sums(model: LogisticRegressionModel, vectors: DataFrame) -> np.ndarray:
    """Return the weighted sums of ``value * error``, ``value`` and ``value**2`` for each slot."""
    error = vector_to_array("probability")[1] - F.col("label")
    scored = model.transform(vectors).withColumn("error", error)
    weighted = F.col("weight") * F.col("value")
    agg_exprs = [
        F.sum(weighted * factor) for factor in (F.col("error"), 1, F.col("value"))
    ]
    totals = np.zeros((model.numFeatures + 1, 3))
    entries = explode_nonzero_slots(scored, ["weight", "error"])
    for slot, *slot_totals in entries.groupBy("slot").agg(*agg_exprs).collect():
        totals[slot] = slot_totals
    totals[-1, 0] = scored.agg(F.sum(F.col("weight") * F.col("error"))).first()[0]
    return totals.T


def _build_mllib_model(
    weights: np.ndarray, intercept: float, settings: Logistic
) -> LogisticRegressionModel:
    """Build an MLlib model from the given weights. Only the JVM class has such a constructor."""
    java_class = "org.apache.spark.ml.classification.LogisticRegressionModel"
    arguments = (
        LogisticRegressionModel._randomUID(),
        Vectors.dense(weights),
        float(intercept),
    )
    model = LogisticRegressionModel(JavaWrapper._new_java_obj(java_class, *arguments))
    return model._set(regParam=settings.strength, elasticNetParam=settings.l1_share)
