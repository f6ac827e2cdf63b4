"""NumPy reference implementations of features, models and metrics, for validating Spark jobs."""

import hashlib
import math
import re
from collections.abc import Sequence

import numpy as np
import pandas as pd

from stayscore.columns import CATEGORICAL_COLUMNS

_DECIMAL = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")


def read(data_dir: str, table_name: str) -> pd.DataFrame:
    """Read a Parquet table into a pandas DataFrame."""
    return pd.read_parquet(f"{data_dir}/{table_name}.parquet")


def number(value: str | float | None) -> float:
    """Parse a value as a float, returning NaN if it is missing, invalid or non-finite."""
    if value is None or isinstance(value, str) and not _DECIMAL.fullmatch(value):
        return math.nan
    return float(value) if math.isfinite(float(value)) else math.nan


def prepare_labelled_records(
    records: pd.DataFrame, key: str = "customer_id", seed: int = 1234
) -> pd.DataFrame:
    """Parse the charge columns and add ``label``, ``key_hash`` and ``is_training``."""
    hashes = [
        hashlib.md5(f"split{seed}:{value}".encode()).hexdigest()
        for value in records[key]
    ]
    key_hash = np.array([int(digest[:8], 16) for digest in hashes])
    return records.assign(
        monthly_charges=records.monthly_charges.map(number),
        total_charges=records.total_charges.map(number),
        label=(records.churn == "Yes").astype(int),
        key_hash=key_hash,
        is_training=key_hash % 100 < 80,
    )


def split(records: pd.DataFrame, **split_options) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Split records into training and test sets, dropping any without tenure or monthly charges."""
    valid = prepare_labelled_records(records, **split_options).dropna(
        subset=["tenure", "monthly_charges"]
    )
    return valid[valid.is_training], valid[~valid.is_training]


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def minimise(
    x: np.ndarray, y: np.ndarray, l2=1e-10, l1=0.0, row_weights=None
) -> np.ndarray:
    """Find weights minimising mean log loss + l1 * |w| + l2 * w^2 / 2 by proximal Newton steps."""
    l1, l2 = (np.broadcast_to(penalty, x.shape[1]) for penalty in (l1, l2))
    sample_weights = (
        np.full(len(y), 1 / len(y))
        if row_weights is None
        else row_weights / row_weights.sum()
    )

    def objective(w: np.ndarray) -> float:
        return (
            sample_weights @ (np.logaddexp(0, x @ w) - y * (x @ w))
            + l1 @ np.abs(w)
            + l2 @ w**2 / 2
        )

    weights = np.zeros(x.shape[1])
    for _ in range(100):
        p = sigmoid(x @ weights)
        gradient = x.T @ (sample_weights * (p - y)) + l2 * weights
        hessian = (x.T * sample_weights * p * (1 - p)) @ x + np.diag(l2)
        if l1.any():
            step = _lasso_step(weights, gradient, hessian, l1)
        else:
            step = -np.linalg.solve(hessian, gradient)
        while objective(weights + step) > objective(weights) + 1e-15:
            step /= 2
        weights += step
        if step @ hessian @ step < 1e-13:
            return weights
    raise AssertionError("the exact fit did not converge")


def _lasso_step(weights, gradient, hessian, l1) -> np.ndarray:
    new_weights = weights.copy()
    for _ in range(100):
        for i, row in enumerate(hessian):
            rho = row[i] * new_weights[i] - gradient[i] - row @ (new_weights - weights)
            new_weights[i] = math.copysign(max(abs(rho) - l1[i], 0), rho) / row[i]
    return new_weights - weights


class ExactModel:
    """Logistic regression on one-hot and numeric features, fitted to machine precision."""

    def __init__(
        self,
        training: pd.DataFrame,
        columns: Sequence[str] = CATEGORICAL_COLUMNS,
        strength: float = 0.0,
        l1_share: float = 0.0,
        row_weights: np.ndarray | None = None,
    ) -> None:
        self.training = training
        self.fill = training.total_charges.quantile(0.5, interpolation="lower")
        categories = {name: training[name].dropna().unique() for name in columns}
        self.slots = [(name, value) for name in columns for value in categories[name]]
        self.slots += [
            (name, None) for name in ("tenure", "monthly_charges", "total_charges")
        ]
        self.slots += [("intercept", None)]
        x = self._matrix(training)
        self._spread = x.std(axis=0, ddof=1)
        self._l1 = strength * l1_share
        self._l2 = strength * (1 - l1_share)
        has_variance = self._spread > 0
        scale = np.where(has_variance, self._spread, 1)
        centre = np.where(has_variance, x.mean(axis=0), 0)
        y = training.label.to_numpy()
        penalties = (self._l2 * has_variance + 1e-10, self._l1 * has_variance)
        self.weights = (
            minimise((x - centre) / scale, y, *penalties, row_weights) / scale
        )
        self.weights[-1] -= centre @ self.weights

    def _matrix(self, records: pd.DataFrame) -> np.ndarray:
        imputed = records.fillna({"total_charges": self.fill}).assign(intercept=1)
        columns = [
            imputed[name] if value is None else imputed[name] == value
            for name, value in self.slots
        ]
        return np.column_stack(columns).astype(float)

    def probabilities(self, records: pd.DataFrame) -> np.ndarray:
        """Predict the churn probability for each record."""
        return sigmoid(self._matrix(records) @ self.weights)

    def objective(self, weights: Sequence[float] | None = None) -> float:
        """Return penalised mean training log loss for fitted or given weights (``slots`` order)."""
        weights = self.weights if weights is None else np.array(weights)
        log_odds = self._matrix(self.training) @ weights
        scaled = weights * self._spread
        loss = np.mean(np.logaddexp(0, log_odds) - self.training.label * log_odds)
        return loss + self._l1 * np.abs(scaled).sum() + self._l2 * (scaled**2).sum() / 2


def roc_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Return the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2


def compute_confusion_counts(
    labels: Sequence[int], probabilities: Sequence[float]
) -> dict[str, int]:
    """Return the confusion matrix counts at a threshold of 0.5."""
    counts = np.bincount(
        2 * np.asarray(labels) + (np.asarray(probabilities) > 0.5), minlength=4
    )
    return dict(zip(("tn", "fp", "fn", "tp"), counts.tolist()))


def fraction_within_tolerance(
    tolerance: float, actual: Sequence[float], expected: Sequence[float]
) -> float:
    """Return the fraction of values within an absolute tolerance of the expected values."""
    return np.mean(np.abs(np.asarray(actual) - np.asarray(expected)) <= tolerance)
