"""Classification metrics over the count columns ``tp``, ``fp``, ``fn`` and ``tn``.

Precision, recall and F1 refer to the positive class. Undefined ratios return 0 instead of failing.
"""

from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

from stayscore.functions.numbers import clip, safe_divide

# Label and prediction of each cell of the confusion matrix.
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}

# Numerator and denominator of each metric.
_METRIC_FRACTIONS = {
    "accuracy": ("tp + tn", "tp + fp + fn + tn"),
    "precision": ("tp", "tp + fp"),
    "recall": ("tp", "tp + fn"),
    "f1": ("2 * tp", "2 * tp + fp + fn"),
}


def confusion_counts() -> list[Column]:
    """Return aggregates for the four confusion matrix counts from ``label`` and ``prediction``."""
    return [
        F.count_if(
            (F.col("label") == label) & (F.col("prediction") == prediction)
        ).alias(cell)
        for cell, (label, prediction) in CONFUSION_CELLS.items()
    ]


def metric(name: str) -> Column:
    """Compute ``accuracy``, ``precision``, ``recall`` or ``f1``, aliased to the metric name."""
    return safe_divide(*map(F.expr, _METRIC_FRACTIONS[name])).alias(name)


def format_metric(name: str, *, percent: bool) -> Column:
    """Format a metric to two decimal places, such as ``'7.50%'`` or ``'0.08'``.

    Rounds half to even. Uses integer arithmetic because a double cannot distinguish an exact tie
    from a near tie.
    """
    numerator, denominator = map(F.expr, _METRIC_FRACTIONS[name])
    scaled = numerator * (10_000 if percent else 100)
    denominator = F.greatest(denominator, F.lit(1))
    quotient = F.call_function("div", scaled, denominator)
    round_up = 2 * (scaled % denominator) + quotient % 2 > denominator
    formatted = (
        ((quotient + round_up.cast("int")) / 100).cast("decimal(5, 2)").cast("string")
    )
    return F.concat(formatted, F.lit("%")) if percent else formatted


def metric_interval(name: str, confidence: float) -> tuple[Column, Column]:
    """Return the Wilson interval for accuracy, precision or recall, or [0, 1] if undefined."""
    successes, trials = map(F.expr, _METRIC_FRACTIONS[name])
    z = NormalDist().inv_cdf((1 + confidence) / 2)
    centre = successes + z**2 / 2
    margin = z * F.sqrt(
        safe_divide(successes, trials) * (trials - successes) + z**2 / 4
    )
    scale = trials + z**2
    return clip((centre - margin) / scale, 0.0, 1.0), clip(
        (centre + margin) / scale, 0.0, 1.0
    )


def symmetric_kl_divergence(p_count: Column, q_count: Column) -> Column:
    """Aggregate two histograms (one row per bin) into their symmetric Kullback-Leibler divergence.

    Known as information value (IV) between labels and population stability index (PSI) between
    periods. Additive smoothing of 0.5 per bin in both histograms keeps the result finite.
    """
    p_count, q_count = p_count + 0.5, q_count + 0.5
    log_ratio = F.log(p_count / q_count)
    return F.sum(p_count * log_ratio) / F.sum(p_count) - F.sum(
        q_count * log_ratio
    ) / F.sum(q_count)
