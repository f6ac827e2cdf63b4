"""Confusion matrices and classification reports for scored rows.

Scored rows have binary (0/1) ``label`` and ``prediction`` columns. Map-side aggregation reduces
them to counts, so only a few values per group are shuffled.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscore.functions.metrics import (
    CONFUSION_CELLS,
    confusion_counts,
    metric,
    format_metric,
)
from stayscore.functions.numbers import safe_divide
from stayscore.operators.categories import category_totals

# Display labels for the counts and metrics in report tables.
METRIC_LABELS = {
    "accuracy": "Accuracy",
    "precision": "Precision",
    "recall": "Recall",
    "f1": "F1 Score",
    "tp": "TP",
    "tn": "TN",
    "fp": "FP",
    "fn": "FN",
}
SEPARATOR_LINE = "-" * 25


@dataclass(frozen=True)
class ReportLayout:
    """Row order for a report table, plus line prefixes and number format for its text version."""

    rows: Sequence[str]
    count_lines: Mapping[str, str]
    metric_lines: Mapping[str, str]
    percent: bool


# The two published report formats.
FULL_REPORT = ReportLayout(
    rows=("accuracy", "precision", "recall", "f1", "tp", "tn", "fp", "fn"),
    count_lines={
        "tp": "True Positives (TP) : ",
        "tn": "True Negatives (TN) : ",
        "fp": "False Positives (FP): ",
        "fn": "False Negatives (FN): ",
    },
    metric_lines={
        "accuracy": "Accuracy : ",
        "precision": "Precision: ",
        "recall": "Recall   : ",
        "f1": "F1 Score : ",
    },
    percent=True,
)
COMPACT_REPORT = ReportLayout(
    rows=("tp", "tn", "fp", "fn", "precision", "recall", "f1"),
    count_lines={
        "tp": "True Positives (TP): ",
        "tn": "True Negatives (TN): ",
        "fp": "False Positives (FP): ",
        "fn": "False Negatives (FN): ",
    },
    metric_lines={
        "precision": "Precision: ",
        "recall": "Recall:    ",
        "f1": "F1 Score:  ",
    },
    percent=False,
)


def compute_confusion_matrix(scored: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Count ``tp, fp, fn, tn`` per group, or over all rows if ``group`` is empty."""
    return scored.groupBy(*group).agg(*confusion_counts())


def unpivot_confusion_matrix(counts: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Unpivot each confusion matrix into four ``label, prediction, scores, share_of_label`` rows."""
    label_totals = {1: F.col("tp") + F.col("fn"), 0: F.col("fp") + F.col("tn")}
    cells = [
        F.struct(
            F.lit(label).alias("label"),
            F.lit(prediction).alias("prediction"),
            F.col(cell).alias("scores"),
            safe_divide(F.col(cell), label_totals[label]).alias("share_of_label"),
        )
        for cell, (label, prediction) in CONFUSION_CELLS.items()
    ]
    return counts.select(*group, F.inline(F.array(*cells)))


def report_table(
    counts: DataFrame, layout: ReportLayout, group: Sequence[str] = ()
) -> DataFrame:
    """Build ``ordinal, metric, value`` report rows for each confusion matrix."""
    rows = [
        F.struct(
            F.lit(ordinal).alias("ordinal"),
            F.lit(METRIC_LABELS[name]).alias("metric"),
            (F.col(name) if name in CONFUSION_CELLS else metric(name))
            .cast("double")
            .alias("value"),
        )
        for ordinal, name in enumerate(layout.rows, start=1)
    ]
    return counts.select(*group, F.inline(F.array(*rows)))


def report_lines(
    counts: DataFrame, layout: ReportLayout, group: Sequence[str] = ()
) -> DataFrame:
    """Format each confusion matrix as a text report with ``line_no, line_text`` rows."""
    count_lines = [
        F.concat(F.lit(prefix), F.col(cell).cast("string"))
        for cell, prefix in layout.count_lines.items()
    ]
    metric_lines = [
        F.concat(F.lit(prefix), format_metric(name, percent=layout.percent))
        for name, prefix in layout.metric_lines.items()
    ]
    lines = F.posexplode(F.array(*count_lines, F.lit(SEPARATOR_LINE), *metric_lines))
    return counts.select(*group, lines.alias("line_no", "line_text")).withColumn(
        "line_no", F.col("line_no") + 1
    )


def confusion_by_segment(
    scored: DataFrame,
    customers: DataFrame,
    columns: Sequence[str],
    group: Sequence[str],
) -> DataFrame:
    """Compute confusion counts by group, categorical column (``feature``) and value (``category``).

    Scores are pre-aggregated by customer to avoid join skew: even a customer with a large share of
    all scores contributes only one row per group.
    """
    per_customer = compute_confusion_matrix(scored, [*group, "customer_id"])
    joined = per_customer.join(customers.select("customer_id", *columns), "customer_id")
    return category_totals(
        joined, columns, {cell: cell for cell in CONFUSION_CELLS}, group
    )


def head_to_head(predictions: DataFrame) -> DataFrame:
    """Compare models pairwise on shared customers, given one scored row per model and customer.

    Each customer's collected array has at most one entry per model. Customers with identical arrays
    are aggregated first, so model pairs are generated per distinct array rather than per customer.
    """
    outcome = F.struct(
        "model_id",
        "prediction",
        (F.col("prediction") == F.col("label")).alias("is_right"),
    )
    pattern_counts = (
        predictions.groupBy("customer_id")
        .agg(F.sort_array(F.collect_list(outcome)).alias("verdicts"))
        .filter(F.size("verdicts") > 1)
        .groupBy("verdicts")
        .count()
    )
    remaining_outcomes = F.slice("verdicts", F.col("place") + 2, F.size("verdicts"))
    a_correct = F.col("a.is_right")
    b_correct = F.col("b.is_right")
    conditions = {
        "customers": F.lit(True),
        "disagreements": F.col("a.prediction") != F.col("b.prediction"),
        "only_a_right": a_correct & ~b_correct,
        "only_b_right": b_correct & ~a_correct,
    }
    aggs = [
        F.sum(F.col("count") * cond.cast("int")).alias(name)
        for name, cond in conditions.items()
    ]
    return (
        pattern_counts.select("*", F.posexplode("verdicts").alias("place", "a"))
        .select("count", "a", F.explode(remaining_outcomes).alias("b"))
        .groupBy(
            F.col("a.model_id").alias("model_a"), F.col("b.model_id").alias("model_b")
        )
        .agg(*aggs)
    )
