"""Evaluation across all thresholds: ROC curves, ranking metrics, lift and calibration.

Inputs have a ``probability`` in [0, 1], a 0/1 ``label`` and non-null group columns, usually the
model. No operator sorts an entire group in one task. The optional ``shaped_like`` argument is a
cheaper-to-scan DataFrame with a similar probability distribution, used to balance partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayscore.functions.metrics import symmetric_kl_divergence, metric
from stayscore.functions.numbers import safe_divide
from stayscore.operators.ordering import with_running_totals, with_range_slices
from stayscore.operators.quantiles import SKETCH_ACCURACY

# Number of quantiles summarising the positive class; n quantiles add at most 1/(2n) error to a rate.
POSITIVE_QUANTILES = 500


def _class_counts() -> list[Column]:
    return [
        F.sum("label").alias("positives"),
        F.sum(1 - F.col("label")).alias("negatives"),
    ]


def operating_points(
    scored: DataFrame, group: Sequence[str], shaped_like: DataFrame | None = None
) -> DataFrame:
    """Compute confusion counts at every distinct probability (``cutoff``).

    Rows at or above the cutoff are predicted positive; ``positives`` and ``negatives`` count the
    rows exactly at the cutoff. Ties are aggregated before the shuffle, so models with few distinct
    scores are cheap to evaluate.
    """
    score_counts = scored.groupBy(*group, "probability").agg(*_class_counts())
    sliced = with_range_slices(
        score_counts,
        -F.col("probability"),
        shaped_like=scored if shaped_like is None else shaped_like,
    )
    measures = {"positives": F.col("positives"), "negatives": F.col("negatives")}
    return with_running_totals(sliced, group, [F.desc("probability")], measures).select(
        *group,
        F.col("probability").alias("cutoff"),
        "positives",
        "negatives",
        F.col("running_positives").alias("tp"),
        F.col("running_negatives").alias("fp"),
        (F.col("all_positives") - F.col("running_positives")).alias("fn"),
        (F.col("all_negatives") - F.col("running_negatives")).alias("tn"),
    )


def ranking_summary(points: DataFrame, group: Sequence[str]) -> DataFrame:
    """Compute exact ``auc`` and ``average_precision`` from operating points; null if undefined."""
    positives = F.col("positives")
    negatives = F.col("negatives")
    tp = F.col("tp")
    mann_whitney_u = F.sum(negatives * (tp - positives / 2))
    precision_sum = F.sum(positives * (tp / (tp + F.col("fp"))))
    return points.groupBy(*group).agg(
        F.sum(positives).alias("positives"),
        F.sum(negatives).alias("negatives"),
        F.try_divide(
            mann_whitney_u, F.sum(positives).cast("double") * F.sum(negatives)
        ).alias("auc"),
        F.try_divide(precision_sum, F.sum(positives)).alias("average_precision"),
    )


def roc_area(scored: DataFrame, group: Sequence[str]) -> DataFrame:
    """Compute the exact area under the ROC curve (``auc``) for each group."""
    return ranking_summary(operating_points(scored, group), group).select(*group, "auc")


def best_f1(points: DataFrame, group: Sequence[str]) -> DataFrame:
    """Return the operating point with the highest F1 per group, breaking ties by higher cutoff."""
    best = F.max(F.struct(metric("f1"), "cutoff", "tp", "fp", "fn")).alias("best")
    return points.groupBy(*group).agg(best).select(*group, "best.*")


def confusion_by_threshold(scored: DataFrame, group: Sequence[str]) -> DataFrame:
    """Compute confusion counts at each ``threshold_pct`` from 0 to 100.

    Rows strictly above the threshold are predicted positive. Each row is counted once, under the
    highest threshold it exceeds, rather than once per threshold.
    """
    # Floating-point error can put 100 * probability on either side of an integer, so compare
    # against the nearest threshold directly.
    nearest_pct = F.rint(F.col("probability") * 100).cast("int")
    max_exceeded_pct = nearest_pct - (F.col("probability") <= nearest_pct / 100).cast(
        "int"
    )
    histogram = scored.groupBy(*group, max_exceeded_pct.alias("passed")).agg(
        *_class_counts()
    )
    prediction = (F.col("passed") >= F.col("threshold_pct")).cast("int")
    return (
        histogram.withColumn(
            "threshold_pct", F.explode(F.sequence(F.lit(0), F.lit(100)))
        )
        .groupBy(*group, "threshold_pct")
        .agg(
            F.sum(prediction * F.col("positives")).alias("tp"),
            F.sum(prediction * F.col("negatives")).alias("fp"),
            F.sum((1 - prediction) * F.col("positives")).alias("fn"),
            F.sum((1 - prediction) * F.col("negatives")).alias("tn"),
        )
    )


def approximate_roc(scored: DataFrame, group: Sequence[str]) -> DataFrame:
    """Estimate the best ``tpr`` at each false positive rate ``fpr_pct`` (0 to 100) in one pass.

    An FPR of x% corresponds to predicting positive above the (100 - x)th percentile of the negative
    class. One quantile sketch per class gives that threshold and the fraction of positives above
    it, with both rates accurate to within 0.002. Groups missing either class are omitted.
    """

    def class_quantiles(label: int, levels: list[float]) -> Column:
        class_scores = F.when(F.col("label") == label, F.col("probability"))
        return F.percentile_approx(class_scores, levels, SKETCH_ACCURACY)

    midpoints = [
        (step + 0.5) / POSITIVE_QUANTILES for step in range(POSITIVE_QUANTILES)
    ]
    sketches = scored.groupBy(*group).agg(
        class_quantiles(0, [step / 100 for step in range(101)]).alias("negatives"),
        class_quantiles(1, midpoints).alias("positives"),
    )
    num_above_cutoff = F.size(
        F.filter("positives", lambda quantile: quantile > F.col("cutoff"))
    )
    tpr = F.when(F.col("fpr_pct") == 100, 1.0).otherwise(
        num_above_cutoff / POSITIVE_QUANTILES
    )
    return (
        sketches.filter(F.col("positives").isNotNull())
        .select("*", F.posexplode(F.reverse("negatives")).alias("fpr_pct", "cutoff"))
        .select(*group, "fpr_pct", tpr.alias("tpr"))
    )


def compute_calibration(
    scored: DataFrame, group: Sequence[str], num_bins: int = 10
) -> DataFrame:
    """Compute predicted and observed rates and the Brier score per equal-width probability bin."""
    probability = F.col("probability")
    label = F.col("label")
    return scored.groupBy(*group, _bin_number(num_bins).alias("bin_no")).agg(
        F.count("*").alias("scores"),
        F.avg(probability).alias("mean_probability"),
        F.avg(label).alias("churn_rate"),
        F.avg((probability - label) ** 2).alias("brier"),
    )


def compute_stability_index(
    scored: DataFrame, group: Sequence[str], period: str, num_bins: int = 10
) -> DataFrame:
    """Compute the population stability index (PSI) of scores against each group's previous period.

    Returns ``scores`` and ``stability_index``, which is null for a group's first period.
    """
    bin_counts = F.array(
        *[F.count_if(_bin_number(num_bins) == i) for i in range(num_bins)]
    )
    return (
        scored.groupBy(*group, period)
        .agg(bin_counts.alias("now"))
        .withColumn(
            "before", F.lag("now").over(Window.partitionBy(*group).orderBy(period))
        )
        .select(*group, period, "before", F.posexplode("now").alias("bin_no", "now"))
        .groupBy(*group, period)
        .agg(
            F.sum("now").alias("scores"),
            symmetric_kl_divergence(F.col("now"), F.get("before", "bin_no")).alias(
                "stability_index"
            ),
        )
    )


def _bin_number(num_bins: int) -> Column:
    return F.least(F.floor(F.col("probability") * num_bins), F.lit(num_bins - 1)).cast(
        "int"
    )


def decile_lift(
    scored: DataFrame,
    group: Sequence[str],
    key: str,
    shaped_like: DataFrame | None = None,
) -> DataFrame:
    """Compute ``lift`` and the cumulative fraction of positives ``captured`` per group and decile.

    Rows are ranked by descending probability, then by the numeric ``key``, so even a large set of
    tied scores is split exactly across deciles and distributed across tasks.
    """
    sliced = with_range_slices(
        scored, -F.col("probability"), F.col(key), shaped_like=shaped_like
    )
    measures = {"rows": F.lit(1), "positives": F.col("label")}
    ranked = with_running_totals(sliced, group, [F.desc("probability"), key], measures)
    decile = F.expr("1 + 10 * (running_rows - 1) div all_rows").cast("int")
    total_positives = F.max("all_positives")
    return ranked.groupBy(*group, decile.alias("decile")).agg(
        F.count("*").alias("scores"),
        F.sum("label").alias("positives"),
        safe_divide(F.avg("label"), total_positives / F.max("all_rows")).alias("lift"),
        safe_divide(F.max("running_positives"), total_positives).alias("captured"),
    )
