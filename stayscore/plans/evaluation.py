"""Evaluation jobs for the models in the score log.

Only scores with a probability in [0, 1] are used, and duplicates are counted once. A score predicts
churn if its probability is strictly greater than 0.5.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscore.columns import CATEGORICAL_COLUMNS
from stayscore.functions.metrics import CONFUSION_CELLS, metric, metric_interval
from stayscore.functions.numbers import clip, safe_divide
from stayscore.models.grouped import fit_per_group
from stayscore.operators import curves
from stayscore.operators.confusion import (
    METRIC_LABELS,
    FULL_REPORT,
    compute_confusion_matrix,
    confusion_by_segment,
    head_to_head,
    unpivot_confusion_matrix,
    report_lines,
    report_table,
)
from stayscore.operators.ordering import latest_per_key
from stayscore.operators.scores import (
    deduplicate_outcomes,
    deduplicate_scores,
    filter_valid_scores,
)
from stayscore.sources.reports import read_model_reports, write_model_reports
from stayscore.sources.storage import new_scratch_path
from stayscore.sources.tables import read_table

BY_MODEL = ["model_id"]

# A HyperLogLog sketch of 2^14 bytes has a standard error of 0.8%, and far less at low cardinality.
HLL_LG_CONFIG_K = 14
# Probabilities are clipped this far from 0 and 1 to keep their log-odds finite.
MIN_PROBABILITY = 1e-6


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's full 2x2 confusion matrix in long format, suitable for a heat map."""
    return unpivot_confusion_matrix(
        compute_confusion_matrix(_read_distinct_scores(spark, data_dir), BY_MODEL),
        BY_MODEL,
    )


def metric_report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each model's evaluation as the nine-line text report."""
    return report_lines(
        compute_confusion_matrix(_read_distinct_scores(spark, data_dir), BY_MODEL),
        FULL_REPORT,
        BY_MODEL,
    )


def write_metric_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one CSV report per registered model and return the contents of the files.

    A model without scores gets an all-zero report.
    """
    output_dir = output_dir or new_scratch_path(spark, "metric-reports")
    registry_df = read_table(spark, data_dir, "model_registry").select(*BY_MODEL)
    counts = registry_df.join(
        compute_confusion_matrix(_read_distinct_scores(spark, data_dir), BY_MODEL),
        BY_MODEL,
        "left",
    )
    reports = report_table(
        counts.fillna(0, list(CONFUSION_CELLS)), FULL_REPORT, BY_MODEL
    )
    write_model_reports(reports, output_dir)
    return read_model_reports(
        spark, output_dir, [METRIC_LABELS[name] for name in FULL_REPORT.rows]
    )


def metric_confidence_intervals(
    spark: SparkSession, data_dir: str, confidence: float = 0.95
) -> DataFrame:
    """Compute confidence intervals for each model's metrics, to tell real differences from noise."""
    intervals = []
    for name in ("accuracy", "precision", "recall"):
        low, high = metric_interval(name, confidence)
        metric_label = F.lit(METRIC_LABELS[name]).alias("metric")
        value = metric(name).alias("value")
        intervals.append(
            F.struct(metric_label, value, low.alias("low"), high.alias("high"))
        )
    counts = compute_confusion_matrix(_read_distinct_scores(spark, data_dir), BY_MODEL)
    return counts.select(*BY_MODEL, F.inline(F.array(*intervals)))


def metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, precision and recall per model and customer segment."""
    customers = read_table(spark, data_dir, "subscribers")
    counts = confusion_by_segment(
        _read_distinct_scores(spark, data_dir), customers, CATEGORICAL_COLUMNS, BY_MODEL
    )
    return counts.select("*", metric("precision"), metric("recall"))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision, recall and F1 at thresholds from 0% to 100%."""
    counts = curves.confusion_by_threshold(
        _read_distinct_scores(spark, data_dir), BY_MODEL
    )
    return counts.select("*", metric("precision"), metric("recall"), metric("f1"))


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact threshold that maximizes each model's F1, since 0.5 misses many churners."""
    best_df = curves.best_f1(_compute_operating_points(spark, data_dir), BY_MODEL)
    return best_df.select("model_id", "cutoff", "tp", "fp", "fn", "f1")


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every point on each model's exact ROC curve."""
    return _compute_operating_points(spark, data_dir).select(
        "model_id",
        "cutoff",
        "tp",
        "fp",
        metric("recall").alias("tpr"),
        safe_divide(F.col("fp"), F.col("fp") + F.col("tn")).alias("fpr"),
    )


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute threshold-independent metrics per model: exact ROC AUC and average precision."""
    return curves.ranking_summary(_compute_operating_points(spark, data_dir), BY_MODEL)


def approx_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 101-point approximate ROC curve per model for plotting, regardless of log size."""
    return curves.approximate_roc(_read_distinct_scores(spark, data_dir), BY_MODEL)


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted probabilities with the observed churn rate per bin."""
    return curves.compute_calibration(_read_distinct_scores(spark, data_dir), BY_MODEL)


def recalibrate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Platt scaling to calibrate each model's probabilities against the observed outcomes.

    The calibrated log-odds are ``intercept + slope * log-odds``. A slope below 1 indicates an
    overconfident model. A small ridge penalty keeps the slope finite.
    Models with only one observed class are omitted.
    """
    probability = clip(F.col("probability"), MIN_PROBABILITY, 1 - MIN_PROBABILITY)
    terms = {"slope": F.log(probability / (1 - probability))}
    coefficients = fit_per_group(
        _read_distinct_scores(spark, data_dir), "model_id", terms
    )
    return coefficients.select(
        "model_id", F.col("rows").alias("scores"), "intercept", "slope"
    )


def score_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's population stability index (PSI) between successive months with scores.

    PSI needs no labels, so it detects drift before outcomes are known. Above 0.25, drift is large.
    """
    scores = _read_distinct_scores(spark, data_dir).withColumn(
        "month_start", _month_scored()
    )
    return curves.compute_stability_index(scores, BY_MODEL, "month_start")


def lift_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift by descending score decile, showing how many churners a campaign would reach."""
    log_df = read_table(spark, data_dir, "score_log")
    return curves.decile_lift(
        deduplicate_outcomes(log_df), BY_MODEL, "score_id", filter_valid_scores(log_df)
    )


def compare_models_pairwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of models on their latest scores for the customers both have scored."""
    scores = _read_scores_with_customer_id(spark, data_dir).select(
        "model_id", "customer_id", "scored_at", "score_id", "label", "prediction"
    )
    latest_scores = latest_per_key(
        scores, ["model_id", "customer_id"], ["scored_at", "score_id"]
    )
    return head_to_head(latest_scores)


def approx_customers_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct customers each model scores and flags per month."""

    def approx_distinct(customer_id: Column) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(customer_id, HLL_LG_CONFIG_K))

    customer_id = F.col("customer_id")
    return (
        _read_scores_with_customer_id(spark, data_dir)
        .groupBy("model_id", _month_scored().alias("month_start"))
        .agg(
            approx_distinct(customer_id).alias("customers_scored"),
            approx_distinct(F.when(F.col("prediction") == 1, customer_id)).alias(
                "customers_flagged"
            ),
        )
    )


def _month_scored() -> Column:
    return F.trunc(F.col("scored_at").cast("date"), "month")


def _read_distinct_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_scores(read_table(spark, data_dir, "score_log"))


def _read_scores_with_customer_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid scores with a ``customer_id``, for aggregations unaffected by duplicates."""
    scores = filter_valid_scores(read_table(spark, data_dir, "score_log"))
    return scores.filter(F.col("customer_id").isNotNull())


def _compute_operating_points(spark: SparkSession, data_dir: str) -> DataFrame:
    log_df = read_table(spark, data_dir, "score_log")
    return curves.operating_points(
        deduplicate_outcomes(log_df), BY_MODEL, filter_valid_scores(log_df)
    )
