"""Jobs that parse, clip, validate and impute numeric customer columns."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscore.columns import NUMERIC_COLUMNS
from stayscore.execution import cached, stored
from stayscore.functions import draws
from stayscore.functions.numbers import clip, finite_or_null
from stayscore.functions.risk import label
from stayscore.operators.cleaning import (
    fill_by_group,
    fill_missing,
    compute_fill_values,
    cast_numeric_columns,
)
from stayscore.operators.quantiles import column_medians, approx_medians
from stayscore.operators.sampling import mask_values
from stayscore.operators.splitting import training_rows
from stayscore.sources.tables import read_table

# Plausible range for monthly charges, and lower bound for total charges.
MONTHLY_CHARGES_RANGE = (18.25, 118.75)
MIN_TOTAL_CHARGES = 18.8
# Typical size of a billing error, and typical fraction of customers with missing total charges.
BILLING_ERROR_STDDEV = 200.0
MISSING_TOTAL_SHARE = Fraction(11, 7043)


def clean_and_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast total charges to a number (null if invalid) and encode churn as a 0/1 label."""
    customers = _read_subscribers_with_total(spark, data_dir)
    return customers.select("customer_id", "total_charges", label().alias("label"))


def clip_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip charges to a plausible range, so outliers from credits and typos do not bias a model."""
    monthly = F.col("monthly_charges")
    total = F.col("total_charges")
    monthly_clipped = clip(monthly, *MONTHLY_CHARGES_RANGE)
    total_clipped = clip(total, MIN_TOTAL_CHARGES)
    return _read_subscribers_with_total(spark, data_dir).select(
        "customer_id",
        monthly_clipped.alias("monthly_clipped"),
        total_clipped.alias("total_clipped"),
        ((monthly_clipped != monthly) | (total_clipped != total))
        .eqNullSafe(True)
        .alias("clipped"),
    )


def total_charges_vs_expected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare total charges with tenure times monthly charges to detect inconsistent records."""
    expected = clip(
        F.col("tenure") * finite_or_null(F.col("monthly_charges")), MIN_TOTAL_CHARGES
    )
    return _read_subscribers_with_total(spark, data_dir).select(
        "customer_id",
        expected.alias("expected_total"),
        F.col("total_charges").alias("billed_total"),
        (F.col("total_charges") / expected).alias("ratio"),
    )


def impute_total_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing total charges with the exact median of the training set."""
    totals = _read_subscribers_with_total(spark, data_dir).select(
        "customer_id", "total_charges"
    )
    return fill_missing(
        totals, compute_fill_values(training_rows(totals), ["total_charges"])
    )


def impute_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing total charges with the training median for the customer's market.

    ``origin`` records the source of each value: ``own`` (not imputed), ``market`` (market median)
    or ``overall`` (global median).
    """
    totals = _read_subscribers_with_total(spark, data_dir).select(
        "customer_id", "market_id", "total_charges"
    )
    imputed_df = fill_by_group(
        totals, training_rows(totals), "total_charges", "market_id", "market"
    )
    return imputed_df.select(
        "customer_id", "market_id", "total_charges_imputed", "origin"
    )


def approx_median_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median fill values for all numeric features in one pass with a quantile sketch."""
    customers = cast_numeric_columns(
        read_table(spark, data_dir, "subscribers"), *NUMERIC_COLUMNS
    )
    return approx_medians(training_rows(customers), NUMERIC_COLUMNS)


def masked_imputation_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask a realistic fraction of non-null totals and measure the median imputation error."""
    totals = _read_subscribers_with_total(spark, data_dir).select(
        "customer_id", "total_charges"
    )
    with cached(
        mask_values(totals, "customer_id", "total_charges", MISSING_TOTAL_SHARE)
    ) as masked_df:
        median = F.lit(
            column_medians(masked_df, ["total_charges"])["total_charges"]
        ).cast("double")
        holdout_df = stored(masked_df.filter(F.col("hidden").isNotNull()))
    return holdout_df.select(
        "customer_id",
        F.col("hidden").alias("true_total"),
        median.alias("filled_total"),
        F.abs(F.col("hidden") - median).alias("abs_error"),
    )


def perturb_total_charges(
    spark: SparkSession, data_dir: str, stddev: float = BILLING_ERROR_STDDEV
) -> DataFrame:
    """Add deterministic Gaussian noise to non-null totals to test sensitivity to billing errors."""
    noise = draws.normal(F.col("customer_id"), "noise", stddev=stddev)
    return (
        _read_subscribers_with_total(spark, data_dir)
        .filter(F.col("total_charges").isNotNull())
        .select("customer_id", "total_charges", noise.alias("noise"))
        .withColumn(
            "perturbed",
            clip(F.col("total_charges") + F.col("noise"), MIN_TOTAL_CHARGES),
        )
    )


def _read_subscribers_with_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return cast_numeric_columns(
        read_table(spark, data_dir, "subscribers"), "total_charges"
    )
