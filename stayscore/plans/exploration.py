"""Exploratory analysis of the customer table: previews, column profiles and churn rates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayscore.columns import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from stayscore.functions.metrics import symmetric_kl_divergence
from stayscore.functions.numbers import safe_divide
from stayscore.functions.risk import label
from stayscore.operators.categories import (
    CHURN_COUNTS,
    category_totals,
    compute_drift,
    pair_counts,
    stack_categories,
)
from stayscore.operators.changes import filter_upserts
from stayscore.operators.cleaning import cast_numeric_columns
from stayscore.operators.quantiles import (
    quantile_bins,
    unpivot_numeric_columns,
    summarise_numeric_columns,
)
from stayscore.sources.tables import read_table


def preview_subscribers(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Print the schema and return the first customers by id, with ``total_charges`` as a number.

    The ids are collected first, so wide columns are read only from the matching row groups.
    """
    customers = cast_numeric_columns(
        read_table(spark, data_dir, "subscribers"), "total_charges"
    )
    customers.printSchema()
    id_rows = customers.select("customer_id").orderBy("customer_id").take(rows)
    preview = customers.filter(
        F.col("customer_id").isin([row.customer_id for row in id_rows])
    )
    return preview.orderBy("customer_id").limit(rows)


def count_past_first_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all customers and those with a tenure above one month, to sanity-check a new load."""
    return read_table(spark, data_dir, "subscribers").agg(
        F.count("*").alias("customers"),
        F.count_if(F.col("tenure") > 1).alias("past_first_month"),
    )


def profile_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, blanks and distinct values per string column, to identify categorical ones."""
    customers = read_table(spark, data_dir, "subscribers")
    text_columns = [
        name for name, data_type in customers.dtypes if data_type == "string"
    ]
    # Aggregate free-text columns separately: grouped together, every combination would be unique.
    free_text = stack_categories(
        customers, sorted(set(text_columns) - set(CATEGORICAL_COLUMNS))
    )
    value = F.col("category")
    row_count = F.col("rows")
    return (
        category_totals(customers, CATEGORICAL_COLUMNS)
        .unionByName(
            free_text.groupBy("feature", "category").agg(F.count("*").alias("rows"))
        )
        .groupBy(F.col("feature").alias("column_name"))
        .agg(
            F.sum(F.when(value.isNull(), row_count).otherwise(0)).alias("null_values"),
            F.sum(F.when(F.trim(value) == "", row_count).otherwise(0)).alias(
                "blank_values"
            ),
            F.count(value).alias("distinct_values"),
            F.max(F.length(value)).alias("longest"),
        )
    )


def number_summary_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise tenure and charges by label: missing values, range, mean, spread and median."""
    return summarise_numeric_columns(
        _read_labelled_numeric_features(spark, data_dir), NUMERIC_COLUMNS, "label"
    )


def approx_quantile_bins(
    spark: SparkSession, data_dir: str, bins: int = 10
) -> DataFrame:
    """Bin each numeric feature by approximate quantiles and count churned customers per bin."""
    values = unpivot_numeric_columns(
        _read_labelled_numeric_features(spark, data_dir), NUMERIC_COLUMNS, ["label"]
    )
    counts = quantile_bins(values, bins)
    return counts.withColumnsRenamed({"rows": "customers", "positives": "churned"})


def churn_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customer count and churn rate for each category value, including null."""
    counts = category_totals(
        _read_labelled_subscribers(spark, data_dir), CATEGORICAL_COLUMNS, CHURN_COUNTS
    )
    return _with_churn_rate(counts)


def category_information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each categorical column's information value (IV) for predicting churn.

    As a rule of thumb, a column below 0.02 is too weak to include in a model and one above 0.3 is
    a strong predictor. The ``categories`` count includes null.
    """
    churned = F.col("positives")
    retained = F.col("rows") - F.col("positives")
    return (
        category_totals(
            _read_labelled_subscribers(spark, data_dir),
            CATEGORICAL_COLUMNS,
            CHURN_COUNTS,
        )
        .groupBy("feature")
        .agg(
            F.count("*").alias("categories"),
            symmetric_kl_divergence(churned, retained).alias("information_value"),
        )
    )


def category_pair_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn rates for each pair of categorical columns, to find useful feature crosses."""
    return _with_churn_rate(
        pair_counts(_read_labelled_subscribers(spark, data_dir), CATEGORICAL_COLUMNS)
    )


def churn_by_tenure_month(
    spark: SparkSession, data_dir: str, last_month: int = 120
) -> DataFrame:
    """Compute the churn rate per tenure month, including empty months, to help choose tenure bands.

    Tenure is capped at ``last_month``; null and negative values are excluded.
    """
    counts = (
        _read_labelled_subscribers(spark, data_dir)
        .filter(F.col("tenure") >= 0)
        .groupBy(F.least("tenure", F.lit(last_month)).alias("tenure_month"))
        .agg(F.count("*").alias("rows"), F.sum("label").alias("positives"))
    )
    months = spark.range(last_month + 1).select(
        F.col("id").cast("int").alias("tenure_month")
    )
    return _with_churn_rate(months.join(counts, "tenure_month", "left").fillna(0))


def retention_curves(
    spark: SparkSession, data_dir: str, last_month: int = 120
) -> DataFrame:
    """Estimate a monthly Kaplan-Meier retention curve for each contract type.

    Unlike raw churn rates, this accounts for right-censoring: an active customer counts as
    ``at_risk`` for the length of their tenure. Observations are censored at ``last_month``.
    """
    tenure = F.col("tenure")
    by_month = Window.partitionBy("contract").orderBy("tenure_month")
    remaining_months = by_month.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    return (
        _read_labelled_subscribers(spark, data_dir)
        .filter(tenure >= 0)
        .groupBy("contract", F.least(tenure, F.lit(last_month)).alias("tenure_month"))
        .agg(
            F.count("*").alias("rows"),
            F.count_if((F.col("label") == 1) & (tenure <= last_month)).alias("churned"),
        )
        .withColumn("at_risk", F.sum("rows").over(remaining_months))
        .withColumn(
            "retained",
            F.product(1 - F.col("churned") / F.col("at_risk")).over(by_month),
        )
        .drop("rows")
    )


def category_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-column distribution drift between each month's upserts and the customer table.

    The distance ranges from 0 (identical distributions) to 1 (no values in common); an increase
    indicates that the model needs retraining.
    """
    month = F.trunc(F.col("changed_at").cast("date"), "month").alias("month_start")
    updates = filter_upserts(read_table(spark, data_dir, "subscriber_updates"))
    deduplicated = updates.select("update_id", month, *CATEGORICAL_COLUMNS).distinct()
    distances = compute_drift(
        deduplicated,
        _read_labelled_subscribers(spark, data_dir),
        CATEGORICAL_COLUMNS,
        "month_start",
    )
    return distances.withColumnRenamed("rows", "updates")


def _read_labelled_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subscribers").withColumn("label", label())


def _read_labelled_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return cast_numeric_columns(
        _read_labelled_subscribers(spark, data_dir), *NUMERIC_COLUMNS
    )


def _with_churn_rate(counts: DataFrame) -> DataFrame:
    renamed = counts.withColumnsRenamed({"rows": "customers", "positives": "churned"})
    return renamed.withColumn(
        "churn_rate", safe_divide(F.col("churned"), F.col("customers"))
    )
