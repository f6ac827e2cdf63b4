"""Churn scoring with the baseline formula and stored scorecards, plus retention reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscore.execution import add_codegen_boundary
from stayscore.functions.risk import (
    baseline_log_odds,
    quantize_log_odds,
    is_above_zero,
    label,
    logistic,
)
from stayscore.models.features import filter_usable_records
from stayscore.models.scorecard import (
    MAX_TERMS,
    read_latest_scorecard,
    read_scorecards,
    score_with_scorecards,
)
from stayscore.operators.ordering import top_n_per_group
from stayscore.sources.storage import new_scratch_path, overwrite_table
from stayscore.sources.tables import read_table

STANDARD_CONTRACTS = ("Month-to-month", "One year", "Two year")


def fixed_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every customer with the baseline formula on contract, tenure and monthly charges."""
    log_odds = baseline_log_odds()
    return read_table(spark, data_dir, "subscribers").select(
        "customer_id",
        logistic(log_odds).alias("risk"),
        is_above_zero(log_odds).cast("int").alias("prediction"),
    )


def retention_call_list(
    spark: SparkSession, data_dir: str, per_market: int = 50
) -> DataFrame:
    """List the active customers with the highest churn risk in each market."""
    order_by = [quantize_log_odds(F.col("log_odds")).desc(), "customer_id"]
    customers = _score_active_customers(spark, data_dir)
    call_list = top_n_per_group(
        customers, ["market_id"], order_by, per_market, "call_rank"
    )
    return call_list.select("customer_id", "market_id", "call_rank", "risk")


def revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate expected churn and monthly revenue at risk by territory.

    Customers are pre-aggregated by market before the join to avoid skew from large markets.
    """
    metrics = {
        "customers": F.lit(1),
        "expected_leavers": F.col("risk"),
        "monthly_revenue": F.col("monthly_charges"),
        "revenue_at_risk": F.col("risk") * F.col("monthly_charges"),
    }
    return (
        _score_active_customers(spark, data_dir)
        .groupBy("market_id")
        .agg(*[F.sum(expr).alias(name) for name, expr in metrics.items()])
        .join(read_table(spark, data_dir, "markets"), "market_id", "left")
        .groupBy("territory")
        .agg(*[F.sum(name).alias(name) for name in metrics])
    )


def scorecard_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_terms: int = MAX_TERMS,
) -> DataFrame:
    """Apply all stored scorecards to all usable customers in one scan, and publish the scores.

    ``<output_dir>/scores`` is partitioned by scorecard. A rerun overwrites the partitions of
    current scorecards and preserves those of retired ones.
    """
    scores_dir = f"{output_dir or new_scratch_path(spark, 'scorecards')}/scores"
    scorecards = read_scorecards(spark, data_dir, max_terms)
    customers = filter_usable_records(read_table(spark, data_dir, "subscribers"))
    scores = score_with_scorecards(
        customers, scorecards, "scorecard_id", ["customer_id"]
    ).select(
        "scorecard_id",
        "customer_id",
        "probability",
        is_above_zero(F.col("log_odds")).cast("int").alias("prediction"),
    )
    stored = overwrite_table(
        scores, scores_dir, "scorecard_id", partitionOverwriteMode="dynamic"
    )
    return stored.filter(F.col("scorecard_id").isin(list(scorecards)))


def contract_what_if(
    spark: SparkSession,
    data_dir: str,
    offers: Sequence[str] = STANDARD_CONTRACTS,
    max_terms: int = MAX_TERMS,
) -> DataFrame:
    """Rescore each customer under each alternative contract, using the latest scorecard.

    ``offers`` is a local sequence of contract names; a customer's current contract is skipped.
    Points for the other features are computed once per customer.
    """
    scorecard = read_latest_scorecard(spark, data_dir, max_terms)
    other_points = F.col("other_points")
    offer = F.col("offered_contract")
    return (
        add_codegen_boundary(
            filter_usable_records(read_table(spark, data_dir, "subscribers"))
        )
        .withColumn("other_points", scorecard.log_odds(without=["contract"]))
        .withColumn(
            "current_probability", logistic(other_points + scorecard.points("contract"))
        )
        .withColumn(
            "offered_contract", F.explode(F.array_distinct(F.lit(list(offers))))
        )
        .filter(~offer.eqNullSafe(F.col("contract")))
        .select(
            "customer_id",
            offer,
            "current_probability",
            logistic(other_points + scorecard.points("contract", offer)).alias(
                "offered_probability"
            ),
        )
    )


def _score_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active customers that can be scored, with baseline ``log_odds`` and ``risk``."""
    return (
        read_table(spark, data_dir, "subscribers")
        .withColumn("log_odds", baseline_log_odds())
        .filter((label() == 0) & F.col("log_odds").isNotNull())
        .withColumn("risk", logistic(F.col("log_odds")))
    )
