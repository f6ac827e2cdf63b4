"""Deterministic train/test splits, folds, class balancing and experiment group assignment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscore.functions import draws
from stayscore.functions.risk import baseline_log_odds, label, logistic
from stayscore.operators.sampling import oversample, undersample
from stayscore.operators.splitting import Holdout, training_rows, with_stratified_folds
from stayscore.sources.tables import read_table

# Fraction of customers in each experiment group, and the number of contact waves.
OFFER_GROUPS = {"A": 0.55, "B": 0.21, "C": 0.24}
CONTACT_WAVES = 72


def split_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split customers 80/20 by a hash of their id, so each one always gets the same split."""
    holdout = Holdout()
    customers = read_table(spark, data_dir, "subscribers")
    return holdout.assign(
        customers.select("customer_id", holdout.bucket().alias("bucket"))
    )


def split_random(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Split plan accounts 80/20 by a seeded random value per row, as their ids are unreliable."""
    return Holdout(key=None, seed=seed).assign(
        read_table(spark, data_dir, "plan_accounts")
    )


def stratified_folds(spark: SparkSession, data_dir: str, folds: int = 3) -> DataFrame:
    """Assign training customers to cross-validation folds, stratified by churn label."""
    return with_stratified_folds(
        _load_training_labels(spark, data_dir), "customer_id", folds
    )


def undersample_majority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance the training set by taking an exact-size sample of the majority class."""
    return undersample(_load_training_labels(spark, data_dir), "customer_id")


def oversample_minority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance the training set by replicating minority class rows evenly."""
    oversampled = oversample(_load_training_labels(spark, data_dir), "customer_id")
    return oversampled.select("customer_id", "copy_no", "label")


def assign_offer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers to weighted experiment groups and contact waves, based only on their id."""
    key = F.col("customer_id")
    random_draws = read_table(spark, data_dir, "subscribers").select(
        key, draws.uniform(key, "group").alias("draw")
    )
    return random_draws.withColumns(
        {
            "offer_group": draws.weighted_choice(F.col("draw"), OFFER_GROUPS),
            "wave": draws.uniform_int(draws.uniform(key, "wave"), 1, CONTACT_WAVES + 1),
        }
    )


def risk_weighted_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample customers for interviews with probability equal to their baseline churn risk.

    ``sample_weight`` is the inverse probability weight, which corrects the sampling bias when
    extrapolating responses to all customers.
    """
    return (
        read_table(spark, data_dir, "subscribers")
        .select("customer_id", logistic(baseline_log_odds()).alias("risk"))
        .filter(draws.bernoulli(F.col("customer_id"), "pick", F.col("risk")))
        .withColumn("sample_weight", 1 / F.col("risk"))
    )


def _load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    training = training_rows(read_table(spark, data_dir, "subscribers"))
    return training.select("customer_id", label().alias("label"))
