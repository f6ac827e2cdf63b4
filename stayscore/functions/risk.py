"""Expressions for churn labels, log-odds and probabilities."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stayscore.functions.numbers import finite_or_null

DECISION_THRESHOLD = 0.5

# Compare log-odds at nine decimal places so that floating-point noise does not break ties.
LOG_ODDS_DECIMALS = 9

# Fixed coefficients of the baseline model, which needs no training.
BASELINE_INTERCEPT = -2.0
BASELINE_MONTH_TO_MONTH_WEIGHT = 1.0
BASELINE_TENURE_WEIGHT = -0.03
BASELINE_MONTHLY_CHARGES_WEIGHT = 0.01


def label(target: str = "churn", positive: str = "Yes") -> Column:
    """Return 1 if the target exactly matches ``positive``, or 0 for null and any other value."""
    return F.col(target).cast("string").eqNullSafe(positive).cast("int")


def is_month_to_month() -> Column:
    """Return 1 for customers on a month-to-month contract, else 0."""
    return F.col("contract").eqNullSafe("Month-to-month").cast("int")


def baseline_log_odds() -> Column:
    """Compute baseline log-odds; null unless tenure is present and monthly charges are finite."""
    return (
        BASELINE_INTERCEPT
        + BASELINE_TENURE_WEIGHT * F.col("tenure")
        + BASELINE_MONTHLY_CHARGES_WEIGHT * finite_or_null(F.col("monthly_charges"))
        + BASELINE_MONTH_TO_MONTH_WEIGHT * is_month_to_month()
    )


def logistic(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1.0 / (1.0 + F.exp(-log_odds))


def log_loss(log_odds: Column, outcome: Column) -> Column:
    """Compute the negative log-likelihood of a 0/1 outcome in a form that cannot overflow."""
    return (
        F.greatest(log_odds, F.lit(0.0))
        - outcome * log_odds
        + F.log1p(F.exp(-F.abs(log_odds)))
    )


def quantize_log_odds(log_odds: Column) -> Column:
    """Scale log-odds by ``10**LOG_ODDS_DECIMALS`` and round to a whole number for ranking."""
    return F.rint(log_odds * 10.0**LOG_ODDS_DECIMALS)


def is_above_zero(log_odds: Column) -> Column:
    """Check whether log-odds are positive, ignoring floating-point noise."""
    return quantize_log_odds(log_odds) > 0


def prediction(probability: Column, threshold: float = DECISION_THRESHOLD) -> Column:
    """Return 1 if the probability is strictly above the threshold, else 0."""
    return (probability > threshold).cast("int")
