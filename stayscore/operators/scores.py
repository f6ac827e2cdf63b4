"""Validate and deduplicate the score log for evaluation. Supports batch and streaming input."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscore.functions.risk import label, prediction


def filter_valid_scores(log_df: DataFrame) -> DataFrame:
    """Keep rows with a probability in [0, 1], replacing ``churn`` with ``label`` and ``prediction``.

    Duplicates are retained, so aggregations that are unaffected by them can avoid the shuffle in
    :func:`deduplicate_scores`.
    """
    probability = F.col("probability")
    return (
        log_df.filter(probability.between(0.0, 1.0))
        .withColumns({"label": label(), "prediction": prediction(probability)})
        .drop("churn")
    )


def deduplicate_scores(log_df: DataFrame) -> DataFrame:
    """Return the valid scores, deduplicated by ``score_id``."""
    return filter_valid_scores(log_df).dropDuplicates(["score_id"])


def deduplicate_outcomes(log_df: DataFrame) -> DataFrame:
    """Return the distinct ``score_id, model_id, probability, label`` rows of the valid scores.

    Redelivered records are exact duplicates, so all four columns can be deduplication keys. This
    prevents column pruning below the shuffle, letting every consumer in a query plan reuse it.
    """
    return (
        filter_valid_scores(log_df)
        .select("score_id", "model_id", "probability", "label")
        .distinct()
    )
