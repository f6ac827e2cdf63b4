"""Streaming jobs over the score log: daily model metrics and churn risk alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stayscore.functions.metrics import CONFUSION_CELLS, metric
from stayscore.functions.risk import DECISION_THRESHOLD
from stayscore.operators.confusion import compute_confusion_matrix
from stayscore.operators.scores import filter_valid_scores
from stayscore.sources.storage import new_scratch_path
from stayscore.sources.tables import read_feed
from stayscore.streaming import runner
from stayscore.streaming.repeats import deduplicate_stream
from stayscore.streaming.score_history import SCORE_FIELDS, SERIES_KEY, ScoreHistory
from stayscore.streaming.tables import AggregateTable, UpsertTable

MODEL_DAY_KEY = ["model_id", "scored_on"]


def daily_confusion_table(spark: SparkSession, output_dir: str) -> AggregateTable:
    """Return the table of confusion counts, accuracy and F1 per model and scoring date."""
    schema = (
        "model_id bigint, scored_on date, tp bigint, fp bigint, fn bigint, tn bigint, "
        "accuracy double, f1 double"
    )
    return AggregateTable(spark, f"{output_dir}/daily", schema, _merge_daily_counts)


def _merge_daily_counts(counts: DataFrame) -> DataFrame:
    totals = counts.groupBy(*MODEL_DAY_KEY).agg(
        *[F.sum(cell).alias(cell) for cell in CONFUSION_CELLS]
    )
    return totals.select("*", metric("accuracy"), metric("f1"))


def start_daily_confusion(
    score_log: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start the query that updates :func:`daily_confusion_table`.

    Scores are aggregated by event date, no matter how late they arrive.
    """
    table = daily_confusion_table(score_log.sparkSession, output_dir)
    scores = filter_valid_scores(score_log).withColumn(
        "scored_on", F.col("scored_at").cast("date")
    )
    unique_scores = deduplicate_stream(
        scores.select("score_id", *MODEL_DAY_KEY, "label", "prediction")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.add(
            _merge_daily_counts(compute_confusion_matrix(batch_df, MODEL_DAY_KEY)),
            batch_id,
        )

    return runner.start(unique_scores, write_batch, output_dir, every)


def stream_daily_confusion(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute daily confusion counts and F1 per model from the stream of labelled scores."""
    output_dir = output_dir or new_scratch_path(spark, "daily-confusion")
    runner.await_termination(
        start_daily_confusion(read_feed(spark, data_dir, "score_log"), output_dir)
    )
    return daily_confusion_table(spark, output_dir).read()


def alert_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    """Return the table of alerts: scores that predict churn where the previous score did not."""
    schema = (
        "score_id bigint, model_id bigint, customer_id bigint, "
        "previous_probability double, probability double"
    )
    return UpsertTable(spark, f"{output_dir}/alerts", schema, ["score_id"])


def alert_changes(linked_scores: DataFrame) -> DataFrame:
    """Return the alert upserts and deletes (flagged ``deleted``) for newly linked scores."""
    previous_probability = F.col("previous.probability")
    was_low_risk = (previous_probability <= DECISION_THRESHOLD).eqNullSafe(True)
    # A new score has no existing alert to delete.
    affects_alert = (F.col("probability") > DECISION_THRESHOLD) & (
        was_low_risk | ~F.col("is_new")
    )
    return linked_scores.filter(affects_alert).select(
        "score_id",
        *SERIES_KEY,
        previous_probability.alias("previous_probability"),
        "probability",
        (~was_low_risk).alias("deleted"),
    )


def start_risk_alerts(
    score_log: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start the query that updates :func:`alert_table`.

    Scores are ordered by event time, no matter how late they arrive.
    """
    table = alert_table(score_log.sparkSession, output_dir)
    history = ScoreHistory(score_log.sparkSession, f"{output_dir}/history")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with history.insert(batch_df, batch_id) as linked_scores:
            table.add(alert_changes(linked_scores), batch_id)

    customer_scores = filter_valid_scores(score_log).filter(
        F.col("customer_id").isNotNull()
    )
    return runner.start(
        customer_scores.select(*SERIES_KEY, *SCORE_FIELDS),
        write_batch,
        output_dir,
        every,
    )


def stream_risk_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit an alert whenever a model's prediction for a customer flips from retention to churn."""
    output_dir = output_dir or new_scratch_path(spark, "risk-alerts")
    runner.await_termination(
        start_risk_alerts(read_feed(spark, data_dir, "score_log"), output_dir)
    )
    return alert_table(spark, output_dir).read()
