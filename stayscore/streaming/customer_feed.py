"""Streaming jobs on the customer change feed: model scores, current risk and unseen categories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stayscore.columns import CATEGORICAL_COLUMNS
from stayscore.execution import BROADCAST_ROWS, add_codegen_boundary, materialize
from stayscore.functions.risk import baseline_log_odds, logistic
from stayscore.models.features import clean_inputs, is_usable, prepare_examples
from stayscore.models.training import ChurnModel, train
from stayscore.operators.categories import category_totals, stack_categories
from stayscore.operators.changes import CHANGE_ORDER, is_delete, filter_upserts
from stayscore.operators.ordering import latest_per_key
from stayscore.operators.splitting import get_train_split
from stayscore.sources.storage import VersionedDirectory, new_scratch_path
from stayscore.sources.tables import read_feed, read_table
from stayscore.streaming import runner
from stayscore.streaming.repeats import deduplicate_stream
from stayscore.streaming.tables import AppendTable, AggregateTable, UpsertTable

CATEGORY_VALUE = ["feature", "category"]


def score_table(spark: SparkSession, output_dir: str) -> AppendTable:
    """Return the table that stores the model score of every upsert."""
    schema = (
        "update_id bigint, customer_id bigint, all_seen boolean, probability double"
    )
    return AppendTable(spark, f"{output_dir}/scores", schema)


def start_model_scoring(
    updates: DataFrame, model: ChurnModel, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Score upserts with a logistic model and append deduplicated scores to :func:`score_table`.

    ``probability`` is null for records the model cannot score. ``all_seen`` is false if a null or
    unknown category value contributed nothing to the score.
    """
    spec = model.encoding.spec
    scorecard = model.scorecard()
    scores = add_codegen_boundary(clean_inputs(filter_upserts(updates), spec)).select(
        "update_id",
        "customer_id",
        scorecard.all_seen().alias("all_seen"),
        F.when(is_usable(spec), logistic(scorecard.log_odds())).alias("probability"),
    )
    table = score_table(updates.sparkSession, output_dir)
    return runner.start(deduplicate_stream(scores), table.add, output_dir, every)


def stream_model_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score incoming customer records with a model that is trained and saved beforehand.

    The model is trained on the first run only. Restarts load the saved model, so all scores in the
    table come from the same model.
    """
    output_dir = output_dir or new_scratch_path(spark, "model-scoring")
    models = VersionedDirectory(spark, f"{output_dir}/model")
    if models.latest() is None:
        examples = prepare_examples(read_table(spark, data_dir, "subscribers"))
        with models.publish() as model_dir:
            train(get_train_split(examples)).save(model_dir)
    updates = read_feed(spark, data_dir, "subscriber_updates")
    runner.await_termination(
        start_model_scoring(updates, ChurnModel.load(models.latest()), output_dir)
    )
    return score_table(spark, output_dir).read()


def risk_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    """Return the table that stores the baseline risk of every changed customer.

    It keeps the latest change by event time, regardless of arrival order.
    """
    schema = (
        "customer_id bigint, update_id bigint, changed_at timestamp_ntz, risk double"
    )
    return UpsertTable(
        spark, f"{output_dir}/risk", schema, ["customer_id"], CHANGE_ORDER
    )


def start_current_risk(
    updates: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Apply changes to :func:`risk_table`. The table handles ordering, so no state is needed."""
    table = risk_table(updates.sparkSession, output_dir)
    changes = updates.select(
        "customer_id",
        *CHANGE_ORDER,
        logistic(baseline_log_odds()).alias("risk"),
        is_delete().alias("deleted"),
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table.add(latest_per_key(batch, ["customer_id"], CHANGE_ORDER), batch_id)

    return runner.start(changes, write_batch, output_dir, every)


def stream_current_risk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each changed customer's current risk from the change feed."""
    output_dir = output_dir or new_scratch_path(spark, "current-risk")
    runner.await_termination(
        start_current_risk(read_feed(spark, data_dir, "subscriber_updates"), output_dir)
    )
    return risk_table(spark, output_dir).read().drop("changed_at")


def unseen_categories_table(spark: SparkSession, output_dir: str) -> AggregateTable:
    """Return the table of unseen category values, with update counts and first and last dates."""
    schema = (
        "feature string, category string, updates bigint, first_day date, last_day date"
    )
    return AggregateTable(spark, f"{output_dir}/unseen", schema, _merge_category_counts)


def _merge_category_counts(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy(*CATEGORY_VALUE).agg(
        F.sum("updates").alias("updates"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    )


def start_unseen_categories(
    updates: DataFrame,
    known_categories: DataFrame,
    output_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Track values missing from ``known_categories`` in :func:`unseen_categories_table`.

    ``known_categories`` has the columns ``feature, category, rows``. Frequent known values are
    filtered out before any shuffle, so only rare values enter the state store. The remaining known
    values are removed from each micro-batch's counts.
    """
    table = unseen_categories_table(updates.sparkSession, output_dir)
    frequent = F.broadcast(
        materialize(known_categories.orderBy(F.desc("rows")).limit(BROADCAST_ROWS))
    )
    upserts = filter_upserts(updates).withColumn(
        "day", F.col("changed_at").cast("date")
    )
    rare = (
        stack_categories(upserts, CATEGORICAL_COLUMNS, ["update_id", "day"])
        .filter(F.col("category").isNotNull())
        .join(frequent, CATEGORY_VALUE, "anti")
    )
    initial_stats = {
        "updates": F.lit(1),
        "first_day": F.col("day"),
        "last_day": F.col("day"),
    }

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        counts = _merge_category_counts(batch.withColumns(initial_stats))
        table.add(counts.join(known_categories, CATEGORY_VALUE, "anti"), batch_id)

    return runner.start(deduplicate_stream(rare), write_batch, output_dir, every)


def stream_unseen_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report incoming category values missing from the customer table, which a model would ignore.

    The first run snapshots the known values to avoid scanning the customer table in every batch.
    """
    output_dir = output_dir or new_scratch_path(spark, "unseen-categories")
    snapshots = VersionedDirectory(spark, f"{output_dir}/known")
    if snapshots.latest() is None:
        totals = category_totals(
            read_table(spark, data_dir, "subscribers"), CATEGORICAL_COLUMNS
        )
        with snapshots.publish() as snapshot_dir:
            totals.write.parquet(snapshot_dir)
    known_categories = spark.read.parquet(snapshots.latest())
    updates = read_feed(spark, data_dir, "subscriber_updates")
    runner.await_termination(
        start_unseen_categories(updates, known_categories, output_dir)
    )
    return unseen_categories_table(spark, output_dir).read()
