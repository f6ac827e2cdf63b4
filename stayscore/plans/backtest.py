"""Monthly walk-forward backtesting of the churn model."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayscore.execution import cached, create_local_dataframe
from stayscore.functions.risk import label
from stayscore.models.classifiers import Logistic
from stayscore.models.features import (
    FULL_FEATURES,
    fit_encodings,
    filter_usable_records,
)
from stayscore.models.scorecard import score_with_scorecards
from stayscore.models.training import train_with_encodings
from stayscore.operators.changes import CHANGE_ORDER, is_delete, filter_upserts
from stayscore.operators.curves import roc_area
from stayscore.operators.ordering import latest_per_key
from stayscore.sources.tables import read_table

RECORD_COLUMNS = ["customer_id", *FULL_FEATURES.inputs, "churn"]


def backtest_by_month(
    spark: SparkSession, data_dir: str, ridge: float = 1.0
) -> DataFrame:
    """Train on the data available at the start of each month and evaluate on that month's churn.

    Each month with an update defines a cutoff, and all but the first produce an output row. Models
    train on customer snapshots from all earlier cutoffs, labelled using only the updates received
    before the month began. Evaluation includes late-arriving churn events. No model is trained if
    a month's training set has a single class, and ``auc`` is null if its test set does.
    """
    updates = read_table(spark, data_dir, "subscriber_updates")
    months = updates.select(
        F.trunc(F.col("changed_at").cast("date"), "month")
    ).distinct()
    cutoffs = sorted(month for (month,) in months.collect())
    records = get_records_as_of_cutoffs(
        read_table(spark, data_dir, "subscribers"), updates, cutoffs
    )
    examples = filter_usable_records(records).filter(label() == 0).drop("churn")
    outcomes = _with_outcomes(examples, _get_churn_events(updates, cutoffs))
    with cached(outcomes.drop("customer_id")) as history:
        counts = history.groupBy("since", "until", "known_from").count().collect()
        split_sizes = {
            month: _get_split_sizes(counts, month) for month in range(1, len(cutoffs))
        }
        trainable_months = [
            month
            for month, (total, churned, *_) in split_sizes.items()
            if 0 < churned < total
        ]
        results = (
            _train_and_test(history, trainable_months, ridge)
            if trainable_months
            else {}
        )
    return create_local_dataframe(
        spark,
        [
            (cutoffs[month], *sizes, *results.get(month, (None, None)))
            for month, sizes in split_sizes.items()
        ],
        "month_start date, training_rows bigint, training_leavers bigint, customers bigint, "
        "leavers bigint, expected_leavers double, auc double",
    )


def get_records_as_of_cutoffs(
    customers: DataFrame, updates: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    """Return point-in-time customer records for the cutoffs, which are indexed from 0.

    Each record version is one row, valid for cutoff indexes in ``[since, until)``.
    Updates are reduced to the latest per customer and cutoff before sorting, which avoids skew
    from customers with many updates.
    """
    valid_from = _next_cutoff_index(
        F.greatest("changed_at", "received_at"), cutoffs
    ).alias("since")
    changes = updates.select(
        *RECORD_COLUMNS, *CHANGE_ORDER, is_delete().alias("deleted"), valid_from
    )
    versions = latest_per_key(
        changes, ["customer_id", "since"], CHANGE_ORDER
    ).unionByName(
        customers.select(
            *RECORD_COLUMNS, F.lit(False).alias("deleted"), F.lit(0).alias("since")
        ),
        allowMissingColumns=True,
    )
    window = Window.partitionBy("customer_id").orderBy("since")
    version_key = F.struct(*CHANGE_ORDER)
    return (
        versions.filter(F.col("since") < len(cutoffs))
        .withColumn("is_newest", version_key == F.max(version_key).over(window))
        .filter("is_newest")
        .withColumn("until", F.lead("since", default=len(cutoffs)).over(window))
        .filter(~F.col("deleted"))
        .select(*RECORD_COLUMNS, "since", "until")
    )


def _next_cutoff_index(timestamp: Column, cutoffs: Sequence[date]) -> Column:
    """Return the index of the first cutoff after ``timestamp``."""
    cutoff_dates = F.lit(list(cutoffs)).cast("array<date>")
    return F.size(
        F.filter(cutoff_dates, lambda cutoff: cutoff <= timestamp.cast("date"))
    )


def _get_churn_events(updates: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Return churn events by customer and ``month``, with the first cutoff after each arrived."""
    month = (_next_cutoff_index(F.col("changed_at"), cutoffs) - 1).alias("month")
    known_from = F.min(_next_cutoff_index(F.col("received_at"), cutoffs)).alias(
        "known_from"
    )
    return (
        filter_upserts(updates)
        .filter(label() == 1)
        .groupBy("customer_id", month)
        .agg(known_from)
    )


def _with_outcomes(records: DataFrame, churn_events: DataFrame) -> DataFrame:
    """Add ``known_from``, which is non-null for the months in which the customer churned.

    Only churners' records are exploded into monthly rows, since all other labels are constant.
    """
    churn_by_month = F.map_from_entries(F.collect_list(F.struct("month", "known_from")))
    churners = churn_events.groupBy("customer_id").agg(
        churn_by_month.alias("departures")
    )
    is_retained = F.col("departures").isNull()
    start = F.col("start")
    until = F.col("until")
    start_months = F.when(is_retained, F.array("since")).otherwise(
        F.sequence("since", until - 1)
    )
    return (
        records.join(churners, "customer_id", "left")
        .withColumn("start", F.explode(start_months))
        .withColumns(
            {"since": start, "until": F.when(is_retained, until).otherwise(start + 1)}
        )
        .select(
            *records.columns, F.try_element_at("departures", start).alias("known_from")
        )
    )


def _get_split_sizes(counts: Sequence[tuple], month: int) -> tuple[int, int, int, int]:
    """Return a month's counts of training rows, training churners, test rows and test churners."""
    train_counts = [
        (known_from, n * (min(until, month) - since))
        for since, until, known_from, n in counts
        if since < month
    ]
    test_counts = [
        (known_from, n)
        for since, until, known_from, n in counts
        if since <= month < until
    ]
    return (
        sum(n for _, n in train_counts),
        sum(
            n
            for known_from, n in train_counts
            if known_from is not None and known_from <= month
        ),
        sum(n for _, n in test_counts),
        sum(n for known_from, n in test_counts if known_from is not None),
    )


def _train_and_test(
    history: DataFrame, months: Sequence[int], ridge: float
) -> dict[int, tuple]:
    """Return the expected churn count and ROC AUC per month. Models share passes over the data.

    A record's sample weight is the number of earlier cutoffs at which it was valid.
    """
    columns, classifiers = {}, []
    for month in months:
        num_prior_cutoffs = F.least("until", F.lit(month)) - F.col("since")
        columns[f"before_{month}"] = F.greatest(num_prior_cutoffs, F.lit(0))
        columns[f"left_by_{month}"] = (
            (F.col("known_from") <= month).eqNullSafe(True).cast("int")
        )
        column_params = {
            "weight_column": f"before_{month}",
            "label_column": f"left_by_{month}",
        }
        classifiers.append(Logistic(ridge=ridge, **column_params))
    # If all training totals are null, any fill value gives a constant with a zero coefficient.
    sample_weights = [columns[classifier.weight_column] for classifier in classifiers]
    encodings = fit_encodings(history, FULL_FEATURES, sample_weights, default_fill=0.0)
    models = train_with_encodings(
        history.withColumns(columns), list(zip(encodings, classifiers))
    )

    scorecards = {month: model.scorecard() for month, model in zip(months, models)}
    labelled_df = history.withColumn(
        "label", F.col("known_from").isNotNull().cast("int")
    )
    scored_df = score_with_scorecards(
        labelled_df, scorecards, "month", ["since", "until", "label"]
    )
    active_df = scored_df.filter("since <= month and month < until")
    with cached(active_df.select("month", "label", "probability")) as test_df:
        expected_churn = dict(test_df.groupBy("month").sum("probability").collect())
        auc_by_month = dict(roc_area(test_df, ["month"]).collect())
    return {
        month: (expected_churn.get(month, 0.0), auc_by_month.get(month))
        for month in months
    }
