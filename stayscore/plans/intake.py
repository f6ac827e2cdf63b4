"""Data ingestion: loading CSV exports, validating model inputs and merging the change feed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscore.columns import CATEGORICAL_COLUMNS, FEATURE_COLUMNS
from stayscore.execution import run_concurrently, repartition_for_parallelism
from stayscore.functions.numbers import finite_or_null, to_number
from stayscore.operators.changes import (
    apply_changes,
    get_high_water_marks,
    get_latest_unapplied_updates,
)
from stayscore.sources import exports
from stayscore.sources.storage import (
    VersionedDirectory,
    exists,
    new_scratch_path,
    overwrite_table,
)
from stayscore.sources.tables import (
    list_feed_files,
    filter_by_files,
    open_table,
    read_table,
    require_columns,
    table_path,
)
from stayscore.sources.triage import ACCEPTED, QUARANTINED, write_with_quarantine

# Validation failures that quarantine a record. The model silently tolerates the others.
BLOCKING_PROBLEMS = ("tenure_missing", "monthly_charges_missing")


def load_csv(
    spark: SparkSession,
    csv_path: str,
    output_dir: str,
    layout: exports.ExportLayout = exports.CUSTOMER_EXPORT,
) -> DataFrame:
    """Load CSV files with an explicit schema and return the stored, typed table.

    Valid lines are written to ``<output_dir>/status=accepted`` as typed records with their file and
    line number. Invalid lines are written unchanged to ``status=quarantined`` with a rejection
    reason. A rerun overwrites both partitions. Fields are mapped by position. If a file does not
    start with the layout's header, it is reported in a warning and its first line is quarantined.
    """
    with exports.open_lines(spark, csv_path) as lines:
        parsed = exports.parse_files(lines, layout)
        stored = write_with_quarantine(
            exports.prepare_for_storage(parsed), F.col("reason").isNull(), output_dir
        )
    quarantined = stored.filter(F.col("status") == QUARANTINED)
    exports.warn_unexpected_headers(quarantined.filter(F.col("line_no") == 1))
    return stored.filter(F.col("status") == ACCEPTED).select(
        *exports.LINE_KEY, *layout.types
    )


def quarantine_export_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine and return invalid archived CSV lines, so they can be fixed upstream."""
    quarantine_dir = (
        f"{output_dir or new_scratch_path(spark, 'export-lines')}/quarantine"
    )
    lines = repartition_for_parallelism(read_table(spark, data_dir, "export_lines"))
    return overwrite_table(exports.rejected(exports.parse_lines(lines)), quarantine_dir)


def infer_export_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each archived CSV file's schema, to find where bad values force numbers to strings."""
    return exports.infer_types(
        repartition_for_parallelism(read_table(spark, data_dir, "export_lines"))
    )


def validate_model_inputs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List each customer's data quality problems and quarantine records the model cannot use.

    Usable records are written to ``<output_dir>/status=accepted`` and the rest to
    ``status=quarantined``. Both are unchanged except for an added ``problems`` array column.
    """
    output_dir = output_dir or new_scratch_path(spark, "validated")
    customers = read_table(spark, data_dir, "subscribers")
    require_columns(customers, ["customer_id", *FEATURE_COLUMNS, "churn"])
    total_charges = to_number(
        F.col("total_charges"), customers.schema["total_charges"].dataType
    )
    checks = {
        "tenure_missing": F.col("tenure").isNull(),
        "monthly_charges_missing": finite_or_null(F.col("monthly_charges")).isNull(),
        "total_charges_missing": total_charges.isNull(),
        "churn_unclear": F.col("churn").isNull() | ~F.col("churn").isin("Yes", "No"),
        "category_missing": F.greatest(*map(F.isnull, CATEGORICAL_COLUMNS)),
    }
    problems = F.array_compact(
        F.array(*[F.when(failed, name) for name, failed in checks.items()])
    )
    is_blocked = F.greatest(*[checks[name] for name in BLOCKING_PROBLEMS])
    return (
        write_with_quarantine(
            customers.withColumn("problems", problems), ~is_blocked, output_dir
        )
        .select("customer_id", F.explode("problems").alias("problem"))
        .withColumn("blocking", F.col("problem").isin(*BLOCKING_PROBLEMS))
    )


def merge_subscriber_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally merge the change feed into the stored customer table.

    The first run starts from ``subscribers``, later runs from the latest version in ``output_dir``.
    The result is published as a new version, so the previous one stays readable throughout.

    Each version is stored with a manifest of feed files and a high-water mark per customer. The
    next run reads only new or modified files, so processed files can be expired, and a
    late-arriving update cannot overwrite a newer one. If there are no new or modified files,
    nothing is published.
    """
    versions = VersionedDirectory(
        spark, output_dir or new_scratch_path(spark, "customers")
    )
    previous_dir = versions.latest()
    customers = open_table(spark, previous_dir or table_path(data_dir, "subscribers"))
    # List files before reading the feed: a file that arrives in between is read twice, not missed.
    manifest = list_feed_files(spark, data_dir, "subscriber_updates")
    if previous_dir and exists(spark, f"{previous_dir}.files"):
        new_files = manifest.subtract(open_table(spark, f"{previous_dir}.files"))
        if not (paths := [file.file_path for file in new_files.collect()]):
            return customers
        previous_marks = open_table(spark, f"{previous_dir}.marks")
        new_updates = filter_by_files(
            read_table(spark, data_dir, "subscriber_updates"), paths
        )
        updates = get_latest_unapplied_updates(new_updates, previous_marks)
        high_water_marks = get_high_water_marks(new_updates, previous_marks)
    else:
        updates = read_table(spark, data_dir, "subscriber_updates")
        high_water_marks = get_high_water_marks(updates)

    merged = apply_changes(customers, updates)
    with versions.publish() as version_dir:
        outputs = {
            version_dir: merged,
            f"{version_dir}.marks": high_water_marks,
            f"{version_dir}.files": manifest,
        }
        run_concurrently(
            spark, [partial(df.write.parquet, path) for path, df in outputs.items()]
        )
    return spark.read.schema(merged.schema).parquet(version_dir)
