"""End-to-end jobs that train a churn model, evaluate it on a holdout set and report metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscore.execution import cached, materialize
from stayscore.models.classifiers import Classifier
from stayscore.models.features import (
    COMPACT_FEATURES,
    FULL_FEATURES,
    FeatureSpec,
    clean_inputs,
    example_columns,
    is_usable,
    prepare_examples,
)
from stayscore.models.training import train
from stayscore.operators.confusion import (
    COMPACT_REPORT,
    FULL_REPORT,
    ReportLayout,
    compute_confusion_matrix,
    report_lines,
    report_table,
)
from stayscore.operators.splitting import Holdout, get_test_split, get_train_split
from stayscore.session import stable_splits
from stayscore.sources import exports
from stayscore.sources.reports import write_report
from stayscore.sources.storage import new_scratch_path
from stayscore.sources.tables import (
    TableSource,
    open_table,
    require_columns,
    table_path,
)

PREVIEW_ROWS = 5
ACCOUNT_HOLDOUT = Holdout(key="account_id", seed=42)


def report_on_csv(
    spark: SparkSession,
    csv_path: str,
    report_dir: str,
    spec: FeatureSpec = FULL_FEATURES,
    *,
    holdout: Holdout = Holdout(),
    layout: exports.ExportLayout | None = exports.CUSTOMER_EXPORT,
    classifier: Classifier | None = None,
) -> DataFrame:
    """Train a churn model on customer CSV files, then print, write and return the full report.

    ``spec`` lists the feature columns. With ``layout=None``, headers are converted to snake case
    and types are inferred, which takes extra passes. With a layout, the files are read once, fields
    are matched by position, and files with an unexpected header are listed in a warning.
    Malformed lines and records that are not valid model input are skipped and counted.
    """
    with exports.open_text(spark, csv_path) as raw_df:
        layout = layout or exports.infer_layout(exports.number_lines(raw_df))
        cleaned_df = clean_inputs(exports.parse_by_position(raw_df, layout), spec)
        cleaned_df = cleaned_df.withColumn(
            "header", layout.is_header(F.col("line_text"))
        )
        metadata_columns = ["file_id", "block", "place", "header"]
        preview_df = exports.accepted(cleaned_df.where(~F.col("header"))).drop(
            *metadata_columns
        )
        columns = example_columns(spec, holdout)
        require_columns(preview_df, columns)
        preview_df.show(PREVIEW_ROWS, truncate=False)
        preview_df.printSchema()
        # Parsing is by far the most expensive pass, so number the lines from the cached columns.
        with cached(
            cleaned_df.select(*metadata_columns, "reason", *columns)
        ) as parsed_df:
            lines = exports.number_lines(parsed_df)
            exports.warn_unexpected_headers(
                lines.where((F.col("line_no") == 1) & ~F.col("header"))
            )
            records = lines.where(F.col("line_no") > 1)
            is_valid = F.col("reason").isNull()
            exports.print_skipped_count(records, ~(is_valid & is_usable(spec)))
            examples = prepare_examples(
                records.where(is_valid).select(*columns), spec, holdout
            )
            return _train_and_report(
                examples, spec, classifier, FULL_REPORT, report_dir
            )


def report_on_table(
    spark: SparkSession,
    table: TableSource,
    report_dir: str,
    spec: FeatureSpec = COMPACT_FEATURES,
    *,
    holdout: Holdout = ACCOUNT_HOLDOUT,
    classifier: Classifier | None = None,
) -> DataFrame:
    """Train a churn model on a typed table, then print, write and return the compact report.

    ``table`` is a Parquet path, a Spark DataFrame or a pandas DataFrame. If it has no key column,
    pass ``Holdout(key=None)``.
    """
    records = open_table(spark, table)
    examples = prepare_examples(records, spec, holdout)
    records.show(PREVIEW_ROWS)
    exports.print_skipped_count(clean_inputs(records, spec), ~is_usable(spec))
    with stable_splits(spark):
        return _train_and_report(examples, spec, classifier, COMPACT_REPORT, report_dir)


def churn_report_compact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a five-feature churn model on ``plan_accounts`` and write the seven-row report."""
    report_dir = output_dir or new_scratch_path(spark, "compact-report")
    return report_on_table(spark, table_path(data_dir, "plan_accounts"), report_dir)


def _train_and_report(
    examples: DataFrame,
    spec: FeatureSpec,
    classifier: Classifier | None,
    layout: ReportLayout,
    report_dir: str,
) -> DataFrame:
    model = train(get_train_split(examples), spec, classifier)
    counts = materialize(
        compute_confusion_matrix(model.score(get_test_split(examples)))
    )
    for line in report_lines(counts, layout).collect():
        print(line.line_text)
    report = report_table(counts, layout)
    write_report(report, report_dir)
    return report
