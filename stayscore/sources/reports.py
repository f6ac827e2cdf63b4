"""Read and write metric reports as CSV files with the header ``Metric,Value``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscore.sources.storage import build_overwrite_writer

_HEADER = {"metric": "Metric", "value": "Value"}


def write_report(report: DataFrame, output_dir: str) -> None:
    """Overwrite ``output_dir`` with a small report as a single CSV file, sorted by ``ordinal``."""
    output_df = report.coalesce(1).sortWithinPartitions("ordinal").select(*_HEADER)
    build_overwrite_writer(
        output_df.withColumnsRenamed(_HEADER), output_dir, "csv"
    ).save(header=True)


def write_model_reports(reports: DataFrame, output_dir: str) -> None:
    """Overwrite ``output_dir`` with one CSV report per ``model_id=<id>`` partition."""
    sorted_df = reports.repartition("model_id").sortWithinPartitions(
        "model_id", "ordinal"
    )
    output_df = sorted_df.select("model_id", *_HEADER).withColumnsRenamed(_HEADER)
    build_overwrite_writer(output_df, output_dir, "csv", "model_id").save(header=True)


def read_model_reports(
    spark: SparkSession, path: str, metrics: Sequence[str]
) -> DataFrame:
    """Read reports as ``model_id, ordinal, metric, value``; ``metrics`` defines the ordinals."""
    reports = spark.read.csv(
        path, "Metric string, Value double, model_id bigint", header=True
    )
    return reports.select(
        "model_id",
        F.array_position(F.lit(list(metrics)), F.col("Metric"))
        .cast("int")
        .alias("ordinal"),
        F.col("Metric").alias("metric"),
        F.col("Value").alias("value"),
    )
