"""Streaming ingestion of CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stayscore.execution import materialize, repartition_for_parallelism
from stayscore.functions.risk import label
from stayscore.sources import exports
from stayscore.sources.storage import VersionedDirectory, exists, new_scratch_path
from stayscore.sources.tables import UNLIMITED_FILE_AGE_OPTIONS, to_ddl, read_feed
from stayscore.sources.triage import ACCEPTED, QUARANTINED, write_with_quarantine
from stayscore.streaming import runner

COUNT_COLUMNS = ("accepted", "rejected", "churned")


class IntakeTables:
    """The ingestion output tables. Each micro-batch's three outputs are committed atomically."""

    def __init__(
        self, spark: SparkSession, output_dir: str, file_id_type: str = "string"
    ) -> None:
        self._spark = spark
        self._batches = VersionedDirectory(spark, f"{output_dir}/batches")
        self._file_id = f"file_id {file_id_type}"

    def append(self, lines: DataFrame, batch_id: int) -> None:
        """Parse and write a micro-batch of numbered lines. The text is parsed only once."""
        files = materialize(lines.groupBy("file_id").count())
        line_count = files.agg(F.zeroifnull(F.sum("count"))).first()[0]
        parsed = exports.prepare_for_storage(
            exports.parse_lines(repartition_for_parallelism(lines, line_count))
        )
        is_valid = F.col("reason").isNull()
        with self._batches.publish(batch_id) as batch_dir:
            stored = write_with_quarantine(parsed, is_valid, f"{batch_dir}/lines")
            counts = stored.groupBy("file_id").agg(
                F.count_if(is_valid).alias("accepted"),
                F.count_if(~is_valid).alias("rejected"),
                F.count_if(is_valid & (label() == 1)).alias("churned"),
            )
            files.join(counts, "file_id", "left").write.parquet(f"{batch_dir}/tally")

    def records(self) -> DataFrame:
        """Return all accepted lines as typed records."""
        return self._lines(ACCEPTED, to_ddl(exports.CUSTOMER_EXPORT.types))

    def quarantine(self) -> DataFrame:
        """Return all rejected lines with their rejection reasons."""
        return self._lines(QUARANTINED, "reason string, line_text string")

    def tally(self) -> DataFrame:
        """Return per-file totals of accepted lines, rejected lines and accepted churn records."""
        batch_counts = self._read(
            "tally", to_ddl(dict.fromkeys(COUNT_COLUMNS, "bigint"))
        )
        sums = [F.zeroifnull(F.sum(name)).alias(name) for name in COUNT_COLUMNS]
        return batch_counts.groupBy("file_id").agg(*sums)

    def _lines(self, status: str, columns: str) -> DataFrame:
        return self._read(f"lines/status={status}", f"line_no bigint, {columns}")

    def _read(self, subdir: str, columns: str) -> DataFrame:
        paths = [
            f"{batch_dir}/{subdir}" for batch_dir in self._batches.committed().values()
        ]
        existing_paths = [path for path in paths if exists(self._spark, path)]
        return self._spark.read.schema(f"{self._file_id}, {columns}").parquet(
            *existing_paths
        )


def start_line_intake(
    lines: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Ingest a stream of already numbered lines, which may arrive out of order."""
    tables = IntakeTables(lines.sparkSession, output_dir)
    return runner.start(lines, tables.append, output_dir, every)


def start_csv_intake(
    spark: SparkSession, csv_dir: str, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Ingest CSV files as they are moved into ``csv_dir``; ``file_id`` is the file path."""
    tables = IntakeTables(spark, output_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        tables.append(
            exports.number_lines(exports.with_block_positions(batch)), batch_id
        )

    text = spark.readStream.options(**UNLIMITED_FILE_AGE_OPTIONS).text(
        csv_dir, lineSep="\n"
    )
    return runner.start(exports.locate_lines(text), write_batch, output_dir, every)


def stream_export_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest newly archived CSV lines, quarantine invalid ones and return per-file counts."""
    output_dir = output_dir or new_scratch_path(spark, "export-intake")
    runner.await_termination(
        start_line_intake(read_feed(spark, data_dir, "export_lines"), output_dir)
    )
    return IntakeTables(spark, output_dir, file_id_type="bigint").tally()
