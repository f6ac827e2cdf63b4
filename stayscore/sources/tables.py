"""Batch and streaming readers for the Parquet tables in a data directory."""

import re
from collections.abc import Iterable, Mapping

import pandas as pd
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stayscore.columns import RECORD_TYPES
from stayscore.errors import InputError
from stayscore.sources.storage import exists

# Declared schemas of the tables that can be read as streams.
FEED_TYPES = {
    "export_lines": {"file_id": "bigint", "line_no": "bigint", "line_text": "string"},
    "subscriber_updates": {
        "update_id": "bigint",
        "change_kind": "string",
        "changed_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        **RECORD_TYPES,
    },
    "score_log": {
        "score_id": "bigint",
        "customer_id": "bigint",
        "model_id": "bigint",
        "scored_at": "timestamp_ntz",
        "logged_at": "timestamp_ntz",
        "probability": "double",
        "churn": "string",
    },
}

# Split a backlog into micro-batches of this size, so that a failure replays only one of them.
MAX_BATCH_BYTES = 256 * 2**30
# By default, the file source skips files that are over a week older than the latest file.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

TableSource = str | DataFrame | pd.DataFrame


def to_ddl(types: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in types.items())


def table_path(data_dir: str, table: str) -> str:
    """Return a table's path in ``data_dir``; it may be a single file or a directory."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from ``data_dir``."""
    return open_table(spark, table_path(data_dir, table))


def open_table(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return a Spark DataFrame for a Parquet path, a pandas DataFrame or a Spark DataFrame."""
    if isinstance(source, DataFrame):
        return source
    if isinstance(source, pd.DataFrame):
        return spark.createDataFrame(pa.Table.from_pandas(source, preserve_index=False))
    try:
        return spark.read.parquet(source)
    except AnalysisException as error:
        raise InputError(
            f"cannot read the table at {source}: {error.getMessage()}"
        ) from error


def _feed_path(spark: SparkSession, data_dir: str, table: str) -> str:
    path = table_path(data_dir, table)
    if not exists(spark, path):
        raise InputError(f"there is no feed at {path}")
    return path


def read_feed(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table as a file stream, using its declared schema."""
    return stream_parquet(
        spark, _feed_path(spark, data_dir, table), to_ddl(FEED_TYPES[table])
    )


def list_feed_files(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """List the path, size and modification time of a table's current files without opening them."""
    files = spark.read.format("binaryFile").load(_feed_path(spark, data_dir, table))
    return files.select("_metadata.*").select(
        "file_path", "file_size", "file_modification_time"
    )


def filter_by_files(table: DataFrame, file_paths: list[str]) -> DataFrame:
    """Filter a table to the given :func:`list_feed_files` paths. Other files are not scanned."""
    return table.where(table.metadataColumn("_metadata")["file_path"].isin(file_paths))


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Read a Parquet file, or the files that arrive in a directory, as a stream."""
    reader = spark.readStream.schema(schema).options(
        maxBytesPerTrigger=batch_bytes, **UNLIMITED_FILE_AGE_OPTIONS
    )
    # The file source only accepts a single file if the path is a glob, hence the braces.
    return reader.parquet(re.sub(r"([^/]+)/*$", r"{\1}", path))


def require_columns(table: DataFrame, required: Iterable[str]) -> None:
    """Raise an :class:`InputError` listing any required columns missing from the table."""
    missing = [name for name in required if name not in table.columns]
    if missing:
        raise InputError(f"required columns are absent: {', '.join(missing)}")
