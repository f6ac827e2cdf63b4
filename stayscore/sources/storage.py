"""Manage output directories on shared cluster storage."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from fnmatch import fnmatchcase
from functools import cache

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from stayscore.errors import ConfigurationError

# Marker, staging and checksum files that Spark writes alongside the data.
_WRITER_FILES = ("_SUCCESS", "_temporary", ".spark-staging-*", ".*.crc")
_COMMIT_MARKER = re.compile(r"(?P<folder>(?P<number>\d+)-[0-9a-f]{32})\.committed")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file, failing if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(bytearray(content))


def read_bytes(
    spark: SparkSession, path: str, offset: int = 0, size: int | None = None
) -> bytes:
    """Read ``size`` bytes from ``offset``. Without ``size``, read to the end (small files only)."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        stream.seek(offset)
        return bytes(stream.readAllBytes() if size is None else stream.readNBytes(size))


def build_overwrite_writer(
    df: DataFrame,
    output_dir: str,
    file_format: str,
    partition_column: str | None = None,
) -> DataFrameWriter:
    """Build a writer that only overwrites previous output of the same kind in ``output_dir``.

    Raises an error if the directory contains any other file, so a mistyped path cannot destroy it.
    """
    data_glob = f"{partition_column}=*" if partition_column else f"part-*.{file_format}"
    for name in list_names(df.sparkSession, output_dir):
        if not any(
            fnmatchcase(name, pattern) for pattern in (data_glob, *_WRITER_FILES)
        ):
            raise ConfigurationError(
                f"will not write over {output_dir}, because it holds {name}"
            )
    writer = df.write.format(file_format).mode("overwrite")
    writer = writer.options(path=output_dir, partitionOverwriteMode="static")
    return writer.partitionBy(partition_column) if partition_column else writer


def overwrite_table(
    df: DataFrame, output_dir: str, partition_column: str | None = None, **options: str
) -> DataFrame:
    """Write a Parquet table with :func:`build_overwrite_writer` and read it back."""
    build_overwrite_writer(df, output_dir, "parquet", partition_column).save(**options)
    return (
        df.sparkSession.read.schema(df.schema).parquet(output_dir).select(*df.columns)
    )


@cache
def _get_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="stayscore-")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. The session is never changed.

    Only a session that runs in a single process may do without the setting, and then gets a
    temporary folder. On a cluster, executors could not read one another's.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        return _get_local_temp_dir()
    raise ConfigurationError(
        "set spark.checkpoint.dir to a folder that all executors share, or pass an output folder"
    )


def new_scratch_path(
    spark: SparkSession, prefix: str, within: str | None = None
) -> str:
    """Return a unique path under ``within``, which defaults to :func:`get_checkpoint_dir`."""
    return f"{within or get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a unique scratch directory path on shared storage and delete it on exit."""
    scratch_dir = new_scratch_path(spark, "scratch")
    file_system, hadoop_path = _resolve_hadoop_path(spark, scratch_dir)
    try:
        yield scratch_dir
    finally:
        file_system.delete(hadoop_path, True)


class VersionedDirectory:
    """Versioned subdirectories of ``root`` that become visible only once committed.

    Each attempt writes to its own directory and then creates an empty commit marker next to it.
    Nothing is renamed, overwritten or deleted, so this is safe on object stores, partial writes
    are never visible, and readers of earlier versions are unaffected. Assumes a single writer at
    a time.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = root

    def committed(self) -> dict[int, str]:
        """Map each committed version number to a single directory, in ascending order."""
        markers = map(_COMMIT_MARKER.fullmatch, list_names(self._spark, self._root))
        return {
            int(marker["number"]): f"{self._root}/{marker['folder']}"
            for marker in markers
            if marker
        }

    def latest(self) -> str | None:
        """Return the directory of the latest committed version, if any."""
        return next(reversed(self.committed().values()), None)

    @contextmanager
    def publish(self, version: int | None = None) -> Iterator[str]:
        """Yield a new directory path and, on success, commit it as the next or given version."""
        if version is None:
            version = max(self.committed(), default=-1) + 1
        version_dir = f"{self._root}/{version:012d}-{uuid.uuid4().hex}"
        yield version_dir
        file_system, marker = _resolve_hadoop_path(
            self._spark, f"{version_dir}.committed"
        )
        file_system.create(marker).close()
