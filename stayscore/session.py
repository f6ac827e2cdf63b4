"""Spark session creation and scoped configuration defaults."""

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from threading import Lock

from pyspark.sql import SparkSession

# Keep Arrow batches small: each has several off-heap copies, in both the JVM and the Python worker.
ARROW_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 2**20)}
SESSION_SETTINGS = ARROW_BATCH_SETTINGS | {
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With one open writer per table partition, tasks can skip sorting rows before writing.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}
LOCAL_SETTINGS = {"spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false"}

# Reference count of active contexts using each default, since threads may share a session.
_active_context_counts = Counter()
_lock = Lock()


def build_session(local_cores: int | None = None, **settings: str) -> SparkSession:
    """Get or create the session configured by ``spark-submit``, or a local one on ``local_cores``.

    The library itself works with any session and never starts or stops one.
    """
    builder = SparkSession.builder.appName("stayscore").config(map=SESSION_SETTINGS)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]").config(map=LOCAL_SETTINGS)
        builder = builder.config("spark.sql.shuffle.partitions", local_cores)
    return builder.config(map=settings).getOrCreate()


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Apply settings for the duration of the context, unless already set on the session."""
    with _lock:
        for key, value in settings.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
                _active_context_counts[spark, key] = 0
        managed_keys = [
            key for key in settings if (spark, key) in _active_context_counts
        ]
        _active_context_counts.update((spark, key) for key in managed_keys)
    try:
        yield
    finally:
        with _lock:
            for key in managed_keys:
                _active_context_counts[spark, key] -= 1
                if not _active_context_counts[spark, key]:
                    del _active_context_counts[spark, key]
                    spark.conf.unset(key)


def stable_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which every scan of the same files produces the same partitions.

    Spark sizes input partitions by the current core count, which changes as executors are added or
    removed. This affects any operation that depends on row position and reads its input repeatedly.
    """
    cores = spark.sparkContext.defaultParallelism
    return session_defaults(spark, {"spark.sql.files.minPartitionNum": cores})
