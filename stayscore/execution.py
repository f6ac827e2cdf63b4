"""Execution helpers for parallelism, caching and size-checked broadcasts."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stayscore.session import session_defaults
from stayscore.sources.storage import new_scratch_path

BROADCAST_ROWS = 100_000
# Maximum row group size of common Parquet writers. Each row group is read by a single task.
ROW_GROUP_ROWS = 2**20
MIN_ROWS_PER_TASK = 25_000
CONCURRENT_ACTIONS = 4
# Up to this many rows per core, the caches of a dozen concurrent training runs fit in memory.
CONCURRENT_ROWS_PER_CORE = 500_000
# Shuffle files are no longer needed once a result is written. By default, Spark keeps them until
# garbage collection triggers a cleanup.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Without this, a small result is cached with the session's full shuffle partition count.
COALESCE_CACHED_PARTITIONS_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}

Result = TypeVar("Result")


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks the session uses for a wide stage."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def repartition_for_parallelism(
    table: DataFrame, rows: int | None = None, rows_per_task: int | None = None
) -> DataFrame:
    """Repartition a DataFrame that has too few Parquet row groups to use the available cores.

    Use this before work that costs far more than a shuffle, such as text parsing. If ``rows`` is
    omitted, the row count comes from the file footers. Tiny, large or evenly partitioned inputs are
    returned unchanged. Pass a low ``rows_per_task`` when each row is expensive to process.
    """
    rows = table.count() if rows is None else rows
    num_cores = table.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(num_cores, math.ceil(rows / (rows_per_task or MIN_ROWS_PER_TASK)))
    if num_tasks <= 1 or rows > num_cores * ROW_GROUP_ROWS:
        return table
    # Shuffling a small DataFrame is faster than checking its partitions for skew.
    if num_tasks == num_cores and _max_partition_rows(table) <= 2 * rows / num_cores:
        return table
    return table.repartition(num_tasks)


def repartition_if_oversized(table: DataFrame, rows: int, max_rows: int) -> DataFrame:
    """Repartition evenly if any partition exceeds ``max_rows``; ``rows`` is the total row count.

    The partition count grows with the input in multiples of the core count, so partition size stays
    bounded. Use this when a row takes far more space in memory than on disk.
    """
    if rows <= max_rows or _max_partition_rows(table) <= max_rows:
        return table
    num_cores = table.sparkSession.sparkContext.defaultParallelism
    return table.repartition(num_cores * math.ceil(rows / (max_rows * num_cores)))


def _max_partition_rows(table: DataFrame) -> int:
    partition_sizes_df = table.groupBy(F.spark_partition_id()).count()
    return partition_sizes_df.agg(F.max("count")).first()[0]


def add_codegen_boundary(table: DataFrame) -> DataFrame:
    """Make whole-stage codegen start a new method here, leaving the rows unchanged.

    The JVM does not JIT-compile methods over 8,000 bytes, so they run many times slower. Scanning,
    cleaning and looking up 15 columns in one method roughly reaches that limit. Spark starts a new
    method after every generator.
    """
    return table.withColumn("_once", F.explode(F.array(F.lit(0)))).drop("_once")


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a context. Lineage is kept, so lost blocks are recomputed."""
    storage_level = table.storageLevel
    if storage_level.useMemory or storage_level.useDisk:
        yield table
        return
    try:
        yield table.persist()
    finally:
        table.unpersist()


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a small number of rows on the driver.

    Using Arrow produces a local relation, which has a known size and needs no Python workers.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    rows = list(rows)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns, to_arrow_schema(schema)), schema)


def collect_if_small(table: DataFrame, max_rows: int) -> list[Row] | None:
    """Collect all rows, or return None if there are more than ``max_rows``."""
    rows = table.take(max_rows + 1)
    return rows if len(rows) <= max_rows else None


def stored(table: DataFrame, within: str | None = None) -> DataFrame:
    """Checkpoint a DataFrame to Parquet on shared storage and read it back to truncate lineage.

    Writes to a new subdirectory of the checkpoint directory, or of the scratch path ``within``.
    """
    path = new_scratch_path(table.sparkSession, "stored", within)
    with session_defaults(table.sparkSession, SHUFFLE_CLEANUP_CONF):
        table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def materialize(table: DataFrame) -> DataFrame:
    """Evaluate a DataFrame eagerly so that later actions do not recompute it.

    The result is computed once and counted on the executors. Up to ``BROADCAST_ROWS`` rows become a
    local relation; larger results are checkpointed with :func:`stored`.
    """
    with session_defaults(table.sparkSession, COALESCE_CACHED_PARTITIONS_CONF), cached(
        table
    ) as cached_df:
        if cached_df.count() > BROADCAST_ROWS:
            return stored(cached_df)
        # Force a new plan: an already executed DataFrame keeps its old one and bypasses the cache.
        return create_local_dataframe(
            table.sparkSession, cached_df.select("*").collect(), table.schema
        )


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Add a broadcast hint to a result of :func:`materialize` if it is small.

    Spark overestimates the size of an aggregate and would shuffle the other side of a join before
    learning the actual size. Large results use a shuffle join, where AQE splits skewed keys.
    For narrow rows, pass ``max_rows`` to raise the limit above ``BROADCAST_ROWS``.
    """
    is_small = df.isLocal() or (max_rows is not None and df.count() <= max_rows)
    return F.broadcast(df) if is_small else df


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]], cached_rows: int = 0
) -> list[Result]:
    """Run independent Spark actions concurrently to make use of idle cores.

    Actions run sequentially when ``cached_rows`` per action is large. Each then saturates the
    cluster alone, and running them together would only evict each other's caches to disk.
    """
    if cached_rows > CONCURRENT_ROWS_PER_CORE * spark.sparkContext.defaultParallelism:
        return [action() for action in actions]
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
