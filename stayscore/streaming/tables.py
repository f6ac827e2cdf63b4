"""Parquet tables used as streaming sinks.

Each micro-batch writes only its own rows, so write cost does not grow with table size. Batches are
committed by batch ID, which makes replays after a restart idempotent.
"""

import math
from collections.abc import Callable, Container, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscore.operators.ordering import latest_per_key
from stayscore.sources.storage import VersionedDirectory

BATCHES_PER_SNAPSHOT = 32


class AppendTable:
    """An append-only table containing the rows of all committed batches."""

    def __init__(self, spark: SparkSession, root: str, schema: str) -> None:
        self._reader = spark.read.schema(schema)
        self._batches = VersionedDirectory(spark, f"{root}/batches")

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write and commit a batch."""
        with self._batches.publish(batch_id) as path:
            batch_df.write.parquet(path)

    def read(self) -> DataFrame:
        """Return the current contents of the table."""
        return self._reader.parquet(*self._batches.committed().values())

    def batch_ids(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return list(self._batches.committed())

    def read_batches(self, batch_ids: Container[int]) -> DataFrame:
        """Return the rows written by the given batches."""
        paths = self._batches.committed()
        return self._reader.parquet(
            *[paths[batch_id] for batch_id in paths if batch_id in batch_ids]
        )


class AggregateTable(AppendTable):
    """A merge-on-read table whose batches are combined by ``merge_fn``, e.g. for running totals.

    ``merge_fn`` must accept its own output as part of its input, because the merged result is
    periodically written as a snapshot to keep reads fast.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        super().__init__(spark, root, schema)
        self._fold = merge_fn
        self._snapshots = VersionedDirectory(spark, f"{root}/snapshots")

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a batch, which must already be aggregated."""
        super().add(batch_df, batch_id)
        if (batch_id + 1) % BATCHES_PER_SNAPSHOT == 0:
            with self._snapshots.publish(batch_id) as path:
                self._folded().write.parquet(path)

    def read(self) -> DataFrame:
        return self._folded()

    def read_before(self, batch_id: int) -> DataFrame:
        """Return the table as it was before ``batch_id``, even if that batch is already written."""
        return self._folded(batch_id)

    def _folded(self, before_id: float = math.inf) -> DataFrame:
        snapshots = self._snapshots.committed()
        snapshot_id = max(
            (batch_id for batch_id in snapshots if batch_id < before_id), default=-1
        )
        paths = [snapshots[snapshot_id]] if snapshot_id >= 0 else []
        batches = self._batches.committed()
        paths += [
            path
            for batch_id, path in batches.items()
            if snapshot_id < batch_id < before_id
        ]
        df = self._reader.parquet(*paths)
        return df if len(paths) < 2 else self._fold(df)


class UpsertTable(AggregateTable):
    """A table supporting upserts and deletes by key. Input rows need a boolean ``deleted`` column.

    For each key, the change with the highest ``order`` wins; by default, the one from the latest
    batch. Deletes are kept as tombstones so that a late-arriving older change cannot undo them.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        key: Sequence[str],
        order: Sequence[str] = ("batch_id",),
    ) -> None:
        keep_latest = partial(latest_per_key, key=key, order=order)
        super().__init__(
            spark, root, f"{schema}, deleted boolean, batch_id bigint", keep_latest
        )

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a batch, which must have at most one row per key."""
        super().add(
            batch_df.withColumn("batch_id", F.lit(batch_id).cast("bigint")), batch_id
        )

    def read(self) -> DataFrame:
        return self._folded().filter(~F.col("deleted")).drop("deleted", "batch_id")
