"""Start streaming queries and wait for them to terminate."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stayscore.session import session_defaults

# Duplicates and late rows are handled without a watermark, so state is unbounded and must be kept
# on disk. These defaults apply unless the session overrides them.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start(
    df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    every: str | None,
) -> StreamingQuery:
    """Call ``write_batch`` on each micro-batch, checkpointing to ``<output_dir>/checkpoint``.

    With a trigger interval such as ``every="5 minutes"``, the query runs until stopped. Otherwise
    it processes all available data and terminates.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        df.writeStream.outputMode("update").foreachBatch(write_batch).trigger(**trigger)
    )
    # A query copies the session config when it starts, so the config can be restored immediately.
    with session_defaults(df.sparkSession, STATE_STORE_SETTINGS):
        return writer.start(checkpointLocation=f"{output_dir}/checkpoint")


def await_termination(query: StreamingQuery) -> None:
    """Wait for a query to terminate, and stop it if the wait is interrupted."""
    try:
        query.awaitTermination()
    finally:
        query.stop()
