"""Streaming deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    ``dropDuplicates`` would shuffle every duplicate of a row to the same task. An aggregation
    combines duplicates before the shuffle, and a row is new if all its occurrences have the current
    batch timestamp. That timestamp is checkpointed, so replaying a batch gives the same result.

    There is deliberately no watermark: a row is emitted once, however late it or a duplicate is.
    """
    return (
        stream_df.withColumn("_arrival", F.current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min("_arrival") == F.max("_arrival")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )
