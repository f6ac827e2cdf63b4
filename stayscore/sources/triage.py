"""Write valid and quarantined rows to separate partitions in a single pass over the input."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayscore.sources.storage import overwrite_table

ACCEPTED, QUARANTINED = "accepted", "quarantined"


def write_with_quarantine(
    df: DataFrame, is_valid: Column, output_dir: str
) -> DataFrame:
    """Replace the tables ``<folder>/status=accepted`` and ``<folder>/status=quarantined``.

    Returns the stored rows of both, with their ``status``.
    """
    status = F.when(is_valid, ACCEPTED).otherwise(QUARANTINED)
    return overwrite_table(df.withColumn("status", status), output_dir, "status")
