"""Exact medians and approximate quantiles, without sorting the data or collecting a group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayscore.execution import broadcast_if_small, cached, materialize
from stayscore.functions.numbers import safe_divide

# A quantile sketch with accuracy A has a relative rank error of at most 1/A.
SKETCH_ACCURACY = 2_000

# The first histogram in a median search uses this many buckets per log unit, covering all doubles
# in under 100,000 buckets. Each subsequent pass splits a single bucket into ``FINE_BUCKETS``.
COARSE_BUCKETS = 64
FINE_BUCKETS = 2**14


def unpivot_numeric_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into ``(*keep, feature, value)`` rows."""
    return df.unpivot(list(keep), list(columns), "feature", "value")


def exact_medians(
    df: DataFrame, group: Sequence[str], weight_col: str | None = None
) -> DataFrame:
    """Compute each group's lower ``median`` (rank ceil(n / 2)) of the finite doubles in ``value``.

    Each pass builds a histogram and narrows the search to the bucket containing the median, until
    one value remains. Monetary amounts take two passes, so cache ``df`` if it is expensive to
    compute. Only histograms are shuffled, regardless of group size.

    Null is a valid group key. Null values are ignored, and groups with no values are omitted.
    ``weight_col`` names a column of positive integer frequency weights.
    """
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    weight = F.col(weight_col) if weight_col else F.lit(1)
    non_null = df.filter(value.isNotNull()).select(
        *group, value, weight.alias("_copies")
    )
    signed_log = F.signum(value) * F.log1p(F.abs(value))
    median_buckets = _find_bucket_at_rank(
        non_null, group, F.floor(signed_log * COARSE_BUCKETS), F.lit(None)
    )
    while not median_buckets.filter(low < high).isEmpty():
        ranges = broadcast_if_small(median_buckets).withColumnsRenamed(
            {name: f"_{name}" for name in group}
        )
        join_conditions = [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in group]
        candidates = non_null.join(ranges, join_conditions).filter(
            value.between(low, high)
        )
        bucket = F.floor(safe_divide(value - low, high - low) * FINE_BUCKETS)
        median_buckets = _find_bucket_at_rank(candidates, group, bucket, F.col("place"))
    return materialize(median_buckets.select(*group, low.alias("median")))


def _find_bucket_at_rank(
    df: DataFrame, group: Sequence[str], bucket: Column, rank: Column
) -> DataFrame:
    """Find each group's bucket containing the value at ``rank``, or the median if ``rank`` is null.

    Returns the bucket's ``low`` and ``high`` values and the target rank within it (``place``).
    """
    group_window = Window.partitionBy(*group)
    preceding_count = F.sum("rows").over(group_window.orderBy("bucket")) - F.col("rows")
    median_rank = F.ceil(F.sum("rows").over(group_window) / 2)
    return materialize(
        df.groupBy(*group, bucket.alias("bucket"))
        .agg(
            F.sum("_copies").alias("rows"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.max(rank.cast("bigint")).alias("place"),
        )
        .withColumn("place", F.coalesce("place", median_rank) - preceding_count)
        .filter(F.col("place").between(1, F.col("rows")))
        .select(*group, "low", "high", "place")
    )


def column_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the exact lower median of each column, or None if it has no non-null values."""
    medians = dict(
        exact_medians(unpivot_numeric_columns(df, columns), ["feature"]).collect()
    )
    return {name: medians.get(name) for name in columns}


def summarise_numeric_columns(
    df: DataFrame, columns: Sequence[str], group: str
) -> DataFrame:
    """Compute counts, min, max, mean, stddev and exact median per non-null group and ``feature``."""
    summaries = [
        F.struct(
            F.lit(name).alias("feature"),
            *_non_null_and_null_counts(name),
            F.min(name).alias("lowest"),
            F.max(name).alias("highest"),
            F.avg(name).alias("mean"),
            F.stddev_samp(name).alias("stddev"),
        )
        for name in columns
    ]
    keys = [group, "feature"]
    with cached(df.select(group, *columns)) as numeric_df:
        medians = exact_medians(
            unpivot_numeric_columns(numeric_df, columns, [group]), keys
        )
        return materialize(
            numeric_df.groupBy(group)
            .agg(F.array(*summaries).alias("summaries"))
            .select(group, F.inline("summaries"))
            .join(medians.withColumnRenamed("median", "lower_median"), keys, "left")
        )


def approx_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return exact counts and approximate medians as ``feature, known, missing, fill_value`` rows."""
    summaries = [
        F.struct(
            F.lit(name).alias("feature"),
            *_non_null_and_null_counts(name),
            F.percentile_approx(name, 0.5, SKETCH_ACCURACY).alias("fill_value"),
        )
        for name in columns
    ]
    return df.agg(F.array(*summaries).alias("summaries")).select(F.inline("summaries"))


def _non_null_and_null_counts(column: str) -> list[Column]:
    return [
        F.count(column).alias("known"),
        F.count_if(F.isnull(column)).alias("missing"),
    ]


def quantile_bins(df: DataFrame, num_bins: int) -> DataFrame:
    """Split each ``feature`` into quantile bins and count ``rows`` and ``positives`` per bin.

    The bounds are approximate; the counts are exact for those bounds. Each bin excludes the
    previous ``upper_bound`` and includes its own, so duplicate bounds produce empty bins.
    """
    levels = [step / num_bins for step in range(1, num_bins)]
    inner_bounds = F.percentile_approx("value", levels, SKETCH_ACCURACY)
    # One row per feature, materialized so that the counts and output use the same bounds.
    bounds = materialize(
        df.groupBy("feature").agg(
            F.array_append(inner_bounds, F.max("value")).alias("bounds")
        )
    )
    bin_index = sum(
        (F.col("value") > F.col("bounds")[i]).cast("int") for i in range(num_bins)
    )
    counts = (
        df.join(broadcast_if_small(bounds), "feature")
        .groupBy("feature", bin_index.alias("place"))
        .agg(F.count("*").alias("rows"), F.sum("label").alias("positives"))
    )
    return (
        bounds.select("feature", F.posexplode("bounds").alias("place", "upper_bound"))
        .join(counts, ["feature", "place"], "left")
        .select(
            "feature",
            (F.col("place") + 1).alias("bin_no"),
            "upper_bound",
            "rows",
            "positives",
        )
        .fillna(0, ["rows", "positives"])
    )
