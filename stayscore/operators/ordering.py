"""Ordered computations over groups that are too large for one task.

A standard window sorts each group in a single task. These operators first range-partition the rows
into *slices*: contiguous ranges of roughly equal size, identified by the ``slice`` column. Windows
then run within each slice, and only one or two rows per slice are combined across a group.
"""

import math
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayscore.execution import materialize, stored, get_parallelism
from stayscore.functions import draws
from stayscore.functions.categories import array_literal

SLICE = "slice"
SLICES_PER_TASK = 8
MAX_SLICES = 2**15
SAMPLED_ROWS_PER_SLICE = 100
# Minimum support accepted by Spark's freqItems, which returns at most 1 / support items.
MIN_HOT_KEY_FRACTION = 1e-4
# Up to this row count, a single-task sort is faster than slicing.
ROWS_FOR_PLAIN_WINDOW = 1_000_000


def slice_count(spark: SparkSession) -> int:
    """Return the number of slices for the session's parallelism, capped at ``MAX_SLICES``."""
    return min(SLICES_PER_TASK * get_parallelism(spark), MAX_SLICES)


def digest_slice(spark: SparkSession, key: Column, salt: str) -> Column:
    """Return the slice ID for ``draws.digest`` order; hashes are uniform, so need no sketch."""
    return draws.uniform_int(draws.uniform(key, salt), 0, slice_count(spark))


def is_hot_key(rows: DataFrame, key: str) -> Column:
    """Return a predicate for keys exceeding one slice's share of rows; may have false positives."""
    support = max(1 / slice_count(rows.sparkSession), MIN_HOT_KEY_FRACTION)
    return F.col(key).isin(rows.freqItems([key], support).first()[0])


def with_range_slices(
    rows: DataFrame,
    value: Column,
    tiebreak: Column | None = None,
    *,
    shaped_like: DataFrame | None = None,
) -> DataFrame:
    """Add ``slice`` IDs in ascending order of a finite double, then of a numeric ``tiebreak``.

    Boundaries are quantiles sampled from ``rows``, or from ``shaped_like`` if a DataFrame with the
    same distribution is cheaper to scan. They affect only load balancing, never results, and are
    embedded as plan literals, so they are stable across task retries. A heavily tied value that
    spans several quantiles is split by ``tiebreak`` into that many slices.
    """
    num_slices = slice_count(rows.sparkSession)
    # Adding zero turns -0.0 into 0.0: Spark sorts them as equal, but Bucketizer distinguishes them.
    keys = {"_value": value.cast("double") + 0.0}
    if tiebreak is not None:
        keys["_tiebreak"] = tiebreak.cast("double")
    bounds = _sample_quantiles(
        rows if shaped_like is None else shaped_like, keys.values(), num_slices
    )
    bucketed = Bucketizer(
        splitsArray=[[-math.inf, *inner_bounds, math.inf] for inner_bounds in bounds],
        inputCols=list(keys),
        outputCols=[f"{name}_bucket" for name in keys],
    ).transform(rows.withColumns(keys))

    slice_id = F.col("_value_bucket").cast("bigint")
    if tiebreak is not None:
        bound_index = (slice_id - 1).cast("int")
        bound = F.get(array_literal(list(bounds[0]), "array<double>"), bound_index)
        num_subslices = F.get(
            array_literal(list(bounds[0].values()), "array<int>"), bound_index
        )
        subslice = F.floor(F.col("_tiebreak_bucket") * num_subslices / num_slices)
        slice_id = slice_id * (num_slices + 1) + F.when(
            F.col("_value") == bound, subslice
        ).otherwise(num_slices)
    return bucketed.select(*rows.columns, slice_id.alias(SLICE))


def _sample_quantiles(
    rows: DataFrame, keys: Iterable[Column], num_slices: int
) -> list[Counter]:
    """Return each key's sampled quantile boundaries in ascending order, with occurrence counts."""
    fraction = min(1.0, num_slices * SAMPLED_ROWS_PER_SLICE / max(rows.count(), 1))
    sample = rows.sample(fraction=fraction, seed=0)
    levels = array_literal(
        [step / num_slices for step in range(1, num_slices)], "array<double>"
    )
    quantiles = sample.agg(
        *[F.percentile_approx(key, levels, 4 * num_slices) for key in keys]
    ).first()
    return [Counter(bounds or [0.0]) for bounds in quantiles]


def with_running_totals(
    sliced: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add each measure's inclusive cumulative sum ``running_<name>`` and group total ``all_<name>``.

    ``slice`` must be non-decreasing along ``order``, and the group columns must not be null.
    """
    # With a nullable slice, Spark would add a null filter to one side of the join below, preventing
    # the two sides from reusing the shuffles upstream of ``sliced``.
    sliced = sliced.fillna({SLICE: 0})
    slice_keys = [*group, SLICE]
    group_window = Window.partitionBy(*group)
    running_window = group_window.orderBy(SLICE)
    offsets = (
        sliced.groupBy(*slice_keys)
        .agg(*[F.sum(measure).alias(name) for name, measure in measures.items()])
        .select(
            *slice_keys,
            *[
                (F.sum(name).over(running_window) - F.col(name)).alias(f"_{name}")
                for name in measures
            ],
            *[F.sum(name).over(group_window).alias(f"all_{name}") for name in measures],
        )
    )
    slice_window = (
        Window.partitionBy(*slice_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"running_{name}": F.col(f"_{name}") + F.sum(measure).over(slice_window)
        for name, measure in measures.items()
    }
    # The join keys match the window's partition keys, so one shuffle serves both.
    # Without the hint, Spark might broadcast the rows and window an entire group in one task.
    joined = sliced.join(offsets.hint("shuffle_hash"), slice_keys)
    return joined.withColumns(running_totals).drop(
        SLICE, *[f"_{name}" for name in measures]
    )


def with_row_numbers(
    agg_df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add 1-based row numbers per non-null group, using any sort order, including string columns.

    Intended for aggregates that are usually small. Large inputs are range-partitioned and then
    persisted, because Spark resamples the partition boundaries on every evaluation.
    """
    rows = materialize(agg_df)
    if rows.isLocal() or rows.count() <= ROWS_FOR_PLAIN_WINDOW:
        window = Window.partitionBy(*group).orderBy(*order)
        return rows.withColumn(output_col, F.row_number().over(window).cast("bigint"))
    partitioned = rows.repartitionByRange(slice_count(rows.sparkSession), *order)
    sliced = stored(partitioned.withColumn(SLICE, F.spark_partition_id()))
    ranked = with_running_totals(sliced, group, order, {"rows": F.lit(1)})
    return ranked.select(*rows.columns, F.col("running_rows").alias(output_col))


def with_previous_row(
    sliced: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    lag_cols: Sequence[str],
) -> DataFrame:
    """Add a ``previous`` struct of the preceding row's ``lag_cols``, null for a group's first row.

    ``slice`` must be non-decreasing along ``order``. A group that fits in one task may instead use
    a null ``slice`` for all its rows, which skips the second shuffle.
    """
    lag_struct = F.struct(*lag_cols)
    slice_window = Window.partitionBy(*group, SLICE).orderBy(*order)
    lagged = sliced.withColumns(
        {
            "previous": F.lag(lag_struct).over(slice_window),
            "_closes_slice": F.lead(SLICE).over(slice_window).isNull(),
        }
    ).withColumn("_opens_slice", F.col(SLICE).isNotNull() & F.col("previous").isNull())
    group_window = Window.partitionBy(*group).orderBy(SLICE, F.desc("_opens_slice"))
    first_rows = (
        lagged.filter(
            F.col(SLICE).isNotNull() & (F.col("_opens_slice") | F.col("_closes_slice"))
        )
        .withColumn("previous", F.lag(lag_struct).over(group_window))
        .filter("_opens_slice")
    )
    remaining_rows = lagged.filter(~F.col("_opens_slice"))
    return remaining_rows.unionByName(first_rows).drop(
        SLICE, "_opens_slice", "_closes_slice"
    )


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order``; hot keys are reduced before the shuffle."""
    value_cols = [name for name in rows.columns if name not in key]
    latest = rows.groupBy(*key).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_latest")
    )
    return latest.select(*key, "_latest.*").select(*rows.columns)


def top_n_per_group(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with 1-based row numbers in ``rank_col``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark applies the limit in
    each task before the shuffle, so a large group is never shuffled in full to one partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)
