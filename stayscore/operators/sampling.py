"""Deterministic exact-size sampling and class balancing."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayscore.execution import cached
from stayscore.functions import draws
from stayscore.operators.ordering import SLICE, digest_slice


class HashOrder:
    """Orders the rows within each of two classes by a salted hash of a unique key.

    Sampling the first N rows needs no full sort or shuffle: a histogram of the hashes locates the
    slice containing the Nth row, only that slice is ranked, and the row becomes the cutoff in a
    filter predicate. Create instances with :func:`hash_order`.
    """

    def __init__(
        self, sliced_df: DataFrame, key: str, salt: str, zero_or_one: Column
    ) -> None:
        self._sliced, self._class = sliced_df, zero_or_one
        self._position = F.struct(
            draws.digest(F.col(key), salt).alias("digest"), F.col(key).alias("key")
        )
        count_exprs = [F.count_if(F.col("class") == label) for label in (0, 1)]
        self._histogram = sorted(
            sliced_df.groupBy(SLICE).agg(F.array(*count_exprs)).collect()
        )
        self.sizes = [
            sum(counts[label] for _, counts in self._histogram) for label in (0, 1)
        ]

    def among_first(self, label: int, count: int) -> Column:
        """Return a predicate that is true only for the first ``count`` rows of class ``label``."""
        if count <= 0:
            return F.lit(False)
        if count >= self.sizes[label]:
            return self._class == label
        for slice_id, counts in self._histogram:
            if count <= counts[label]:
                break
            count -= counts[label]
        boundary = (
            self._sliced.filter((F.col("class") == label) & (F.col(SLICE) == slice_id))
            .withColumn("position", self._position)
            .withColumn(
                "place",
                F.row_number().over(Window.partitionBy(SLICE).orderBy("position")),
            )
            .filter(F.col("place") == count)
            .first()
            .position
        )
        cutoff = F.struct(
            F.lit(boundary.digest).alias("digest"), F.lit(boundary.key).alias("key")
        )
        return (self._class == label) & (self._position <= cutoff)


@contextmanager
def hash_order(
    rows: DataFrame, key: str, salt: str, zero_or_one: Column
) -> Iterator[HashOrder]:
    """Yield a :class:`HashOrder` over cached hash slices. Its predicates stay valid after exit."""
    slice_id = digest_slice(rows.sparkSession, F.col(key), salt)
    with cached(
        rows.select(key, zero_or_one.alias("class"), slice_id.alias(SLICE))
    ) as sliced_df:
        yield HashOrder(sliced_df, key, salt, zero_or_one)


def undersample(labelled_df: DataFrame, key: str) -> DataFrame:
    """Undersample the majority class to the size of the minority class."""
    with hash_order(labelled_df, key, "under", F.col("label")) as order:
        n_minority = min(order.sizes)
        return labelled_df.filter(
            order.among_first(0, n_minority) | order.among_first(1, n_minority)
        )


def oversampling_copy_count(labelled_df: DataFrame, key: str) -> Column:
    """Return the number of copies of each row needed to balance the classes by oversampling.

    Counts within the minority class differ by at most one. If a class is empty, all counts are 1.
    """
    with hash_order(labelled_df, key, "over", F.col("label")) as order:
        if min(order.sizes) == 0:
            return F.lit(1)
        minority_label = order.sizes.index(min(order.sizes))
        base_copies, remainder = divmod(max(order.sizes), min(order.sizes))
        extra_copy = order.among_first(minority_label, remainder).cast("int")
    return F.when(F.col("label") == minority_label, base_copies + extra_copy).otherwise(
        1
    )


def oversample(labelled_df: DataFrame, key: str) -> DataFrame:
    """Oversample the minority class to match the majority class, adding a 1-based ``copy_no``."""
    copy_count = oversampling_copy_count(labelled_df, key)
    return labelled_df.withColumn(
        "copy_no", F.explode(F.sequence(F.lit(1), copy_count))
    )


def mask_values(df: DataFrame, key: str, column: str, fraction: Fraction) -> DataFrame:
    """Set exactly ``ceil(fraction * n)`` of a column's ``n`` non-null values to null.

    The masked values are preserved in the ``hidden`` column, which is null in all other rows.
    """
    with hash_order(df, key, "mask", F.col(column).isNotNull().cast("int")) as order:
        is_masked = order.among_first(1, math.ceil(fraction * order.sizes[1]))
    return df.withColumns(
        {
            "hidden": F.when(is_masked, F.col(column)),
            column: F.when(~is_masked, F.col(column)),
        }
    )
