"""Check that range-partitioned computations match a plain window over each full group."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stayscore import execution
from stayscore.operators import ordering
from tests.support.comparison import assert_same_rows

NUM_ROWS = 3000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where one group has most rows and half of all rows share one value."""
    return spark.range(NUM_ROWS).select(
        "id",
        F.when(F.col("id") % 7 == 0, F.col("id") % 5).otherwise(0).alias("group"),
        F.when(F.col("id") % 2 == 0, 0.0).otherwise(F.sin("id")).alias("value"),
    )


@pytest.fixture(scope="module")
def sliced(skewed):
    return ordering.with_range_slices(skewed, F.col("value"), F.col("id"))


def make_ordered_window():
    return Window.partitionBy("group").orderBy("value", "id")


@pytest.mark.parametrize(
    "value", ["value", "id % 40"], ids=["one huge tie", "many ties"]
)
def test_slice_size_and_count_stay_bounded_with_ties(spark, skewed, value):
    sliced_df = ordering.with_range_slices(skewed, F.expr(value), F.col("id"))
    sizes = [size for _, size in sliced_df.groupBy(ordering.SLICE).count().collect()]
    assert max(sizes) < 4 * NUM_ROWS / ordering.slice_count(spark)
    assert len(sizes) <= 2 * ordering.slice_count(spark)


def test_running_totals(skewed, sliced):
    expected_df = skewed.select(
        "id",
        F.sum("id").over(make_ordered_window()).alias("running_ids"),
        F.sum("id").over(Window.partitionBy("group")).alias("all_ids"),
    )
    totals_df = ordering.with_running_totals(
        sliced, ["group"], ["value", "id"], {"ids": F.col("id")}
    )
    assert_same_rows(totals_df.select(*expected_df.columns), expected_df)


def test_previous_row_matches_lag_across_slices(skewed, sliced):
    lagged_df = ordering.with_previous_row(sliced, ["group"], ["value", "id"], ["id"])
    assert_same_rows(
        lagged_df.select("id", F.col("previous.id").alias("before")),
        skewed.select("id", F.lag("id").over(make_ordered_window()).alias("before")),
    )


def test_row_numbers_match_window_for_large_input(skewed, monkeypatch):
    monkeypatch.setattr(execution, "BROADCAST_ROWS", 10)
    monkeypatch.setattr(ordering, "ROWS_FOR_PLAIN_WINDOW", 10)
    df = skewed.withColumn("name", F.md5(F.col("id").cast("string")))
    sort_keys = [F.desc("value"), "name"]
    row_number = (
        F.row_number()
        .over(Window.partitionBy("group").orderBy(*sort_keys))
        .cast("bigint")
    )
    assert_same_rows(
        ordering.with_row_numbers(df, ["group"], sort_keys, "place"),
        df.withColumn("place", row_number),
    )


def test_detects_hot_key_in_high_cardinality_column(spark):
    df = spark.range(NUM_ROWS).select(
        F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    )
    keys_df = df.toDF("key")
    hot_keys = {
        row.key for row in keys_df.filter(ordering.is_hot_key(keys_df, "key")).collect()
    }
    assert -1 in hot_keys
    assert len(hot_keys) <= ordering.slice_count(spark)
