from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from stayscore.errors import ConfigurationError
from stayscore.operators.sampling import mask_values, oversample, undersample
from stayscore.operators.splitting import Holdout, training_rows
from tests.support.frames import sorted_rows


def make_labelled_df(spark, num_negatives, num_positives):
    return spark.range(num_negatives + num_positives).withColumn(
        "label", (F.col("id") < num_positives).cast("int")
    )


def label_counts(df):
    counts = Counter(row.label for row in df.collect())
    return counts[0], counts[1]


@pytest.mark.parametrize(
    ("sizes", "under", "over"),
    [
        ((100, 7), (7, 7), (100, 100)),
        ((3, 50), (3, 3), (50, 50)),
        ((5, 5), (5, 5), (5, 5)),
        ((9, 0), (0, 0), (9, 0)),
    ],
)
def test_resampling_gives_exact_class_sizes(spark, sizes, under, over):
    assert label_counts(undersample(make_labelled_df(spark, *sizes), "id")) == under
    assert label_counts(oversample(make_labelled_df(spark, *sizes), "id")) == over


def test_undersampling_is_independent_of_partitioning(spark):
    df = make_labelled_df(spark, 300, 40)
    samples = [
        sorted_rows(undersample(df.repartition(num_partitions), "id"))
        for num_partitions in (1, 5)
    ]
    assert samples[0] == samples[1]


def test_masks_exact_number_of_non_null_values(spark):
    df = spark.range(200).withColumn("x", F.when(F.col("id") % 2 == 0, F.col("id")))
    masked = mask_values(df, "id", "x", Fraction(1, 30)).collect()
    assert sum(row.hidden == row.id and row.x is None for row in masked) == 4
    assert sum(row.hidden is None and row.x == row.id for row in masked) == 96


def test_split_assignment_is_stable_as_table_grows(spark):
    before, after = (
        sorted_rows(training_rows(spark.range(n), Holdout("id"))) for n in (100, 900)
    )
    assert before == [row for row in after if row[0] < 100]


def test_different_seeds_give_different_splits(spark):
    splits = [
        sorted_rows(training_rows(spark.range(100), Holdout("id", seed)))
        for seed in (1, 2)
    ]
    assert splits[0] != splits[1]


@pytest.mark.parametrize("percent", [0, 101])
def test_rejects_out_of_range_train_percent(percent):
    with pytest.raises(ConfigurationError):
        Holdout(train_percent=percent)
