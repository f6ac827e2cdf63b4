import math
from dataclasses import replace

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import functions as F

from stayscore.columns import CATEGORICAL_COLUMNS
from stayscore.errors import ConfigurationError, InputError, TrainingDataError
from stayscore.models.features import (
    FeatureEncoder,
    FeatureSpec,
    fit_encodings,
    prepare_examples,
    filter_usable_records,
)
from stayscore.operators.splitting import get_train_split
from stayscore.sources.tables import read_table
from tests.support.frames import make_df, sorted_rows
from tests.support.tables import customer

SINGLE_CATEGORY_SPEC = FeatureSpec(categorical=["contract"], numeric=["tenure"])


def records(spark, *rows, spec=SINGLE_CATEGORY_SPEC):
    return filter_usable_records(make_df(spark, "subscribers", rows), spec)


def collect_vectors(encoded_df):
    return {
        row.customer_id: row.features.toArray().tolist() for row in encoded_df.collect()
    }


def test_feature_vectors_match_mllib_pipeline(spark, small_dir):
    examples_df = prepare_examples(read_table(spark, small_dir, "subscribers"))
    index_cols, one_hot_cols = (
        [f"{name}_{suffix}" for name in CATEGORICAL_COLUMNS] for suffix in ("n", "hot")
    )
    stages = [
        Imputer(
            inputCol="total_charges",
            outputCol="total",
            strategy="median",
            relativeError=0.0,
        ),
        StringIndexer(
            inputCols=CATEGORICAL_COLUMNS, outputCols=index_cols, handleInvalid="keep"
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
        VectorAssembler(
            inputCols=[*one_hot_cols, "tenure", "monthly_charges", "total"],
            outputCol="features",
        ),
    ]
    actual, expected = (
        collect_vectors(
            estimator.fit(get_train_split(examples_df)).transform(examples_df)
        )
        for estimator in (FeatureEncoder(), Pipeline(stages=stages))
    )
    assert actual == expected


def test_empty_string_is_a_category_while_null_and_unseen_encode_as_zeros(spark):
    train_df = records(
        spark,
        customer(1, contract="b", total_charges="1"),
        customer(2, contract="b", total_charges="4"),
        customer(3, contract="", total_charges=" "),
        customer(4, contract=None, total_charges=None),
    )
    encoding = FeatureEncoder(SINGLE_CATEGORY_SPEC).fit(train_df)
    inference_df = train_df.union(records(spark, customer(5, contract="new", tenure=0)))
    feature_names = [slot.name for slot in encoding.slots]
    assert feature_names == ["contract=b", "contract=", "tenure", "total_charges"]
    assert collect_vectors(encoding.transform(inference_df)) == {
        1: [1, 0, 12, 1],
        2: [1, 0, 12, 4],
        3: [0, 1, 12, 1],
        4: [0, 0, 12, 1],
        5: [0, 0, 0, 600],
    }


@pytest.mark.parametrize(
    ("spec", "expected"),
    [(FeatureSpec([], ["tenure"], []), [12]), (FeatureSpec(["tenure"], [], []), [1])],
)
def test_supports_numeric_only_and_categorical_only_specs(spark, spec, expected):
    df = records(spark, customer(1), spec=spec)
    assert collect_vectors(FeatureEncoder(spec).fit(df).transform(df)) == {1: expected}


def test_drops_records_with_null_or_non_finite_required_features(spark):
    invalid_overrides = [
        {"tenure": None},
        {"monthly_charges": math.nan},
        {"monthly_charges": math.inf},
    ]
    rows = [
        customer(1, total_charges="n/a"),
        *[customer(2, **override) for override in invalid_overrides],
    ]
    assert sorted_rows(records(spark, *rows, spec=FeatureSpec()), "customer_id") == [
        (1,)
    ]


def test_rejects_high_cardinality_categorical_column(spark):
    df = records(spark, *[customer(n, contract=str(n)) for n in range(4)])
    with pytest.raises(
        TrainingDataError, match="4 values.*id or free text.*max_category_values"
    ):
        FeatureEncoder(replace(SINGLE_CATEGORY_SPEC, max_category_values=3)).fit(df)
    assert (
        len(
            FeatureEncoder(replace(SINGLE_CATEGORY_SPEC, max_category_values=4))
            .fit(df)
            .slots
        )
        == 6
    )


def test_fits_vocabulary_and_median_per_subset(spark):
    rows = [customer(n, contract="ab"[n // 3], total_charges=str(n)) for n in range(5)]
    subsets = [F.col("customer_id") < 3, F.col("customer_id") > 1]
    first, second = fit_encodings(records(spark, *rows), SINGLE_CATEGORY_SPEC, subsets)
    assert (first.vocabulary, first.fills) == (
        {"contract": {"a": 3}},
        {"total_charges": 1},
    )
    assert (list(second.vocabulary["contract"]), second.fills) == (
        ["b", "a"],
        {"total_charges": 3},
    )


def test_error_lists_missing_columns(spark):
    with pytest.raises(InputError, match="tenure, churn"):
        prepare_examples(make_df(spark, "subscribers", []).drop("tenure", "churn"))


@pytest.mark.parametrize(
    "categorical", [["tenure"], ["churn"], ["gender", "gender"], ["label"]]
)
def test_rejects_duplicate_or_reserved_feature_columns(categorical):
    with pytest.raises(ConfigurationError):
        FeatureSpec(categorical)


@pytest.mark.parametrize("categorical", [["contract"], []])
def test_weighted_rows_give_same_encoding_as_replicated_rows(spark, categorical):
    spec = FeatureSpec(categorical, [], ["total_charges"])
    df = spark.createDataFrame(
        [("a", 1.0, 1), ("a", 2.0, 1), ("b", 2.001, 5), ("c", 0.5, 0), (None, None, 2)],
        "contract string, total_charges double, times int",
    )
    replicated_df = df.withColumn("copy", F.explode(F.array_repeat(F.lit(0), "times")))
    (weighted_encoding,) = fit_encodings(df, spec, [F.col("times")])
    (replicated_encoding,) = fit_encodings(replicated_df, spec, [F.lit(True)])
    assert weighted_encoding.slots == replicated_encoding.slots
    assert (
        weighted_encoding.fills == replicated_encoding.fills == {"total_charges": 2.001}
    )
    assert weighted_encoding.training_rows == 9
