import math

from pyspark.sql import functions as F

from stayscore.execution import create_local_dataframe
from stayscore.functions.categories import (
    MAX_DIRECT_COMPARISONS,
    TENURE_BANDS,
    band_name,
    feature_cross,
    index_of,
    lookup,
)
from tests.support.frames import evaluate_expression


def test_lookup_finds_keys_within_and_beyond_direct_comparison_limit(spark):
    values = [f"v{n}" for n in range(MAX_DIRECT_COMPARISONS)] + [
        "",
        " ",
        'a"\\',
        "\U0001f600",
        "null",
    ]
    weights = {value: index / 4 for index, value in enumerate(values)}
    actual = evaluate_expression(
        spark, lookup(F.col("x"), weights), [*values, "V0", None], "string"
    )
    assert actual == [*weights.values(), None, None]


def test_null_and_unseen_values_get_out_of_vocabulary_index(spark):
    vocabulary = ["a", "b", "c"]
    values = [*vocabulary, None, "zzz"]
    assert evaluate_expression(
        spark, index_of(F.col("x"), vocabulary), values, "string"
    ) == [0, 1, 2, 3, 3]
    assert (
        evaluate_expression(spark, index_of(F.col("x"), []), values, "string")
        == [0] * 5
    )


def test_feature_cross_has_no_collisions(spark):
    pairs = [("a|b", "c"), ("a", "b|c"), ("", "a"), ("a", ""), ("1:a", ""), ("a", None)]
    df = create_local_dataframe(spark, pairs, "a string, b string")
    *crossed, with_null = [
        row[0] for row in df.select(feature_cross(F.col("a"), F.col("b"))).collect()
    ]
    assert len(set(crossed)) == 5
    assert with_null is None


def test_band_lower_bounds_are_inclusive(spark):
    months = [-1.0, 0.0, 11.9, 12.0, 47.0, 48.0, 900.0, None, math.nan]
    bands = evaluate_expression(
        spark, band_name(F.col("x"), TENURE_BANDS), months, "double"
    )
    assert bands == [None, "new", "new", "mid", "mid", "long", "long", None, None]


def test_bucketed_lookup_handles_large_mapping(spark):
    weights = {f"välue {n}": n / 4 for n in range(5_000)}
    actual = evaluate_expression(
        spark, lookup(F.col("x"), weights), [*weights, "other", None], "string"
    )
    assert actual == [*weights.values(), None, None]
