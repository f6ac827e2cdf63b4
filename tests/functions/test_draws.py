import hashlib

import pytest
from pyspark.sql import functions as F

from stayscore.functions import draws
from tests.support.frames import evaluate_expression


def test_uniform_uses_salted_md5_prefix(spark):
    keys = [0, 7, -1, 2**63 - 1]
    digests = [hashlib.md5(f"salt:{key}".encode()).hexdigest() for key in keys]
    expected = [int(digest[:8], 16) / 2**32 for digest in digests]
    assert (
        evaluate_expression(spark, draws.uniform(F.col("x"), "salt"), keys, "bigint")
        == expected
    )


def test_uniform_int_includes_lower_bound_and_excludes_upper_bound(spark):
    actual = evaluate_expression(
        spark, draws.uniform_int(F.col("x"), 1, 73), [0.0, 0.5, 1 - 2**-32], "double"
    )
    assert actual == [1, 37, 72]


def test_weighted_choice_follows_relative_weights(spark):
    choice = draws.weighted_choice(F.col("x"), {"a": 1, "never": 0, "b": 3})
    assert evaluate_expression(spark, choice, [0.0, 0.249, 0.25, 0.999], "double") == [
        "a",
        "a",
        "b",
        "b",
    ]


@pytest.mark.parametrize("weights", [{}, {"a": 0}, {"a": 2, "b": -1}])
def test_weighted_choice_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        draws.weighted_choice(F.col("x"), weights)
