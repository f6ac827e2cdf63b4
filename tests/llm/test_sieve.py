import pytest
from pyspark.sql import functions as F

from stayscore.llm import sieve
from stayscore.llm.sieve import BloomPrefilter, prefiltered_join, prefiltered_anti_join


def test_bloom_filter_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(100_000)
    bloom_filter = BloomPrefilter(spark.range(0, 100_000, 50), "id")
    candidates_df = bloom_filter.possible(df)
    assert candidates_df.filter("id % 50 = 0").count() == 2_000
    assert (
        candidates_df.count() == 100_000 - bloom_filter.impossible(df).count() < 3_500
    )


@pytest.mark.parametrize("words", [1, 40, 2**20])
def test_saturated_bloom_filter_does_not_affect_join_results(spark, monkeypatch, words):
    monkeypatch.setattr(sieve, "MAX_FILTER_WORDS", words)
    left_df = spark.range(3_000)
    right_df = spark.range(0, 3_000, 3)
    assert prefiltered_join(left_df, right_df, "id").count() == 1_000
    assert prefiltered_anti_join(left_df, F.col("id"), right_df).groupBy(
        F.col("id") % 3 == 0
    ).count().collect() == [(False, 2_000)]
