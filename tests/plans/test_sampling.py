import math

from stayscore.plans.sampling import split_random
from stayscore.sources.tables import read_table
from tests.support.comparison import assert_same_rows


def test_random_split_preserves_rows_and_is_reproducible(spark, odd_dir):
    split_df = split_random(spark, odd_dir)
    assert_same_rows(
        split_df.drop("split"), read_table(spark, odd_dir, "plan_accounts")
    )
    assert_same_rows(split_random(spark, odd_dir), split_df)


def test_random_split_is_unbiased_across_account_segments(spark, medium_dir):
    accounts = split_random(spark, medium_dir).toPandas()
    segments = [
        group
        for column in ("churn", "contract")
        for _, group in accounts.groupby(column)
    ]
    for group in (
        accounts,
        accounts.nsmallest(len(accounts) // 2, "account_id"),
        *segments,
    ):
        assert (
            abs((group.split == "train").sum() - 0.8 * len(group))
            <= 1.6 * math.sqrt(len(group)) + 1
        )
