import math

import pandas as pd
import pytest

from stayscore.errors import InputError
from stayscore.sources.tables import open_table, read_feed, read_table, require_columns
from tests.support.frames import sorted_rows


@pytest.mark.parametrize("read", [read_table, read_feed])
def test_error_names_missing_table(spark, tmp_path, read):
    with pytest.raises(InputError, match="score_log"):
        read(spark, str(tmp_path), "score_log")


def test_pandas_missing_values_become_nulls(spark):
    pdf = pd.DataFrame({"id": [1, 2], "total": [1.5, math.nan], "plan": ["a", None]})
    assert sorted_rows(open_table(spark, pdf)) == [(1, 1.5, "a"), (2, None, None)]


def test_error_lists_all_missing_columns(spark):
    with pytest.raises(InputError, match="absent: tenure, churn"):
        require_columns(spark.range(1), ["id", "tenure", "churn"])
