from collections import Counter
from itertools import combinations

import pytest

from stayscore.columns import CATEGORICAL_COLUMNS
from stayscore.execution import create_local_dataframe
from stayscore.functions.risk import label
from stayscore.operators import categories
from stayscore.sources.tables import read_table
from tests.support.frames import as_dict, sorted_rows


def make_letters_df(spark, values):
    return create_local_dataframe(spark, enumerate(values), "id int, letter string")


def test_categories_are_indexed_by_frequency_then_code_point(spark):
    vocabulary_df = categories.fit_vocabulary(
        make_letters_df(spark, [*"bbaacZ", None, None]), ["letter"]
    )
    assert as_dict(vocabulary_df, "category", "category_index") == {
        "a": 0,
        "b": 1,
        "Z": 2,
        "c": 3,
    }


@pytest.mark.parametrize("inline_values", [categories.INLINE_VALUES, 1])
def test_inlined_and_joined_vocabularies_give_same_indexes(
    spark, monkeypatch, inline_values
):
    monkeypatch.setattr(categories, "INLINE_VALUES", inline_values)
    vocabulary_df = categories.fit_vocabulary(
        make_letters_df(spark, ["b", "b", ""]), ["letter"]
    )
    inference_df = make_letters_df(spark, ["", "b", None, "unseen"])
    indexed_df, vocabulary_sizes = categories.with_indexes(
        inference_df, vocabulary_df, ["letter"]
    )
    assert sorted_rows(indexed_df, "id", "letter_index") == [
        (0, 1),
        (1, 0),
        (2, 2),
        (3, 2),
    ]
    assert vocabulary_sizes == {"letter": 2}


@pytest.mark.parametrize("width", [2, 5, 9])
def test_pair_counts_for_any_number_of_columns(spark, odd_dir, width):
    columns = CATEGORICAL_COLUMNS[-width:]
    labelled_df = read_table(spark, odd_dir, "subscribers").withColumn("label", label())
    expected = Counter(
        (a, row[a], b, row[b])
        for row in labelled_df.collect()
        for a, b in combinations(columns, 2)
        if None not in (row[a], row[b])
    )
    actual = categories.pair_counts(labelled_df, columns).collect()
    assert {row[:4]: row.rows for row in actual} == expected
