"""Helpers for building small DataFrames and collecting them as Python values."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession

from stayscore.execution import create_local_dataframe
from tests.support.tables import arrow_table


def make_df(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from rows using the named table's schema."""
    return spark.createDataFrame(arrow_table(table_name, rows))


def evaluate_expression(
    spark: SparkSession, expression: Column, values: Iterable, data_type: str
) -> list:
    """Evaluate an expression on column ``x`` for each input value."""
    df = create_local_dataframe(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def as_dict(df: DataFrame, key: str, value: str) -> dict:
    """Collect a dict mapping the ``key`` column to the ``value`` column."""
    return dict(df.select(key, value).collect())


def sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(map(tuple, df.select(*columns or df.columns).collect()))
