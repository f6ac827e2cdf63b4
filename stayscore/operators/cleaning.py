"""Numeric casting and missing value imputation for raw customer records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscore.errors import TrainingDataError
from stayscore.execution import broadcast_if_small, cached
from stayscore.functions.numbers import to_number
from stayscore.operators.quantiles import column_medians, exact_medians


def cast_numeric_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Cast string or numeric columns to double; invalid and non-finite values become null."""
    return df.withColumns(
        {name: to_number(F.col(name), df.schema[name].dataType) for name in columns}
    )


def compute_fill_values(
    train_df: DataFrame, columns: Sequence[str]
) -> dict[str, float]:
    """Compute the exact training median of each column for imputing missing values."""
    if not columns:
        return {}
    with cached(train_df.select(*columns)) as numeric_df:
        return validate_fill_values(column_medians(numeric_df, columns))


def validate_fill_values(fill_values: dict[str, float | None]) -> dict[str, float]:
    """Return ``fill_values`` unchanged, or raise an error listing the columns with no median."""
    null_cols = [name for name, value in fill_values.items() if value is None]
    if null_cols:
        raise TrainingDataError(
            f"no training row has a number in {', '.join(null_cols)}, so there is no median to fill in"
        )
    return fill_values


def fill_missing(df: DataFrame, fill_values: dict[str, float]) -> DataFrame:
    """Add ``<column>_imputed`` for each column in ``fill_values``, keeping the original column."""
    return df.withColumns(
        {
            f"{name}_imputed": F.coalesce(name, F.lit(value))
            for name, value in fill_values.items()
        }
    )


def fill_by_group(
    df: DataFrame,
    train_df: DataFrame,
    column: str,
    group: str,
    group_name: str = "group",
) -> DataFrame:
    """Impute nulls with the group's training median, adding ``<column>_imputed`` and ``origin``.

    ``origin`` is ``own`` for existing values, ``group_name`` for the group median, or ``overall``
    when the group is null or has no training values. The overall median is computed in the same
    passes, under a null group key.
    """
    with cached(train_df.select(group, F.col(column).alias("value"))) as values:
        keyed = values.dropna(subset=[group])
        pooled = values.drop(group)
        medians = exact_medians(
            keyed.unionByName(pooled, allowMissingColumns=True), [group]
        )
    overall_row = medians.filter(F.col(group).isNull()).first()
    origin = (
        F.when(F.col(column).isNotNull(), "own")
        .when(F.col("median").isNotNull(), group_name)
        .otherwise("overall")
    )
    imputed = F.coalesce(
        column, "median", F.lit(overall_row["median"] if overall_row else None)
    )
    joined = df.join(broadcast_if_small(medians), group, "left")
    return joined.withColumns({f"{column}_imputed": imputed, "origin": origin}).drop(
        "median"
    )
