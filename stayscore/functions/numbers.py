"""Expressions for parsing and clipping numbers. Non-numeric values become null."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

# Spark's casts also accept 'NaN', '1d', hex floats and tabs, so validate with a regex first.
# Possessive quantifiers keep the match linear in the length of the text.
_DECIMAL = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_INTEGER = r"\A[+-]?[0-9]++\z"
# Fast path for the common amount format. It cannot overflow, so it needs only one cast.
_PLAIN_AMOUNT = r"\A[0-9]{1,18}+\.[0-9]++\z"


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinite values. Spark orders NaN above infinity."""
    return F.abs(value.cast("double")) < math.inf


def finite_or_null(value: Column) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    return F.when(is_finite(value), value.cast("double"))


def parse_decimal(text: Column) -> Column:
    """Parse a finite double, allowing a sign, decimal point, exponent and surrounding spaces."""
    parsed = text.try_cast("double")
    return F.when(
        text.rlike(_PLAIN_AMOUNT) | (text.rlike(_DECIMAL) & is_finite(parsed)), parsed
    )


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse an optionally signed integer; null if malformed or out of range for ``data_type``."""
    return F.when(text.rlike(_INTEGER), text.try_cast(data_type))


def to_number(value: Column, data_type: DataType) -> Column:
    """Convert a string or numeric column to a finite double or null."""
    return (
        parse_decimal(value)
        if isinstance(data_type, StringType)
        else finite_or_null(value)
    )


def clip(value: Column, low: float, high: float | None = None) -> Column:
    """Clip a value to the given bounds. Null and NaN return null rather than a bound."""
    clipped = F.greatest(value, F.lit(low))
    if high is not None:
        clipped = F.least(clipped, F.lit(high))
    return F.when(value.isNotNull() & ~F.isnan(value), clipped)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the result is undefined."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
