"""Expressions for deriving and encoding categorical values."""

import json
import zlib
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive lower bound of each tenure band, in months.
TENURE_BANDS = {"new": 0, "mid": 12, "long": 48}

# More comparisons per column make the generated code for a full record too large to JIT-compile.
MAX_DIRECT_COMPARISONS = 6
# Spark map lookups are linear scans, so larger maps are hashed into buckets of about this size.
MAX_LINEAR_SEARCH_VALUES = 16


def array_literal(value: list, data_type: str) -> Column:
    """Build a large or nested array literal.

    The array is passed as one JSON string that the optimizer constant-folds, which is much faster
    than building a literal per element.
    """
    return F.from_json(F.lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def typed_array(elements: Sequence[Column], type_if_empty: str) -> Column:
    """Build an array column, using ``type_if_empty`` as the element type if it has no elements."""
    return (
        F.array(*elements) if elements else array_literal([], f"array<{type_if_empty}>")
    )


def lookup(
    category: Column, mapping: Mapping[str, int] | Mapping[str, float]
) -> Column:
    """Look up a category in ``mapping``, returning null for null or unknown categories.

    Put the most frequent categories first: the first few are compared directly, which is several
    times faster than the map lookup used for the rest.
    """
    if not mapping:
        return F.lit(None)
    (first_key, first_value), *other_entries = mapping.items()
    case_expr = F.when(category == first_key, first_value)
    for key, value in other_entries[: MAX_DIRECT_COMPARISONS - 1]:
        case_expr = case_expr.when(category == key, value)
    if map_entries := other_entries[MAX_DIRECT_COMPARISONS - 1 :]:
        value_type = "int" if isinstance(first_value, int) else "double"
        case_expr = case_expr.otherwise(
            _hashed_lookup(category, map_entries, value_type)
        )
    return case_expr


def _hashed_lookup(
    category: Column, entries: Sequence[tuple], value_type: str
) -> Column:
    buckets = [{} for _ in range(len(entries) // MAX_LINEAR_SEARCH_VALUES + 1)]
    for key, value in entries:
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = value
    bucket = F.crc32(category) % len(buckets) if len(buckets) > 1 else F.lit(0)
    return array_literal(buckets, f"array<map<string, {value_type}>>")[
        bucket.cast("int")
    ][category]


def index_of(category: Column, vocabulary: Collection[str]) -> Column:
    """Return a category's index in ``vocabulary``, or ``len(vocabulary)`` if null or unknown."""
    index_by_value = {value: index for index, value in enumerate(vocabulary)}
    return F.coalesce(lookup(category, index_by_value), F.lit(len(vocabulary)))


def all_known(vocabularies: Mapping[str, Collection[str]]) -> Column:
    """Check whether every listed column has a value in its vocabulary."""
    condition = F.lit(True)
    for name, vocabulary in vocabularies.items():
        condition &= index_of(F.col(name), vocabulary) < len(vocabulary)
    return condition


def feature_cross(left: Column, right: Column) -> Column:
    """Cross two categorical columns, returning null if either is null.

    The length prefix prevents collisions, even when the values contain delimiters.
    """
    return F.concat(F.length(left).cast("string"), F.lit(":"), left, F.lit("|"), right)


def band_index(value: Column, bands: Mapping[str, float]) -> Column:
    """Return the zero-based index of the band containing a value, or null below the first band.

    ``bands`` maps each name to its lower bound, in ascending order. The last band is unbounded.
    """
    matches = [
        F.when(value >= bound, index) for index, bound in enumerate(bands.values())
    ]
    return F.when(~F.isnan(value), F.coalesce(*reversed(matches)))


def band_name(value: Column, bands: Mapping[str, float]) -> Column:
    """Return the name of the band containing a value; see :func:`band_index`."""
    return F.get(F.lit(list(bands)), band_index(value, bands))
