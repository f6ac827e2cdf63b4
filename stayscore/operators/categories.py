"""Aggregation, indexing and drift detection for categorical columns.

Values are matched exactly: case, whitespace and Unicode normalization form matter, and the empty
string is a valid category. All columns are processed in one scan and aggregated before the shuffle.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscore.execution import add_codegen_boundary, materialize
from stayscore.functions.categories import array_literal, feature_cross, lookup
from stayscore.operators.ordering import with_row_numbers

# Number of most frequent values per column to inline as plan literals; the rest use a join.
INLINE_VALUES = 500
# Columns per pre-aggregation block, small enough to keep their combined cardinality low.
BLOCK_COLUMNS = 4

ROW_COUNT = {"rows": "1"}
CHURN_COUNTS = {"rows": "1", "positives": "label"}


def stack_categories(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot categorical columns into ``(*keep, feature, category)`` rows, including nulls."""
    return df.unpivot(list(keep), list(columns), "feature", "category")


def _split_column_blocks(columns: Sequence[str]) -> list[tuple[str, ...]]:
    starts = range(0, len(columns), BLOCK_COLUMNS)
    return [tuple(columns[start : start + BLOCK_COLUMNS]) for start in starts]


def _combination_totals(
    df: DataFrame,
    groupings: Sequence[Sequence[str]],
    measures: Mapping[str, str],
    group: Sequence[str] = (),
) -> DataFrame:
    """Sum ``measures`` by grouping set index (``grouping``) and its array of column ``values``."""
    value_cols = [f"value_{i}" for i in range(max(map(len, groupings)))]
    stack_args = [
        arg
        for i, grouping in enumerate(groupings)
        for arg in (
            F.lit(i),
            *grouping,
            *[F.lit(None)] * (len(value_cols) - len(grouping)),
        )
    ]
    return (
        df.select(
            "*",
            F.stack(F.lit(len(groupings)), *stack_args).alias("grouping", *value_cols),
        )
        .groupBy(*group, "grouping", *value_cols)
        .agg(
            *[F.sum(F.expr(measure)).alias(name) for name, measure in measures.items()]
        )
        .select(*group, *measures, "grouping", F.array(*value_cols).alias("values"))
    )


def category_totals(
    df: DataFrame,
    columns: Sequence[str],
    measures: Mapping[str, str] = ROW_COUNT,
    group: Sequence[str] = (),
) -> DataFrame:
    """Sum SQL ``measures`` by group, column (``feature``) and value (``category``), including null.

    Pre-aggregating by column block cuts the hash lookups per input row to a quarter.
    """
    column_index = F.col("grouping") * BLOCK_COLUMNS + F.col("place")
    return (
        _combination_totals(df, _split_column_blocks(columns), measures, group)
        .select("*", F.posexplode("values").alias("place", "category"))
        .filter(column_index < len(columns))
        .groupBy(
            *group, F.lit(list(columns))[column_index].alias("feature"), "category"
        )
        .agg(*[F.sum(name).alias(name) for name in measures])
    )


def fit_vocabulary(train_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Index each column's non-null values from 0 by descending frequency, then code point order.

    Returns ``feature, category, training_rows, category_index``.
    """
    counts = category_totals(train_df, columns, {"training_rows": "1"})
    return _index_by_frequency(
        counts.filter(F.col("category").isNotNull()), ["category"]
    )


def fit_cross_vocabulary(
    train_df: DataFrame, col_a: str, col_b: str, name: str
) -> DataFrame:
    """Fit the vocabulary of the feature cross ``name``, breaking ties by the two input values."""
    counts = (
        train_df.dropna(subset=[col_a, col_b])
        .groupBy(col_a, col_b)
        .agg(F.count("*").alias("training_rows"))
        .withColumns(
            {
                "feature": F.lit(name),
                "category": feature_cross(F.col(col_a), F.col(col_b)),
            }
        )
    )
    return _index_by_frequency(counts, [col_a, col_b])


def _index_by_frequency(counts: DataFrame, tiebreak: Sequence[str]) -> DataFrame:
    order = [F.desc("training_rows"), *tiebreak]
    ranked = with_row_numbers(counts, ["feature"], order, "place")
    index = (F.col("place") - 1).cast("int").alias("category_index")
    return ranked.select("feature", "category", "training_rows", index)


def with_indexes(
    df: DataFrame, vocabulary: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, dict[str, int]]:
    """Add ``<column>_index`` for each column and return the result with the vocabulary sizes.

    Null and unseen values map to the vocabulary size, which is one past the last index.
    """
    sizes = dict.fromkeys(columns, 0)
    index_maps = {name: {} for name in columns}
    inline_entries = vocabulary.filter(
        F.col("category_index") < INLINE_VALUES
    ).collect()
    for entry in sorted(inline_entries, key=lambda entry: entry.category_index):
        index_maps[entry.feature][entry.category] = entry.category_index
        sizes[entry.feature] += 1
    indexed = add_codegen_boundary(df).withColumns(
        {
            f"{name}_index": lookup(F.col(name), index_maps[name]).cast("int")
            for name in columns
        }
    )
    for name in columns:
        if sizes[name] == INLINE_VALUES:
            col_vocab = vocabulary.filter(F.col("feature") == name)
            indexed, sizes[name] = (
                _with_rare_indexes(indexed, col_vocab, name),
                col_vocab.count(),
            )
    return (
        indexed.fillna({f"{name}_index": size for name, size in sizes.items()}),
        sizes,
    )


def _with_rare_indexes(
    indexed: DataFrame, vocabulary: DataFrame, column: str
) -> DataFrame:
    """Fill nulls in ``<column>_index`` by joining to the vocabulary.

    Rows that need no lookup, including all hot keys, get a salted join key that spreads them across
    partitions and never matches.
    """
    index_col = f"{column}_index"
    needs_lookup = F.col(index_col).isNull() & F.col(column).isNotNull()
    salt = F.when(~needs_lookup, F.spark_partition_id())
    null_salt = F.lit(None).cast("int")
    salted = indexed.withColumn("_key", F.struct(F.col(column).alias("category"), salt))
    lookup_df = vocabulary.select(
        F.struct("category", null_salt).alias("_key"), "category_index"
    )
    return (
        salted.join(lookup_df, "_key", "left")
        .withColumn(index_col, F.coalesce(index_col, "category_index"))
        .select(*indexed.columns)
    )


def pair_counts(labelled_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count ``rows`` and ``positives`` for every pair of columns and non-null pair of values.

    Exploding each row per column pair would multiply the input by 105 for 15 columns. Instead,
    columns are split into blocks of four, rows are aggregated once per block pair (six times), and
    the column pair counts are rolled up from those small aggregates.
    """
    blocks = _split_column_blocks(columns)
    groupings = [left + right for left, right in combinations(blocks, 2)] or blocks
    pairs_by_grouping = [[] for _ in groupings]
    for a, b in combinations(columns, 2):
        index, grouping = next(
            (i, cols) for i, cols in enumerate(groupings) if a in cols and b in cols
        )
        pair = {
            "feature_a": a,
            "a": grouping.index(a),
            "feature_b": b,
            "b": grouping.index(b),
        }
        pairs_by_grouping[index].append(pair)
    pair_type = "struct<feature_a: string, a: int, feature_b: string, b: int>"
    pairs = array_literal(pairs_by_grouping, f"array<array<{pair_type}>>")[
        F.col("grouping")
    ]
    return (
        _combination_totals(labelled_df, groupings, CHURN_COUNTS)
        .select("*", F.inline(pairs))
        .groupBy(
            "feature_a",
            F.get("values", "a").alias("category_a"),
            "feature_b",
            F.get("values", "b").alias("category_b"),
        )
        .agg(*[F.sum(name).alias(name) for name in CHURN_COUNTS])
        .dropna(subset=["category_a", "category_b"])
    )


def compute_drift(
    recent: DataFrame, baseline: DataFrame, columns: Sequence[str], period: str
) -> DataFrame:
    """Compute the total variation distance from the baseline distribution per period and column.

    Null is treated as a separate category. Returns ``period, feature, rows, distance``.
    """
    join_key = F.struct("feature", "category").alias("value")
    base_share = (F.col("rows") / baseline.count()).alias("base_share")
    counts = materialize(category_totals(recent, columns, group=[period]))
    by_period = counts.filter(F.col("feature") == columns[0]).groupBy(period)
    # Both distributions sum to 1, so half the L1 distance equals the sum of positive differences,
    # and categories missing from a period need no rows.
    positive_diff = F.greatest(
        F.col("rows") / F.col("size") - F.zeroifnull("base_share"), F.lit(0.0)
    )
    return (
        counts.select("*", join_key)
        .join(by_period.agg(F.sum("rows").alias("size")), period)
        .join(
            category_totals(baseline, columns).select(join_key, base_share),
            "value",
            "left",
        )
        .groupBy(period, "feature")
        .agg(
            F.sum("rows").alias("rows"),
            F.least(F.sum(positive_diff), F.lit(1.0)).alias("distance"),
        )
    )
