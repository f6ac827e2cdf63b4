"""Feature column specifications and feature vector encoding."""

from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from stayscore.columns import CATEGORICAL_COLUMNS
from stayscore.errors import ConfigurationError, TrainingDataError
from stayscore.execution import run_concurrently, materialize
from stayscore.functions.categories import all_known
from stayscore.functions.risk import label
from stayscore.operators.categories import category_totals
from stayscore.operators.cleaning import (
    validate_fill_values,
    fill_missing,
    cast_numeric_columns,
)
from stayscore.operators.quantiles import exact_medians, unpivot_numeric_columns
from stayscore.operators.splitting import Holdout
from stayscore.sources.tables import require_columns

# Columns added by training and scoring, which would overwrite a feature of the same name.
ADDED_COLUMNS = ("label", "split", "features", "probability", "prediction")

Vocabulary = dict[str, dict[str, int]]


@dataclass(frozen=True)
class FeatureSpec:
    """The role of each input column. Defaults describe the full customer model.

    Rows need a finite value in every ``numeric`` column to be usable. Missing values in ``imputed``
    columns are filled with the training median. The label is 1 where ``target`` exactly equals
    ``positive``.

    Models hold all category values in memory, so training fails if there are more than
    ``max_category_values``. Such high cardinality nearly always indicates an id or free-text column.
    """

    categorical: Sequence[str] = CATEGORICAL_COLUMNS
    numeric: Sequence[str] = ("tenure", "monthly_charges")
    imputed: Sequence[str] = ("total_charges",)
    target: str = "churn"
    positive: str = "Yes"
    max_category_values: int = 100_000

    def __post_init__(self) -> None:
        names = [*self.inputs, self.target]
        if not self.inputs or len(set(names)) < len(names):
            raise ConfigurationError(
                "name at least one feature, and give each column one role"
            )
        if reserved := [name for name in self.inputs if name in ADDED_COLUMNS]:
            raise ConfigurationError(
                f"rename the feature {reserved[0]}; the model uses that name"
            )

    @property
    def inputs(self) -> list[str]:
        """All feature columns, in vector order."""
        return [*self.categorical, *self.numeric, *self.imputed]


FULL_FEATURES = FeatureSpec()
COMPACT_FEATURES = FeatureSpec(categorical=("contract", "payment_method"))


def clean_inputs(df: DataFrame, spec: FeatureSpec = FULL_FEATURES) -> DataFrame:
    """Cast categorical columns to strings and numeric columns to finite doubles or null."""
    require_columns(df, spec.inputs)
    dtypes = dict(df.dtypes)
    non_string_columns = [name for name in spec.categorical if dtypes[name] != "string"]
    string_casts = {name: F.col(name).cast("string") for name in non_string_columns}
    return cast_numeric_columns(
        df.withColumns(string_casts), *spec.numeric, *spec.imputed
    )


def filter_usable_records(
    df: DataFrame, spec: FeatureSpec = FULL_FEATURES
) -> DataFrame:
    """Clean the inputs and drop records that are missing a required numeric feature."""
    return clean_inputs(df, spec).filter(is_usable(spec))


def is_usable(spec: FeatureSpec = FULL_FEATURES) -> Column:
    """Check that all non-imputed numeric features of a cleaned record are non-null."""
    is_complete = F.lit(True)
    for name in spec.numeric:
        is_complete &= F.col(name).isNotNull()
    return is_complete


def example_columns(spec: FeatureSpec, holdout: Holdout) -> list[str]:
    """Return the input columns required for training and testing."""
    return list(dict.fromkeys(filter(None, [holdout.key, *spec.inputs, spec.target])))


def prepare_examples(
    df: DataFrame, spec: FeatureSpec = FULL_FEATURES, holdout: Holdout = Holdout()
) -> DataFrame:
    """Return the usable records with ``label`` and ``split`` added for training and testing."""
    require_columns(df, example_columns(spec, holdout))
    labelled_df = filter_usable_records(df, spec).withColumn(
        "label", label(spec.target, spec.positive)
    )
    return holdout.assign(labelled_df)


class FeatureSlot(NamedTuple):
    """One position in the feature vector. Numeric features have no category."""

    feature: str
    category: str | None
    training_rows: int

    @property
    def name(self) -> str:
        return (
            self.feature if self.category is None else f"{self.feature}={self.category}"
        )


def _vector_metadata(slots: Sequence[FeatureSlot]) -> dict:
    """Build MLlib metadata giving the vector size and, for tree models, which slots are binary."""
    attrs_by_type = {"binary": [], "numeric": []}
    for index, slot in enumerate(slots):
        attrs_by_type["numeric" if slot.category is None else "binary"].append(
            {"idx": index}
        )
    attributes = {
        attr_type: attrs for attr_type, attrs in attrs_by_type.items() if attrs
    }
    return {"ml_attr": {"num_attrs": len(slots), "attrs": attributes}}


class FeatureEncoding(Model, DefaultParamsReadable, DefaultParamsWritable):
    """A pipeline stage that encodes cleaned records using fitted categories and medians.

    Adds ``<column>_imputed`` columns and the ``features`` vector. Each known category gets its own
    slot; null and unseen values are encoded as all zeros.
    """

    trainingRows = Param(Params._dummy(), "trainingRows", "number of training rows")
    valueCounts = Param(
        Params._dummy(), "valueCounts", "training rows per column and value"
    )
    numeric = Param(
        Params._dummy(), "numeric", "number columns that are used as they are"
    )
    medians = Param(Params._dummy(), "medians", "fill value of each imputed column")

    @classmethod
    def of(
        cls,
        row_count: int,
        vocabulary: Vocabulary,
        numeric: Sequence[str],
        fill_values: dict[str, float],
    ) -> "FeatureEncoding":
        """Create an encoding whose slots follow the order of the arguments."""
        return cls()._set(
            trainingRows=row_count,
            valueCounts=vocabulary,
            numeric=list(numeric),
            medians=fill_values,
        )

    @property
    def training_rows(self) -> int:
        """The number of rows the encoding was fitted on."""
        return self.getOrDefault(self.trainingRows)

    @property
    def vocabulary(self) -> Vocabulary:
        """The training value counts of each categorical column, in slot order."""
        return self.getOrDefault(self.valueCounts)

    @property
    def fills(self) -> dict[str, float]:
        """The training median of each imputed column."""
        return self.getOrDefault(self.medians)

    @property
    def spec(self) -> FeatureSpec:
        """The feature spec used to clean records before this stage."""
        numeric = self.getOrDefault(self.numeric)
        return FeatureSpec(tuple(self.vocabulary), tuple(numeric), tuple(self.fills))

    @property
    def number_columns(self) -> dict[str, str]:
        """A mapping from each numeric feature to its null-free column after imputation."""
        passthrough = {name: name for name in self.getOrDefault(self.numeric)}
        return passthrough | {name: f"{name}_imputed" for name in self.fills}

    @property
    def features(self) -> list[str]:
        """The input columns, in vector order."""
        return [*self.vocabulary, *self.number_columns]

    @property
    def slots(self) -> list[FeatureSlot]:
        """The feature and category at each vector position."""
        indicators = [
            FeatureSlot(name, value, count)
            for name, value_counts in self.vocabulary.items()
            for value, count in value_counts.items()
        ]
        return indicators + [
            FeatureSlot(name, None, self.training_rows) for name in self.number_columns
        ]

    def all_seen(self) -> Column:
        """Check that all of a record's categorical values are in the vocabulary."""
        return all_known(self.vocabulary)

    def restricted_to(self, spec: FeatureSpec) -> "FeatureEncoding":
        """Return the encoding for a subset of the columns, without refitting."""
        vocabulary = {name: self.vocabulary[name] for name in spec.categorical}
        fill_values = {name: self.fills[name] for name in spec.imputed}
        return self.of(self.training_rows, vocabulary, spec.numeric, fill_values)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        df = fill_missing(dataset, self.fills)
        input_columns = list(self.number_columns.values())
        if any(self.vocabulary.values()):
            df = self._with_indicators(df)
            input_columns = ["_indicators", *input_columns]
        assembled_df = VectorAssembler(
            inputCols=input_columns, outputCol="features"
        ).transform(df)
        return assembled_df.drop("_indicators").withMetadata(
            "features", _vector_metadata(self.slots)
        )

    def _with_indicators(self, df: DataFrame) -> DataFrame:
        """One-hot encode all columns at once, as a bag of values prefixed with their column index.

        This builds one sparse vector per row, whereas ``OneHotEncoder`` builds one per column.
        """
        prefixes = {name: f"{index}:" for index, name in enumerate(self.vocabulary)}
        terms = [
            prefix + value
            for name, prefix in prefixes.items()
            for value in self.vocabulary[name]
        ]
        prefixed_values = F.array(
            *[F.concat(F.lit(prefix), name) for name, prefix in prefixes.items()]
        )
        vectorizer = CountVectorizerModel.from_vocabulary(
            terms, "_tagged", "_indicators"
        )
        return vectorizer.transform(df.withColumn("_tagged", prefixed_values)).drop(
            "_tagged"
        )


class FeatureEncoder(Estimator):
    """Fits a :class:`FeatureEncoding` in three passes over the cleaned training rows.

    Replaces MLlib's ``Imputer``, whose exact mode collects all values on a single node, and
    ``StringIndexer``, whose output cannot be one-hot encoded when a value is an empty string.
    """

    def __init__(self, spec: FeatureSpec = FULL_FEATURES) -> None:
        super().__init__()
        self._spec = spec

    def _fit(self, dataset: DataFrame) -> FeatureEncoding:
        return fit_encodings(dataset, self._spec, [F.lit(True)])[0]


def fit_encodings(
    df: DataFrame,
    spec: FeatureSpec,
    subsets: Sequence[Column],
    default_fill: float | None = None,
) -> list[FeatureEncoding]:
    """Fit one encoding per subset of the cleaned rows, sharing the same passes over the data.

    Each subset is either a boolean condition or an integer frequency weight for each row.
    Categories are ordered by descending frequency, then by code point. An imputed column with no
    numeric values raises an error unless ``default_fill`` is set.
    """
    copies = {
        f"_copies_{index}": subset.cast("bigint")
        for index, subset in enumerate(subsets)
    }
    members = df.withColumns(copies).select(*spec.inputs, *copies)
    tasks = [
        partial(func, members, spec, list(copies))
        for func in (_count_values, _compute_medians)
    ]
    (row_counts, vocabularies), medians = run_concurrently(df.sparkSession, tasks)
    encodings = []
    for index in range(len(subsets)):
        subset_medians = {
            name: medians.get((index, name), default_fill) for name in spec.imputed
        }
        fill_values = validate_fill_values(subset_medians)
        if not row_counts[index]:
            raise TrainingDataError("there are no usable training rows")
        vocabulary = {name: vocabularies[index, name] for name in spec.categorical}
        encodings.append(
            FeatureEncoding.of(row_counts[index], vocabulary, spec.numeric, fill_values)
        )
    return encodings


def _explode_subsets(df: DataFrame, copies: Sequence[str]) -> DataFrame:
    """Explode each row into one row per ``_subset`` it belongs to, weighted by ``_copies``."""
    exploded_df = df.select(
        "*", F.posexplode(F.array(*copies)).alias("_subset", "_copies")
    )
    return exploded_df.filter(F.col("_copies") > 0).drop(*copies)


def _count_values(
    members: DataFrame, spec: FeatureSpec, copies: Sequence[str]
) -> tuple[Counter, defaultdict]:
    """Return row counts per subset, and value counts per subset and categorical column."""
    row_counts = Counter()
    vocabularies = defaultdict(dict)
    if not spec.categorical:
        counts_df = _explode_subsets(members, copies).groupBy("_subset").sum("_copies")
        return Counter(dict(counts_df.collect())), vocabularies
    exploded_df = _explode_subsets(
        category_totals(members, spec.categorical, dict(zip(copies, copies))), copies
    )
    count_column = F.col("_copies").alias("rows")
    totals_df = materialize(
        exploded_df.select("_subset", "feature", "category", count_column)
    )
    if not totals_df.isLocal() or len(totals_df.collect()) > spec.max_category_values:
        cardinality_df = totals_df.groupBy("_subset").agg(
            F.count("category").alias("values")
        )
        if (
            max_cardinality := cardinality_df.agg(F.max("values")).first()[0]
        ) > spec.max_category_values:
            raise TrainingDataError(
                f"the category columns have {max_cardinality:,} values, so one is probably an id or free "
                f"text; if not, raise max_category_values from {spec.max_category_values:,}"
            )
    for subset, feature, category, count in sorted(
        totals_df.collect(), key=_frequency_sort_key
    ):
        row_counts[subset] += count * (feature == spec.categorical[0])
        if category is not None:
            vocabularies[subset, feature][category] = count
    return row_counts, vocabularies


def _frequency_sort_key(total: Row) -> tuple[int, str]:
    return -total.rows, total.category or ""


def _compute_medians(
    members: DataFrame, spec: FeatureSpec, copies: Sequence[str]
) -> dict[tuple[int, str], float]:
    if not spec.imputed:
        return {}
    values_df = unpivot_numeric_columns(
        _explode_subsets(members, copies), spec.imputed, ["_subset", "_copies"]
    )
    medians_df = exact_medians(values_df, ["_subset", "feature"], "_copies")
    return {
        (subset, feature): median for subset, feature, median in medians_df.collect()
    }


def explode_nonzero_slots(df: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Return one ``(*keep_columns, slot, value)`` row per non-zero entry of ``features``."""
    slot = F.coalesce(F.get("vector.indices", "place"), "place")
    return (
        df.select(*keep_columns, F.unwrap_udt("features").alias("vector"))
        .select("*", F.posexplode("vector.values").alias("place", "value"))
        .filter(F.col("value") != 0)
        .select(*keep_columns, slot.alias("slot"), "value")
    )
