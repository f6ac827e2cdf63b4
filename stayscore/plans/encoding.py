"""Feature encoding jobs: indexing, one-hot encoding, feature crosses, binning and vector assembly.

All encoders are fitted on the training set only.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscore.columns import CATEGORICAL_COLUMNS
from stayscore.execution import (
    cached,
    create_local_dataframe,
    repartition_for_parallelism,
)
from stayscore.functions.categories import (
    TENURE_BANDS,
    band_index,
    band_name,
    feature_cross,
)
from stayscore.models.features import (
    FULL_FEATURES,
    FeatureEncoder,
    explode_nonzero_slots,
    prepare_examples,
)
from stayscore.operators.categories import (
    fit_cross_vocabulary,
    fit_vocabulary,
    with_indexes,
)
from stayscore.operators.changes import filter_upserts
from stayscore.operators.splitting import training_rows, get_train_split
from stayscore.sources.storage import new_scratch_path, overwrite_table
from stayscore.sources.tables import read_table


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the values of each categorical column by descending frequency in the training set."""
    train_df = training_rows(read_table(spark, data_dir, "subscribers"))
    return fit_vocabulary(train_df, CATEGORICAL_COLUMNS)


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each category to its index; null and unseen values map to the vocabulary size."""
    customers = read_table(spark, data_dir, "subscribers")
    vocabulary = fit_vocabulary(training_rows(customers), CATEGORICAL_COLUMNS)
    indexed_df, _ = with_indexes(customers, vocabulary, CATEGORICAL_COLUMNS)
    return indexed_df.select(
        "customer_id", *[f"{name}_index" for name in CATEGORICAL_COLUMNS]
    )


def one_hot_new_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode upserts with the training vocabulary, so new categories do not shift slots.

    ``hot_slot`` is the index of the 1 in a vector of length ``vector_size``. It is null for null
    and unseen values, which are encoded as all zeros.
    """
    upserts = filter_upserts(read_table(spark, data_dir, "subscriber_updates"))
    indexed_df, vocab_sizes = with_indexes(
        upserts, category_vocabulary(spark, data_dir), CATEGORICAL_COLUMNS
    )
    vectors = [
        F.struct(
            F.lit(name).alias("feature"),
            F.lit(size).alias("vector_size"),
            F.nullif(f"{name}_index", F.lit(size)).alias("hot_slot"),
        )
        for name, size in vocab_sizes.items()
    ]
    # Deduplicate after indexing to shuffle small integers instead of strings.
    deduped_df = indexed_df.select(
        "update_id", *[f"{name}_index" for name in vocab_sizes]
    ).distinct()
    return deduped_df.select("update_id", F.inline(F.array(*vectors)))


def cross_contract_internet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an indexed feature cross of contract and internet service."""
    customers = read_table(spark, data_dir, "subscribers")
    cross_columns = ("contract", "internet_service")
    vocabulary = fit_cross_vocabulary(training_rows(customers), *cross_columns, "cross")
    crossed_df = customers.withColumn(
        "cross", feature_cross(*map(F.col, cross_columns))
    )
    indexed_df, _ = with_indexes(crossed_df, vocabulary, ["cross"])
    return indexed_df.select("customer_id", *cross_columns, "cross_index")


def bin_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin tenure into new, mid-term and long-term bands; null or negative tenure has no band."""
    return read_table(spark, data_dir, "subscribers").select(
        "customer_id",
        "tenure",
        band_index(F.col("tenure"), TENURE_BANDS).alias("band_index"),
        band_name(F.col("tenure"), TENURE_BANDS).alias("band"),
    )


def build_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write model-agnostic labelled feature vectors and return their non-zero entries.

    Vectors are partitioned into ``<output_dir>/vectors/split=train`` and ``split=test``. Slot
    metadata is written to ``<output_dir>/slots``.
    """
    output_dir = output_dir or new_scratch_path(spark, "features")
    examples = prepare_examples(
        repartition_for_parallelism(read_table(spark, data_dir, "subscribers"))
    )
    passthrough_columns = ["customer_id", "split", "label"]
    with cached(
        examples.select(*passthrough_columns, *FULL_FEATURES.inputs)
    ) as input_df:
        encoding = FeatureEncoder().fit(get_train_split(input_df))
        vectors = encoding.transform(input_df).select(*passthrough_columns, "features")
        stored_vectors = overwrite_table(vectors, f"{output_dir}/vectors", "split")

    slots = [
        (i, slot.name, slot.feature, slot.category)
        for i, slot in enumerate(encoding.slots)
    ]
    slots_df = create_local_dataframe(
        spark, slots, "slot int, name string, feature string, category string"
    )
    overwrite_table(slots_df.coalesce(1), f"{output_dir}/slots")
    return explode_nonzero_slots(stored_vectors, passthrough_columns)
