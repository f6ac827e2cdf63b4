"""Train/test splitting and stratified fold assignment."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayscore.errors import ConfigurationError
from stayscore.functions import draws
from stayscore.operators.ordering import SLICE, digest_slice, with_running_totals

TRAIN, TEST = "train", "test"


@dataclass(frozen=True)
class Holdout:
    """Configuration for a train/test split.

    With a ``key``, a row's split depends only on the key's hash: assignments are stable across
    runs and as the table grows, and rows with the same key share a split. With ``key=None``, rows
    are sampled independently, which is reproducible only with the same files and session settings.
    """

    key: str | None = "customer_id"
    seed: int = 1234
    train_percent: int = 80

    def __post_init__(self) -> None:
        if not 0 < self.train_percent <= 100:
            raise ConfigurationError("train_percent must be above 0 and at most 100")

    def key_hash(self) -> Column:
        """Return the 32-bit hash of the key that determines a row's split."""
        if self.key is None:
            raise ConfigurationError("this step needs a holdout rule with a key column")
        return draws.hash32(F.col(self.key), f"split{self.seed}")

    def bucket(self) -> Column:
        """Return a bucket from 0 to 99; buckets below ``train_percent`` form the training set."""
        if self.key is None:
            return draws.uniform_int(F.rand(self.seed), 0, 100)
        return (self.key_hash() % 100).cast("int")

    def assign(self, df: DataFrame) -> DataFrame:
        """Add a ``split`` column with the value ``train`` or ``test``."""
        if self.key is None:
            # rand() depends on row order within a partition, so sort to keep retries deterministic.
            df = df.sortWithinPartitions(*df.columns)
        split = F.when(self.bucket() < self.train_percent, TRAIN).otherwise(TEST)
        return df.withColumn("split", split)


def get_train_split(split_df: DataFrame) -> DataFrame:
    """Return the training rows from the output of :meth:`Holdout.assign`."""
    return split_df.filter(F.col("split") == TRAIN)


def get_test_split(split_df: DataFrame) -> DataFrame:
    """Return the test rows from the output of :meth:`Holdout.assign`."""
    return split_df.filter(F.col("split") == TEST)


def training_rows(df: DataFrame, holdout: Holdout = Holdout()) -> DataFrame:
    """Apply the holdout split and return only the training rows."""
    return get_train_split(holdout.assign(df)).drop("split")


def with_stratified_folds(df: DataFrame, key: str, num_folds: int) -> DataFrame:
    """Assign ``fold`` round-robin in hash order; per label, fold sizes differ by at most one."""
    sliced_df = df.withColumn(SLICE, digest_slice(df.sparkSession, F.col(key), "fold"))
    order_by = [draws.digest(F.col(key), "fold"), key]
    ranked_df = with_running_totals(sliced_df, ["label"], order_by, {"rows": F.lit(1)})
    fold = ((F.col("running_rows") - 1) % num_folds).cast("int")
    return ranked_df.select(*df.columns, fold.alias("fold"))
