"""Document helpers shared by the operators: text handling, row keys and case normalisation."""

import posixpath
from contextlib import suppress
from random import Random
from string import ascii_lowercase, ascii_uppercase

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayscore.execution import repartition_for_parallelism
from stayscore.sources.tables import require_columns

MIN_DOCUMENTS_PER_TASK = 1_000
SAMPLED_FILES = 64
ROW_KEY = "struct<doc_id: bigint, text_hash: bigint>"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def row_key() -> Column:
    """Build a key for joining results back to a document, even if its id is null or duplicated.

    Rows share a key only if they have the same id and the same text.
    """
    doc_id = F.col("doc_id").cast("bigint")
    return F.struct(
        doc_id.alias("doc_id"), F.xxhash64(text_or_empty()).alias("text_hash")
    )


def repartition_documents(docs: DataFrame) -> DataFrame:
    """Repartition documents across all cores if the input has too few row groups."""
    require_columns(docs, ["doc_id", "text"])
    return repartition_for_parallelism(docs, rows_per_task=MIN_DOCUMENTS_PER_TASK)


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a bigint and ``text`` with nulls replaced by empty strings."""
    require_columns(docs, ["doc_id", "text"])
    return docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))


def sample_documents(docs: DataFrame, sample_size: int) -> DataFrame:
    """Randomly sample about ``sample_size`` documents, or return all if the table is smaller.

    Row sampling requires a full scan, so a table with many files is first pruned to
    ``SAMPLED_FILES`` random files. Pruning is skipped if the file metadata column is unavailable.
    """
    file_names = sorted({posixpath.basename(uri) for uri in docs.inputFiles()})
    if len(file_names) > SAMPLED_FILES:
        with suppress(AnalysisException):
            file_name = docs.metadataColumn("_metadata")["file_name"]
            docs = docs.filter(
                file_name.isin(Random(0).sample(file_names, SAMPLED_FILES))
            )
    return docs.sample(fraction=min(1.0, sample_size / max(docs.count(), 1)), seed=0)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    # ``lower`` is many times faster than ``translate`` and equivalent for ASCII-only text.
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )
