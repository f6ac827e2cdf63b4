"""Pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns, including any besides ``doc_id`` and ``text``. The first
stage drops null, empty and short texts, and the second drops duplicate rows. Rows are not dropped
for null or duplicate ids, text is never truncated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscore.execution import stored
from stayscore.llm import packing, quality
from stayscore.llm.exact_dedup import drop_exact_duplicates
from stayscore.llm.near_dedup import drop_near_duplicates
from stayscore.llm.queries import SEQUENCE_END_ID
from stayscore.llm.span_dedup import drop_repeated_spans
from stayscore.session import build_session
from stayscore.sources.storage import overwrite_table
from stayscore.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return quality.drop_rejected(docs, quality.plan_cascade(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the largest id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle overlap), keeping the smallest id per group."""
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate sentence spans and recompute ``n_chars`` if the column exists."""
    deduped_df = drop_repeated_spans(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks of packed token ids and assign them to 1,024-token sequences."""
    chunks_df = packing.tokenize_and_split(docs, SEQUENCE_END_ID)
    return packing.pack(
        chunks_df.withColumn("ids_crc32", F.crc32("ids")), packing.pool_count(docs)
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing to Parquet after each one."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline and store one row per training sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir")
    args = parser.parse_args()
    overwrite_table(
        packing.assemble_sequences(run(build_session(), args.data_dir)), args.output_dir
    )


if __name__ == "__main__":
    main()
