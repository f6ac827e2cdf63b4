"""Queries that apply the operators to a data directory's tables and checksum large outputs."""

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscore.llm import packing, quality
from stayscore.llm.chunked_bpe import encode_documents
from stayscore.llm.exact_dedup import ExactDeduplicator
from stayscore.llm.minmax_hash import JaccardSimilarity
from stayscore.llm.near_dedup import near_duplicate_groups
from stayscore.llm.sharding import assign_shards
from stayscore.llm.span_dedup import remove_repeated_spans
from stayscore.llm.token_store import TokenStore
from stayscore.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from stayscore.sources.storage import new_scratch_path
from stayscore.sources.tables import read_table, table_path

SEQUENCE_END_ID = 2
STORED_END_ID = 0
SHARDS = 16
CRAWL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def sql_definition(name: str) -> str:
    """Return the equivalent DuckDB SQL for the named query, if it can be expressed in SQL."""
    return files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; return its token count and digests of both results."""
    return encode_documents(
        read_table(spark, data_dir, "documents"), round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "reused_bytes",
    )


def exact_copies(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return the retained copy and the number of exact copies for each document.

    Reruns with the same ``state_dir`` are incremental: they read only new files and the existing
    files that those match.
    """
    deduplicator = ExactDeduplicator(
        spark, table_path(data_dir, "documents"), state_dir
    )
    return deduplicator.catch_up().verdicts().drop("locator")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages from each document and count the passages and bytes removed."""
    cleaned = remove_repeated_spans(read_table(spark, data_dir, "documents"))
    removed_bytes = F.aggregate(
        "removed", F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return cleaned.select(
        "doc_id",
        "text",
        F.size("removed").cast("bigint").alias("removed_passages"),
        removed_bytes.cast("bigint").alias("removed_bytes"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into sequences of 1,024 tokens and return each chunk's position."""
    docs = read_table(spark, data_dir, "documents")
    chunks = packing.tokenize_and_split(docs, SEQUENCE_END_ID)
    checksums = chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(checksums, packing.pool_count(docs))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at 80% Jaccard similarity of word bigrams."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicate_groups(docs, JaccardSimilarity(shingle_words=2)).drop(
        "row_key"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and flag whether it is too short or repetitive, or is kept."""
    docs = read_table(spark, data_dir, "documents")
    n_words = F.col("n_words")
    return quality.evaluate_quality(docs, quality.plan_cascade(docs)).select(
        "doc_id",
        *quality.REPORTED_METRICS,
        ((n_words < quality.MIN_WORDS) | (2 * F.col("n_repeat_words") > n_words)).alias(
            "base_failed"
        ),
        F.col("rejected_by").isNull().alias("kept"),
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store, read them back and return a summary of each."""
    store = TokenStore(spark, output_dir or new_scratch_path(spark, "tokens"))
    tokens = store.write(read_table(spark, data_dir, "documents"), STORED_END_ID).read()
    return tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by byte size, co-locating duplicates.

    Adding a shard could reassign any row, so ``grown_shard`` is null.
    """
    return assign_shards(read_table(spark, data_dir, "documents"), SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each crawled page as allowed or blocked by its URL."""
    return classify_urls(read_table(spark, data_dir, "pages"), CRAWL_RULES).select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        F.size("strict_terms").cast("bigint").alias("strict_hits"),
        F.size("soft_terms").cast("bigint").alias("soft_hits"),
    )
