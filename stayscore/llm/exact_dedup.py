"""Exact deduplication of a growing Parquet directory, using a stateful streaming query.

Texts are duplicates if they are identical after ASCII lowercasing, with null treated as empty. The
state is keyed by a digest of the normalised text, is stored in RocksDB and never expires. Instead
of text, it holds the id of the retained row and *locators*: the file and row index from which a
text can be re-read. Every row that matches a known digest is compared byte for byte with the first
row that had it, so different texts are never merged by a hash collision.

All logic uses DataFrame expressions. Source files must not be modified or deleted after arrival.
"""

import posixpath
import re
from collections.abc import Collection
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscore.execution import stored
from stayscore.llm.corpus import ascii_lower, text_or_empty
from stayscore.llm.sieve import BloomPrefilter, prefiltered_anti_join
from stayscore.operators.ordering import latest_per_key
from stayscore.session import session_defaults
from stayscore.sources.storage import new_scratch_path, scratch_folder
from stayscore.sources.tables import (
    MAX_BATCH_BYTES,
    open_table,
    require_columns,
    stream_parquet,
)
from stayscore.streaming import runner
from stayscore.streaming.tables import AppendTable

LOCATOR_TYPE = "struct<file: string, row: bigint>"
# The journal has one row per ingested row, plus one per state entry matched in a batch.
JOURNAL_SCHEMA = (
    f"digest binary, doc_id bigint, locator {LOCATOR_TYPE}, text_sha256 binary, "
    f"first {LOCATOR_TYPE}, keeper struct<doc_id: bigint, locator: {LOCATOR_TYPE}>, group_size bigint"
)
COLLISIONS_SCHEMA = f"digest binary, locator {LOCATOR_TYPE}, variant string"
SOURCE_CHANGED_MESSAGE = (
    "a text is no longer where it was read; source files must not change"
)
# RocksDB would otherwise preallocate megabytes of disk for each state partition, however small.
STATE_STORE_CONF = {"spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false"}


class ExactDeduplicator:
    """Find exact duplicates among the documents at ``source``, checkpointing to ``state_dir``.

    A new instance with the same ``state_dir`` resumes from the checkpoint, even after a failure.
    The state key is the first ``digest_bytes`` bytes of the SHA-256 hash, so that setting must not
    change between runs. A shorter digest reduces state size without affecting results. A backlog
    is read in micro-batches of ``batch_bytes``.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        state_dir: str | None = None,
        digest_bytes: int = 16,
        batch_bytes: int = MAX_BATCH_BYTES,
    ) -> None:
        source_df = open_table(spark, source)
        require_columns(source_df, ["doc_id", "text"])
        self._spark = spark
        self._source = source
        self._schema = source_df.schema
        self._state_dir = state_dir or new_scratch_path(spark, "exact-dedup")
        self._digest_bytes = digest_bytes
        self._batch_bytes = batch_bytes
        self._journal = AppendTable(spark, f"{self._state_dir}/journal", JOURNAL_SCHEMA)
        self._collisions = AppendTable(
            spark, f"{self._state_dir}/collisions", COLLISIONS_SCHEMA
        )

    def catch_up(self) -> "ExactDeduplicator":
        """Ingest new files, then verify all their digest matches byte for byte in one pass."""
        with session_defaults(self._spark, STATE_STORE_CONF):
            query = runner.start(
                self._journal_rows(), self._journal.add, self._state_dir, None
            )
        runner.await_termination(query)
        last_verified_id = max(self._collisions.batch_ids(), default=-1)
        if unverified_ids := {
            batch_id
            for batch_id in self._journal.batch_ids()
            if batch_id > last_verified_id
        }:
            self._check_hits(unverified_ids)
        return self

    def verdicts(self) -> DataFrame:
        """Return the deduplication result for every row ingested so far, including dropped rows.

        The columns are ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and
        ``locator``. Exactly one row per duplicate group is kept: the one with the largest id, with
        nulls sorting lowest. Ties are broken by the largest locator.
        """
        journal = self._journal.read()
        ingested = _select_ingested_rows(journal)
        groups = _entries(journal).drop("first")
        collisions = self._collisions.read()
        if collisions.isEmpty():
            grouped = ingested.join(groups, "digest", "left")
        else:
            non_colliding = ingested.join(collisions, "digest", "left_anti").join(
                groups, "digest", "left"
            )
            grouped = non_colliding.unionByName(
                _resolve_hash_collisions(ingested, collisions)
            )
        retained_row = F.coalesce("keeper", F.struct("doc_id", "locator"))
        return grouped.select(
            "doc_id",
            retained_row["doc_id"].alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            (retained_row["locator"] == F.col("locator")).alias("kept"),
            F.lower(F.hex("text_sha256")).alias("text_sha256"),
            "locator",
        )

    def _journal_rows(self) -> DataFrame:
        source_df = stream_parquet(
            self._spark, self._source, self._schema, self._batch_bytes
        )
        hashed = source_df.select(
            F.struct(
                F.col("doc_id").cast("bigint").alias("doc_id"), row_locator(source_df)
            ).alias("row"),
            F.unhex(F.sha2(ascii_lower(text_or_empty()), 256)).alias("text_sha256"),
        )
        digest = F.substring("text_sha256", 1, self._digest_bytes).alias("digest")
        # Both branches below reuse this shuffle, so the texts are read and hashed only once.
        ingested = hashed.repartition("row").select("row.*", "text_sha256", digest)
        first_locator = F.min(F.struct("batch_time", "locator"))["locator"].alias(
            "first"
        )
        timestamped = ingested.withColumn("batch_time", F.current_timestamp())
        entries = timestamped.groupBy("digest").agg(first_locator, *_group_aggregates())
        matched_entries = entries.filter(F.col("group_size") > 1)
        return ingested.unionByName(matched_entries, allowMissingColumns=True)

    def _check_hits(self, batch_ids: Collection[int]) -> None:
        """Record collisions: rows in these batches whose text differs from their digest's first."""
        journal = self._journal.read_batches(batch_ids)
        matches = (
            _select_ingested_rows(journal)
            .join(_entries(journal), "digest")
            .filter("locator != first")
        )
        with scratch_folder(self._spark) as scratch_dir:
            matches = stored(matches.select("digest", "locator", "first"), scratch_dir)
            texts = self._texts_at(
                matches.select(F.explode(F.array("locator", "first")).alias("at"))
            )
            text = F.col("text")
            first_text = F.col("first_text")
            is_missing = text.isNull() | first_text.isNull()
            is_collision = (text != first_text) & (
                ascii_lower(text) != ascii_lower(first_text)
            )
            collisions = (
                matches.join(texts.toDF("locator", "text"), "locator", "left")
                .join(texts.toDF("first", "first_text"), "first", "left")
                .filter(
                    F.when(is_missing, F.raise_error(SOURCE_CHANGED_MESSAGE)).otherwise(
                        is_collision
                    )
                )
                .select("digest", "locator", ascii_lower(text).alias("variant"))
            )
            self._collisions.add(collisions, max(batch_ids))

    def _texts_at(self, locators: DataFrame) -> DataFrame:
        """Return ``at`` and ``text`` for the given locators, reading only the referenced files.

        The result may include Bloom filter false positives.
        """
        uris = [row.file for row in locators.select("at.file").distinct().collect()]
        source_df = self._spark.read.schema(self._schema).parquet(
            *map(_uri_to_escaped_path, uris)
        )
        texts = source_df.select(
            row_locator(source_df).alias("at"), text_or_empty().alias("text")
        )
        return BloomPrefilter(locators, "at").possible(texts)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows marked as kept by :meth:`ExactDeduplicator.verdicts`, with all columns.

    A plain Parquet table is streamed in place. Any other input is first staged in shared storage
    so that each row has a locator.
    """
    spark = docs.sparkSession
    source_path = _get_parquet_source_path(docs)
    if source_path is None:
        source_path = new_scratch_path(spark, "arrivals")
        docs.write.parquet(source_path)
    results = ExactDeduplicator(spark, source_path).catch_up().verdicts()
    source_df = spark.read.schema(docs.schema).parquet(source_path)
    return prefiltered_anti_join(
        source_df,
        row_locator(source_df),
        stored(results.filter("NOT kept").select("locator")),
    )


def _get_parquet_source_path(docs: DataFrame) -> str | None:
    """Return the path if ``docs`` is a plain scan of a Parquet file or flat directory, else None."""
    plan = docs._jdf.queryExecution().analyzed()
    if plan.nodeName() != "LogicalRelation" or plan.relation().toString() != "parquet":
        return None
    path_option = plan.relation().options().get("path")
    if path_option.isEmpty():
        return None
    path = path_option.get()
    uris = sorted(docs.inputFiles())
    base_name = posixpath.basename(path.rstrip("/"))
    scan = docs.sparkSession.read.schema(docs.schema).parquet(path)
    is_flat = all(base_name in unquote(uri).split("/")[-2:] for uri in uris)
    is_current = docs.sameSemantics(scan) and sorted(scan.inputFiles()) == uris
    return path if uris and is_flat and is_current else None


def _uri_to_escaped_path(uri: str) -> str:
    """Convert a file URI to a path, escaping glob characters so Spark reads it literally."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", unquote(uri))


def row_locator(source_df: DataFrame) -> Column:
    """Return a struct of the file path and row index for each row of a Parquet scan."""
    metadata = source_df.metadataColumn("_metadata")
    fields = metadata["file_path"].alias("file"), metadata["row_index"].alias("row")
    return F.struct(*fields).alias("locator")


def _group_aggregates() -> list[Column]:
    return [
        F.max(F.struct("doc_id", "locator")).alias("keeper"),
        F.count("*").alias("group_size"),
    ]


def _select_ingested_rows(journal: DataFrame) -> DataFrame:
    return journal.filter("group_size IS NULL").select(
        "digest", "doc_id", "locator", "text_sha256"
    )


def _entries(journal: DataFrame) -> DataFrame:
    """Return the latest state entry for each digest seen more than once."""
    entries = journal.filter("group_size > 1").select(
        "digest", "first", "keeper", "group_size"
    )
    # Rebalance to drop the partitioning by digest, so a join with the ingested rows can split a
    # skewed digest.
    return latest_per_key(entries, ["digest"], ["group_size"]).hint("rebalance")


def _resolve_hash_collisions(ingested: DataFrame, collisions: DataFrame) -> DataFrame:
    """Regroup rows with colliding digests by their actual text."""
    colliding_rows = (
        ingested.join(collisions, "digest", "left_semi")
        .join(collisions.drop("digest"), "locator", "left")
        .withColumn("content", F.struct("digest", "variant"))
    )
    groups = (
        colliding_rows.groupBy("content").agg(*_group_aggregates()).hint("rebalance")
    )
    return colliding_rows.join(groups, "content").drop("content", "variant")
