"""BPE encoding and decoding, where a passage shared by many documents is encoded only once.

Texts are split by content-defined chunking with a rolling hash, so a shared passage produces the
same chunks at any position. Duplicate chunks are encoded once and joined back to their documents.
Chunk boundaries can fall inside words, so the tokens around each boundary are then re-encoded.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscore.execution import stored
from stayscore.llm.corpus import ROW_KEY, row_key, repartition_documents, select_texts
from stayscore.llm.sieve import BloomPrefilter, prefiltered_join
from stayscore.llm.tokenizer import ID, Encoder, read_definition, worker_encoder
from stayscore.llm.workers import (
    Batches,
    unflatten_strings,
    flatten_strings,
    map_batches,
    prepare_workers,
    slice_batches,
)

# Gear hash (Xia et al., 2016): one random number per byte value, shifted once per step.
GEAR_HASH_TABLE = np.random.RandomState(0).randint(0, 2**32, 256, np.uint32)
WINDOW_BYTES = 32


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    chunk_bytes: int = 512,
    round_trip: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of each full text, without adding special tokens.

    ``chunk_bytes`` is the average chunk size. It only affects how much encoding is reused, which is
    reported in the ``reused_bytes`` column. Each input row produces one output row, even if its id
    is null or duplicated. Null or empty texts produce no tokens, and texts are never truncated.

    ``round_trip`` adds a ``decoded`` column with the same result as :func:`decode_ids`, which
    avoids a second Python worker per task.
    """
    definition = read_definition(tokenizer_path)
    texts = repartition_documents(select_texts(docs)).select(
        row_key().alias("row_key"), "text"
    )
    duplicate_chunks = _find_duplicate_chunks(texts, chunk_bytes)

    def encode_chunks(batches: Batches) -> Iterator[list]:
        for batch in slice_batches(batches, "chunk"):
            yield [batch["digest"], worker_encoder(definition).encode(batch["chunk"])]

    def encode_texts(batches: Batches) -> Iterator[list]:
        for batch in slice_batches(batches, "text"):
            encoder = worker_encoder(definition)
            ids = encode_with_reused_chunks(
                encoder, batch["text"], batch["reused"], chunk_bytes
            )
            columns = [batch["doc_id"], ids, batch["reused_bytes"].fill_null(0)]
            yield [*columns, encoder.decode(ids)] if round_trip else columns

    distinct_chunks = (
        duplicate_chunks.select("chunk")
        .distinct()
        .withColumn("digest", _digest("chunk"))
    )
    encoded_chunks = map_batches(
        distinct_chunks, encode_chunks, "digest binary, ids binary"
    )
    size = F.length("chunk").alias("size")
    reused_chunks = (
        duplicate_chunks.select(
            "row_key", "start", size, _digest("chunk").alias("digest")
        )
        .join(encoded_chunks, "digest")
        .groupBy("row_key")
        .agg(F.collect_set(F.struct("start", "size", "ids")).alias("reused"))
    )
    bloom_filter = BloomPrefilter(duplicate_chunks, "row_key")
    texts_with_chunks = bloom_filter.possible(texts).join(
        reused_chunks, "row_key", "left"
    )
    encoder_input = texts_with_chunks.unionByName(
        bloom_filter.impossible(texts), allowMissingColumns=True
    ).select(
        "row_key.doc_id",
        "text",
        "reused",
        F.aggregate("reused.size", F.lit(0), lambda acc, x: acc + x).alias(
            "reused_bytes"
        ),
    )
    schema = "doc_id bigint, ids array<int>, reused_bytes bigint"
    return map_batches(
        encoder_input,
        encode_texts,
        f"{schema}, decoded string" if round_trip else schema,
    )


def decode_ids(
    spark: SparkSession, ids: Column, tokenizer_path: str | None = None
) -> Column:
    """Decode an array of token ids to text, including special tokens.

    A null array decodes to an empty string, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    definition = read_definition(tokenizer_path)
    prepare_workers(spark)

    def decode(id_lists: pa.Array) -> pa.Array:
        return worker_encoder(definition).decode(id_lists)

    return F.arrow_udf(decode, "string")(ids)


def _digest(column_name: str) -> Column:
    return F.unhex(F.sha2(column_name, 256))


def _find_duplicate_chunks(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Return all occurrences of duplicate chunks. For unique chunks, only the hash is shuffled."""

    def split_into_chunks(batches: Batches) -> Iterator[list]:
        for batch in slice_batches(batches, "text"):
            data, offsets = flatten_strings(batch["text"])
            boundaries = find_chunk_boundaries(data, offsets, chunk_bytes)
            rows = np.searchsorted(offsets, boundaries[:-1], "right") - 1
            yield [
                batch["row_key"].take(rows),
                boundaries[:-1] - offsets[rows],
                unflatten_strings(data, boundaries),
            ]

    schema = f"row_key {ROW_KEY}, start int, chunk binary"
    chunks = map_batches(texts, split_into_chunks, schema).withColumn(
        "hash", F.xxhash64("chunk")
    )
    duplicate_hashes = stored(
        chunks.groupBy("hash").count().filter(F.col("count") > 1).select("hash")
    )
    return stored(
        prefiltered_join(chunks, duplicate_hashes, "hash", "left_semi").drop("hash")
    )


def find_chunk_boundaries(
    data: np.ndarray, offsets: np.ndarray, chunk_bytes: int
) -> np.ndarray:
    """Return sorted chunk offsets for :func:`flatten_strings` output, never inside a character."""
    rolling_hash = GEAR_HASH_TABLE[data]
    step = 1
    while step < WINDOW_BYTES:
        rolling_hash[step:] += rolling_hash[:-step] << step
        step *= 2
    cut_points = np.flatnonzero(rolling_hash[:-1] <= (2**32 - 1) // chunk_bytes) + 1
    # Near the start of a text the window would overlap the previous text, and a cut near the end
    # would leave a short trailing chunk that many texts share by chance.
    next_text_idx = np.searchsorted(offsets, cut_points, "right")
    margins = np.minimum(
        cut_points - offsets[next_text_idx - 1], offsets[next_text_idx] - cut_points
    )
    cut_points = cut_points[margins >= WINDOW_BYTES]
    cut_points = cut_points[(data[cut_points] & 0xC0) != 0x80]
    # Enforce a minimum chunk size so a short repeating pattern is not split at every repetition.
    cut_points = cut_points[
        np.diff(cut_points, prepend=0) >= min(WINDOW_BYTES, chunk_bytes // 4)
    ]
    return np.union1d(cut_points, offsets)


def encode_with_reused_chunks(
    encoder: Encoder, texts: pa.Array, reused: pa.Array, chunk_bytes: int
) -> pa.ListArray:
    """Encode full texts, taking the token ids of ``reused`` chunks and encoding the rest."""
    data, offsets = flatten_strings(texts)
    boundaries = find_chunk_boundaries(data, offsets, chunk_bytes)
    reused_chunks = reused.flatten()
    text_starts = np.repeat(
        offsets[:-1], pc.list_value_length(reused).fill_null(0).to_numpy()
    )
    reused_idx = np.searchsorted(
        boundaries, text_starts + reused_chunks.field("start").to_numpy()
    )
    new_idx = np.setdiff1d(np.arange(len(boundaries) - 1), reused_idx)
    id_arrays = [
        reused_chunks.field("ids").cast(pa.large_binary()),
        encoder.encode(unflatten_strings(data, boundaries).take(new_idx)),
    ]
    chunk_ids = pa.concat_arrays(id_arrays).take(
        np.argsort(np.concatenate([reused_idx, new_idx]))
    )

    word_boundaries = encoder.word_edges(data, offsets)
    word_ids = encoder.ids_between(
        flatten_strings(chunk_ids)[0].view(ID), word_boundaries
    )
    split_word_idx = np.unique(
        np.searchsorted(word_boundaries, np.setdiff1d(boundaries, offsets), "right") - 1
    )
    ids, id_offsets = flatten_strings(
        _reencode_boundaries(
            encoder, unflatten_strings(data, word_boundaries), word_ids, split_word_idx
        )
    )
    text_offsets = id_offsets[np.searchsorted(word_boundaries, offsets)] // ID.itemsize
    return pa.ListArray.from_arrays(text_offsets.astype(np.int32), ids.view(np.int32))


def _reencode_boundaries(
    encoder: Encoder, words: pa.Array, word_ids: pa.Array, pending_idx: np.ndarray
) -> pa.Array:
    """Re-encode word by word outwards from chunk boundaries until the ids match the existing ones.

    BPE merges never cross a word boundary, so once a word matches, the words beyond it are correct.
    """
    id_arrays = [word_ids]
    take_idx = np.arange(len(words))
    while len(pending_idx):
        reencoded = encoder.encode(words.take(pending_idx))
        mismatch_idx = pending_idx[
            pc.not_equal(reencoded, word_ids.take(pending_idx)).to_numpy(
                zero_copy_only=False
            )
        ]
        take_idx[pending_idx] = sum(map(len, id_arrays)) + np.arange(len(pending_idx))
        id_arrays.append(reencoded)
        adjacent_idx = np.unique(
            np.clip(
                np.concatenate([mismatch_idx - 1, mismatch_idx + 1]), 0, len(words) - 1
            )
        )
        pending_idx = adjacent_idx[take_idx[adjacent_idx] < len(words)]
    return pa.concat_arrays(id_arrays).take(take_idx)
