"""Binary storage for token ids, with each document compressed separately using a shared dictionary.

A short document has too little context to compress well alone. A zstandard dictionary, trained on
serialised id arrays, supplies that context while preserving random access to each document.

A store is a directory containing:

- ``dictionary.zdict``;
- ``shards``: files that hold one zstandard frame per document, in ascending ``doc_id`` order, then
  a skippable frame with an ``INDEX_ENTRY`` per document and the ``FOOTER``. Ids are little-endian,
  two bytes wide if the vocabulary allows it. ``zstd -d -D dictionary.zdict`` decompresses a shard;
- ``manifest``: a Parquet table with each shard's ``doc_id`` range and starting token offset. It is
  written last, so a store without one is incomplete.
"""

import hashlib
import struct
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stayscore.errors import ConfigurationError, InputError
from stayscore.execution import broadcast_if_small
from stayscore.llm.corpus import sample_documents, select_texts
from stayscore.llm.tokenizer import (
    ID,
    encode_to_packed_ids,
    read_definition,
    worker_encoder,
)
from stayscore.llm.workers import SLICE_BYTES, Batches, map_batches, slice_batches
from stayscore.sources.storage import exists, list_names, read_bytes, write_bytes

INDEX_ENTRY = np.dtype(
    [
        ("doc_id", "<i8"),
        ("has_id", "?"),
        ("offset", "<u8"),
        ("size", "<u4"),
        ("n_tokens", "<u4"),
    ]
)
# Fields: dictionary SHA-256, shard number, document count, bytes per token id, and ``MAGIC``.
FOOTER = struct.Struct("<32sQIB8s")
MAGIC = b"TOKENS1\n"
SKIPPABLE_FRAME = 0x184D2A50
SHARDS_PER_TASK = 2**24
# Short documents benefit most from the dictionary, so it is trained on those.
SAMPLED_TEXT_BYTES = 4_096
COMPRESSION_LEVEL = 3


class TokenStore:
    """Reads and writes token files in ``folder``, on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def write(
        self,
        docs: DataFrame,
        end_id: int,
        tokenizer_path: str | None = None,
        shard_bytes: int = 32 * 2**20,
        sample_size: int = 2_000,
        dictionary_bytes: int = 64 * 2**10,
    ) -> "TokenStore":
        """Tokenise full texts, append ``end_id`` to each and write them. The folder must be empty.

        The dictionary is trained on at most ``sample_size`` documents. A null or empty text is
        encoded as just ``end_id``. Null ids sort first, and rows with duplicate ids are all kept,
        ordered by a hash of their text. A document larger than ``shard_bytes`` is not split.
        """
        if list_names(self._spark, self._folder):
            raise ConfigurationError(
                f"will not write tokens into {self._folder}: it is not empty"
            )
        tokenizer_json = read_definition(tokenizer_path)
        max_token_id = max(
            end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()
        )
        id_bytes = 2 if max_token_id < 2**16 else 4
        texts = select_texts(docs)

        sample = sample_documents(texts, sample_size).filter(
            F.octet_length("text") <= SAMPLED_TEXT_BYTES
        )
        examples = (
            encode_to_packed_ids(sample, tokenizer_json, end_id)
            .orderBy("ids")
            .limit(sample_size)
        )
        serialised = [_downcast_ids(row.ids, id_bytes) for row in examples.collect()]
        dictionary = _train_dictionary(serialised, dictionary_bytes)
        write_bytes(self._spark, f"{self._folder}/dictionary.zdict", dictionary)

        def build_shards(batches: Batches) -> Iterator[list]:
            builder = None
            for batch in slice_batches(batches, "text"):
                first_shard_number = batch["task"][0].as_py() * SHARDS_PER_TASK
                builder = builder or _ShardBuilder(
                    dictionary, id_bytes, first_shard_number
                )
                encoded = worker_encoder(tokenizer_json).encode(batch["text"], end_id)
                for doc_id, ids in zip(
                    batch["doc_id"].to_pylist(), encoded.to_pylist()
                ):
                    if len(builder.frames) >= shard_bytes:
                        yield [[builder.close()]]
                    builder.add(doc_id, ids)
            if builder:
                yield [[builder.close()]]

        sort_cols = [F.col("doc_id"), F.xxhash64("text")]
        sorted_texts = texts.repartitionByRange(*sort_cols).sortWithinPartitions(
            *sort_cols
        )
        shards = map_batches(
            sorted_texts.withColumn("task", F.spark_partition_id()),
            build_shards,
            "content binary",
        )
        # The text writer copies bytes verbatim and appends the separator to each row. It also uses
        # Spark's commit protocol, so a retried task leaves no duplicate files.
        writer = shards.select(F.col("content").cast("string")).write.option(
            "maxRecordsPerFile", 1
        )
        writer.text(
            f"{self._folder}/shards", compression="none", lineSep=MAGIC.decode()
        )
        self._write_manifest()
        return self

    def read(self) -> DataFrame:
        """Read all documents as ``doc_id``, ``start``, ``n_tokens`` and packed ``ids``.

        ``start`` is the document's global token offset.
        """
        dictionary = self._dictionary
        manifest = broadcast_if_small(
            self.manifest().select("file", "start"), max_rows=1_000_000
        )

        def decode_shards(batches: Batches) -> Iterator[list]:
            for batch in batches:
                for content, start in zip(batch["content"], batch["start"].to_pylist()):
                    yield from _read_shard_documents(
                        memoryview(content.as_buffer()), start, dictionary
                    )

        schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        return map_batches(
            self._shard_files().join(manifest, "file"), decode_shards, schema
        )

    def fetch(self, doc_id: int) -> list[list[int]]:
        """Return the token ids of each document with this ``doc_id``.

        Only the index and the matching frames of each candidate shard are read.
        """
        matches = []
        in_id_range = F.lit(doc_id).between(F.col("first_id"), F.col("last_id"))
        for shard in self.manifest().filter(in_id_range).orderBy("start").collect():
            path = f"{self._folder}/shards/{shard.file}"
            reader = _ShardReader(
                read_bytes(self._spark, path, shard.index_at), self._dictionary
            )
            for entry in reader.index[
                reader.index["has_id"] & (reader.index["doc_id"] == doc_id)
            ]:
                frame = read_bytes(
                    self._spark, path, int(entry["offset"]), int(entry["size"])
                )
                matches.append(reader.ids(frame).tolist())
        return matches

    def manifest(self) -> DataFrame:
        """Read the manifest, which has one row per shard.

        Columns: ``file, number, first_id, last_id, documents, n_tokens, index_at, start``.
        """
        if not exists(self._spark, f"{self._folder}/manifest/_SUCCESS"):
            raise InputError(f"there is no complete token store in {self._folder}")
        return self._spark.read.parquet(f"{self._folder}/manifest")

    @cached_property
    def _dictionary(self) -> bytes:
        if not exists(self._spark, f"{self._folder}/dictionary.zdict"):
            raise InputError(f"there is no token store in {self._folder}")
        return read_bytes(self._spark, f"{self._folder}/dictionary.zdict")

    def _shard_files(self) -> DataFrame:
        files = self._spark.read.format("binaryFile").load(f"{self._folder}/shards")
        file_name = F.substring_index("path", "/", -1).alias("file")
        return files.filter(F.col("length") > 0).select(file_name, "content")

    def _write_manifest(self) -> None:
        dictionary = self._dictionary

        def summarise_shards(batches: Batches) -> Iterator[list]:
            for batch in batches:
                for file_name, content in zip(
                    batch["file"].to_pylist(), batch["content"]
                ):
                    summary = _ShardReader(
                        memoryview(content.as_buffer()), dictionary
                    ).summary()
                    yield [[value] for value in (file_name, *summary)]

        summary_cols = (
            "number",
            "first_id",
            "last_id",
            "documents",
            "n_tokens",
            "index_at",
        )
        schema = ", ".join(
            ["file string", *[f"{name} bigint" for name in summary_cols]]
        )
        # The unpartitioned window is safe because it holds only one row per file.
        start = F.sum("n_tokens").over(Window.orderBy("number")) - F.col("n_tokens")
        shards = map_batches(self._shard_files(), summarise_shards, schema).withColumn(
            "start", start
        )
        shards.write.parquet(f"{self._folder}/manifest")


def _downcast_ids(ids: bytes, id_bytes: int) -> bytes:
    return np.frombuffer(ids, ID).astype(f"<u{id_bytes}").tobytes()


def _train_dictionary(examples: list[bytes], dictionary_bytes: int) -> bytes:
    """Train a zstandard dictionary, falling back to the raw examples if there are too few."""
    try:
        trained = zstandard.train_dictionary(
            dictionary_bytes, examples, k=256, d=6, level=COMPRESSION_LEVEL
        )
    except zstandard.ZstdError:
        return (MAGIC + b"".join(examples))[:dictionary_bytes]
    return trained.as_bytes()


class _ShardBuilder:
    """Buffers compressed frames and their index entries, one shard at a time."""

    def __init__(self, dictionary: bytes, id_bytes: int, shard_number: int) -> None:
        self.frames = bytearray()
        self._entries: list[tuple] = []
        self._number = shard_number
        self._id_bytes = id_bytes
        self._dictionary_hash = hashlib.sha256(dictionary).digest()
        self._compressor = zstandard.ZstdCompressor(
            COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(dictionary),
            write_checksum=True,
        )

    def add(self, doc_id: int | None, ids: bytes) -> None:
        frame = self._compressor.compress(_downcast_ids(ids, self._id_bytes))
        frame_metadata = len(self.frames), len(frame), len(ids) // ID.itemsize
        self._entries.append((doc_id or 0, doc_id is not None, *frame_metadata))
        self.frames += frame

    def close(self) -> bytes:
        """Return the serialised shard and reset the builder for the next one.

        The trailing ``MAGIC`` is omitted because the writer appends it.
        """
        footer_fields = self._number, len(self._entries), self._id_bytes
        tail = np.array(self._entries, INDEX_ENTRY).tobytes()
        tail += FOOTER.pack(self._dictionary_hash, *footer_fields, MAGIC)
        header = struct.pack("<II", SKIPPABLE_FRAME, len(tail))
        content = b"".join([self.frames, header, tail.removesuffix(MAGIC)])
        self.frames, self._entries = bytearray(), []
        self._number += 1
        return content


class _ShardReader:
    """Parses a shard's index from the trailing bytes of its file and decompresses its frames."""

    def __init__(self, tail: bytes | memoryview, dictionary: bytes) -> None:
        if len(tail) < FOOTER.size or bytes(tail[-len(MAGIC) :]) != MAGIC:
            raise InputError("a token shard is cut short or of another format")
        dictionary_hash, self._number, n_docs, id_bytes, _ = FOOTER.unpack(
            tail[-FOOTER.size :]
        )
        if dictionary_hash != hashlib.sha256(dictionary).digest():
            raise InputError("a token shard was written with another dictionary")
        index_offset = len(tail) - FOOTER.size - n_docs * INDEX_ENTRY.itemsize
        self.index = np.frombuffer(tail, INDEX_ENTRY, n_docs, index_offset)
        self._id_type = f"<u{id_bytes}"
        self._decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        )

    def ids(self, frame: bytes | memoryview) -> np.ndarray:
        return np.frombuffer(
            self._decompressor.decompress(frame), self._id_type
        ).astype(ID)

    def summary(self) -> tuple:
        doc_ids = self.index["doc_id"][self.index["has_id"]].tolist() or [None]
        totals = (int(self.index[name].sum()) for name in ("n_tokens", "size"))
        return self._number, doc_ids[0], doc_ids[-1], len(self.index), *totals


def _read_shard_documents(
    content: memoryview, start: int, dictionary: bytes
) -> Iterator[list]:
    """Yield a shard's documents in columnar batches of about ``SLICE_BYTES``."""
    reader = _ShardReader(content, dictionary)
    lengths = reader.index["n_tokens"].astype(np.int64)
    token_offsets = np.cumsum(lengths) - lengths
    split_indices = (
        np.flatnonzero(np.diff(token_offsets * ID.itemsize // SLICE_BYTES)) + 1
    )
    for row_indices in np.split(np.arange(len(lengths)), split_indices):
        entries = reader.index[row_indices]
        frames = zip(entries["offset"].tolist(), entries["size"].tolist())
        ids = [
            reader.ids(content[offset : offset + size]).tobytes()
            for offset, size in frames
        ]
        doc_ids = pa.array(entries["doc_id"].copy(), mask=~entries["has_id"])
        yield [doc_ids, start + token_offsets[row_indices], lengths[row_indices], ids]
