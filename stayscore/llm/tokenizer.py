"""Byte-level BPE encoding that matches the ``tokenizers`` library but runs several times faster.

A byte-level BPE tokenizer never merges across a space followed by a visible character. Texts are
split into *words* at those boundaries, so the library encodes each distinct word only once. Token
ids are *packed* into binary values as little-endian unsigned 32-bit integers.
"""

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from stayscore.errors import ConfigurationError
from stayscore.llm.corpus import select_texts
from stayscore.llm.workers import (
    Batches,
    unflatten_strings,
    flatten_strings,
    map_batches,
    slice_batches,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID = np.dtype("<u4")
REMEMBERED_BYTES = 24 * 2**20
WORDS_PER_CALL = 128
SPACE = 0x20
# UTF-8 lead bytes of all non-ASCII whitespace characters.
MULTIBYTE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]


def read_definition(path: str | None = None) -> str:
    """Read a byte-level BPE tokenizer's JSON definition, by default from ``TOKENIZER_DIR``.

    Rejects tokenizers whose output would change if a text were split at word boundaries.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ConfigurationError(
            "pass the path of a tokenizer file, or set TOKENIZER_DIR"
        )
    file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    definition = file.read_text(encoding="utf-8")
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    if (
        config.get("normalizer")
        or config["model"].get("dropout")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in config["added_tokens"]
        )
    ):
        raise ConfigurationError(f"{file} is not a plain byte-level BPE tokenizer")
    return definition


class Encoder:
    """A tokenizer that caches token ids per word, using up to ``REMEMBERED_BYTES``."""

    def __init__(self, definition: str) -> None:
        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        vocabulary = self.library.get_vocab()
        # The vocabulary represents each byte as one character, except in added tokens.
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._is_visible = np.arange(256) > SPACE
        self._is_visible[MULTIBYTE_SPACE_LEAD_BYTES] = False
        for token_id, added_token in self.library.get_added_tokens_decoder().items():
            content_bytes = added_token.content.encode()
            self.token_bytes[token_id] = len(content_bytes)
            self._is_visible[content_bytes[0]] = False
        self._words = self._ids = pa.array([], pa.binary())

    def word_edges(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the sorted word boundary offsets for the output of :func:`flatten_strings`."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == SPACE) & self._is_visible[data[1:]]
        is_boundary[offsets[offsets > 0] - 1] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def encode(self, texts: pa.Array, end_id: int | None = None) -> pa.LargeBinaryArray:
        """Encode each non-null text as packed token ids, appending ``end_id`` if given."""
        data, offsets = flatten_strings(texts)
        boundaries = self.word_edges(data, offsets)
        ids, word_offsets = flatten_strings(
            self._look_up(unflatten_strings(data, boundaries))
        )
        packed = unflatten_strings(
            ids, word_offsets[np.searchsorted(boundaries, offsets)]
        )
        if end_id is None:
            return packed
        suffix, separator = pa.array(
            [np.array(end_id, ID).tobytes(), b""], pa.large_binary()
        )
        return pc.binary_join_element_wise(packed, suffix, separator)

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to text, keeping special tokens and skipping nulls."""
        rows = (
            row.values.drop_null().to_numpy().tolist() for row in id_lists.fill_null([])
        )
        texts = (self.library.decode(ids, skip_special_tokens=False) for ids in rows)
        return pa.array(texts, pa.string())

    def _look_up(self, words: pa.Array) -> pa.Array:
        dict_encoded = words.dictionary_encode()
        distinct_words = dict_encoded.dictionary.cast(pa.binary())
        hits = pc.index_in(self._words, value_set=distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[hits.drop_null().to_numpy()] = pc.indices_nonzero(
            hits.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            uncached_words = distinct_words.take(misses)
            self._ids = pa.concat_arrays([self._ids, self._ask_library(uncached_words)])
            self._words = pa.concat_arrays([self._words, uncached_words])
        packed_ids = self._ids.take(cache_indices).take(dict_encoded.indices)
        # Evict the newest entries first, since frequent words tend to be cached early.
        while self._words.nbytes + self._ids.nbytes > REMEMBERED_BYTES:
            num_retained = len(self._words) * 3 // 4
            self._words, self._ids = (
                self._words[:num_retained],
                self._ids[:num_retained],
            )
        return packed_ids

    def _ask_library(self, words: pa.Array) -> pa.Array:
        """Encode words in concatenated chunks, then split the ids per word by byte offset."""
        data, offsets = flatten_strings(words)
        can_concat = np.isin(offsets, self.word_edges(data, offsets[[0, -1]])[:-1])
        can_concat[:-1] &= np.diff(offsets) > 1
        can_concat[::WORDS_PER_CALL] = False
        chunks = (
            unflatten_strings(data, offsets[~can_concat])
            .cast(pa.large_string())
            .to_pylist()
        )
        encode = self.library.encode_batch_fast
        encodings = (
            encode([chunk], add_special_tokens=False)[0].ids for chunk in chunks
        )
        ids = np.fromiter(chain.from_iterable(encodings), ID)
        return self.ids_between(ids, offsets).cast(pa.binary())

    def ids_between(self, ids: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
        """Return the packed ids of the tokens that start in each span between byte offsets."""
        token_lengths = self.token_bytes[ids]
        start_indices = np.searchsorted(
            np.cumsum(token_lengths) - token_lengths, offsets
        )
        return unflatten_strings(ids.view(np.uint8), ID.itemsize * start_indices)


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> Encoder:
    """Return this Python worker's encoder, whose word cache is reused across tasks."""
    # Spark allocates one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


def encode_to_packed_ids(
    docs: DataFrame, definition: str, end_id: int | None = None
) -> DataFrame:
    """Return ``doc_id`` and packed token ``ids`` for each row, treating null text as empty."""

    def encode_batches(batches: Batches) -> Iterator[list]:
        for batch in slice_batches(batches, "text"):
            yield [
                batch["doc_id"],
                worker_encoder(definition).encode(batch["text"], end_id),
            ]

    return map_batches(select_texts(docs), encode_batches, "doc_id bigint, ids binary")
