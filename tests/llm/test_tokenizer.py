import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stayscore.errors import ConfigurationError
from stayscore.llm import tokenizer as module
from stayscore.llm.chunked_bpe import encode_with_reused_chunks
from stayscore.llm.tokenizer import ID, Encoder, read_definition
from tests.llm.samples import generate_prose

FRAGMENTS = [
    *" \n\t\u00a0\u2003\u3000\u0085\x1c'.<é日🙂7a",
    *(
        "  ",
        "\n\n",
        "'s",
        "'ll",
        " the",
        "ing",
        "<|endoftext|>",
        "<|endo",
        "ftext|>",
        "«",
        "—",
    ),
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=80).map("".join), min_size=1
)
EMPTY_REUSE_TYPE = pa.list_(pa.struct({"start": pa.int32(), "ids": pa.binary()}))


@pytest.fixture(scope="module")
def encoder():
    return Encoder(read_definition())


def unpack_token_ids(packed):
    return [np.frombuffer(ids, ID).tolist() for ids in packed.to_pylist()]


@settings(max_examples=400, deadline=None, database=None)
@given(texts=TEXTS | st.lists(st.text(), min_size=1))
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    assert unpack_token_ids(encoder.encode(pa.array(texts))) == [
        ids_of(text) for text in texts
    ]


@settings(max_examples=400, deadline=None, database=None)
@given(texts=TEXTS, chunk_bytes=st.sampled_from([1, 3, 16]))
def test_chunk_boundaries_do_not_affect_token_ids(encoder, ids_of, texts, chunk_bytes):
    padding = "no chunk is cut this near to an end"
    texts = [padding + text + padding for text in texts]
    actual = encode_with_reused_chunks(
        encoder, pa.array(texts), pa.nulls(len(texts), EMPTY_REUSE_TYPE), chunk_bytes
    )
    assert actual.to_pylist() == [ids_of(text) for text in texts]


def test_word_cache_eviction_does_not_affect_token_ids(ids_of, monkeypatch):
    monkeypatch.setattr(module, "REMEMBERED_BYTES", 5_000)
    encoder = Encoder(read_definition())
    for seed in (1, 2, 1, 3):
        text = generate_prose(seed, 60)
        assert unpack_token_ids(encoder.encode(pa.array([text]), end_id=2)) == [
            [*ids_of(text), 2]
        ]


def test_rejects_tokenizer_that_cannot_split_on_word_boundaries():
    with pytest.raises(ConfigurationError, match="byte-level"):
        read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
