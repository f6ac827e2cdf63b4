import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
import zstandard
from pyspark.errors import PythonException

from stayscore.errors import ConfigurationError, InputError
from stayscore.llm import queries
from stayscore.llm.token_store import TokenStore
from stayscore.llm.tokenizer import ID
from tests.llm.samples import (
    make_documents_df,
    read_generated_rows,
    make_edge_case_rows,
    generate_prose,
)


@pytest.fixture(scope="module")
def odd_store(spark, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("tokens")
    store = TokenStore(spark, str(store_dir))
    return store_dir, store.write(
        make_documents_df(spark, make_edge_case_rows()), end_id=0, shard_bytes=50
    )


def test_generated_documents_round_trip_in_order(spark, medium_dir, ids_of):
    encoded = {
        doc_id: [*ids_of(text), 0]
        for doc_id, text in sorted(read_generated_rows(medium_dir))
    }
    offsets = accumulate(map(len, encoded.values()), initial=0)
    expected = [
        (doc_id, offset, len(ids), zlib.crc32(np.array(ids, ID)))
        for (doc_id, ids), offset in zip(encoded.items(), offsets)
    ]
    assert sorted(queries.stored_tokens(spark, medium_dir).collect()) == expected


def test_edge_case_rows_round_trip_across_multiple_shards(odd_store, ids_of):
    store = odd_store[1]
    rows = store.read().orderBy("start").collect()
    actual = Counter((row.doc_id, *np.frombuffer(row.ids, ID)) for row in rows)
    assert actual == Counter(
        (doc_id, *ids_of(text), 0) for doc_id, text in make_edge_case_rows()
    )
    assert [row.start for row in rows[1:]] == list(
        accumulate(row.n_tokens for row in rows[:-1])
    )
    non_null_doc_ids = sorted(
        doc_id for doc_id, _ in make_edge_case_rows() if doc_id is not None
    )
    assert [row.doc_id for row in rows] == [None, None, *non_null_doc_ids]
    assert store.manifest().count() > 3


def test_fetch_looks_up_documents_by_id(odd_store, ids_of):
    store = odd_store[1]
    assert store.fetch(0) == [[0]]
    assert store.fetch(50) == [[*ids_of(generate_prose(50, 9)), 0]] * 2
    assert store.fetch(30) == []


def test_shards_are_plain_zstandard_files(odd_store):
    store_dir, store = odd_store
    dictionary = zstandard.ZstdCompressionDict(
        (store_dir / "dictionary.zdict").read_bytes()
    )
    file_names = [row.file for row in store.manifest().orderBy("start").collect()]
    compressed = b"".join(
        (store_dir / "shards" / name).read_bytes() for name in file_names
    )
    stream = zstandard.ZstdDecompressor(dictionary).stream_reader(
        compressed, read_across_frames=True
    )
    ids = b"".join(row.ids for row in store.read().orderBy("start").collect())
    assert (
        np.frombuffer(stream.read(), "<u2").tolist() == np.frombuffer(ids, ID).tolist()
    )


def test_dictionary_improves_compression_of_short_documents(spark, tmp_path, ids_of):
    rows = [(n, generate_prose(n, 2)) for n in range(1_500)]
    store = TokenStore(spark, str(tmp_path)).write(
        make_documents_df(spark, rows), 0, sample_size=500
    )
    frames_without_dictionary = [
        zstandard.compress(np.array([*ids_of(text), 0], "<u2")) for _, text in rows
    ]
    assert sum(row.index_at for row in store.manifest().collect()) < 0.8 * sum(
        map(len, frames_without_dictionary)
    )


def test_token_ids_above_uint16_range_round_trip(spark, tmp_path):
    store = TokenStore(spark, str(tmp_path)).write(
        make_documents_df(spark, [(1, "")]), end_id=70_000
    )
    assert store.fetch(1) == [[70_000]]


def test_read_fails_on_dictionary_mismatch(spark, tmp_path):
    TokenStore(spark, str(tmp_path)).write(make_documents_df(spark, [(1, "text")]), 0)
    (tmp_path / "dictionary.zdict").write_bytes(b"made up for the test")
    (tmp_path / ".dictionary.zdict.crc").unlink()
    with pytest.raises(PythonException, match="another dictionary"):
        TokenStore(spark, str(tmp_path)).read().collect()


def test_empty_input_creates_empty_store_that_cannot_be_overwritten(spark, tmp_path):
    store = TokenStore(spark, str(tmp_path))
    with pytest.raises(InputError, match="token store"):
        store.read()
    assert store.write(make_documents_df(spark, []), 0).read().collect() == []
    with pytest.raises(ConfigurationError, match="not empty"):
        store.write(make_documents_df(spark, []), 0)
