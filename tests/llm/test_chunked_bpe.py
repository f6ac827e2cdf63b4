import hashlib
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from stayscore.execution import create_local_dataframe
from stayscore.llm import queries
from stayscore.llm.chunked_bpe import (
    find_chunk_boundaries,
    decode_ids,
    encode_documents,
)
from stayscore.llm.workers import unflatten_strings, flatten_strings
from tests.llm.samples import (
    make_documents_df,
    read_generated_rows,
    make_edge_case_rows,
    generate_prose,
)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def split_into_chunks(*texts):
    data, offsets = flatten_strings(pa.array(texts))
    return (
        unflatten_strings(data, find_chunk_boundaries(data, offsets, 64))
        .cast(pa.large_string())
        .to_pylist()
    )


def test_round_trip_matches_reference_tokenizer(spark, medium_dir, ids_of):
    expected = {
        doc_id: (
            len(ids := ids_of(text)),
            sha256(",".join(map(str, ids))),
            sha256(text),
        )
        for doc_id, text in read_generated_rows(medium_dir)
    }
    actual = queries.bpe_round_trip(spark, medium_dir).collect()
    assert {row.doc_id: row[1:4] for row in actual} == expected
    assert any(row.reused_bytes for row in actual)


def test_edge_case_rows_round_trip(spark, ids_of):
    encoded = encode_documents(
        make_documents_df(spark, make_edge_case_rows()), chunk_bytes=16
    )
    actual = encoded.select("doc_id", "ids", decode_ids(spark, F.col("ids"))).collect()
    expected = [
        (doc_id, tuple(ids_of(text)), text or "")
        for doc_id, text in make_edge_case_rows()
    ]
    assert Counter(
        (doc_id, tuple(ids), text) for doc_id, ids, text in actual
    ) == Counter(expected)


def test_shared_passage_is_reused_at_any_offset(spark, ids_of):
    passage = generate_prose(0, 100)
    texts = [
        f"{generate_prose(n, n)} {passage}{generate_prose(-n, 2)}" for n in (1, 2, 3)
    ] + [generate_prose(9, 50)]
    encoded = encode_documents(
        make_documents_df(spark, enumerate(texts)), chunk_bytes=128
    )
    rows = encoded.orderBy("doc_id").collect()
    assert [row.ids for row in rows] == [ids_of(text) for text in texts]
    assert [row.reused_bytes > 0.8 * len(passage) for row in rows] == [
        True,
        True,
        True,
        False,
    ]


def test_chunk_boundaries_are_content_defined():
    first = generate_prose(1, 40)
    second = generate_prose(2, 40)
    assert split_into_chunks(first, "", second) == split_into_chunks(
        first
    ) + split_into_chunks(second)
    assert (
        split_into_chunks(first)[2:]
        == split_into_chunks("shifted " + first)[-len(split_into_chunks(first)) + 2 :]
    )


def test_decoding_null_and_truncated_ids_matches_reference_tokenizer(
    spark, tokenizer, ids_of
):
    truncated_ids = ids_of("🙂")[:1]
    df = create_local_dataframe(
        spark, [(None,), ([],), (truncated_ids,), ([None, 50256],)], "ids array<int>"
    )
    texts = [row[0] for row in df.select(decode_ids(spark, F.col("ids"))).collect()]
    assert texts == ["", "", tokenizer.decode(truncated_ids), "<|endoftext|>"]


def test_empty_input_returns_no_rows(spark):
    assert encode_documents(make_documents_df(spark, [])).collect() == []
