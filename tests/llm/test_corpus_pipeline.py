from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from stayscore.execution import stored
from stayscore.llm import queries
from stayscore.llm.tokenizer import ID
from stayscore.sources.tables import read_table
from tests.llm import brute_force
from tests.llm.samples import (
    append_documents,
    make_documents_df,
    read_generated_rows,
    make_edge_case_rows,
    generate_prose,
)
from tests.support.comparison import run_sql
from tests.support.frames import as_dict


def decode_documents(packed_df, tokenizer):
    ids_by_doc = defaultdict(list)
    for row in packed_df.orderBy("start").collect():
        ids_by_doc[row.doc_id] += np.frombuffer(row.ids, ID).tolist()
    return {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in ids_by_doc.items()
    }


def test_each_stage_matches_reference_on_generated_documents(
    spark, medium_dir, tokenizer
):
    quality_results = run_sql(
        queries.sql_definition("quality_verdicts"), medium_dir
    ).to_pylist()
    passing_ids = {result["doc_id"] for result in quality_results if result["kept"]}
    filtered = sorted(
        row for row in read_generated_rows(medium_dir) if row[0] in passing_ids
    )
    exact_deduped = list(
        {brute_force.normalise_text(row[1]): row for row in filtered}.values()
    )
    groups = brute_force.find_near_duplicate_groups(exact_deduped, 5)
    near_deduped = [
        row for row, (*_, min_id) in zip(exact_deduped, groups) if row[0] == min_id
    ]
    span_deduped = brute_force.remove_duplicate_spans(near_deduped).items()
    expected = [
        filtered,
        exact_deduped,
        near_deduped,
        [row for row in span_deduped if row[1].strip()],
    ]
    assert len(filtered) > len(exact_deduped) > len(near_deduped)

    docs = read_table(spark, medium_dir, "documents")
    input_dtypes = docs.dtypes
    for (name, stage), rows in zip(corpus_pipeline.STAGES, expected):
        docs = stored(stage(spark, docs, medium_dir))
        assert docs.dtypes == input_dtypes, name
        assert as_dict(docs, "doc_id", "text") == dict(rows), name
    assert docs.filter("n_chars != length(text)").isEmpty()
    packed_df = corpus_pipeline.best_fit_packing(spark, docs, medium_dir)
    assert decode_documents(packed_df, tokenizer) == dict(expected[-1])


def test_pipeline_removes_known_duplicates_and_low_quality_documents(
    spark, tmp_path, tokenizer
):
    duplicate = generate_prose(1, 10)
    near_duplicate = generate_prose(2, 30)
    passage = generate_prose(3, 8)
    unique_text = generate_prose(4, 8)
    rows = [
        *[(1, duplicate), (2, duplicate.lower()), (2, duplicate.lower())],
        *[(3, near_duplicate), (4, f"{near_duplicate} More.")],
        *[(5, passage), (6, f"{unique_text} {passage}")],
        *[(7, "too short"), (8, None), (None, generate_prose(5, 8))],
    ]
    append_documents(tmp_path / "documents.parquet", rows)
    actual = decode_documents(corpus_pipeline.run(spark, str(tmp_path)), tokenizer)
    assert actual == {
        2: duplicate.lower(),
        3: near_duplicate,
        5: passage,
        6: f"{unique_text} ",
        None: generate_prose(5, 8),
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path, name, stage):
    docs = make_documents_df(spark, make_edge_case_rows())
    result = stored(stage(spark, docs, str(tmp_path)))
    if name == "best_fit_packing":
        assert result.filter("piece = 0").count() == len(make_edge_case_rows())
    else:
        dropped_count = {"quality_rules": 10, "exact_dedup": 3}.get(name, 0)
        assert (result.columns, result.count()) == (
            docs.columns,
            len(make_edge_case_rows()) - dropped_count,
        )


def test_empty_input_returns_no_rows(spark, tmp_path):
    append_documents(tmp_path / "documents.parquet", [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
