from stayscore.llm import corpus
from tests.llm.samples import append_documents


def test_sampling_reads_only_a_subset_of_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus, "SAMPLED_FILES", 2)
    for file_id in range(6):
        append_documents(tmp_path, [(100 * file_id + n, "text") for n in range(100)])
    docs = corpus.select_texts(spark.read.parquet(str(tmp_path)))
    assert 30 < corpus.sample_documents(docs.distinct(), 60).count() < 90

    sampled_rows = corpus.sample_documents(docs, 60).collect()
    sampled_file_ids = {row.doc_id // 100 for row in sampled_rows}
    assert len(sampled_file_ids) == 2 and 30 < len(sampled_rows) < 90
    for skipped_file_id in set(range(6)) - sampled_file_ids:
        (tmp_path / f"{skipped_file_id}.parquet").write_text(
            "made unreadable for the test"
        )
    assert corpus.sample_documents(docs, 60).collect() == sampled_rows
