"""Tests that streaming output is independent of arrival order, batching and restarts."""

from pathlib import Path
from random import Random

import pytest

from stayscore.jobs import all_jobs
from stayscore.sql_definitions import sql_definitions
from tests.support.comparison import assert_same_rows, run_sql
from tests.support.odd_tables import make_edge_case_tables
from tests.support.tables import write_tables

FEEDS = {
    "stream_export_intake": "export_lines",
    "stream_current_risk": "subscriber_updates",
    "stream_unseen_categories": "subscriber_updates",
    "stream_daily_confusion": "score_log",
    "stream_risk_alerts": "score_log",
}


def delete_checkpoint_commit(output_dir: Path, batch_id: int) -> None:
    """Delete a batch's commit log entry to simulate a crash right after its output was written."""
    for commit_file in (output_dir / "checkpoint" / "commits").glob(f"*{batch_id}*"):
        commit_file.unlink()


@pytest.mark.parametrize(("name", "feed"), FEEDS.items())
def test_matches_sql_with_out_of_order_rows_and_replayed_batch(
    spark, tmp_path, monkeypatch, name, feed
):
    monkeypatch.setattr("stayscore.streaming.tables.BATCHES_PER_SNAPSHOT", 2)
    tables = make_edge_case_tables()
    output_dir = tmp_path / "output"
    rows = Random(3).sample(tables[feed], len(tables[feed]))
    data_dir = write_tables(tmp_path, subscribers=tables["subscribers"])
    for batch_id in range(3):
        write_tables(tmp_path, **{feed: rows[batch_id::3]})
        result_df = all_jobs()[name](spark, data_dir, str(output_dir))
        assert_same_rows(result_df, run_sql(sql_definitions()[name], data_dir))
        if batch_id == 1:
            delete_checkpoint_commit(output_dir, batch_id)
