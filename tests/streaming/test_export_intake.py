"""Tests for streaming CSV ingestion. All data, including the malformed line, is synthetic."""

from pathlib import Path

from stayscore.streaming import runner
from stayscore.streaming.export_intake import IntakeTables, start_csv_intake
from tests.support.frames import sorted_rows
from tests.support.tables import HEADER, csv_line, customer


def test_new_files_are_ingested_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "output")
    input_dir.mkdir()
    files = {
        "a.csv": [csv_line(customer(1, churn="Yes").values()), "stray text"],
        "b.csv": [csv_line(customer(2).values())],
        "c.csv": [],
    }
    for new_files in (["a.csv"], ["b.csv", "c.csv"]):
        for name in new_files:
            (input_dir / name).write_text("\n".join([HEADER, *files[name]]))
        runner.await_termination(start_csv_intake(spark, str(input_dir), output_dir))

    tables = IntakeTables(spark, output_dir)
    counts_by_file = {
        Path(row.file_id).name: row[1:] for row in tables.tally().collect()
    }
    assert counts_by_file == {
        "a.csv": (1, 1, 1),
        "b.csv": (1, 0, 0),
        "c.csv": (0, 0, 0),
    }
    assert sorted_rows(tables.records(), "customer_id", "line_no") == [(1, 2), (2, 2)]
    assert sorted_rows(tables.quarantine().drop("file_id")) == [
        (3, "malformed", "stray text")
    ]
    assert all(
        spark.conf.get(name, None) is None for name in runner.STATE_STORE_SETTINGS
    )
