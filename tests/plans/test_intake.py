"""Tests for ingestion job outputs. All CSV data, including malformed lines, is synthetic."""

import csv
import math
import os
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stayscore.errors import InputError
from stayscore.plans import intake
from stayscore.sources.storage import VersionedDirectory
from stayscore.sql_definitions import sql_definitions
from tests.support.comparison import assert_same_rows, run_sql
from tests.support.frames import as_dict, make_df, sorted_rows
from tests.support.tables import (
    HEADER,
    arrow_table,
    csv_line,
    customer,
    update,
    write_tables,
)


def test_load_writes_valid_and_quarantined_records_and_overwrites_on_rerun(
    spark, tmp_path
):
    csv_path = tmp_path / "export.csv"
    output_dir = tmp_path / "loaded"
    valid_line = csv_line(customer(1, total_charges=" ", notes='a "b", c\\').values())
    invalid_line = csv_line(customer(2, tenure="ten").values())

    csv_path.write_text("\n".join([HEADER, valid_line, invalid_line, valid_line]))
    loaded_df = intake.load_csv(spark, str(csv_path), str(output_dir))
    quarantined_df = spark.read.parquet(str(output_dir / "status=quarantined"))
    records = sorted_rows(loaded_df, "line_no", "customer_id", "total_charges", "notes")
    assert records == [(2, 1, None, 'a "b", c\\'), (4, 1, None, 'a "b", c\\')]
    assert sorted_rows(quarantined_df, "line_no", "reason", "line_text") == [
        (3, "bad_tenure", invalid_line)
    ]

    csv_path.write_text("\n".join([HEADER, csv_line(customer(3).values())]))
    assert sorted_rows(
        intake.load_csv(spark, str(csv_path), str(output_dir)), "customer_id"
    ) == [(3,)]
    assert not (output_dir / "status=quarantined").exists()


def test_reports_files_with_unexpected_headers_without_dropping_lines(
    spark, tmp_path, capsys
):
    record = csv_line(customer(1).values())
    reordered_header = HEADER.replace(
        "monthly_charges,total_charges", "total_charges,monthly_charges"
    )
    files = {
        "respelled": [
            csv_line(HEADER.title().replace("_", "").split(","), csv.QUOTE_ALL),
            record,
        ],
        "reordered": [reordered_header, record],
        "headless": [record, record],
        "bare": [HEADER],
    }
    (tmp_path / "csv").mkdir()
    for name, lines in files.items():
        (tmp_path / "csv" / f"{name}.csv").write_text("\n".join(lines))
    loaded_df = intake.load_csv(spark, str(tmp_path / "csv"), str(tmp_path / "loaded"))
    quarantined_df = spark.read.parquet(str(tmp_path / "loaded" / "status=quarantined"))
    assert sorted_rows(loaded_df, "line_no", "monthly_charges") == [(2, 50)] * 3
    reasons = as_dict(quarantined_df, "line_text", "reason")
    assert reasons == dict.fromkeys([reordered_header, record], "unexpected_header")
    stdout = capsys.readouterr().out
    assert [name for name in files if f"{name}.csv" in stdout] == [
        "reordered",
        "headless",
    ]


def test_header_only_file_loads_no_records(spark, tmp_path):
    (tmp_path / "export.csv").write_text(f"{HEADER}\n")
    assert intake.load_csv(
        spark, str(tmp_path / "export.csv"), str(tmp_path / "loaded")
    ).isEmpty()


def test_quarantine_output_matches_returned_rows(spark, odd_dir, tmp_path):
    quarantined_df = intake.quarantine_export_lines(spark, odd_dir, str(tmp_path))
    assert_same_rows(spark.read.parquet(str(tmp_path / "quarantine")), quarantined_df)


def test_quarantines_only_customers_with_blocking_errors(spark, tmp_path):
    rows = [
        customer(1),
        customer(2, churn="Y"),
        customer(3, monthly_charges=math.nan, gender=None),
    ]
    output_dir = str(tmp_path / "checked")
    intake.validate_model_inputs(
        spark, write_tables(tmp_path, subscribers=rows), output_dir
    )
    accepted, quarantined = (
        as_dict(
            spark.read.parquet(f"{output_dir}/status={status}"),
            "customer_id",
            "problems",
        )
        for status in ("accepted", "quarantined")
    )
    assert accepted == {1: [], 2: ["churn_unclear"]}
    assert quarantined == {3: ["monthly_charges_missing", "category_missing"]}


def test_validation_error_lists_missing_columns(spark, tmp_path):
    incomplete_df = make_df(spark, "subscribers", [customer(1)]).drop(
        "contract", "churn"
    )
    incomplete_df.write.parquet(str(tmp_path / "subscribers.parquet"))
    with pytest.raises(InputError, match="contract, churn"):
        intake.validate_model_inputs(spark, str(tmp_path))


def test_merge_is_idempotent_and_recovers_from_failed_write(
    spark, tmp_path, monkeypatch
):
    output_dir = str(tmp_path / "merged")
    data_dir = write_tables(
        tmp_path,
        subscribers=[customer(1), customer(2), customer(3)],
        subscriber_updates=[
            update(1, 2, 5, tenure=1),
            update(2, 3, 5, "delete"),
            update(3, 4, 5),
        ],
    )
    first_df, second_df = (
        intake.merge_subscriber_updates(spark, data_dir, output_dir) for _ in range(2)
    )
    assert as_dict(first_df, "customer_id", "tenure") == {1: 12, 2: 1, 4: 12}
    assert_same_rows(second_df, first_df)

    write_tables(tmp_path, subscriber_updates=[update(4, 1, 6, tenure=2)])
    failing_df = first_df.withColumn(
        "notes", F.raise_error("a task failed").cast("string")
    )
    monkeypatch.setattr(intake, "apply_changes", lambda *_: failing_df)
    with pytest.raises(PySparkException, match="a task failed"):
        intake.merge_subscriber_updates(spark, data_dir, output_dir)
    assert_same_rows(
        spark.read.parquet(VersionedDirectory(spark, output_dir).latest()), first_df
    )

    monkeypatch.undo()
    resumed_df = intake.merge_subscriber_updates(spark, data_dir, output_dir)
    assert as_dict(resumed_df, "customer_id", "tenure") == {1: 2, 2: 1, 4: 12}
    assert list(VersionedDirectory(spark, output_dir).committed()) == [0, 1]


def test_incremental_merge_of_out_of_order_batches_matches_full_merge(spark, tmp_path):
    rng = Random(0)
    input_dir = tmp_path / "in box"
    output_dir = str(tmp_path / "merged")
    change_kinds = rng.choices(["upsert", "delete"], k=60)
    updates = [
        update(n, n % 12, rng.randrange(3), kind, tenure=n)
        for n, kind in enumerate(change_kinds)
    ]
    data_dir = write_tables(input_dir, subscribers=map(customer, range(6, 15)))
    for _ in range(3):
        write_tables(input_dir, subscriber_updates=rng.choices(updates, k=25))
        expected = run_sql(sql_definitions()["merge_subscriber_updates"], data_dir)
        assert_same_rows(
            intake.merge_subscriber_updates(spark, data_dir, output_dir), expected
        )


def test_merge_reprocesses_only_modified_files(spark, tmp_path):
    output_dir = str(tmp_path / "merged")
    updates_dir = tmp_path / "subscriber_updates.parquet"
    write_tables(
        tmp_path, subscribers=[customer(1)], subscriber_updates=[update(1, 2, 5)]
    )
    data_dir = write_tables(tmp_path, subscriber_updates=[update(2, 1, 5, "delete")])
    intake.merge_subscriber_updates(spark, data_dir, output_dir)

    original_stat = (updates_dir / "1.parquet").stat()
    (updates_dir / "1.parquet").write_bytes(
        b"made unreadable for the test".ljust(original_stat.st_size)
    )
    os.utime(
        updates_dir / "1.parquet",
        ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns),
    )
    extended_updates = [update(1, 2, 5), update(3, 2, 6, tenure=7), update(4, 1, 4)]
    pq.write_table(
        arrow_table("subscriber_updates", extended_updates), updates_dir / "0.parquet"
    )
    merged_df = intake.merge_subscriber_updates(spark, data_dir, output_dir)
    assert as_dict(merged_df, "customer_id", "tenure") == {2: 7}
