"""Tests for reading CSV files. All file contents, including corrupted ones, are synthetic."""

import gzip
from contextlib import ExitStack

import pytest
from pyspark.sql import functions as F

from stayscore import execution
from stayscore.errors import InputError
from stayscore.session import session_defaults
from stayscore.sources import exports
from tests.support.frames import as_dict, sorted_rows

MIN_PARTITIONS_CONFIG_KEY = "spark.sql.files.minPartitionNum"


@pytest.fixture
def lines_of(spark, tmp_path):
    """Yield a helper that writes CSV files and returns their lines, kept open until teardown."""
    with ExitStack() as stack:

        def write_and_open(**files):
            for name, text in files.items():
                (tmp_path / f"{name}.csv").write_text(text, encoding="utf-8")
            return stack.enter_context(exports.open_lines(spark, str(tmp_path)))

        yield write_and_open


def test_line_numbers_are_consecutive_across_partitions(spark, lines_of):
    texts = [f"line {number}" if number % 50 else "" for number in range(1, 3000)]
    with session_defaults(spark, {"spark.sql.files.maxPartitionBytes": 2000}):
        lines_df = lines_of(big="\n".join(texts))
        assert lines_df.rdd.getNumPartitions() > 10
        assert sorted_rows(lines_df, "line_no", "line_text") == list(
            enumerate(texts, start=1)
        )


def test_line_numbers_restart_per_file_within_partition(spark, lines_of):
    with session_defaults(spark, {MIN_PARTITIONS_CONFIG_KEY: 1}):
        lines_df = lines_of(a="a1\na2\n", b="b1\nb2\n")
        assert lines_df.rdd.getNumPartitions() == 1
        actual = sorted_rows(lines_df, "line_text", "line_no")
    assert actual == [("a1", 1), ("a2", 2), ("b1", 1), ("b2", 2)]


def test_min_partition_count_is_pinned_while_lines_are_open(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id")
    with exports.open_lines(spark, str(tmp_path)):
        assert spark.conf.get(MIN_PARTITIONS_CONFIG_KEY) == str(
            spark.sparkContext.defaultParallelism
        )
    assert spark.conf.get(MIN_PARTITIONS_CONFIG_KEY, None) is None


def test_reads_gzip_with_bom_and_crlf(lines_of, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(
        gzip.compress("id\r\n1\r\n".encode("utf-8-sig"))
    )
    assert sorted_rows(lines_of(), "line_no", "line_text") == [(1, "id"), (2, "1")]


def test_error_names_missing_empty_or_unreadable_input(spark, tmp_path):
    (tmp_path / "empty").mkdir()
    (tmp_path / "damaged.csv.gz").write_bytes(b"this is not compressed")
    for name in ("missing.csv", "empty", "damaged.csv.gz"):
        with pytest.raises(InputError, match=name), exports.open_lines(
            spark, str(tmp_path / name)
        ):
            pass


def test_explicit_layout_casts_fields_and_rejects_invalid_lines(lines_of):
    types = {"id": "int", "price": "double", "note": "string"}
    lines_df = lines_of(a='id,price,note\n1,2.5,"a,""b"""\n2, ,\nx,1,y\n\n3,1\n')
    parsed_df = exports.parse_lines(
        lines_df, exports.ExportLayout(types, {"id": "no_id"})
    )
    rejected = sorted_rows(exports.rejected(parsed_df), "line_no", "reason")
    assert sorted_rows(exports.accepted(parsed_df), *types) == [
        (1, 2.5, 'a,"b"'),
        (2, None, None),
    ]
    assert rejected == [(4, "no_id"), (5, "malformed"), (6, "malformed")]


def test_inferred_layout_widens_types_across_files(lines_of):
    header = "customerID,tenure,MonthlyCharges,Total Charges,Reason\n"
    lines_df = lines_of(a=header + "1,3,20,60.5,\n", b=header + "5000000000,,1.5, ,\n")
    assert exports.infer_layout(lines_df).types == {
        "customer_id": "bigint",
        "tenure": "int",
        "monthly_charges": "double",
        "total_charges": "string",
        "reason_field": "string",
    }


def test_inferred_layout_detects_header_line(lines_of):
    lines_df = lines_of(
        a='id,Total (€),"a ""b"", c",Reason\n1,2,3,4\nid,total,a,reason\n'
    )
    is_header = exports.infer_layout(lines_df).is_header(F.col("line_text"))
    assert sorted_rows(lines_df.filter(is_header), "line_no") == [(1,)]


def test_infer_layout_rejects_mismatched_headers(lines_of):
    with pytest.raises(InputError, match="same header"):
        exports.infer_layout(lines_of(a="x,y\n1,2\n", b="y,x\n1,2\n"))


def test_infer_layout_reports_exceeded_column_limit(lines_of):
    with pytest.raises(
        InputError, match="more than 2 different columns; raise max_columns"
    ):
        exports.infer_layout(lines_of(a="x,y,z\n1,2,3\n"), max_columns=2)


def test_lone_carriage_return_does_not_end_line(lines_of, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'id,note\r\n1,"a\rb"\r\n2,c\r\r\n3,d')
    expected = ["id,note", '1,"a\rb"', "2,c\r", "3,d"]
    assert sorted_rows(lines_of(), "line_no", "line_text") == list(
        enumerate(expected, start=1)
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_header_join_avoids_skew_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(exports, "LINES_PER_BLOCK", 50)
    rows = [
        (1, 1, "a,b"),
        *[(1, n, f"{n},{n}") for n in range(2, 3_000)],
        (1, 3_000, "1,1.5"),
    ]
    rows += [(2, 1, "c"), (2, 2, "c"), (2, 900, "7"), (3, 2, "no header")]
    lines_df = execution.create_local_dataframe(
        spark, rows, "file_id bigint, line_no bigint, line_text string"
    )
    joined_df = exports.with_headers(lines_df, exports.extract_headers(lines_df))
    partition_counts_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count("header")
    )
    assert max(count for _, count in partition_counts_df.collect()) < 1_000
    actual = as_dict(exports.infer_types(lines_df), "column_name", "inferred_type")
    assert actual == {"a": "int", "b": "double", "c": "int"}


def test_columns_are_resolved_by_name_per_file(spark, tmp_path, capsys):
    files = {
        "plain": "item_id,price\n1,2.5\nx,1\n",
        "shuffled": '"Note","PRICE",ItemID\n"a,b",3.5,2\n4.5,3\n',
        "twice": "item_id,price,Price\n4,1,1\n",
        "lacking": "item_id\n5\n",
        "broken": '"item_id,price\n6,1\n',
    }
    for name, text in files.items():
        (tmp_path / f"{name}.csv").write_text(text)
    layout = exports.ExportLayout(
        {"item_id": "int", "price": "double"}, {"item_id": "bad_id"}
    )
    with exports.open_by_name(spark, str(tmp_path), layout) as parsed_df:
        assert sorted_rows(exports.accepted(parsed_df), *layout.types) == [
            (1, 2.5),
            (2, 3.5),
        ]
        reason_counts = dict(
            exports.rejected(parsed_df).groupBy("reason").count().collect()
        )
    assert reason_counts == {"bad_id": 1, "malformed": 1, "unusable_header": 3}
    stdout = capsys.readouterr().out
    assert [name for name in files if f"{name}.csv" in stdout] == [
        "twice",
        "lacking",
        "broken",
    ]
