import csv

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stayscore.functions.delimited import field_text, field_value, split_fields
from tests.support.frames import evaluate_expression
from tests.support.tables import csv_line

RECORDS = st.lists(
    st.lists(st.text('a ,"\\é', max_size=6), min_size=1, max_size=5), min_size=20
)


def parse_fields(spark, lines, field_parser=field_text):
    return evaluate_expression(
        spark, F.transform(split_fields(F.col("x")), field_parser), lines, "string"
    )


@settings(max_examples=20, deadline=None, database=None)
@given(RECORDS, st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
def test_csv_writer_output_round_trips(spark, records, quoting):
    assert (
        parse_fields(spark, [csv_line(record, quoting) for record in records])
        == records
    )


def test_malformed_quoting_returns_null(spark):
    # Synthetic malformed lines.
    lines = ['"open', 'a"b', '"a"b', 'a, "b"', '"a" ,b', '"""', 'a,"b""']
    assert parse_fields(spark, lines) == [None] * len(lines)


def test_empty_fields_are_null_whether_quoted_or_not(spark):
    assert parse_fields(spark, [',"", ,""""'], field_value) == [[None, None, " ", '"']]


def test_large_field_does_not_cause_stack_overflow(spark):
    record = ['a "quote", ' * 50_000, "end"]
    assert parse_fields(spark, [csv_line(record)]) == [record]
