"""Read CSV exports: line numbering, parsing, validation and schema inference.

The functions operate on *lines*, ``file_id, line_no, line_text``, where line 1 of a file is its
header and each record is a single line. Lines come from CSV files or from a table that archives
them. A single large file is processed in parallel by many tasks, like any other input.
"""

import re
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayscore.columns import RECORD_TYPES
from stayscore.errors import InputError
from stayscore.execution import broadcast_if_small, collect_if_small, materialize
from stayscore.functions.delimited import field_text, field_value, split_fields
from stayscore.functions.numbers import parse_decimal, parse_integer
from stayscore.session import stable_splits

LINE_KEY = ("file_id", "line_no")
# Reserved names of internal columns. CSV fields must not use them.
LINE_COLUMNS = (*LINE_KEY, "line_text", "reason", "block", "place", "shift", "header")
UNEXPECTED_HEADER = "unexpected_header"
LINES_PER_BLOCK = 10_000
# Broadcast limit for block offsets (a path and two numbers each). Covers over 100 TB of text.
MAX_BROADCAST_BLOCKS = 1_000_000

# Inferred types, narrowest first. Each type accepts all values of the preceding types.
TYPE_WIDENING_ORDER = ("int", "bigint", "double", "string")


@dataclass(frozen=True)
class ExportLayout:
    """The declared schema of an export.

    ``types`` maps field names to types, in file order. Values that cannot be cast become null.
    ``required`` maps each non-nullable field to the rejection reason used when it is null; the
    first matching reason is reported.

    Header names are matched to fields ignoring case and underscores. If ``headers`` is set, they
    must instead exactly match the text it gives for each field.
    """

    types: Mapping[str, str]
    required: Mapping[str, str] = field(default_factory=dict)
    headers: Mapping[str, str] | None = None

    def places(self, header: Column) -> Column:
        """Return the header's column count (``width``) and each field's index (``places``).

        The result is null unless every field occurs exactly once.
        """
        names = F.transform(split_fields(header), field_text)
        if self.headers is None:
            names = F.transform(
                names, lambda name: F.lower(F.replace(name, F.lit("_")))
            )
            expected = [name.replace("_", "").lower() for name in self.types]
        else:
            expected = [self.headers[name] for name in self.types]

        def resolve_indices(actual: Column) -> Column:
            def find_unique_index(name: Column) -> Column:
                occurs_once = F.size(actual) - F.size(F.array_remove(actual, name)) == 1
                return F.when(
                    occurs_once, F.array_position(actual, name).cast("int") - 1
                )

            indices = F.transform(F.lit(expected), find_unique_index)
            header_info = F.struct(
                F.size(actual).alias("width"), indices.alias("places")
            )
            return F.when(
                F.forall(indices, lambda index: index.isNotNull()), header_info
            )

        # Bind the names to a lambda variable so the header is split once, not once per field.
        return F.transform(F.array(names), resolve_indices)[0]

    def is_header(self, line: Column) -> Column:
        """Check whether a line names exactly these fields, in this order."""

        def build_name_pattern(name: str) -> str:
            if self.headers is None:
                return f"(?iu:_*{'_*'.join(map(re.escape, name.replace('_', '')))}_*)"
            return re.escape(self.headers[name].replace('"', '""'))

        fields = [
            f'(?:{pattern}|"{pattern}")'
            for pattern in map(build_name_pattern, self.types)
        ]
        return line.rlike(rf"\A{','.join(fields)}\z")


CUSTOMER_EXPORT = ExportLayout(
    types=RECORD_TYPES | {"total_charges": "double"},
    required={
        "customer_id": "bad_id",
        "tenure": "bad_tenure",
        "monthly_charges": "bad_monthly_charges",
    },
)


@contextmanager
def open_text(spark: SparkSession, csv_path: str) -> Iterator[DataFrame]:
    """Yield the lines of a CSV file, directory or glob, tagged by :func:`locate_lines`.

    Line positions depend on the file splits, so they are only valid inside the ``with`` block.
    """
    with stable_splits(spark):
        yield with_block_positions(locate_lines(_read_text(spark, csv_path)))


@contextmanager
def open_lines(spark: SparkSession, csv_path: str) -> Iterator[DataFrame]:
    """Like :func:`open_text`, but with line numbers. This requires an extra scan."""
    with open_text(spark, csv_path) as positioned_lines:
        yield number_lines(positioned_lines)


@contextmanager
def open_by_name(
    spark: SparkSession, csv_path: str, layout: ExportLayout
) -> Iterator[DataFrame]:
    """Parse files like :func:`parse_lines`, resolving fields by name from each file's header.

    Files whose header does not name every field exactly once are printed, and all their lines get
    the reason ``unusable_header``. Extra columns are ignored.
    """
    with open_text(spark, csv_path) as positioned_lines:
        block_offsets = _compute_block_offsets(
            positioned_lines, describe_header=layout.places
        )
        invalid_files = block_offsets.filter(
            (F.col("block") == 0) & F.col("header").isNull()
        )
        for file in invalid_files.select("file_id").toLocalIterator():
            print(
                f"Skipped {file.file_id}: its header does not name each needed column once"
            )
        lines = number_lines(positioned_lines, block_offsets).filter(
            F.col("line_no") > 1
        )
        parsed = _parse(lines, layout, F.col("header.places"), F.col("header.width"))
        reason = F.when(F.col("header").isNull(), "unusable_header").otherwise(
            F.col("reason")
        )
        yield parsed.withColumn("reason", reason).drop("header")


def _read_text(spark: SparkSession, csv_path: str) -> DataFrame:
    try:
        text = spark.read.text(csv_path, lineSep="\n", recursiveFileLookup=True)
        if text.isEmpty():
            raise InputError(f"there are no CSV lines at {csv_path}")
        return text
    except AnalysisException as error:
        raise InputError(
            f"cannot read CSV files at {csv_path}: {error.getMessage()}"
        ) from error
    except Py4JJavaError as error:
        cause = error.java_exception.getMessage() or ""
        if "FAILED_READ_FILE" not in cause:
            raise
        raise InputError(f"cannot read CSV files at {csv_path}: {cause}") from error


def locate_lines(text: DataFrame) -> DataFrame:
    """Tag each row of a batch or streaming text scan with its source file and block.

    The scan must split on line feeds only, because a quoted field may contain a carriage return.
    A trailing carriage return is stripped as part of a CRLF ending. ``file_id`` is the file path.
    """
    line = F.col("value")
    stripped_line = F.when(
        line.endswith("\r"), F.left(line, F.length(line) - 1)
    ).otherwise(line)
    return text.select(
        F.col("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_block_start").alias("block"),
        stripped_line.alias("line_text"),
    )


def with_block_positions(lines: DataFrame) -> DataFrame:
    """Add ``place``, a position that increases within each block. The input must be unshuffled."""
    return lines.withColumn("place", F.monotonically_increasing_id())


def _compute_block_offsets(
    lines: DataFrame, describe_header: Callable[[Column], Column] | None = None
) -> DataFrame:
    """Compute each block's position-to-line-number offset (``shift``) and optional ``header``."""
    window = Window.partitionBy("file_id").orderBy("block")
    aggregates = [F.count("*").alias("lines"), F.max("place").alias("last_place")]
    columns = [(F.sum("lines").over(window) - F.col("last_place")).alias("shift")]
    if describe_header:
        first_block_text = F.when(F.col("block") == 0, F.col("line_text"))
        aggregates.append(F.min_by(first_block_text, "place").alias("first_line"))
        columns.append(
            F.first(describe_header(F.col("first_line"))).over(window).alias("header")
        )
    blocks = lines.groupBy("file_id", "block").agg(*aggregates)
    return materialize(blocks.select("file_id", "block", *columns))


def number_lines(lines: DataFrame, offsets: DataFrame | None = None) -> DataFrame:
    """Replace ``block`` and ``place`` with ``line_no``, the 1-based line number within each file.

    A first pass counts the lines in each block. The cumulative counts then convert a position
    within a block to a line number, which avoids sorting the text.
    """
    offsets = _compute_block_offsets(lines) if offsets is None else offsets
    joined = lines.join(
        broadcast_if_small(offsets, MAX_BROADCAST_BLOCKS), ["file_id", "block"]
    )
    others = [
        name
        for name in joined.columns
        if name not in ("file_id", "block", "place", "shift")
    ]
    return joined.select(
        "file_id", (F.col("place") + F.col("shift")).alias("line_no"), *others
    )


def _cast_field(field: Column, data_type: str) -> Column:
    if data_type in ("int", "bigint"):
        return parse_integer(field, data_type)
    if data_type == "double":
        return parse_decimal(field)
    return field_value(field).try_cast(data_type)


def parse_lines(lines: DataFrame, layout: ExportLayout = CUSTOMER_EXPORT) -> DataFrame:
    """Parse numbered lines with :func:`parse_by_position`, skipping each file's header."""
    return parse_by_position(lines.filter(F.col("line_no") > 1), layout)


def parse_by_position(lines: DataFrame, layout: ExportLayout) -> DataFrame:
    """Parse fields by position, adding typed columns and a rejection ``reason``.

    ``reason`` is null for a valid line, ``malformed`` for invalid quoting or a wrong field count,
    and otherwise the reason for the first missing required field.
    """
    return _parse(lines, layout, range(len(layout.types)), len(layout.types))


def _parse(
    lines: DataFrame,
    layout: ExportLayout,
    field_indices: Column | range,
    field_count: Column | int,
) -> DataFrame:
    fields = F.col("_fields")
    typed_columns = [
        _cast_field(F.get(fields, field_indices[i]), data_type).alias(name)
        for i, (name, data_type) in enumerate(layout.types.items())
    ]
    reason = F.coalesce(
        F.when(~F.col("_width").eqNullSafe(field_count), "malformed"),
        *[
            F.when(F.isnull(name), reason_code)
            for name, reason_code in layout.required.items()
        ],
    )
    # Exploding a one-element array keeps later filters from splitting the line once per field.
    return (
        lines.withColumn(
            "_fields", F.explode(F.array(split_fields(F.col("line_text"))))
        )
        .select(*lines.columns, *typed_columns, F.array_size(fields).alias("_width"))
        .withColumn("reason", reason)
        .drop("_width")
    )


def parse_files(lines: DataFrame, layout: ExportLayout) -> DataFrame:
    """Like :func:`parse_lines`, but keep any first line that is not the expected header.

    It gets the reason ``unexpected_header``: the file has different or reordered columns, or no
    header.
    """
    is_first = F.col("line_no") == 1
    is_expected = is_first & layout.is_header(F.col("line_text"))
    reason = F.when(is_first, UNEXPECTED_HEADER).otherwise(F.col("reason"))
    return parse_by_position(lines.filter(~is_expected), layout).withColumn(
        "reason", reason
    )


def warn_unexpected_headers(first_lines: DataFrame) -> None:
    """Print an unexpected-header warning for each file in ``first_lines``."""
    for line in first_lines.select("file_id").collect():
        print(
            f"Warning: {line.file_id} lacks the expected header; its fields are read by position"
        )


def print_skipped_count(records: DataFrame, is_skipped: Column) -> None:
    """Print the skipped and total record counts."""
    skipped, total = records.agg(F.count_if(is_skipped), F.count("*")).first()
    print(f"Skipped {skipped} of {total} records")


def accepted(parsed: DataFrame) -> DataFrame:
    """Return the valid lines from :func:`parse_lines` as typed records."""
    return parsed.filter(F.col("reason").isNull()).drop("reason", "line_text")


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the invalid lines from :func:`parse_lines` with their raw text and reasons."""
    return parsed.filter(F.col("reason").isNotNull()).select(
        *LINE_KEY, "reason", "line_text"
    )


def prepare_for_storage(parsed: DataFrame) -> DataFrame:
    """Return all lines from :func:`parse_lines`, keeping the raw text only for invalid ones."""
    return parsed.withColumn(
        "line_text", F.when(F.col("reason").isNotNull(), F.col("line_text"))
    )


def _narrowest_type(field: Column) -> Column:
    """Return the ``TYPE_WIDENING_ORDER`` index of a field's narrowest type, or null if empty."""
    # The first character rules out most non-numeric text, which is far cheaper than a regex.
    may_be_number = F.lit("0123456789+-. ").contains(field.substr(1, 1)) | (
        field == "NaN"
    )
    # Check the int range explicitly, because an overflowing cast throws a costly exception.
    integer = parse_integer(field)
    type_index = TYPE_WIDENING_ORDER.index
    return (
        F.when(field == "", None)
        .when(~may_be_number, type_index("string"))
        .when(integer.between(-(2**31), 2**31 - 1), type_index("int"))
        .when(integer.isNotNull(), type_index("bigint"))
        .when(parse_decimal(field).isNotNull() | (field == "NaN"), type_index("double"))
        .otherwise(type_index("string"))
    )


def extract_headers(lines: DataFrame) -> DataFrame:
    """Return ``file_id`` and ``header`` for each file whose first line is not empty."""
    first_lines = lines.filter((F.col("line_no") == 1) & (F.col("line_text") != ""))
    return materialize(
        first_lines.select("file_id", F.col("line_text").alias("header"))
    )


def with_headers(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Left-join each file's ``header`` to its numbered lines.

    If there are too many headers to broadcast, they are replicated per block so that a large file
    does not skew the join.
    """
    if headers.isLocal():
        return lines.join(F.broadcast(headers), "file_id", "left")
    salted_lines = lines.withColumn("_block", F.expr(f"line_no div {LINES_PER_BLOCK}"))
    block_headers = (
        salted_lines.select("file_id", "_block").distinct().join(headers, "file_id")
    )
    return salted_lines.join(block_headers, ["file_id", "_block"], "left").drop(
        "_block"
    )


def _infer_widest_types(lines: DataFrame) -> DataFrame:
    """Return the widest type index (``rung``) per file and column, or null if it has no values."""
    headers = extract_headers(lines)
    widest_types = (
        with_headers(lines.filter(F.col("line_no") > 1), headers)
        .filter(F.col("line_text") != F.col("header"))
        .select("file_id", _explode_fields("line_text"))
        .groupBy("file_id", "place")
        .agg(F.max(_narrowest_type(F.col("field"))).alias("rung"))
    )
    return (
        headers.select("file_id", _explode_fields("header"))
        .join(widest_types, ["file_id", "place"], "left")
        .withColumns(
            {"ordinal": F.col("place") + 1, "column_name": field_text(F.col("field"))}
        )
    )


def _explode_fields(line_column: str) -> Column:
    return F.posexplode(split_fields(F.col(line_column))).alias("place", "field")


def _type_name(type_index: Column) -> Column:
    return F.coalesce(
        F.get(F.lit(list(TYPE_WIDENING_ORDER)), type_index), F.lit("string")
    )


def infer_types(lines: DataFrame) -> DataFrame:
    """Infer types from every value, returning ``file_id, ordinal, column_name, inferred_type``.

    Lines with too few or too many fields are included. Empty fields, repeated headers and lines
    with invalid quoting are ignored. A single space counts as a value, so it widens a numeric
    column to ``string``.
    """
    inferred = _type_name(F.col("rung")).alias("inferred_type")
    return _infer_widest_types(lines).select(
        "file_id", "ordinal", "column_name", inferred
    )


def column_name(header_field: str) -> str:
    """Convert a header field to snake case, e.g. ``MonthlyCharges`` to ``monthly_charges``."""
    words = re.sub(r"(?<=[a-z0-9])(?=[A-Z])", " ", header_field)
    name = "_".join(re.findall(r"[^\W_]+", words.lower())) or "unnamed"
    return f"{name}_field" if name in LINE_COLUMNS else name


def infer_layout(lines: DataFrame, max_columns: int = 10_000) -> ExportLayout:
    """Infer a single layout for files that share a header, widening types to fit all files.

    Every column becomes part of the query plan, so exceeding ``max_columns`` raises an error.
    """
    merged = (
        _infer_widest_types(lines)
        .groupBy("ordinal", "column_name")
        .agg(_type_name(F.max("rung")))
    )
    schema_rows = collect_if_small(merged, max_columns)
    if schema_rows is None:
        raise InputError(
            f"the headers name more than {max_columns:,} different columns; "
            "raise max_columns if the files really are that wide"
        )
    columns = sorted(schema_rows)
    types = {
        column_name(header_field): data_type for _, header_field, data_type in columns
    }
    if not columns or not len(columns) == len(types) == columns[-1].ordinal:
        raise InputError(
            "the files must all start with the same header of distinct column names"
        )
    return ExportLayout(
        types, headers={column_name(text): text for _, text, _ in columns}
    )
