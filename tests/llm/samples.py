"""Small test corpora. All texts defined here are synthetic."""

from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# Names that could collide with the operators' internal columns.
CLASHING_NAMES = (
    "row",
    "row_key",
    "key",
    "hash",
    "ids",
    "kept",
    "size",
    "shard",
    "removed",
    "locator",
    "node",
    "_block",
    "_words",
    "_metadata",
    "odd.name",
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "one",
    "Ünïcödé İstanbul ǅ ẞ 日本語のテキスト 🙂👩‍👩‍👧 e\u0301",
    "it's  they'll \u00a0x \u2003 y\u0085 z\x1c w \n\n  end ",
    "a<|endoftext|> <|endoftext|>\n  <|endoftext|>b <|endo",
    "nul \x00 and \\ backslash",
)
SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "sä", "vo", "che", "dri", "né", "pa", "xo")


def words(seed: int, count: int) -> list[str]:
    """Generate synthetic words, nearly all of them distinct."""
    rng = Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def generate_prose(seed: int, num_sentences: int, length: int = 8) -> str:
    """Generate sentences of ``length`` synthetic words each."""
    word_iter = iter(words(seed, num_sentences * length))
    return " ".join(
        " ".join(sentence).capitalize() + "." for sentence in zip(*[word_iter] * length)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return edge-case texts and a very long text, with null IDs and duplicate IDs and rows."""
    duplicate_row = (50, generate_prose(50, 9))
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (40, generate_prose(40, 6_000)),
        duplicate_row,
        duplicate_row,
        (60, generate_prose(60, 9)),
        (60, generate_prose(61, 9)),
        (None, generate_prose(70, 9)),
        (None, None),
        (-(2**63), generate_prose(80, 9)),
        (2**63 - 1, generate_prose(81, 9)),
    ]


def make_arrow_documents(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from (ID, text) rows, with extra columns to test name collisions."""
    rows = list(rows)
    ids, texts = ([row[index] for row in rows] for index in range(2))
    extra_columns = {
        name: pa.array([name] * len(rows), pa.string()) for name in CLASHING_NAMES
    }
    return pa.table(
        {
            "doc_id": pa.array(ids, "int64"),
            "text": pa.array(texts, "string"),
            **extra_columns,
        }
    )


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Return the output of :func:`make_arrow_documents` as a Spark DataFrame."""
    return spark.createDataFrame(make_arrow_documents(rows))


def append_documents(directory: Path, rows: Iterable[tuple]) -> str:
    """Append the rows to a directory as a new Parquet file."""
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_documents(rows),
        directory / f"{len(list(directory.iterdir()))}.parquet",
    )
    return str(directory)


def read_generated_rows(data_dir: str) -> list[tuple[int, str]]:
    """Read (ID, text) rows from the documents table in ``data_dir``."""
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
