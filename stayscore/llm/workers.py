"""Helpers for running Python on executors over size-bounded Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from stayscore.session import ARROW_BATCH_SETTINGS
from stayscore.sources.storage import new_scratch_path, write_bytes

# Vectorised operations use tens of times their input size in memory, so limit the slice size.
SLICE_BYTES = 2 * 2**20
ROWS_PER_BATCH = 1_000
PACKAGE = Path(__file__).parents[1]
ARCHIVE = f"{PACKAGE.name}.zip"

Batches = Iterator[pa.RecordBatch]


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers and limit the Arrow batch size.

    Both apply for the rest of the session, because plans are evaluated lazily. Neither affects
    results, and an archive or batch size already configured for the job is left unchanged.
    """
    for name, value in ARROW_BATCH_SETTINGS.items():
        spark.conf.set(name, spark.conf.get(name, value))
    sc = spark.sparkContext
    if not PACKAGE.is_dir() or any(
        name.endswith(f"/{ARCHIVE}") for name in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in sorted(PACKAGE.rglob("*.py")):
            archive.write(module, module.relative_to(PACKAGE.parent))
    path = f"{new_scratch_path(spark, 'library')}/{ARCHIVE}"
    write_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(path)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[list]], schema: str | StructType
) -> DataFrame:
    """Apply ``func`` to each partition. It must yield lists of columns in ``schema`` order."""
    prepare_workers(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.record_batch(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def make_text_udf(
    spark: SparkSession, func: Callable[[bytes], object], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to the UTF-8 bytes of each non-null text."""
    prepare_workers(spark)
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def apply(texts: pa.Array) -> pa.Array:
        pa.default_memory_pool().release_unused()
        chunks = (
            texts[start:end].cast(pa.large_binary())
            for start, end in _slice_bounds(texts)
        )
        results = [
            pa.array(map(func, chunk.to_pylist()), arrow_type) for chunk in chunks
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return F.arrow_udf(apply, data_type)


def _slice_bounds(values: pa.Array) -> Iterator[tuple[int, int]]:
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    end_offsets = np.cumsum(length_func(values).fill_null(0).to_numpy(), dtype=np.int64)
    starts = np.flatnonzero(np.diff(end_offsets // SLICE_BYTES, prepend=-1)).tolist()
    return zip(starts, [*starts[1:], len(values)])


def slice_batches(batches: Batches, column: str) -> Batches:
    """Yield slices with about ``SLICE_BYTES`` of ``column`` each. Larger values are not split."""
    for batch in batches:
        for start, end in _slice_bounds(batch[column]):
            yield batch[start:end]
            # Arrow's allocator would otherwise retain the memory freed while processing the slice.
            pa.default_memory_pool().release_unused()


def batches_to_rows(batches: Batches) -> Iterator[tuple]:
    """Yield rows as tuples, materialising at most ``ROWS_PER_BATCH`` at a time."""
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_BATCH):
            chunk = batch.slice(start, ROWS_PER_BATCH)
            yield from zip(*(column.to_pylist() for column in chunk.columns))


def rows_to_columns(rows: Iterable[tuple]) -> Iterator[list]:
    """Batch rows and transpose them into the column lists that :func:`map_batches` expects."""
    rows = iter(rows)
    while batch := [row for _, row in zip(range(ROWS_PER_BATCH), rows)]:
        yield [list(column) for column in zip(*batch)]


def flatten_strings(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings and their ``n + 1`` boundary offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_strings(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a zero-copy binary array from bytes and offsets, inverting :func:`flatten_strings`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
