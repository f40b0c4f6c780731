"""Utilities for running NumPy and Arrow code on DataFrame batches with bounded memory."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

import retentia
from retentia.runtime import new_scratch_path
from retentia.sources.filesystem import Location

SLICE_BYTES = 4 << 20

# Token ids are serialized in binary columns as unsigned little-endian 32-bit integers.
TOKEN_ID = np.dtype("<u4")

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def text_or_empty(name: str = "text") -> Column:
    """Return the column aliased to ``text``, with nulls replaced by empty strings."""
    return coalesce(name, lit("")).alias("text")


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` cast to long and ``text`` with nulls replaced by empty strings."""
    return documents.select(col("doc_id").cast("long"), text_or_empty())


def ship_library(spark: SparkSession) -> None:
    """Distribute this library to executors, unless it was already shipped or submitted as an archive."""
    package_dir = Path(retentia.__file__).parent
    if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    location = Location(spark, f"{new_scratch_path(spark, 'library')}.zip")
    location.write_bytes(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(location.uri())
    _shipped_contexts.add(spark.sparkContext)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict[str, object]],
    schema: str,
    sized_by: str = "text",
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func``, which returns a dict of columns, to batch slices with about ``max_bytes`` in ``sized_by``."""

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_slice in slice_batches(batches, sized_by, max_bytes):
            yield pa.record_batch(func(batch_slice))

    ship_library(df.sparkSession)
    return df.mapInArrow(process_batches, schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], sized_by: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries, so that each slice exceeds ``max_bytes`` by at most its last row."""
    for batch in batches:
        row_offsets = get_byte_buffers(batch[sized_by])[1][:-1]
        for start, end in pairwise(run_offsets(row_offsets // max_bytes)):
            yield batch.slice(start, end - start)


def get_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's data buffer, and its ``len + 1`` offsets."""
    _, offsets_buffer, data = (large_array := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(large_array) + 1, 8 * large_array.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value for each slice of ``items`` between consecutive ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * items.itemsize),
        pa.py_buffer(np.ascontiguousarray(items)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary_array(
    values: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary array into flat items and offsets. Inverse of ``to_binary_array``."""
    data, offsets = get_byte_buffers(
        values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    )
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Convert run lengths to ``len + 1`` cumulative offsets."""
    counts = (
        lengths if isinstance(lengths, np.ndarray) else np.fromiter(lengths, np.int64)
    )
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.concatenate(
        [[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]
    )


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that each item belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers bijectively using the SplitMix64 finalizer constants."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
