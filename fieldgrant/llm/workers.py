"""Utilities for code that runs in the executors' Python workers."""

import ctypes
import io
import sys
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from fieldgrant.sources.filesystem import FileSystem
from fieldgrant.workspace import new_folder

LIBRARY_DIR = Path(__file__).parents[1]
ARCHIVE_NAME = f"{LIBRARY_DIR.name}-sources.zip"

# Arrow batches are processed in slices of roughly this size to bound worker memory.
SLICE_BYTES = 2 << 20

# Spark's default batch is 10,000 rows or 64 MB, held both off-heap in the JVM and in Python.
BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20

_ship_lock = Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library and cap Arrow batches at `BATCH_BYTES` unless a limit is already set."""
    ship_library(spark)
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, BATCH_BYTES)


def ship_library(spark: SparkSession) -> None:
    """Distribute this library's sources to the executors once, so they don't need it installed.

    Does nothing if the library was imported from an archive, as `--py-files` already shipped it.
    """
    sc = spark.sparkContext
    with _ship_lock:
        if LIBRARY_DIR.is_dir() and not any(
            file.endswith(ARCHIVE_NAME) for file in sc.listFiles
        ):
            path = f"{new_folder(spark, 'library')}/{ARCHIVE_NAME}"
            fs = FileSystem(spark, path)
            fs.write_bytes(path, _zip_sources())
            sc.addPyFile(fs.absolute(path))


def _zip_sources() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for source in sorted(LIBRARY_DIR.rglob("*.py")):
            archive.write(source, source.relative_to(LIBRARY_DIR.parent))
    return buffer.getvalue()


def text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `func` to bounded slices of a non-null binary column."""
    prepare_workers(spark)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(func, iter_slices(texts, slice_bytes))
        _release_unused_memory()

    return arrow_udf(process_batches, return_type)


def _release_unused_memory() -> None:
    """Return unused memory to the OS, as reused workers would otherwise retain their peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def iter_slices(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive binary array slices, each within `max_bytes` excluding its last value."""
    for start, end in split_ranges_by_size(
        np.diff(flatten_binary_array(texts)[1]), max_bytes
    ):
        yield texts[start:end]


def split_ranges_by_size(sizes: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """Return one or more index ranges, each summing to under `limit` excluding its last item."""
    splits = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // limit)) + 1
    return list(zip([0, *splits.tolist()], [*splits.tolist(), len(sizes)], strict=True))


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary array's concatenated bytes and the n + 1 offsets that delimit its values."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[values.offset :][: len(values) + 1]
    data = np.frombuffer(data_buffer or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. The inverse of `flatten_binary_array`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values using the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
