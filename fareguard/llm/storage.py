"""Read and write tables and files in shared storage, where they survive executor loss."""

from __future__ import annotations

import posixpath
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from urllib.parse import urlparse
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from fareguard.workspace import new_temp_path, temporary_folder

ROW_GROUP_BYTES = 16 * 2**20

_SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_shuffle_cleanup_lock = threading.Lock()
_settings_to_restore: WeakKeyDictionary[SparkSession, list[str]] = WeakKeyDictionary()

Materializer = Callable[[DataFrame], DataFrame]


def store(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``rows`` as a new Parquet table, by default in shared storage, and read it back.

    This truncates the lineage, so Spark is configured to clean up the upstream shuffle files immediately.
    """
    spark = rows.sparkSession
    path = path or new_temp_path(spark)
    with _shuffle_cleanup_enabled(spark):
        rows.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(
            path, compression="zstd"
        )
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like :func:`store` whose tables are deleted when the ``with`` block exits."""
    with temporary_folder(spark) as temp_dir:
        yield lambda df: store(df, f"{temp_dir}/{uuid.uuid4().hex}")


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Spark path to an Arrow file system and the path within it."""
    scheme = urlparse(path).scheme
    if scheme in ("", "file"):
        return fs.LocalFileSystem(use_mmap=True), "/" + path.removeprefix(
            "file:"
        ).lstrip("/")
    return fs.FileSystem.from_uri(
        path.replace("s3a:", "s3:", 1) if scheme == "s3a" else path
    )


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically, so that failed or retried tasks never expose partial output."""
    file_system, fs_path = resolve_filesystem(path)
    parent_dir = posixpath.dirname(fs_path)
    temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
    file_system.create_dir(parent_dir)
    with file_system.open_output_stream(temp_path) as stream:
        yield stream
    file_system.move(temp_path, fs_path)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random access. Files on a mounted file system are memory-mapped; remote files are fetched."""
    file_system, fs_path = resolve_filesystem(path)
    return file_system.open_input_file(fs_path)


def save_arrays(path: str, arrays: Mapping[str, np.ndarray]) -> None:
    """Write named arrays to a single uncompressed Arrow IPC file."""
    batch = pa.record_batch(
        {
            name: pa.LargeListArray.from_arrays([0, len(array)], array)
            for name, array in arrays.items()
        }
    )
    with create_file(path) as stream, pa.ipc.new_file(stream, batch.schema) as writer:
        writer.write_batch(batch)


def mmap_arrays(path: str) -> dict[str, np.ndarray]:
    """Load the arrays written by :func:`save_arrays` as read-only views of the memory-mapped file."""
    batch = pa.ipc.open_file(open_file(path)).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.schema.names}


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup. The last thread to exit restores the original config value."""
    with _shuffle_cleanup_lock:
        _settings_to_restore.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP_CONF_KEY)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, "true")
    try:
        yield
    finally:
        with _shuffle_cleanup_lock:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, _settings_to_restore[spark].pop())
