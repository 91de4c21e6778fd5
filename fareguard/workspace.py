"""Utilities for storing intermediate results and sharing work between a job's actions.

Intermediate results are written to the shared directory set by ``spark.checkpoint.dir``, so they survive executor loss.
"""

from __future__ import annotations

import atexit
import io
import posixpath
import shutil
import tempfile
import threading
import uuid
import zipfile
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from importlib import resources
from typing import TypeVar
from urllib.parse import urlparse

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from fareguard.sources.files import delete, write_bytes

MAX_CONCURRENT_ACTIONS = 8

# The JVM does not JIT-compile methods above this bytecode size, and Spark's default codegen limit is much higher.
HUGE_METHOD_LIMIT_CONF = "spark.sql.codegen.hugeMethodLimit"
HUGE_METHOD_LIMIT_BYTES = 8000

T = TypeVar("T")

_folder_lock = threading.Lock()
_shipping_lock = threading.Lock()
_method_limit_lock = threading.Lock()
_method_limit_ref_counts: Counter[SparkSession] = Counter()


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    context = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _folder_lock:
        current_dir = context.getCheckpointDir()
        # Spark returns a fully qualified URI with scheme and host, so compare only the paths.
        if current_dir is None or (
            configured_dir
            and posixpath.normpath(urlparse(configured_dir).path) not in current_dir
        ):
            checkpoint_dir = configured_dir or _create_local_dir(context.master)
            context.setCheckpointDir(checkpoint_dir)
    return context.getCheckpointDir()


def new_temp_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/job-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary path in the shared directory and delete it when the ``with`` block exits."""
    temp_dir = new_temp_path(spark)
    try:
        yield temp_dir
    finally:
        delete(spark, temp_dir)


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to reliable storage so that all downstream readers see the same partitions."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def compilable_methods(spark: SparkSession) -> Iterator[None]:
    """Prevent whole-stage codegen over wide rows from producing methods too large for the JVM to JIT-compile.

    The limit applies to the session until the last such block exits in any thread. A user-set limit is left unchanged.
    """
    with _method_limit_lock:
        manages_limit = (
            spark in _method_limit_ref_counts
            or spark.conf.get(HUGE_METHOD_LIMIT_CONF, None) is None
        )
        if manages_limit:
            spark.conf.set(HUGE_METHOD_LIMIT_CONF, HUGE_METHOD_LIMIT_BYTES)
            _method_limit_ref_counts[spark] += 1
    try:
        yield
    finally:
        if manages_limit:
            with _method_limit_lock:
                _method_limit_ref_counts[spark] -= 1
                if not _method_limit_ref_counts[spark]:
                    del _method_limit_ref_counts[spark]
                    spark.conf.unset(HUGE_METHOD_LIMIT_CONF)


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def ensure_parallelism(rows: DataFrame, *partition_columns: str) -> DataFrame:
    """Repartition ``rows`` only if most cores would be idle. Intended for work that costs far more than the scan."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_nonempty_partitions = rows.select(spark_partition_id()).distinct().count()
    return (
        rows
        if 2 * num_nonempty_partitions >= num_cores
        else rows.repartition(num_cores, *partition_columns)
    )


def ship_library(spark: SparkSession) -> None:
    """Make this library importable in tasks, even on executors where it is not installed."""
    with _shipping_lock:
        _ship_once(spark.sparkContext)


@cache
def _ship_once(context: SparkContext) -> None:
    spark = SparkSession.active()
    package = __name__.partition(".")[0]
    buffer = io.BytesIO()
    pending = [(package, resources.files(package))]
    with zipfile.ZipFile(buffer, "w") as archive:
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    path = f"{new_temp_path(spark)}/{package}-tasks.zip"
    write_bytes(spark, path, buffer.getvalue())
    context.addPyFile(path)


def _create_local_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="fareguard-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
