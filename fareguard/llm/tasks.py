"""Helpers for running NumPy and Arrow code inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from fareguard.llm.arrays import slice_by_budget
from fareguard.workspace import ship_library

# Text is processed in slices of roughly this size to bound task memory regardless of Spark's batch size.
SLICE_BYTES = 4 * 2**20

Batches = Iterator[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[list]], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields lists of columns (Arrow arrays, NumPy arrays or Python lists)."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_batches(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.record_batch(
                [
                    _as_arrow(*pair)
                    for pair in zip(columns, arrow_schema.types, strict=True)
                ],
                arrow_schema,
            )

    return df.mapInArrow(process_batches, schema)


def make_batch_udf(
    spark: SparkSession, func: Callable, result_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from a function that takes one Arrow array per argument and returns one value per row."""
    ship_library(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def process_batch(*columns: pa.Array) -> pa.Array:
        return _as_arrow(func(*columns), arrow_type)

    # Mark as nondeterministic so the optimizer does not duplicate the call in every filter and projection that uses it.
    return arrow_udf(process_batch, result_type).asNondeterministic()


def slice_texts(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of ``texts`` of roughly ``target_bytes`` each. Individual texts are never split."""
    return slice_by_budget(pc.binary_length(texts).to_numpy(), target_bytes)


def split_batches(
    batches: Batches, target_bytes: int = SLICE_BYTES, column: str = "text"
) -> Batches:
    """Split batches so that ``column`` holds at most roughly ``target_bytes`` per batch."""
    for batch in batches:
        for row_slice in slice_texts(batch[column], target_bytes):
            yield batch[row_slice]


def _as_arrow(
    values: pa.Array | np.ndarray | list, arrow_type: pa.DataType
) -> pa.Array:
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )
