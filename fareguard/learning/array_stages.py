"""Pipeline stages that run NumPy code over numeric columns, for logic that Spark expressions cannot represent.

A stage receives its input columns as a matrix with one row per DataFrame row, one Arrow batch at a time. Missing values
are NaN in both input and output. Stages can be combined with any others in a ``Pipeline``, and saved and loaded with it::

    class UnitLength(ArrayTransformer):
        def apply(self, values):
            return values / np.linalg.norm(values, axis=1, keepdims=True)

    Pipeline(stages=[UnitLength(["x", "y"], ["dx", "dy"]), ColumnScaler("dx")]).fit(points)

An estimator defines how to summarize a batch and how to merge two summaries. Summaries are merged within each partition
and then by tree aggregation, so only the final one reaches the driver. See :mod:`fareguard.learning.distance` for an
example. A stage's module must be importable on the executors, unless it is the main script.
"""

from __future__ import annotations

import base64
import io
from abc import abstractmethod
from collections.abc import Iterator, Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCols, HasOutputCols
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, spark_partition_id

from fareguard.functions.values import finite
from fareguard.learning.saving import ParamsPersistenceMixin
from fareguard.learning.stages import ColumnNames
from fareguard.workspace import materialize, ship_library

SUMMARIES_PER_MERGE = 64

Arrays = Mapping[str, np.ndarray]


class _MatrixParams(HasInputCols, HasOutputCols, ParamsPersistenceMixin):
    def __init__(self, inputs: ColumnNames = (), outputs: ColumnNames = ()) -> None:
        super().__init__()
        inputs, outputs = (
            [names] if isinstance(names, str) else list(names)
            for names in (inputs, outputs)
        )
        self._set(inputCols=inputs, outputCols=outputs)

    def _numbers(self) -> list[Column]:
        return [
            finite(col(name).cast("double")).alias(f"c{i}")
            for i, name in enumerate(self.getInputCols())
        ]


class ArrayTransformer(_MatrixParams, Model):
    """Base class for stages that compute their outputs from a matrix. Subclasses implement :meth:`apply`."""

    learnt = Param(
        Params._dummy(),
        "learnt",
        "the arrays that were learnt, as a Base64 NumPy archive",
    )

    @abstractmethod
    def apply(self, values: np.ndarray, **learnt: np.ndarray) -> np.ndarray:
        """Return one output row per input row, given the fitted arrays. Rows must be processed independently."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        learnt = (
            _deserialize_arrays(base64.b64decode(self.getOrDefault(self.learnt)))
            if self.isSet(self.learnt)
            else {}
        )
        fields = [f"c{i}" for i in range(len(self.getOutputCols()))]

        def apply_to_batch(*columns: pa.Array) -> pa.Array:
            results = np.asarray(
                self.apply(_to_matrix(columns), **learnt), float
            ).reshape(len(columns[0]), len(fields))
            return pa.StructArray.from_arrays(
                [pa.array(result, from_pandas=True) for result in results.T], fields
            )

        ship_library(dataset.sparkSession)
        apply_udf = arrow_udf(
            apply_to_batch, ", ".join(f"{field} double" for field in fields)
        )
        outputs = {
            name: col("_outputs")[field]
            for name, field in zip(self.getOutputCols(), fields)
        }
        return (
            dataset.withColumn("_outputs", apply_udf(*self._numbers()))
            .withColumns(outputs)
            .drop("_outputs")
        )


class ArrayEstimator(_MatrixParams, Estimator):
    """Base class for estimators that fit arrays on the rows matching the SQL ``condition`` (all rows by default).

    Subclasses implement :meth:`summarize` and :meth:`merge`, and set ``fitted_class`` to the
    :class:`ArrayTransformer` that applies the result.
    """

    condition = Param(Params._dummy(), "condition", "which rows are learnt from")
    fitted_class: type[ArrayTransformer]

    def __init__(
        self,
        inputs: ColumnNames = (),
        outputs: ColumnNames = (),
        condition: str = "true",
    ) -> None:
        super().__init__(inputs, outputs)
        self._set(condition=condition)

    @abstractmethod
    def summarize(self, values: np.ndarray) -> Arrays:
        """Return the sufficient statistics of a batch as named arrays of bounded size. The batch may be empty."""

    @abstractmethod
    def merge(self, left: Arrays, right: Arrays) -> Arrays:
        """Merge two partial summaries into one."""

    def finish(self, summary: Arrays) -> Arrays:
        """Convert the final summary into the fitted model's arrays. By default, return it unchanged."""
        return summary

    def _fit(self, dataset: DataFrame) -> ArrayTransformer:
        empty_summary = self.summarize(np.empty((0, len(self.getInputCols()))))

        def summarize_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            summaries = (self.summarize(_to_matrix(batch.columns)) for batch in batches)
            yield pa.record_batch(
                {
                    "summary": [
                        _serialize_arrays(reduce(self.merge, summaries, empty_summary))
                    ]
                }
            )

        def merge_summaries(group: pa.Table) -> pa.Table:
            merged = reduce(
                self.merge,
                map(_deserialize_arrays, group.sort_by("task")["summary"].to_pylist()),
            )
            return pa.table(
                {"summary": [_serialize_arrays(merged)], "task": group["parent"][:1]}
            )

        ship_library(dataset.sparkSession)
        summaries = dataset.where(self.getOrDefault(self.condition)).select(
            self._numbers()
        )
        summaries = summaries.mapInArrow(
            summarize_partition, "summary binary"
        ).withColumn("task", spark_partition_id())
        summaries = materialize(summaries)
        max_task_id = summaries.agg(F.max("task")).first()[0]
        while max_task_id:
            groups = summaries.withColumn(
                "parent", expr(f"task div {SUMMARIES_PER_MERGE}")
            ).groupBy("parent")
            summaries = groups.applyInArrow(
                merge_summaries, "summary binary, task long"
            )
            max_task_id //= SUMMARIES_PER_MERGE

        summary = next(
            (_deserialize_arrays(row.summary) for row in summaries.collect()),
            empty_summary,
        )
        model = self.fitted_class(self.getInputCols(), self.getOutputCols())
        model.set(
            model.learnt,
            base64.b64encode(_serialize_arrays(self.finish(summary))).decode(),
        )
        return model


def _to_matrix(columns: list[pa.Array] | tuple[pa.Array, ...]) -> np.ndarray:
    return np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in columns]
    )


def _serialize_arrays(arrays: Arrays) -> bytes:
    with io.BytesIO() as archive:
        np.savez(archive, **arrays)
        return archive.getvalue()


def _deserialize_arrays(archive: bytes) -> Arrays:
    return dict(np.load(io.BytesIO(archive), allow_pickle=False))
