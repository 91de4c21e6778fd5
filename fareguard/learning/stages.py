"""Pipeline stages that transform numeric columns, and base classes for custom stages.

Each stage is defined as a Spark expression, so it runs natively and supports streaming. All stages can be combined
with MLlib stages in a ``Pipeline`` and are saved and loaded with it::

    class SquareRoot(ColumnTransformer):
        def expression(self, column):
            return F.sqrt(column)

    Pipeline(stages=[SquareRoot("amount", "root"), ColumnScaler("root", "scaled")]).fit(transactions)

For NumPy-based stages, see :mod:`fareguard.learning.array_stages`.
"""

from __future__ import annotations

import math
from abc import abstractmethod
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCols, HasOutputCols
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    floor,
    lit,
    log,
    stddev_pop,
    struct,
    when,
)

from fareguard.functions.values import finite
from fareguard.learning.saving import ParamsPersistenceMixin
from fareguard.operators.ordering import with_running_totals
from fareguard.workspace import ship_library

# Number of cells a task buffers before computing value counts.
VALUE_COUNT_BATCH_SIZE = 2**23

ColumnNames = str | Sequence[str]


class ColumnParams(HasInputCols, HasOutputCols, ParamsPersistenceMixin):
    """Input and output column params for a stage. If ``outputs`` is omitted, the input columns are overwritten."""

    def __init__(
        self, inputs: ColumnNames = (), outputs: ColumnNames | None = None
    ) -> None:
        super().__init__()
        inputs, outputs = (
            [names] if isinstance(names, str) else list(names)
            for names in (inputs, outputs or inputs)
        )
        if len(inputs) != len(outputs):
            raise ValueError(
                f"{type(self).__name__} needs one output column for each input column"
            )
        self._set(inputCols=inputs, outputCols=outputs)

    def columns(self) -> list[tuple[str, str]]:
        """Return the (input, output) column name pairs."""
        return list(zip(self.getInputCols(), self.getOutputCols()))


class ColumnTransformer(ColumnParams, Transformer):
    """Base class for stateless stages. Subclasses implement :meth:`expression`."""

    @abstractmethod
    def expression(self, column: Column) -> Column:
        """Return the output expression for one input column."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns(
            {output: self.expression(col(name)) for name, output in self.columns()}
        )


class ColumnModel(ColumnParams, Model):
    """Base class for stages that apply fitted statistics. Subclasses implement :meth:`expression`."""

    statistics = Param(
        Params._dummy(), "statistics", "the learnt statistics of each input column"
    )

    @abstractmethod
    def expression(self, column: Column, **statistics: float | None) -> Column:
        """Return the output expression for one input column, given its statistics as keyword arguments."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        column_stats = self.getOrDefault(self.statistics)
        return dataset.withColumns(
            {
                output: self.expression(col(name), **column_stats[name])
                for name, output in self.columns()
            }
        )


class ColumnEstimator(ColumnParams, Estimator):
    """Base class for stages that fit statistics for all input columns in a single scan.

    Subclasses implement :meth:`aggregates` and set ``fitted_class`` to the :class:`ColumnModel` that applies them.
    """

    fitted_class: type[ColumnModel]

    @abstractmethod
    def aggregates(self, column: Column) -> dict[str, Column]:
        """Return the aggregate expressions for one input column, keyed by statistic name."""

    def _fit(self, dataset: DataFrame) -> ColumnModel:
        agg_exprs = [
            struct(
                *[value.alias(key) for key, value in self.aggregates(col(name)).items()]
            ).alias(name)
            for name in self.getInputCols()
        ]
        model = self.fitted_class(self.getInputCols(), self.getOutputCols())
        model.set(
            model.statistics, dataset.agg(*agg_exprs).first().asDict(recursive=True)
        )
        return model


class Passthrough(ColumnTransformer):
    """Cast a column to double and use it as a feature without further transformation."""

    def expression(self, column: Column) -> Column:
        return column.cast("double")


class LogTransformer(ColumnTransformer):
    """Take the natural logarithm. Non-positive values become null."""

    def expression(self, column: Column) -> Column:
        return log(column)


class PositiveProbabilityExtractor(ColumnTransformer):
    """Extract the probability of class 1 from an MLlib classifier's probability vector."""

    def expression(self, column: Column) -> Column:
        return vector_to_array(column)[1]


class ColumnScalerModel(ColumnModel):
    """Standardize a column with the fitted mean and standard deviation. Nulls are preserved."""

    def expression(
        self, column: Column, mean: float | None, deviation: float | None
    ) -> Column:
        return (column - lit(mean)) / (deviation or 1.0)


class ColumnScaler(ColumnEstimator):
    """Center a column and divide it by its population standard deviation, or by 1 if it is constant.

    MLlib's ``StandardScaler`` only accepts vectors without missing values, and uses the sample standard deviation.
    """

    fitted_class = ColumnScalerModel

    def aggregates(self, column: Column) -> dict[str, Column]:
        is_constant = F.min(column) == F.max(column)
        return {
            "mean": when(is_constant, F.min(column)).otherwise(avg(column)),
            "deviation": when(~is_constant, stddev_pop(column)),
        }


class MeanImputerModel(ColumnModel):
    """Impute missing values with the fitted mean."""

    def expression(self, column: Column, mean: float | None) -> Column:
        return coalesce(finite(column), lit(mean or 0.0))


class MeanImputer(ColumnEstimator):
    """Replace null, NaN and infinite values, which MLlib estimators reject, with the column mean.

    Unlike MLlib's ``Imputer``, this accepts a column in which every value is missing, and fills it with 0.
    """

    fitted_class = MeanImputerModel

    def aggregates(self, column: Column) -> dict[str, Column]:
        return {"mean": avg(finite(column))}


class QuantileBinner(ColumnParams, Estimator):
    """Discretize each column into approximately equal-frequency bins. NaN goes into an extra bin after the last.

    Unlike MLlib's ``QuantileDiscretizer``, this computes exact quantiles, so the bin edges are deterministic.
    """

    bins = Param(Params._dummy(), "bins", "the most bins that a column gets")

    def __init__(
        self,
        inputs: ColumnNames = (),
        outputs: ColumnNames | None = None,
        bins: int = 256,
    ) -> None:
        super().__init__(inputs, outputs)
        self._set(bins=bins)

    def _fit(self, dataset: DataFrame) -> Bucketizer:
        ship_library(dataset.sparkSession)
        double_cols = [
            col(name).cast("double").alias(f"c{i}")
            for i, name in enumerate(self.getInputCols())
        ]
        counts_df = dataset.select(double_cols).mapInArrow(
            _count_values, "position int, value double, count bigint"
        )
        counts_df = counts_df.groupBy("position", "value").agg(
            F.sum("count").alias("count")
        )
        quantile_rank = (col("count_so_far") - col("count") / 2) / col("count_total")
        lower_edges_df = (
            with_running_totals(counts_df, ["position"], ["value"], ["count"])
            .groupBy("position", floor(self.getOrDefault(self.bins) * quantile_rank))
            .min("value")
        )
        edges = [[] for _ in self.getInputCols()]
        for position, _, value in sorted(lower_edges_df.collect()):
            edges[position].append(value)
        # Bucketizer distinguishes -0.0 from 0.0, so an edge at zero must be the lower of the two, -0.0.
        splits = [
            [-math.inf, *[edge or -0.0 for edge in col_edges[1:] or [0.0]], math.inf]
            for col_edges in edges
        ]
        bucketizer = Bucketizer(
            splitsArray=splits,
            inputCols=self.getInputCols(),
            outputCols=self.getOutputCols(),
        )
        return bucketizer.setHandleInvalid("keep")


def _count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts of each column's non-missing values. Pre-aggregating avoids one Spark row per cell."""

    def count_chunk(chunk: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for position, column in enumerate(pa.Table.from_batches(chunk).columns):
            values = column.to_numpy()
            values, counts = np.unique(values[~np.isnan(values)], return_counts=True)
            yield pa.record_batch(
                {
                    "position": np.full(len(values), position, "i4"),
                    "value": values,
                    "count": counts,
                }
            )

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) * batch.num_columns >= VALUE_COUNT_BATCH_SIZE:
            yield from count_chunk(buffer)
            buffer = []
    if buffer:
        yield from count_chunk(buffer)
