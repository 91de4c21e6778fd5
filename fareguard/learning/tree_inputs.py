"""Numeric feature encoding that lets standard decision trees learn a split direction for missing values.

MLlib trees do not support missing values. Each numeric feature is therefore encoded as its quantile bin twice: once
with missing values in the highest bin, and once with them in the lowest. A split can then send them to either side,
or isolate them (Twala, Jones and Hand, "Good methods for coping with missing data in decision trees", 2008).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, coalesce, isnan, lit, when
from pyspark.sql.types import StructField

from fareguard.functions.values import finite
from fareguard.learning.stages import ColumnTransformer, ColumnModel, QuantileBinner

MISSING_LOW_SUFFIX = "_gaps_low"


class MissingToNaN(ColumnTransformer):
    """Normalize null, NaN and infinite values to NaN, the only one that ``Bucketizer`` has a dedicated bin for."""

    def expression(self, column: Column) -> Column:
        return coalesce(finite(column.cast("double")), lit(math.nan))


class BinRemapper(ColumnModel):
    """Replace bin index ``old`` with ``new``."""

    def expression(self, column: Column, old: int, new: int) -> Column:
        return when(column == old, float(new)).otherwise(column)


class TreeFeatureAssembler(Estimator):
    """Assemble ``features`` from ``vectors``, binned ``numbers``, and copies with missing values in the lowest bin.

    A column with no missing values at fit time gets no copy. Missing values at transform time go to its middle bin.
    """

    def __init__(
        self, vectors: Sequence[str], numbers: Sequence[str], bins: int
    ) -> None:
        super().__init__()
        self.vectors = list(vectors)
        self.numbers = list(numbers)
        self.bins = bins

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        bin_cols = [f"{name}_bin" for name in self.numbers]
        missing_to_nan = MissingToNaN(self.numbers)
        normalized_df = missing_to_nan.transform(dataset)
        bucketizer = QuantileBinner(self.numbers, bin_cols, self.bins).fit(
            normalized_df
        )
        missing_flags = normalized_df.agg(
            *[bool_or(isnan(name)) for name in self.numbers]
        ).first()
        nan_bins = {
            name: len(splits) - 1
            for name, splits in zip(bin_cols, bucketizer.getSplitsArray())
        }

        missing_cols = [
            name for name, has_missing in zip(bin_cols, missing_flags) if has_missing
        ]
        low_remapper = BinRemapper(
            missing_cols, [name + MISSING_LOW_SUFFIX for name in missing_cols]
        )
        base_remapper = BinRemapper(bin_cols)
        low_remapper.set(
            low_remapper.statistics,
            {name: {"old": nan_bins[name], "new": -1} for name in missing_cols},
        )
        bin_mappings = {
            name: {
                "old": nan_bin,
                "new": nan_bin if name in missing_cols else nan_bin // 2,
            }
            for name, nan_bin in nan_bins.items()
        }
        base_remapper.set(base_remapper.statistics, bin_mappings)
        input_cols = [*self.vectors, *bin_cols, *low_remapper.getOutputCols()]
        assembler = VectorAssembler(
            inputCols=input_cols, outputCol="features", handleInvalid="keep"
        )
        return PipelineModel(
            [missing_to_nan, bucketizer, low_remapper, base_remapper, assembler]
        )


def get_source_feature_indices(vector_field: StructField) -> list[int]:
    """Map each index of an assembled vector to its source feature index. A copy maps to the index of its original."""
    ml_attr = vector_field.metadata["ml_attr"]
    index_by_name = {
        attr["name"]: attr["idx"]
        for attr in ml_attr.get("attrs", {}).get("numeric", [])
    }
    source_indices = {
        idx: index_by_name.get(name.removesuffix(MISSING_LOW_SUFFIX), idx)
        for name, idx in index_by_name.items()
    }
    return [source_indices.get(idx, idx) for idx in range(ml_attr["num_attrs"])]
