"""Target encoding for high-cardinality categorical columns: each category maps to its smoothed positive rate.

Including a row's own label in its rate would cause target leakage. Training rows are therefore split into folds, and
each is encoded with out-of-fold statistics only (Micci-Barreca, 2001, with cross-fitting). All other rows are encoded
with the statistics of every fold.

The fitted state is a table with one row per category, partially aggregated before the shuffle and never collected to
the driver. Regardless of cardinality, a model gets one feature per column.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    lit,
    posexplode,
    try_divide,
    when,
    zeroifnull,
)

from fareguard.functions.values import sum_or_zero
from fareguard.learning.saving import TablePersistenceMixin
from fareguard.learning.stages import ColumnParams, ColumnNames
from fareguard.operators.lookup import lookup_join
from fareguard.workspace import materialize

# Column holding the zero-based fold index of each training row; null for all other rows.
FOLD_COL = "own_fold"

DEFAULT_NUM_FOLDS = 5
DEFAULT_SMOOTHING = 20.0


class _TargetEncoderParams(ColumnParams):
    folds = Param(Params._dummy(), "folds", "the number of folds")
    smoothing = Param(
        Params._dummy(),
        "smoothing",
        "as how many rows the overall rate counts in each value's",
    )

    def __init__(
        self,
        inputs: ColumnNames = (),
        outputs: ColumnNames | None = None,
        folds: int = DEFAULT_NUM_FOLDS,
        smoothing: float = DEFAULT_SMOOTHING,
    ) -> None:
        super().__init__(inputs, outputs)
        self._set(folds=folds, smoothing=smoothing)


class KFoldTargetEncoder(_TargetEncoderParams, Estimator):
    """Counts rows and positives per category and fold, using rows with an ``own_fold`` and a ``label`` of 0 or 1."""

    def _fit(self, dataset: DataFrame) -> KFoldTargetEncoderModel:
        counts, folds = {}, self.getOrDefault(self.folds)
        for fold in range(folds):
            counts[f"rows_{fold}"] = count_if(col(FOLD_COL) == fold)
            counts[f"positives_{fold}"] = count_if(
                (col(FOLD_COL) == fold) & (col("label") == 1)
            )
        categories = posexplode(array(*map(_as_category, self.getInputCols()))).alias(
            "block", "value"
        )
        long_df = dataset.filter(f"label IN (0, 1) AND {FOLD_COL} IS NOT NULL").select(
            "label", FOLD_COL, categories
        )

        model = KFoldTargetEncoderModel(
            self.getInputCols(),
            self.getOutputCols(),
            folds,
            self.getOrDefault(self.smoothing),
        )
        model.table = materialize(
            long_df.groupBy("block", "value").agg(
                *[counts[name].alias(name) for name in counts]
            )
        )
        totals_df = model.table.filter("block = 0").agg(
            *[sum_or_zero(name).alias(name) for name in counts]
        )
        model.set(model.totals, totals_df.first().asDict())
        return model


class KFoldTargetEncoderModel(_TargetEncoderParams, TablePersistenceMixin, Model):
    """Adds each input's target encoding, its out-of-fold row count ``<output>_n``, and the out-of-fold ``prior_rate``.

    Null and empty strings are treated as one category. A category with no out-of-fold rows falls back to the prior
    rate, which is null if there are no out-of-fold rows at all.
    """

    totals = Param(Params._dummy(), "totals", "the rows and the positives of each fold")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        totals = self.getOrDefault(self.totals)
        smoothing = self.getOrDefault(self.smoothing)
        row_fold = col(FOLD_COL) if FOLD_COL in dataset.columns else lit(None)

        def sum_out_of_fold(counts: dict[str, Column], prefix: str) -> Column:
            folds = range(self.getOrDefault(self.folds))
            return sum(
                zeroifnull(when(~row_fold.eqNullSafe(fold), counts[f"{prefix}_{fold}"]))
                for fold in folds
            )

        global_counts = {
            name: lit(count).cast("bigint") for name, count in totals.items()
        }
        category_counts = {name: col(f"_{name}") for name in totals}
        row_count = sum_out_of_fold(category_counts, "rows")
        rate = try_divide(
            sum_out_of_fold(category_counts, "positives")
            + smoothing * col("prior_rate"),
            row_count + smoothing,
        )
        prior = try_divide(
            sum_out_of_fold(global_counts, "positives"),
            sum_out_of_fold(global_counts, "rows"),
        )
        encoded_df = dataset.withColumn("prior_rate", prior)
        for block, (name, output) in enumerate(self.columns()):
            lookup_df = self.table.filter(col("block") == block).selectExpr(
                *[f"{c} AS _{c}" for c in ["value", *totals]]
            )
            joined_df = lookup_join(
                encoded_df.withColumn("_value", _as_category(name)),
                lookup_df,
                ["_value"],
                "left",
            )
            encoded_df = joined_df.withColumns(
                {f"{output}_n": row_count, output: coalesce(rate, "prior_rate")}
            )
            encoded_df = encoded_df.drop(*lookup_df.columns)
        return encoded_df


def _as_category(name: str) -> Column:
    return coalesce(col(name).cast("string"), lit(""))
