"""Feature pipelines that add a ``features`` vector column to cleaned data."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from fareguard.learning.category_rates import KFoldTargetEncoder
from fareguard.learning.indicators import IndicatorEncoder, unpivot_categoricals
from fareguard.learning.stages import (
    ColumnParams,
    MeanImputer,
    LogTransformer,
    QuantileBinner,
    Passthrough,
    ColumnScaler,
)
from fareguard.learning.tree_inputs import TreeFeatureAssembler
from fareguard.operators.columns import get_columns_by_type, drop_columns
from fareguard.operators.transactions import MONEY_COLUMNS
from fareguard.sources.schemas import PCA_COLUMNS
from fareguard.workspace import run_concurrently

# Categorical columns of a cleaned card transaction: string columns first, then boolean flags.
CARD_CATEGORICAL_COLS = [
    "acq_country",
    "merchant_category_code",
    "merchant_country_code",
    "pos_condition_code",
    "pos_entry_mode",
    "transaction_type",
    "hour",
    "day",
    "card_present",
    "expiration_date_key_in_match",
    "cvv_match",
    "country_match",
]


class _FeaturePipeline(Pipeline):
    """Fits the one-hot encoder concurrently with the remaining stages, none of which is fitted on its output."""

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        first, *rest = self.getStages()
        if not isinstance(first, IndicatorEncoder):
            return super()._fit(dataset)
        fit_tasks = [
            partial(estimator.fit, dataset)
            for estimator in (first, Pipeline(stages=rest))
        ]
        encoder_model, rest_model = run_concurrently(dataset.sparkSession, fit_tasks)
        return PipelineModel([encoder_model, *rest_model.stages])


@dataclass(frozen=True)
class FeatureSet:
    """Specifies how columns are encoded as model features. Unlisted columns, such as the label, are excluded.

    The feature vector holds the five groups in field order. ``logged`` and ``standardized`` map input to output names.
    ``rated`` lists high-cardinality categorical columns, which are target encoded instead of one-hot encoded.
    """

    indicators: Sequence[str] = ()
    logged: Mapping[str, str] = field(default_factory=dict)
    standardized: Mapping[str, str] = field(default_factory=dict)
    unchanged: Sequence[str] = ()
    rated: Sequence[str] = ()

    @classmethod
    def by_type(
        cls,
        df: DataFrame,
        exclude: Sequence[str],
        logged: Sequence[str] = (),
        standardized: Sequence[str] = (),
    ) -> FeatureSet:
        """Infer features for columns not in ``exclude``: one-hot encode strings and booleans, pass other numerics through."""
        remaining_df = drop_columns(df, [*exclude, *logged, *standardized])
        return cls(
            indicators=get_columns_by_type(remaining_df, "string")
            + get_columns_by_type(remaining_df, "boolean"),
            logged={name: f"log_{name}" for name in logged},
            standardized={name: f"{name}_z" for name in standardized},
            unchanged=[
                column.name
                for column in remaining_df.schema
                if isinstance(column.dataType, NumericType)
            ],
        )

    def without(self, names: Collection[str]) -> FeatureSet:
        """Return a copy without the features derived from the given columns."""
        return FeatureSet(
            indicators=[name for name in self.indicators if name not in names],
            logged={
                name: output
                for name, output in self.logged.items()
                if name not in names
            },
            standardized={
                name: output
                for name, output in self.standardized.items()
                if name not in names
            },
            unchanged=[name for name in self.unchanged if name not in names],
            rated=[name for name in self.rated if name not in names],
        )

    def rating_wide_categories(self, df: DataFrame, max_cardinality: int) -> FeatureSet:
        """Return a feature set that target encodes any one-hot column exceeding ``max_cardinality`` in ``df``."""
        if not self.indicators:
            return self
        cardinalities = dict(
            unpivot_categoricals(df, list(self.indicators))
            .distinct()
            .groupBy("block")
            .count()
            .collect()
        )
        high_cardinality_cols = [
            name
            for block, name in enumerate(self.indicators)
            if cardinalities.get(block, 0) > max_cardinality
        ]
        return replace(
            self.without(high_cardinality_cols),
            rated=[*self.rated, *high_cardinality_cols],
        )

    @property
    def numbers(self) -> list[str]:
        """The numeric feature columns, which follow the one-hot features in the vector."""
        return [
            *self.logged.values(),
            *self.standardized.values(),
            *self.unchanged,
            *self._rates,
        ]

    def pipeline(self, fill_missing: bool = False, bins: int | None = None) -> Pipeline:
        """Build the feature pipeline. Missing numeric values become NaN, or the column mean with ``fill_missing``.

        With ``bins``, which requires ``fill_missing``, each numeric feature is replaced by its quantile bin.
        """
        stages = [MeanImputer(self.numbers if fill_missing else [])]
        numeric_cols = self.numbers
        if bins:
            # Reselecting the bin columns drops the metadata that would make trees treat them as unordered categories.
            numeric_cols = [f"{name}_bin" for name in self.numbers]
            stages += [
                QuantileBinner(self.numbers, numeric_cols, bins),
                Passthrough(numeric_cols),
            ]
        assembler = VectorAssembler(
            inputCols=[*self._vectors, *numeric_cols],
            outputCol="features",
            handleInvalid="keep",
        )
        return _FeaturePipeline(stages=[*self._encoders(*stages), assembler])

    def tree_pipeline(self, bins: int, keep_missing: bool) -> Pipeline:
        """Build a binned pipeline for tree models. Missing values are either imputed or kept for the trees to route."""
        if keep_missing and self.numbers:
            return _FeaturePipeline(
                stages=[
                    *self._encoders(),
                    TreeFeatureAssembler(self._vectors, self.numbers, bins),
                ]
            )
        return self.pipeline(fill_missing=True, bins=bins)

    @property
    def _vectors(self) -> list[str]:
        return [f"{name}_indicators" for name in self.indicators]

    @property
    def _rates(self) -> list[str]:
        return [f"{name}_rate" for name in self.rated]

    def _encoders(self, *extra_stages: ColumnParams) -> list[ColumnParams]:
        stages = [
            IndicatorEncoder(self.indicators, self._vectors),
            LogTransformer(list(self.logged), list(self.logged.values())),
            ColumnScaler(list(self.standardized), list(self.standardized.values())),
            KFoldTargetEncoder(self.rated, self._rates),
        ]
        return [stage for stage in [*stages, *extra_stages] if stage.getInputCols()]


PCA_FEATURES = FeatureSet(
    logged={"amount": "log_amount"},
    standardized={"elapsed_seconds": "time_z"},
    unchanged=PCA_COLUMNS,
)
CARD_FEATURES = FeatureSet(
    indicators=CARD_CATEGORICAL_COLS,
    logged={name: f"log_{name}" for name in MONEY_COLUMNS},
    standardized={"available_money": "available_money_z"},
    unchanged=["credit_share"],
)
BOOKING_FEATURES = FeatureSet(
    indicators=["category_grouped", "month"],
    logged={"price": "log_price", "tmv": "log_tmv"},
    unchanged=["log_demand", "day", "week"],
)
