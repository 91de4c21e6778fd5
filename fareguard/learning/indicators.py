"""One-hot encoding with the vocabulary stored as a DataFrame, so high cardinality cannot exhaust one node's memory."""

from __future__ import annotations

from itertools import accumulate

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import OneHotEncoder
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    posexplode,
    try_element_at,
)

from fareguard.functions.values import collection_literal
from fareguard.learning.saving import TablePersistenceMixin
from fareguard.learning.stages import ColumnParams
from fareguard.operators.lookup import lookup_join
from fareguard.operators.ordering import with_row_number
from fareguard.operators.transactions import MISSING_CATEGORY

ACTIVE_INDICES_COL = "hot_positions"

# Columns whose vocabulary is within both limits are encoded with a map literal; all others use a join.
MAX_INLINE_VALUES = 256
MAX_INLINE_BYTES = 2**16


def indicator_value(name: str) -> Column:
    """Return the string key used to encode a column's value. Nulls get their own category."""
    return coalesce(col(name).cast("string"), lit(MISSING_CATEGORY))


def unpivot_categoricals(df: DataFrame, columns: list[str], *id_cols: str) -> DataFrame:
    """Unpivot to one row per input row and categorical column, with the column index as ``block`` and its ``value``."""
    return df.select(
        *id_cols,
        posexplode(array(*map(indicator_value, columns))).alias("block", "value"),
    )


def assign_vector_indices(categories_df: DataFrame) -> DataFrame:
    """Assign each distinct ``block`` and ``value`` a vector index ``position``, ordered by block, then code point."""
    indexed_df = with_row_number(categories_df, ["block", "value"], "position", start=0)
    return indexed_df.withColumn("position", col("position").cast("int"))


class IndicatorEncoder(ColumnParams, Estimator):
    """One-hot encodes each column as a sparse vector with one index per category seen in fitting, in sorted order."""

    def _fit(self, dataset: DataFrame) -> IndicatorEncoderModel:
        input_cols = self.getInputCols()
        vocabulary_df = assign_vector_indices(
            unpivot_categoricals(dataset, input_cols).distinct()
        )
        stats = (
            vocabulary_df.groupBy("block")
            .agg(count("*"), F.sum(octet_length("value")))
            .collect()
        )
        sizes = {block: size for block, size, _ in stats}
        inline_blocks = [
            block
            for block, size, num_bytes in stats
            if size <= MAX_INLINE_VALUES and num_bytes <= MAX_INLINE_BYTES
        ]
        inline_vocab = {input_cols[block]: {} for block in inline_blocks}
        for block, value, position in vocabulary_df.filter(
            col("block").isin(inline_blocks)
        ).collect():
            inline_vocab[input_cols[block]][value] = position

        model = IndicatorEncoderModel(input_cols, self.getOutputCols())
        model.set(
            model.sizes, [sizes.get(block, 0) for block in range(len(input_cols))]
        )
        model.set(model.inline, inline_vocab)
        model.table = vocabulary_df
        return model


class IndicatorEncoderModel(ColumnParams, TablePersistenceMixin, Model):
    """Applies a fitted vocabulary ``table`` of ``block``, ``value`` and ``position``. Unseen values get a zero vector.

    Also adds ``hot_positions``, the row's active indices in the concatenation of all output vectors.
    """

    sizes = Param(Params._dummy(), "sizes", "the number of values of each input column")
    inline = Param(
        Params._dummy(),
        "inline",
        "the position of each value of the columns with few values",
    )

    def width(self) -> int:
        """Return the total size of all output vectors."""
        return sum(self.getOrDefault(self.sizes))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        sizes = self.getOrDefault(self.sizes)
        outputs = self.getOutputCols()
        position_cols = [f"_position_{block}" for block in range(len(sizes))]
        indexed_df = self._locate(dataset, position_cols).withColumn(
            ACTIVE_INDICES_COL, array_compact(array(*position_cols))
        )

        # Unseen values map to an extra last index, which the encoder drops. The metadata avoids a scan for the sizes.
        blocks = [
            block
            for block in zip(
                position_cols, accumulate(sizes, initial=0), sizes, outputs
            )
            if block[2] > 0
        ]
        index_exprs = [
            coalesce(col(position_col) - offset, lit(size)).alias(
                position_col,
                metadata={"ml_attr": {"type": "nominal", "num_vals": size + 1}},
            )
            for position_col, offset, size, _ in blocks
        ]
        empty_vectors = [
            array_to_vector(array().cast("array<double>")).alias(
                output, metadata={"ml_attr": {"num_attrs": 0}}
            )
            for output, size in zip(outputs, sizes)
            if size == 0
        ]
        encoded_df = indexed_df.select(
            *indexed_df.drop(*position_cols, *outputs).columns,
            *index_exprs,
            *empty_vectors,
        )
        if blocks:
            encoder = OneHotEncoder(
                inputCols=[block[0] for block in blocks],
                outputCols=[block[3] for block in blocks],
            )
            encoded_df = encoder.fit(encoded_df).transform(encoded_df)
        return encoded_df.drop(*position_cols)

    def _locate(self, dataset: DataFrame, position_cols: list[str]) -> DataFrame:
        """Add each input column's vocabulary index, or null for unseen values."""
        inline_vocab = self.getOrDefault(self.inline)
        expressions = {}
        for block, (name, position_col) in enumerate(
            zip(self.getInputCols(), position_cols)
        ):
            if name in inline_vocab:
                lookup = collection_literal(inline_vocab[name], "map<string, int>")
                expressions[position_col] = try_element_at(
                    lookup, indicator_value(name)
                )
            else:
                vocabulary_df = self.table.filter(col("block") == block)
                lookup = vocabulary_df.select(
                    col("value").alias("_value"), col("position").alias(position_col)
                )
                dataset = lookup_join(
                    dataset.withColumn("_value", indicator_value(name)),
                    lookup,
                    ["_value"],
                    "left",
                )
        return dataset.withColumns(expressions).drop("_value")
