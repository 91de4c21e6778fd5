"""DataFrame helpers for column selection, unions, unpivoting and missing value normalization."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, inline
from pyspark.sql.types import ArrayType, DataType

from fareguard.functions.values import collection_literal, finite, non_empty


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise a ``ValueError`` listing all missing columns, if there are any."""
    missing_cols = [name for name in columns if name not in df.columns]
    if missing_cols:
        raise ValueError(f"The table lacks these columns: {', '.join(missing_cols)}")


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop columns, raising if any is missing. Spark ignores misspelt names, which could leak an identifier."""
    require_columns(df, columns)
    return df.drop(*columns)


def literal_column(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def get_columns_by_type(df: DataFrame, *dtypes: str) -> list[str]:
    """Return the names of the columns with the given SQL types, in schema order."""
    return [name for name, dtype in df.dtypes if dtype in dtypes]


def normalize_missing_values(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Replace NaN, infinities and empty strings with null in all columns except those in ``keep``."""
    normalizers = {"float": finite, "double": finite, "string": non_empty}
    return df.withColumns(
        {
            name: normalizers[dtype](name)
            for name, dtype in df.dtypes
            if dtype in normalizers and name not in keep
        }
    )


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the columns. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    for name in columns:
        df = df.filter(col(name).isNotNull())
    return df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def create_small_dataframe(
    spark: SparkSession, rows: list[dict], schema: str
) -> DataFrame:
    """Create a small single-partition DataFrame. ``createDataFrame`` would launch a Python task on every core."""
    array_type = ArrayType(DataType.fromDDL(schema)).simpleString()
    return spark.range(1, numPartitions=1).select(
        inline(collection_literal(rows, array_type))
    )


def append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row, so that per-column reports list every column even when the input is empty."""
    return df.unionByName(
        df.sparkSession.range(1, numPartitions=1).select(), allowMissingColumns=True
    )


def unpivot_numeric_columns(
    df: DataFrame, columns: Sequence[str], variable_col: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns to long format: the name in ``variable_col`` and its ``value``, or null if not finite."""
    numeric_df = df.select(*keep, *[col(name).cast("double") for name in columns])
    return numeric_df.unpivot(
        list(keep), list(columns), variable_col, "value"
    ).withColumn("value", finite("value"))
