"""Basic profiling of the input tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fareguard.functions.values import collection_literal
from fareguard.operators.columns import union_all
from fareguard.operators.profiling import null_profile
from fareguard.sources.tables import read_table


def table_overview(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = ("pca_txns", "card_txns", "booking_history"),
) -> DataFrame:
    """Return each table's row and column counts, with the data type and missing value count of each column."""

    def profile_table(table: str) -> DataFrame:
        df = read_table(spark, data_dir, table)
        return null_profile(df).select(
            lit(table).alias("table_name"),
            "row_count",
            lit(len(df.columns)).alias("column_count"),
            "column_name",
            collection_literal(dict(df.dtypes), "map<string, string>")[
                col("column_name")
            ].alias("data_type"),
            "null_count",
        )

    return union_all(map(profile_table, tables))
