"""DuckDB SQL reference query for the table overview."""

from fareguard.plans.shared_sql import finite
from fareguard.sources.schemas import TABLE_SCHEMAS


def column_counts(*tables: str) -> str:
    return " UNION ALL ".join(
        _column_counts_query(table, name, dtype)
        for table in tables
        for name, dtype in TABLE_SCHEMAS[table].items()
    )


def _column_counts_query(table: str, name: str, dtype: str) -> str:
    value_expr = {"double": finite(name), "string": f"nullif({name}, '')"}.get(
        dtype, name
    )
    return f"""
SELECT '{table}' AS table_name, count(*) AS row_count, {len(TABLE_SCHEMAS[table])} AS column_count, '{name}' AS column_name,
       '{dtype}' AS data_type, count(*) - count({value_expr}) AS null_count
FROM {table}"""


TABLE_OVERVIEW = column_counts("pca_txns", "card_txns", "booking_history")
