"""Conventions and column helpers shared by all operators on document tables.

A null text is treated as an empty string. A document is *earlier* than another if its ``doc_id`` is smaller; null ids
sort last, and rows with the same id are not earlier than each other. Rows with the same id and text are the same
document and get the same result. Operators isolate their internal columns, so other columns may have any name.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    struct,
    translate,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Key columns that identify documents and order them from earliest to latest.
DOC_KEY_COLS = ["doc", "digest"]
NULL_ID_SENTINEL = 2**63 - 1


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory without enforcing a schema."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table_name}.parquet")


def doc_id() -> Column:
    """Return ``doc_id`` cast to a long."""
    return col("doc_id").cast("bigint").alias("doc_id")


def text() -> Column:
    """Return ``text`` with nulls as empty strings and replacement characters in place of invalid UTF-8."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit("")).alias("text")


def doc_key_columns() -> list[Column]:
    """Return the non-null key columns named in ``DOC_KEY_COLS``."""
    return [
        coalesce(doc_id(), lit(NULL_ID_SENTINEL)).alias("doc"),
        xxhash64(text()).alias("digest"),
    ]


def words(column: Column) -> Column:
    """Split a string column into words on ASCII whitespace."""
    return regexp_extract_all(column, lit(WORD_PATTERN), 0)


def lower_ascii(column: Column) -> Column:
    """Lowercase only A to Z, so that the result is independent of locale and Unicode version."""
    return translate(column, string.ascii_uppercase, string.ascii_lowercase)


def nest_documents(documents: DataFrame) -> DataFrame:
    """Return the key columns, with all input columns nested in the struct ``row`` to avoid name collisions."""
    return documents.select(*doc_key_columns(), struct("*").alias("row"))


def unnest_documents(nested_df: DataFrame, **result_cols: Column) -> DataFrame:
    """Restore the original columns and add ``result_cols``, which replace any columns of the same name."""
    original_cols = {
        name.lower(): col("row")[name].alias(name)
        for name in nested_df.schema["row"].dataType.names
    }
    return nested_df.select(
        *(
            original_cols
            | {name: column.alias(name) for name, column in result_cols.items()}
        ).values()
    )
