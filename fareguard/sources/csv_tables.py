"""Read CSV files with a header into tables with row numbers and declared or inferred column types."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_and, col, get, posexplode, regexp_replace, size

from fareguard.functions.text import is_full_match
from fareguard.functions.values import non_empty
from fareguard.sources import files
from fareguard.sources.any_csv import BOOLEAN, INTEGER, NUMBER
from fareguard.sources.csv_records import ends_inside_quotes, read_records
from fareguard.sources.schemas import Fields, spelling

ROW_NUMBER_COLUMN = "row_no"

# Candidate types for schema inference, narrowest first, with the pattern that every value must match.
_TYPE_PATTERNS = {
    "boolean": BOOLEAN,
    "bigint": INTEGER,
    "double": f"{NUMBER}|(?i:nan|[+-]?inf(?:inity)?)",
}


def read_csv_table(
    spark: SparkSession, path: str, declared_fields: Fields | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read a CSV file or folder in parallel. Return the table and the records with more fields than the header.

    Both DataFrames start with ``row_no``. Column types come from ``declared_fields``, matched by name ignoring case
    and underscores; other columns get the narrowest type that fits all their values. Empty fields, missing fields and
    values that cannot be cast become null.
    """
    header, records_df = read_records(spark, path)
    valid_df = records_df.filter(size("fields") <= len(header))
    declared_types = {
        spelling(name): dtype for name, dtype in (declared_fields or {}).items()
    }
    dtypes = [declared_types.get(spelling(name)) for name in header]
    if None in dtypes:
        dtypes = [
            dtype or inferred
            for dtype, inferred in zip(dtypes, infer_types(valid_df, len(header)))
        ]
    # The filter on the materialized width is pushed down, so the scan skips pages where no record has extra fields.
    extra_fields_df = records_df.filter(col("width") > len(header)).filter(
        size("fields") > len(header)
    )
    return _to_typed_columns(valid_df, header, dtypes), extra_fields_df.drop(
        "fields", "width"
    )


def read_csv_as_text(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read all columns as strings, with :func:`files.with_source_metadata` or ``row_no`` to identify the source order.

    Files without multiline values use Spark's built-in reader. Unless ``files.CSV_MULTILINE_CONF`` is set, detecting
    this requires a scan up to the first multiline value.
    """
    multiline_conf = spark.conf.get(files.CSV_MULTILINE_CONF, None)
    open_quote_df = spark.read.text(path).filter(ends_inside_quotes(col("value")))
    if (
        open_quote_df.isEmpty()
        if multiline_conf is None
        else multiline_conf.lower() != "true"
    ):
        return files.with_source_metadata(
            files.read_csv(spark, path, enforceSchema=False)
        )
    header, records_df = read_records(spark, path)
    return _to_typed_columns(records_df, header, ["string"] * len(header))


def infer_types(records_df: DataFrame, num_columns: int) -> list[str]:
    """Infer the narrowest type for each position in ``fields`` from all its values. Empty columns default to double."""
    cells_df = records_df.select(posexplode("fields").alias("position", "text")).filter(
        "text != ''"
    )
    type_checks = [
        bool_and(is_full_match(col("text"), pattern)).alias(dtype)
        for dtype, pattern in _TYPE_PATTERNS.items()
    ]
    dtypes = ["double"] * num_columns
    for row in cells_df.groupBy("position").agg(*type_checks).collect():
        dtypes[row.position] = next(
            (dtype for dtype in _TYPE_PATTERNS if row[dtype]), "string"
        )
    return dtypes


def cast_text(text: Column, dtype: str) -> Column:
    """Cast a string column to the given SQL type, returning null for invalid values."""
    if dtype in ("int", "bigint"):
        # Tools without nullable integers export integer columns that contain nulls as 1.0, 2.0 and so on.
        text = regexp_replace(text, r"\.0+\z", "")
    return text.try_cast(dtype)


def deduplicate_column_names(header: Sequence[str]) -> list[str]:
    """Make column names unique and distinct from ``row_no`` by suffixing empty or duplicate names with their position."""
    used_names, names = {"", ROW_NUMBER_COLUMN}, []
    for position, name in enumerate(header, start=1):
        while name.lower() in used_names:
            name = f"{name}_{position}"
        used_names.add(name.lower())
        names.append(name)
    return names


def _to_typed_columns(
    records_df: DataFrame, header: Sequence[str], dtypes: Sequence[str]
) -> DataFrame:
    typed_cols = [
        cast_text(non_empty(get("fields", position)), dtype)
        for position, dtype in enumerate(dtypes)
    ]
    return records_df.select(ROW_NUMBER_COLUMN, *typed_cols).toDF(
        ROW_NUMBER_COLUMN, *deduplicate_column_names(header)
    )
