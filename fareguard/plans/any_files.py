"""Load and profile CSV and JSON Lines files whose schema is inferred from the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    min_by,
    posexplode,
    regexp_replace,
    size,
    transform,
    when,
)
from pyspark.sql.types import StructType

from fareguard.functions.text import is_full_match
from fareguard.functions.values import collection_literal, finite, non_empty
from fareguard.sources import files, json_objects, nested_json
from fareguard.sources.any_csv import profile_fields, split_lines
from fareguard.sources.csv_records import read_records
from fareguard.sources.csv_tables import read_csv_table
from fareguard.sources.output import Output
from fareguard.sources.tables import locate_table, read_table

# Above this many distinct keys, the keys are likely data values rather than column names.
MAX_COLUMNS = 20_000


def load_any_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, schema: str = ""
) -> DataFrame:
    """Load a CSV with an arbitrary header into a typed table of numbered records.

    The input is read in parallel, even if values contain line breaks. ``data_dir`` is the file or directory path.
    ``schema`` declares column types as DDL, e.g. ``zip string, amount double``; the remaining types are inferred.
    Writes ``records``, and sends records with more fields than the header to ``quarantine``.
    """
    declared_types = (
        {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(schema)
        }
        if schema
        else None
    )
    records, malformed_records = read_csv_table(spark, str(data_dir), declared_types)
    return Output(spark, output_dir).write_all(
        records=records, quarantine=malformed_records
    )["records"]


def profile_any_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Profile a CSV with an arbitrary header, returning each column's inferred type, null count and summary statistics.

    ``data_dir`` is the CSV file or directory path, or a directory containing the ``booking_lines`` table. The first
    non-empty, correctly quoted line is the header, and repeated headers are skipped. Missing trailing fields count as
    null. Misquoted lines and lines with too many fields go to ``quarantine``. Statistics are computed over the values
    that parse as numbers, so a single non-numeric value does not suppress them. With ``multi_line``, values may contain
    line breaks and unescaped quotes are treated as literal text.
    """
    if multi_line:
        header, records = read_records(
            spark, locate_table(spark, data_dir, "booking_lines")
        )
        records = records.drop("width")
    else:
        records = split_lines(read_table(spark, data_dir, "booking_lines"))
        header = (
            records.filter("fields IS NOT NULL")
            .agg(min_by("fields", "line_id"))
            .first()[0]
            or []
        )

    output = Output(spark, output_dir)
    fields = col("fields")
    reason = when(fields.isNull(), "misquoted").when(
        size(fields) > len(header), "too_long"
    )
    output.write(
        "quarantine",
        records.withColumn("reason", reason)
        .filter("reason IS NOT NULL")
        .drop("fields"),
    )
    valid_records = records.filter(
        reason.isNull() & (fields != collection_literal(header, "array<string>"))
    )
    return output.write("profile", profile_fields(valid_records, header))


def convert_any_json_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert JSON Lines with arbitrary keys to ``records.csv``, then read it back as one row per non-null cell.

    ``data_dir`` is a ``.jsonl`` or ``.txt`` file or directory path, or a directory containing the ``card_txn_lines``
    table. The header is ``line_id`` followed by all top-level keys, verbatim and sorted. Strings are unescaped, numbers
    keep their original formatting, and nested values are serialized as compact JSON. Lines that are not a single JSON
    object go to ``quarantine``. A cell is returned as ``number_value`` if its text is a finite JSON number, and as
    ``text_value`` otherwise.
    """
    output = Output(spark, output_dir)
    lines = json_objects.with_members(
        read_table(spark, data_dir, "card_txn_lines"), "raw_line", keep_spelling=True
    )
    output.write(
        "quarantine", lines.filter("members IS NULL").select("line_id", "raw_line")
    )
    objects = lines.filter("members IS NOT NULL")
    key_rows = (
        objects.select(explode(json_objects.member_entries()["key"]))
        .distinct()
        .take(MAX_COLUMNS + 1)
    )
    if len(key_rows) > MAX_COLUMNS:
        raise ValueError(
            f"The objects have over {MAX_COLUMNS} different keys, which is too many for a CSV header"
        )

    keys = sorted(key for (key,) in key_rows)
    csv_path = output.path("records.csv")
    tokens = transform(
        collection_literal(keys, "array<string>"), lambda key: json_objects.member(key)
    )
    texts = transform(
        tokens, lambda token: non_empty(json_objects.token_to_text(token))
    )
    cells = objects.select("line_id", texts.alias("texts"))
    wide_df = cells.selectExpr(
        "line_id", *[f"texts[{index}]" for index in range(len(keys))]
    )
    files.write_csv(wide_df.toDF("line_id", *keys), csv_path)
    return _read_cells(spark, csv_path)


def flatten_nested_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten JSON Lines with an unknown, nested schema into typed values at every depth, each with its path.

    See :func:`convert_any_json_lines` for ``data_dir``. Writes the objects to ``records`` in a variant column, which
    preserves nested types. Lines that are not a single JSON object go to ``quarantine``.
    """
    return nested_json.flatten(
        _load_records(data_dir, Output(spark, output_dir)), "line_id"
    )


def profile_nested_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the values in nested JSON Lines by path and type, to show what a schema must support.

    Numeric path segments, such as array indices, are replaced with ``*``. Writes ``records`` and ``quarantine`` like
    :func:`flatten_nested_json`, and the common struct schema of all records to ``schema.txt``.
    """
    output = Output(spark, output_dir)
    records = _load_records(data_dir, output)
    files.write_bytes(
        spark,
        output.path("schema.txt"),
        nested_json.infer_common_schema(records).encode(),
    )
    path = regexp_replace("path", r"/[0-9]+(?=/|\z)", "/*")
    number = coalesce("double_value", "bigint_value")
    return (
        nested_json.flatten(records, "line_id")
        .groupBy(path.alias("path"), "value_type")
        .agg(
            count("*").alias("n"),
            F.min(number).alias("min_value"),
            F.max(number).alias("max_value"),
        )
    )


def _load_records(data_dir: str, output: Output) -> DataFrame:
    lines = nested_json.with_variant_record(
        read_table(output.spark, data_dir, "card_txn_lines"), "raw_line"
    )
    records = lines.filter("record IS NOT NULL")
    invalid_lines = lines.filter("record IS NULL")
    return output.write_all(
        records=records.drop("raw_line"), quarantine=invalid_lines.drop("record")
    )["records"]


def _read_cells(spark: SparkSession, path: str) -> DataFrame:
    """Read the written CSV and unpivot it to one row per non-null cell.

    The header is read as a data row because Spark renames columns that differ only in case.
    """
    records = files.read_csv(spark, path, header=False, multiLine=True, lineSep="\n")
    header = [name or "" for name in records.first()[1:]]
    id_column, *value_columns = records.columns
    text = col("text")
    number = when(
        is_full_match(text, json_objects.NUMBER_PATTERN),
        finite(text.try_cast("double")),
    )
    return (
        records.filter(col(id_column) != "line_id")
        .select(
            id_column,
            posexplode(array(*value_columns).cast("array<string>")).alias(
                "place", "text"
            ),
        )
        .filter(text.isNotNull())
        .select(
            col(id_column).cast("bigint").alias("line_id"),
            (col("place") + 1).alias("header_position"),
            collection_literal(header, "array<string>")[col("place")].alias(
                "column_name"
            ),
            when(number.isNull(), text).alias("text_value"),
            number.alias("number_value"),
        )
    )
