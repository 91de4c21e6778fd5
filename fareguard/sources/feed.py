"""Parse the JSON Lines feed of card transactions and convert it to CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, transform, when

from fareguard.operators.columns import normalize_missing_values
from fareguard.sources import files, json_objects
from fareguard.sources.output import Output
from fareguard.sources.schemas import TRANSACTION_FIELDS, Fields, to_ddl
from fareguard.sources.tables import locate_table, read_table
from fareguard.workspace import run_concurrently

CSV_FOLDER = "transactions.csv"
QUARANTINE_TABLE = "quarantine"
CSV_FIELDS = {"line_id": "bigint", **TRANSACTION_FIELDS}

# The feed quotes its IDs and codes, so both quoted and unquoted numbers are accepted.
_DECODERS = {
    "bigint": json_objects.as_integer,
    "double": json_objects.as_decimal,
    "boolean": json_objects.as_boolean,
    "string": json_objects.as_string,
}


def decode_feed(lines_df: DataFrame, fields: Fields = TRANSACTION_FIELDS) -> DataFrame:
    """Parse the given transaction fields into typed columns. Missing, empty and invalid values become null.

    ``readable`` is true if the line is exactly one JSON object. ``raw_line`` is retained only for unreadable lines.
    """
    names = list(fields)
    is_readable = col("fields").isNotNull()
    names_by_type = {
        dtype: [name for name in names if fields[name] == dtype] for dtype in _DECODERS
    }
    # Decode fields of the same type as one array. Per-field decoding generates code too large for the JVM to compile.
    decoded_arrays = {
        dtype: transform(array(*map(json_objects.field, group)), _DECODERS[dtype])
        for dtype, group in names_by_type.items()
        if group
    }
    typed_cols = {
        name: col(dtype)[index]
        for dtype, group in names_by_type.items()
        for index, name in enumerate(group)
    }
    typed_df = (
        json_objects.with_fields(lines_df, "raw_line", names)
        .withColumns(
            {
                **decoded_arrays,
                "readable": is_readable,
                "raw_line": when(~is_readable, col("raw_line")),
            }
        )
        .select(
            "line_id",
            "readable",
            "raw_line",
            *[typed_cols[name].alias(name) for name in names],
        )
    )
    return normalize_missing_values(typed_df, keep=["raw_line"])


def readable_transactions(decoded: DataFrame) -> DataFrame:
    """Return the successfully parsed transactions from a decoded feed."""
    return decoded.filter("readable").drop("readable", "raw_line")


def unreadable_lines(decoded: DataFrame) -> DataFrame:
    """Return the malformed lines to quarantine from a decoded feed."""
    return decoded.filter("NOT readable").select("line_id", "raw_line")


def write_feed_csv(lines_df: DataFrame, output: Output) -> None:
    """Write parsed transactions as CSV and malformed lines to the ``quarantine`` table."""
    transactions_df = readable_transactions(decode_feed(lines_df)).select(*CSV_FIELDS)
    # Revalidating the lines without decoding any fields is cheaper than caching the wide decoded rows.
    quarantine_df = unreadable_lines(decode_feed(lines_df, fields={}))
    run_concurrently(
        output.spark,
        [
            lambda: files.write_csv(transactions_df, output.path(CSV_FOLDER)),
            lambda: output.write(QUARANTINE_TABLE, quarantine_df),
        ],
    )


def write_feed_csv_if_stale(data_dir: str, output: Output) -> None:
    """Convert the feed in ``data_dir`` to CSV, unless ``output`` has a completed conversion of the same source files."""
    spark = output.spark
    fingerprint_path = f"{output.path(CSV_FOLDER)}/_SOURCE"
    source_fingerprint = files.fingerprint(
        spark, locate_table(spark, data_dir, "card_txn_lines")
    ).encode()
    is_complete = files.exists(spark, fingerprint_path) and files.is_write_complete(
        spark, output.path(QUARANTINE_TABLE)
    )
    if (
        not is_complete
        or files.read_bytes(spark, fingerprint_path) != source_fingerprint
    ):
        write_feed_csv(read_table(spark, data_dir, "card_txn_lines"), output)
        files.write_bytes(spark, fingerprint_path, source_fingerprint)


def read_feed_csv(output: Output) -> DataFrame:
    """Read the typed transactions written by :func:`write_feed_csv`."""
    return files.read_written_csv(
        output.spark, output.path(CSV_FOLDER), to_ddl(CSV_FIELDS)
    )
