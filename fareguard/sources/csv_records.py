"""Parallel CSV reader that supports multiline quoted fields and numbers records in source order.

Spark splits text files at arbitrary line breaks, so a task cannot know whether its first line starts inside quotes.
Each task therefore traces the quote state for both possible initial states in a single scan. A prefix scan over one
summary row per split then resolves each split's actual initial state and record offset. Single-line records are never
shuffled; only multiline records and headers are shuffled, then assembled once and materialized.

A quote starts a quoted field only if it is the field's first character, and is escaped by doubling inside that field;
anywhere else it is a literal. Records end in LF or CRLF, and blank lines between records are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    last,
    left,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from fareguard.functions.values import with_pushdown_barrier
from fareguard.operators.lookup import lookup_join
from fareguard.operators.ordering import with_running_totals
from fareguard.workspace import (
    materialize,
    new_temp_path,
    ship_library,
    temporary_folder,
)

# Guards against an unclosed quote, which would merge all subsequent lines into one record.
MAX_RECORD_BYTES = 256 * 2**20

_QUOTED_TEXT_PATTERN = '(?:[^"]++|"")*+'
_FIELD_PATTERN = f'(?:"{_QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+'
_NEXT_FIELD_PATTERN = rf"\G({_FIELD_PATTERN}),"

# Each line gets one trace column per possible initial quote state of its split.
_INITIAL_QUOTE_STATES = ("from_outside", "from_inside")
_QUOTE_TRACE_SCHEMA = (
    "struct<record: bigint, begins_inside: boolean, ends_inside: boolean>"
)


def read_records(
    spark: SparkSession, path: str | list[str]
) -> tuple[list[str], DataFrame]:
    """Read CSV files or folders and return the header and the records, with ``row_no``, ``raw_line`` and ``fields``.

    Records are numbered from 1, ordered by file name and position in the file. Raises ``ValueError`` if headers differ
    between files, a file ends inside quotes, or a multiline record exceeds ``MAX_RECORD_BYTES``. The ``width`` column
    holds each record's field count. It is materialized, so filters on it skip records without reading or parsing them.
    """
    lines_df = _read_traced_lines(spark, path)
    trace = when(col("starts_inside"), col("from_inside")).otherwise(
        col("from_outside")
    )
    numbered_df = lookup_join(
        lines_df,
        _resolve_split_offsets(lines_df),
        ["file", "start"],
        spread_by=["line_no"],
    ).withColumns(
        {
            "row_no": col("rows_before") + trace["record"],
            "is_header": col("records_before") + trace["record"] == 1,
            "is_part": trace["begins_inside"] | trace["ends_inside"],
        }
    )
    is_multiline = col("is_part")
    is_header = col("is_header")
    is_blank = col("is_blank")
    assembled_df = _assemble_records(
        numbered_df.filter(is_multiline | (is_header & ~is_blank))
    )
    single_line_df = numbered_df.filter(~is_multiline & ~is_header & ~is_blank).select(
        assembled_df.columns
    )

    headers = [
        fields
        for (fields,) in _with_fields(assembled_df.filter(is_header))
        .select("fields")
        .distinct()
        .take(2)
    ]
    if len(headers) > 1:
        raise ValueError(
            f"The files in {path} have different headers: {headers[0]} and {headers[1]}"
        )
    return (headers or [[]])[0], _with_fields(
        single_line_df.union(assembled_df.filter(~is_header))
    )


def split_fields(record: Column) -> Column:
    """Split a complete record into an array of unquoted field values."""

    def unquote(field: Column) -> Column:
        inner, suffix = (
            regexp_extract(field, f'(?s)"({_QUOTED_TEXT_PATTERN})"(.*)', group)
            for group in (1, 2)
        )
        return when(
            field.startswith('"'), concat(replace(inner, lit('""'), lit('"')), suffix)
        ).otherwise(field)

    raw_fields = regexp_extract_all(
        concat(record, lit(",")), lit(_NEXT_FIELD_PATTERN), 1
    )
    return when(record.contains('"'), transform(raw_fields, unquote)).otherwise(
        split(record, ",")
    )


def count_fields(record: Column) -> Column:
    """Count the fields in a complete record."""
    match_count = regexp_count(concat(record, lit(",")), lit(_NEXT_FIELD_PATTERN))
    comma_count = octet_length(record) - octet_length(replace(record, lit(",")))
    return when(record.contains('"'), match_count).otherwise(comma_count + 1)


def ends_inside_quotes(line: Column, begins_inside: bool = False) -> Column:
    """Check whether the line ends inside a quoted field that continues on the next line."""
    text = concat(lit('"'), line) if begins_inside else line
    return when(
        line.contains('"'),
        text.rlike(rf'\A(?:{_FIELD_PATTERN},)*+"{_QUOTED_TEXT_PATTERN}\z'),
    ).otherwise(begins_inside)


def _assemble_records(lines_df: DataFrame) -> DataFrame:
    """Concatenate numbered lines into records and materialize them, each as one ``line`` with its ``width``.

    The input is staged first, so checking record sizes before concatenation does not need a second full scan.
    """
    spark = lines_df.sparkSession
    record_keys = ["file", "row_no", "is_header"]
    with temporary_folder(spark) as folder:
        staged_df = _materialize_to_parquet(
            lines_df.select(*record_keys, "is_part", "start", "line_no", "line"), folder
        )
        sizes_df = (
            staged_df.filter("is_part")
            .groupBy(*record_keys)
            .agg(F.sum(octet_length("line") + 1).alias("size"))
        )
        if oversized := sizes_df.filter(f"size > {MAX_RECORD_BYTES}").head():
            raise ValueError(
                f"Record {oversized.row_no} in {oversized.file} has {oversized.size} bytes; is a quote missing?"
            )

        sorted_lines = sort_array(collect_list(struct("start", "line_no", "line")))
        assembled_df = (
            staged_df.groupBy(*record_keys)
            .agg(array_join(sorted_lines["line"], "\n").alias("line"))
            .drop("file")
        )
        return _materialize_to_parquet(
            assembled_df.withColumn("width", count_fields(col("line"))),
            new_temp_path(spark),
        )


def _with_fields(records: DataFrame) -> DataFrame:
    line = col("line")
    raw_line = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
    trimmed_df = records.select("row_no", raw_line.alias("raw_line"), "width")
    return trimmed_df.withColumn(
        "fields", with_pushdown_barrier(split_fields(col("raw_line")))
    )


def _materialize_to_parquet(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, so later scans can prune columns and skip pages."""
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _read_traced_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read each ``line`` with its ``file``, split ``start`` offset, ``line_no``, ``width`` and both quote traces.

    The result is materialized because another scan might split the files differently.
    """
    line = col("value")
    lines_df = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("start"),
        monotonically_increasing_id().alias("line_no"),
        line.alias("line"),
        count_fields(line).alias("width"),
        line.isin("", "\r").alias("is_blank"),
        ends_inside_quotes(line).alias("opens"),
        ends_inside_quotes(line, begins_inside=True).alias("stays_open"),
    )
    ship_library(spark)
    schema = ", ".join(
        [
            lines_df.schema.toDDL(),
            *(f"{name} {_QUOTE_TRACE_SCHEMA}" for name in _INITIAL_QUOTE_STATES),
            "ends_split boolean",
        ]
    )
    return _materialize_to_parquet(
        lines_df.mapInArrow(_trace_quote_states, schema), new_temp_path(spark)
    )


def _trace_quote_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append both quote traces and ``ends_split`` to a partition's batches, which may span several file splits."""
    for _, split_batches in groupby(
        _slice_batches_by_split(batches),
        lambda batch: (batch["file"][0], batch["start"][0]),
    ):
        states = {"from_outside": (False, 0), "from_inside": (True, 0)}
        for batch, next_batch in pairwise(chain(split_batches, [None])):
            opens, stays_open, is_blank = (
                np.asarray(batch[name]) for name in ("opens", "stays_open", "is_blank")
            )
            for name, (starts_inside, record_count) in states.items():
                in_quotes = _compute_quote_states(starts_inside, opens, stays_open)
                record_numbers = record_count + np.cumsum(~in_quotes[:-1] & ~is_blank)
                trace = pa.record_batch(
                    {
                        "record": record_numbers,
                        "begins_inside": in_quotes[:-1],
                        "ends_inside": in_quotes[1:],
                    }
                )
                batch, states[name] = batch.append_column(
                    name, trace.to_struct_array()
                ), (in_quotes[-1], record_numbers[-1])
            ends_split = np.append(np.zeros(len(batch) - 1, bool), next_batch is None)
            yield batch.append_column("ends_split", pa.array(ends_split))


def _slice_batches_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        split_changes = np.diff(batch["file"].dictionary_encode().indices) | np.diff(
            batch["start"]
        )
        yield from (
            batch[start:end]
            for start, end in pairwise(
                [0, *np.flatnonzero(split_changes) + 1, len(batch)]
            )
        )


def _compute_quote_states(
    starts_inside: bool, opens: np.ndarray, stays_open: np.ndarray
) -> np.ndarray:
    """Return whether a quoted field is open before each line and after the last one.

    Each line preserves the state, toggles it, or resets it to a fixed value. The current state is therefore the value
    of the most recent reset, XORed with the parity of the toggles since then.
    """
    parity = np.logical_xor.accumulate(np.append(False, opens & ~stays_open))
    last_reset_index = np.maximum.accumulate(
        np.append(True, opens == stays_open) * np.arange(len(parity))
    )
    return (
        np.append(starts_inside, opens)[last_reset_index]
        ^ parity[last_reset_index]
        ^ parity
    )


def _resolve_split_offsets(lines_df: DataFrame) -> DataFrame:
    """Compute each split's initial quote state (``starts_inside``), record offset within its file (``records_before``)
    and offset from local record numbers to global row numbers (``rows_before``). Like lines, splits preserve, toggle
    or reset the quote state."""
    last_lines_df = lines_df.filter("ends_split").select(
        "file", "start", *_INITIAL_QUOTE_STATES
    )
    opens, stays_open = (col(name)["ends_inside"] for name in _INITIAL_QUOTE_STATES)
    preceding_window = (
        Window.partitionBy("file")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_reset = last(
        when(opens == stays_open, opens.cast("int") + col("flips")), ignorenulls=True
    ).over(preceding_window)
    last_trace = when(col("starts_inside"), col("from_inside")).otherwise(
        col("from_outside")
    )
    splits_df = materialize(
        last_lines_df.withColumn(
            "flips", count_if(opens & ~stays_open).over(preceding_window)
        )
        .withColumn("starts_inside", (zeroifnull(last_reset) + col("flips")) % 2 == 1)
        .withColumns(
            {"records": last_trace["record"], "ends_inside": last_trace["ends_inside"]}
        )
        .withColumn(
            "records_before", zeroifnull(F.sum("records").over(preceding_window))
        )
        .withColumn(
            "rows", col("records") - expr("int(records_before = 0 AND records > 0)")
        )
    )
    if (
        unclosed := splits_df.groupBy("file")
        .agg(max_by("ends_inside", "start").alias("open"))
        .filter("open")
        .head()
    ):
        raise ValueError(f"{unclosed.file} ends inside a quoted field")
    running_totals_df = with_running_totals(splits_df, [], ["file", "start"], ["rows"])
    rows_before = (col("rows_so_far") - col("records")).alias("rows_before")
    return materialize(
        running_totals_df.select(
            "file", "start", "starts_inside", "records_before", rows_before
        )
    )
