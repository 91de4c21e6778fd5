"""Locate an input table and read it with its declared schema, in batch or streaming mode.

``data_dir`` is a directory that contains each table as a file or directory named ``<table>.parquet``, ``<table>.csv``,
``<table>.jsonl`` or ``<table>.txt``. For a job that reads a single table, it may also be the path of that table.
"""

from __future__ import annotations

import logging
import posixpath
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql.functions import (
    array_position,
    bool_or,
    col,
    get,
    lit,
    lower,
    map_values,
    replace,
    row_number,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from fareguard.functions.values import with_pushdown_barrier
from fareguard.operators.ordering import with_file_order_row_number
from fareguard.sources import files, json_objects
from fareguard.sources.csv_tables import (
    ROW_NUMBER_COLUMN,
    cast_text,
    deduplicate_column_names,
    read_csv_as_text,
    read_csv_table,
)
from fareguard.sources.files import CSV_QUOTE_OPTIONS
from fareguard.sources.schemas import (
    COLUMN_ALIASES,
    RAW_LINE_FIELDS,
    TABLE_SCHEMAS,
    Fields,
    to_ddl,
    spelling,
)
from fareguard.workspace import materialize, new_temp_path

EXTENSIONS = (".parquet", ".csv", ".jsonl", ".txt")

# Session config for the directory where batch jobs quarantine JSON Lines records that are not JSON objects.
QUARANTINE_DIR_CONF = "spark.fareguard.quarantineDir"

# Cap the files per micro-batch so that a failure while processing a backlog loses little work.
MAX_BATCH_FILES = 10_000

# By default Spark silently skips files over a week older than the newest one, such as a backfill that was moved in.
MAX_FILE_AGE = "365000d"


def locate_table(spark: SparkSession, data_dir: str, table: str) -> str:
    """Return the path of a table's file or directory."""
    data_dir = str(data_dir).rstrip("/")
    for extension in EXTENSIONS:
        if files.exists(spark, f"{data_dir}/{table}{extension}"):
            return f"{data_dir}/{table}{extension}"
    if data_dir.endswith(EXTENSIONS):
        return data_dir
    raise FileNotFoundError(
        f"{data_dir} holds no table {table} ending in one of {', '.join(EXTENSIONS)}"
    )


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema, raising a clear error if a column is missing.

    If the files lack the ID column (the first one), rows are numbered from 0, ordered by file name and position.
    """
    path = locate_table(spark, data_dir, table)
    fields = TABLE_SCHEMAS[table]
    if path.endswith(".parquet"):
        df = spark.read.parquet(path)
        return (
            df
            if df.dtypes == list(fields.items())
            else conform_to_schema(files.with_source_metadata(df), fields)
        )
    if fields == RAW_LINE_FIELDS:
        return conform_to_schema(files.read_lines(spark, path), fields)
    if path.endswith(".csv"):
        return conform_to_schema(read_csv_as_text(spark, path), fields)
    return conform_to_schema(_read_json_table(spark, path, table), fields)


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, table: str, key: str | None = None
) -> DataFrame:
    """Read a table without a declared schema. CSV and JSON types are inferred from all values.

    Unless the table has a ``key`` column, rows are numbered from 1, ordered by file name and position. The row number
    column is named ``key``, or ``row_no`` if no key is given.
    """
    path = locate_table(spark, data_dir, table)
    numbered_df = None
    if path.endswith(".csv"):
        numbered_df, malformed_df = read_csv_table(spark, path)
        _quarantine_lines(malformed_df, path, table, "have more fields than the header")
        source_df = numbered_df.drop(ROW_NUMBER_COLUMN)
    else:
        source_df = (
            spark.read.parquet(path)
            if path.endswith(".parquet")
            else spark.read.json(path, mode="FAILFAST")
        )
    if key and spelling(key) in map(spelling, source_df.columns):
        return source_df
    if numbered_df is None:
        with_metadata_df = files.with_source_metadata(source_df).toDF(
            *deduplicate_column_names(source_df.columns), files.ORIGIN_COLUMN
        )
        numbered_df = with_file_order_row_number(
            with_metadata_df, files.ORIGIN_COLUMN, ROW_NUMBER_COLUMN
        ).withColumn(ROW_NUMBER_COLUMN, col(ROW_NUMBER_COLUMN) + 1)
    return numbered_df.withColumnRenamed(ROW_NUMBER_COLUMN, key or ROW_NUMBER_COLUMN)


def read_for_training(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table for repeated scans. CSV and JSON are parsed once and checkpointed; Parquet is read directly."""
    df = read_table(spark, data_dir, table)
    is_parsed = (
        locate_table(spark, data_dir, table).endswith(".parquet") or not df.inputFiles()
    )
    return df if is_parsed else materialize(df)


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Stream a table's files as they arrive, regardless of their modification times.

    CSV input must have its columns in the declared order and no multiline values; otherwise, see
    :func:`stream_csv_files`.

    Streams cannot number their rows, so the ``line_id`` of a plain text line is a hash of its file path and text.
    :func:`separate_equal_lines` assigns distinct IDs to duplicate lines in each micro-batch.
    """
    (reader, source, path), fields = (
        _resolve_stream_source(spark, data_dir, table),
        TABLE_SCHEMAS[table],
    )
    if path.endswith(".parquet"):
        return reader.schema(to_ddl(fields)).parquet(source)
    if fields == RAW_LINE_FIELDS:
        return (
            reader.text(source)
            .select(xxhash64("_metadata.file_path", "value"), "value")
            .toDF(*RAW_LINE_FIELDS)
        )
    if path.endswith(".csv"):
        return reader.options(**CSV_QUOTE_OPTIONS).csv(
            source, to_ddl(fields), header=True, enforceSchema=False
        )
    parsed_df = _decode_json(reader.text(source).toDF("raw_line")).filter(
        "members IS NOT NULL"
    )
    return conform_to_schema(
        parsed_df.select(*[_json_field_value(name).alias(name) for name in fields]),
        fields,
    )


def stream_csv_files(
    spark: SparkSession, data_dir: str, table: str
) -> DataFrame | None:
    """Stream the ``path`` of each new file in a multiline CSV table; return ``None`` for any other table.

    A streaming source would read each such file in a single task. Instead, pass each micro-batch to
    :func:`stage_csv_files`, which reads it in parallel, and consume :func:`stream_staged`.
    """
    reader, source, path = _resolve_stream_source(spark, data_dir, table)
    is_multiline = spark.conf.get(files.CSV_MULTILINE_CONF, "true").lower() == "true"
    if (
        not (path.endswith(".csv") and is_multiline)
        or TABLE_SCHEMAS[table] == RAW_LINE_FIELDS
    ):
        return None
    files_df = reader.load(
        source,
        "binaryFile",
        "path string, modificationTime timestamp, length long, content binary",
    )
    return files_df.select("path")


def stage_csv_files(table: str, folder: str, batch: DataFrame, batch_id: int) -> None:
    """Convert a batch of CSV files to Parquet in ``folder``. Output is committed by rename, so replays are idempotent."""
    spark = batch.sparkSession
    paths = [files.escape_glob(path) for (path,) in batch.collect()]
    if paths and not files.exists(spark, f"{folder}/batch-{batch_id}"):
        df = read_csv_as_text(spark, paths).drop(files.ORIGIN_COLUMN, ROW_NUMBER_COLUMN)
        temp_path = f"{folder}/_{uuid.uuid4().hex}"
        conform_to_schema(df, TABLE_SCHEMAS[table]).write.parquet(temp_path)
        files.rename(spark, temp_path, f"{folder}/batch-{batch_id}")


def stream_staged(spark: SparkSession, table: str, folder: str) -> DataFrame:
    """Stream the Parquet files written by :func:`stage_csv_files`."""
    return (
        _create_stream_reader(spark)
        .schema(to_ddl(TABLE_SCHEMAS[table]))
        .parquet(f"{files.escape_glob(folder)}/batch-*")
    )


def separate_equal_lines(batch: DataFrame) -> DataFrame:
    """Assign distinct IDs to duplicate text lines. Relies on each file arriving in a single micro-batch."""
    occurrence = row_number().over(Window.partitionBy("line_id").orderBy("line_id"))
    return batch.withColumn(
        "line_id",
        when(occurrence == 1, col("line_id")).otherwise(
            xxhash64("line_id", occurrence)
        ),
    )


def stream_corrupt_records(
    spark: SparkSession, data_dir: str, table: str
) -> DataFrame | None:
    """Stream the corrupt JSON Lines records that :func:`stream_table` drops; return ``None`` for any other table."""
    reader, source, path = _resolve_stream_source(spark, data_dir, table)
    if path.endswith((".parquet", ".csv")) or TABLE_SCHEMAS[table] == RAW_LINE_FIELDS:
        return None
    return _select_corrupt_records(
        _decode_json(
            files.with_source_metadata(reader.text(source)).withColumnRenamed(
                "value", "raw_line"
            )
        )
    )


def conform_to_schema(rows: DataFrame, fields: Fields) -> DataFrame:
    """Rename, reorder and cast the columns of ``rows`` to match the declared schema.

    Name matching ignores case and underscores, so ``cardCVV`` matches ``card_cvv``. Values that cannot be cast
    become null.
    """
    source_columns = {spelling(name): (name, dtype) for name, dtype in rows.dtypes}
    column_mapping = {
        name: next(
            (
                source_columns[candidate]
                for candidate in _get_normalized_names(name)
                if candidate in source_columns
            ),
            None,
        )
        for name in fields
    }
    id_column, *data_columns = fields
    can_generate_id = bool({files.ORIGIN_COLUMN, ROW_NUMBER_COLUMN} & set(rows.columns))
    missing_columns = [
        name
        for name in (data_columns if can_generate_id else fields)
        if not column_mapping[name]
    ]
    if missing_columns:
        raise ValueError(f"The table lacks these columns: {', '.join(missing_columns)}")
    typed_columns = [
        _cast_column(rows[source[0]], source[1], fields[name]).alias(name)
        for name, source in column_mapping.items()
        if source
    ]
    if column_mapping[id_column]:
        return rows.select(typed_columns)
    if files.ORIGIN_COLUMN not in rows.columns:
        return rows.select(
            (col(ROW_NUMBER_COLUMN) - 1).alias(id_column), *typed_columns
        )
    return with_file_order_row_number(
        rows.select(*typed_columns, files.ORIGIN_COLUMN), files.ORIGIN_COLUMN, id_column
    ).select(*fields)


def _resolve_stream_source(
    spark: SparkSession, data_dir: str, table: str
) -> tuple[DataStreamReader, str, str]:
    """Return a stream reader, the directory or glob to load, and the table's path."""
    reader = _create_stream_reader(spark)
    path = locate_table(spark, data_dir, table)
    # The file source requires a directory or a glob, so wrap a single file's name in a glob.
    folder, name = posixpath.split(path)
    return (
        reader,
        posixpath.join(folder, f"{{{name}}}") if files.is_file(spark, path) else path,
        path,
    )


def _create_stream_reader(spark: SparkSession) -> DataStreamReader:
    return spark.readStream.options(
        maxFilesPerTrigger=MAX_BATCH_FILES, maxFileAge=MAX_FILE_AGE
    )


def _read_json_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read the declared fields present in the data as strings. One pass detects them and quarantines corrupt records."""
    parsed_df = _decode_json(files.read_lines(spark, path))
    observation = Observation()
    presence_metrics = [
        bool_or(_json_field_position(name) > 0).alias(name)
        for name in TABLE_SCHEMAS[table]
    ]
    _quarantine_lines(
        _select_corrupt_records(parsed_df.observe(observation, *presence_metrics)),
        path,
        table,
        "are no JSON object",
    )
    value_columns = [
        _json_field_value(name).alias(name)
        for name in TABLE_SCHEMAS[table]
        if observation.get[name] is not False
    ]
    return parsed_df.filter("members IS NOT NULL").select(
        *value_columns, files.ORIGIN_COLUMN
    )


def _quarantine_lines(
    malformed_df: DataFrame, path: str, table: str, reason: str
) -> None:
    """Write malformed lines to the quarantine directory and log a warning if there are any."""
    spark = malformed_df.sparkSession
    quarantine_path = (
        f"{spark.conf.get(QUARANTINE_DIR_CONF, None) or new_temp_path(spark)}/{table}"
    )
    malformed_df.write.parquet(quarantine_path, mode="overwrite")
    if count := spark.read.parquet(quarantine_path).count():
        logging.getLogger(__name__).warning(
            "%d lines of %s %s; see %s", count, path, reason, quarantine_path
        )


def _decode_json(lines_df: DataFrame) -> DataFrame:
    normalized_keys = transform(
        json_objects.member_entries()["key"], lambda key: lower(replace(key, lit("_")))
    )
    return json_objects.with_members(lines_df, "raw_line").withColumn(
        "spellings", with_pushdown_barrier(normalized_keys)
    )


def _select_corrupt_records(parsed_df: DataFrame) -> DataFrame:
    corrupt_df = parsed_df.filter(
        col("members").isNull() & col("raw_line").rlike(r"\S")
    )
    return corrupt_df.select(
        col(files.ORIGIN_COLUMN)["file_path"].alias("file"), "raw_line"
    )


def _json_field_position(name: str) -> Column:
    """Return the field's 1-based position among the JSON object's members, or 0 if it is missing."""
    position, *alias_positions = [
        array_position("spellings", candidate).cast("int")
        for candidate in _get_normalized_names(name)
    ]
    return (
        when(position == 0, alias_positions[0]).otherwise(position)
        if alias_positions
        else position
    )


def _json_field_value(name: str) -> Column:
    return json_objects.unquote(
        get(map_values("members"), _json_field_position(name) - 1)
    )


def _get_normalized_names(name: str) -> list[str]:
    return [
        spelling(candidate)
        for candidate in (name, COLUMN_ALIASES.get(name))
        if candidate
    ]


def _cast_column(column: Column, source_type: str, target_type: str) -> Column:
    return (
        cast_text(column, target_type)
        if source_type == "string"
        else column.try_cast(target_type)
    )
