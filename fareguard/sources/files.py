"""I/O utilities for CSV, JSON Lines and text files on any Hadoop-compatible file system."""

from __future__ import annotations

import re
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, struct, xxhash64

ORIGIN_COLUMN = "_origin"

# Session config that declares whether CSV values may contain line breaks. If unset, batch jobs auto-detect it.
CSV_MULTILINE_CONF = "spark.fareguard.csv.multiLine"

# Spark's built-in reader cannot split multiline CSV, so each file is kept small enough for a single task.
CSV_ROWS_PER_FILE = 1_000_000

# Escape quotes by doubling them, with no other escapes. Spark's defaults would drop backslashes and NUL characters.
CSV_QUOTE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or folder exists at the path."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Check whether the path is a file rather than a folder."""
    fs, hadoop_path = _locate(spark, path)
    return fs.isFile(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or the total size of all files in a folder."""
    fs, hadoop_path = _locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when a file is added, removed, resized or modified. Reads only metadata."""
    files_df = spark.read.format("binaryFile").load(path)
    summary = files_df.agg(
        count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()
    return "{}-{}".format(*summary)


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Check whether a Spark write to the folder completed, based on its ``_SUCCESS`` marker."""
    return exists(spark, f"{folder}/_SUCCESS")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _locate(spark, path)
    fs.create(hadoop_path).close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file."""
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the contents of a small file."""
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so it resolves identically on every node."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob characters so Spark's readers treat the path literally."""
    return re.sub(r"[\\*?{}[\]]", r"\\\g<0>", path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder. The destination must not already exist."""
    fs, hadoop_path = _locate(spark, path)
    if not fs.rename(hadoop_path, _locate(spark, new_path)[1]):
        raise OSError(f"Could not rename {path} to {new_path}")


def delete(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder created by this run."""
    fs, hadoop_path = _locate(spark, folder)
    fs.delete(hadoop_path, True)


def write_csv(rows: DataFrame, folder: str) -> None:
    """Overwrite the folder with CSV files that have a header. Strings are preserved exactly; nulls become empty fields."""
    rows.write.options(maxRecordsPerFile=CSV_ROWS_PER_FILE, **CSV_QUOTE_OPTIONS).csv(
        folder,
        mode="overwrite",
        header=True,
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: str | None = None,
    **options: str | bool,
) -> DataFrame:
    """Read CSV files with a header and quotes escaped by doubling. Empty fields become null.

    Without a schema, all columns are strings unless ``inferSchema=True`` is passed.
    """
    return spark.read.options(**{"header": True, **CSV_QUOTE_OPTIONS, **options}).csv(
        path, schema=schema
    )


def read_written_csv(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read :func:`write_csv` output losslessly, failing fast if a header or value does not match the schema."""
    return read_csv(
        spark,
        folder,
        schema,
        multiLine=True,
        lineSep="\n",
        enforceSchema=False,
        mode="FAILFAST",
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into a ``raw_line`` column and apply :func:`with_source_metadata`."""
    return with_source_metadata(spark.read.text(path)).withColumnRenamed(
        "value", "raw_line"
    )


def with_source_metadata(scan_df: DataFrame) -> DataFrame:
    """Add ``ORIGIN_COLUMN`` to a file scan, holding each row's source file path and split start offset."""
    return scan_df.select(
        "*",
        struct("_metadata.file_path", "_metadata.file_block_start").alias(
            ORIGIN_COLUMN
        ),
    )
