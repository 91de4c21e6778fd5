"""Test helpers for building small input tables and comparing results."""

import io
import math
import os
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from fareguard.sources.schemas import TABLE_SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
DUCKDB_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def add_rows(data_dir, table, rows, days_old=0):
    """Append rows to a table as one Parquet file. Rows are tuples or dicts; missing dict keys become nulls."""
    fields = TABLE_SCHEMAS[table]
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in fields.items()])
    records = [
        row if isinstance(row, dict) else dict(zip(fields, row, strict=True))
        for row in rows
    ]
    path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(pa.Table.from_pylist(records, schema), path)
    os.utime(path, (path.stat().st_mtime - days_old * 86_400,) * 2)
    return str(data_dir)


def read_table_rows(data_dir, table):
    """Read all rows of a table as dicts."""
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def run_sql(data_dir, sql):
    """Run a DuckDB query over the tables in ``data_dir`` and return its (column, type) pairs and rows."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{source}')")
    schema_rows = connection.sql(f"DESCRIBE {sql}").fetchall()
    columns = [
        (name, DUCKDB_TYPES.get(dtype, dtype.lower()))
        for name, dtype, *_ in schema_rows
    ]
    return columns, connection.sql(sql).fetchall()


def assert_matches_sql(df, data_dir, sql):
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query result."""
    columns, rows = run_sql(data_dir, sql)
    assert df.dtypes == columns, f"{df.dtypes} != {columns}"
    assert_same_rows(df.collect(), rows)


def assert_same_rows(actual, expected):
    """Assert that the rows match, ignoring order and comparing floats with a tolerance of 1e-9."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"


def pairwise_auc(scores_and_labels):
    """Compute the ROC AUC of (score, label) pairs by comparing every positive with every negative."""
    scores_and_labels = list(scores_and_labels)
    margins = np.subtract.outer(
        *(
            [score for score, label in scores_and_labels if label == target_label]
            for target_label in (1, 0)
        )
    )
    return (np.sign(margins).mean() + 1) / 2


def average_precision(scores_and_labels):
    """Compute the average precision of (score, label) pairs, using each positive's score as a threshold."""
    scores, labels = np.array(list(scores_and_labels)).T
    return np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])


def get_physical_plan(df, mode="simple"):
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


@contextmanager
def setting(spark, name, value):
    """Set a Spark session config inside a ``with`` block and unset it on exit."""
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


def _sort_key(row):
    return [
        f"{value + 0.0:.5e}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
