"""Manage the output folder for a job's tables, reports and models."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fareguard.workspace import run_concurrently, new_temp_path


class Output:
    """A job's output folder. Each result is written to its own named subfolder, which is overwritten on rerun."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark, self.is_named = spark, bool(folder)
        self.folder = str(folder).rstrip("/") if folder else new_temp_path(spark)
        if not folder:
            logging.getLogger(__name__).info(
                "No output folder was given; writing to %s", self.folder
            )

    def path(self, name: str) -> str:
        """Return the output path for the named result."""
        return f"{self.folder}/{name}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and read it back to avoid recomputation."""
        df.write.parquet(self.path(name), mode="overwrite")
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write multiple independent tables concurrently."""
        written_dfs = run_concurrently(
            self.spark, [partial(self.write, name, df) for name, df in tables.items()]
        )
        return dict(zip(tables, written_dfs))
