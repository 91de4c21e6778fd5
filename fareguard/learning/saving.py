"""Persistence for Python pipeline stages in MLlib's native format."""

from __future__ import annotations

from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame


class ParamsPersistenceMixin(DefaultParamsReadable, DefaultParamsWritable):
    """Adds save and load support to a stage with JSON-serializable params, standalone or in a pipeline."""


class TablePersistenceMixin(ParamsPersistenceMixin):
    """Also persists a stage's fitted ``table``, which can be of any size, as Parquet alongside its params."""

    table: DataFrame | None = None

    def write(self) -> DefaultParamsWriter:
        return _TableWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _TableReader(cls)


class _TableWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.table.write.parquet(f"{path}/vocabulary")


class _TableReader(DefaultParamsReader):
    def load(self, path: str) -> TablePersistenceMixin:
        stage = super().load(path)
        stage.table = self.sparkSession.read.parquet(f"{path}/vocabulary")
        return stage
