"""A merge-on-read table with one row per key, whose upsert cost scales with the batch size rather than the table size.

Each batch of changes is written as a separate Parquet *segment*, and a numbered commit file then lists the active
segments. Readers merge these by key. Files are immutable, so an interrupted write loses no data and readers always see
a complete commit. When there are too many segments, the newest are compacted. Compaction is size-tiered: a large older
segment is included only once the newer ones add up to its size.

A run deletes the compacted segments that it wrote itself, one compaction later, so that readers of recent commits can
finish. This keeps a streaming table's storage proportional to its row count. Segments from earlier runs are not cleaned
up; any that the latest commit does not reference are safe to delete.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col
from pyspark.sql.types import StructType

from fareguard.operators.lookup import can_broadcast
from fareguard.operators.ordering import latest_per_key
from fareguard.sources import files

MAX_SEGMENTS = 8
MAX_PRUNING_VALUES = 1_000


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer table with a non-null primary ``key``.

    With a ``version``, changes overwrite existing rows as in :func:`latest_per_key`, so upserts are idempotent.
    Without one, changes are added to the stored numeric values.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    key: Sequence[str]
    version: Sequence[str] = ()
    lasting: Sequence[str] = ()
    _written: dict[str, str] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )
    _superseded: list[str] = field(
        default_factory=list, init=False, repr=False, compare=False
    )

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> KeyedTable:
        """Open the existing table in ``folder``."""
        commit = _read_latest_commit(spark, folder)
        if not commit["segments"]:
            raise FileNotFoundError(f"{folder} holds no table")
        schema = StructType.fromJson(commit["schema"])
        return cls(
            spark, folder, schema, commit["key"], commit["version"], commit["lasting"]
        )

    def exists(self) -> bool:
        """Return whether the table's first write has been committed."""
        return bool(_read_latest_commit(self.spark, self.folder)["segments"])

    def read(self) -> DataFrame:
        """Read the current snapshot, which is empty if nothing has been written yet."""
        return self._merged(_read_latest_commit(self.spark, self.folder)["segments"])

    def versions_of(self, rows: DataFrame) -> DataFrame:
        """Return all stored versions of the keys in ``rows``. The first key column must be an integer.

        Segments are sorted by key, so predicate pushdown on that column skips data without matching values.
        """
        stored_df = self._scan(_read_latest_commit(self.spark, self.folder)["segments"])
        keys_df = rows.select(*self.key)
        pruning_values = [
            value
            for (value,) in keys_df.select(self.key[0])
            .distinct()
            .take(MAX_PRUNING_VALUES + 1)
        ]
        if len(pruning_values) <= MAX_PRUNING_VALUES:
            stored_df = stored_df.filter(col(self.key[0]).isin(pruning_values))
        return stored_df.join(
            broadcast(keys_df) if can_broadcast(keys_df) else keys_df.distinct(),
            list(self.key),
            "semi",
        )

    def upsert(self, changes_df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert ``changes_df``, skipping a replayed micro-batch whose ``batch_id`` matches the latest commit."""
        commit = _read_latest_commit(self.spark, self.folder)
        if batch_id is not None and batch_id == commit["batch_id"]:
            return
        segments, to_compact = [
            *commit["segments"],
            self._write(self.merge(changes_df)),
        ], []
        if len(segments) > MAX_SEGMENTS:
            to_compact = [segments.pop(), segments.pop()]
            while segments and segments[-1]["bytes"] <= sum(
                segment["bytes"] for segment in to_compact
            ):
                to_compact.append(segments.pop())
            segments.append(self._write(self.merge(self._scan(to_compact))))

        table_metadata = {
            name: list(getattr(self, name)) for name in ("key", "version", "lasting")
        }
        commit = {
            "number": commit["number"] + 1,
            "batch_id": batch_id,
            "segments": segments,
            **table_metadata,
        }
        temp_path = f"{self.folder}/commits/_draft-{uuid.uuid4().hex}"
        files.write_bytes(
            self.spark,
            temp_path,
            json.dumps({**commit, "schema": self.schema.jsonValue()}).encode(),
        )
        files.rename(
            self.spark, temp_path, f"{self.folder}/commits/{commit['number']}.json"
        )
        if to_compact:
            self._retire(to_compact)

    def merge(self, versions_df: DataFrame) -> DataFrame:
        """Reduce to one row per key by keeping the latest version, or by summing if the table is unversioned."""
        if self.version:
            return latest_per_key(
                versions_df, self.key, self.version, self.lasting
            ).select(*self.schema.names)
        value_fields = [column for column in self.schema if column.name not in self.key]
        sum_exprs = [
            F.sum(column.name).cast(column.dataType).alias(column.name)
            for column in value_fields
        ]
        return versions_df.groupBy(*self.key).agg(*sum_exprs).select(*self.schema.names)

    def _merged(self, segments: list[dict]) -> DataFrame:
        base_df = self._scan(segments[:1])
        delta_df = self._scan(segments[1:])
        if len(segments) <= 1:
            return base_df
        changed_keys_df = delta_df.select(*self.key)
        if not can_broadcast(changed_keys_df):
            return self.merge(base_df.union(delta_df))
        # Broadcast the changed keys so that the unchanged rows, usually the majority, avoid a shuffle.
        changed_df, unchanged_df = (
            base_df.join(broadcast(changed_keys_df), list(self.key), how)
            for how in ("semi", "anti")
        )
        return self.merge(delta_df.unionByName(changed_df)).unionByName(unchanged_df)

    def _scan(self, segments: list[dict]) -> DataFrame:
        paths = [f"{self.folder}/{segment['name']}" for segment in segments]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _write(self, rows: DataFrame) -> dict:
        name = f"segments/{uuid.uuid4().hex}"
        path = self._written[name] = f"{self.folder}/{name}"
        rows.orderBy(*self.key).write.parquet(path)
        return {"name": name, "bytes": files.get_size_bytes(self.spark, path)}

    def _retire(self, compacted_segments: list[dict]) -> None:
        """Delete this run's segments superseded by the previous compaction, and queue those just compacted."""
        while self._superseded:
            files.delete(self.spark, self._superseded.pop())
        self._superseded.extend(
            self._written.pop(segment["name"])
            for segment in compacted_segments
            if segment["name"] in self._written
        )


def _read_latest_commit(spark: SparkSession, folder: str) -> dict:
    """Read the latest commit. Commits are numbered consecutively from 1, so binary search avoids a directory listing."""
    latest_number, step = 0, 1
    while files.exists(spark, f"{folder}/commits/{step}.json"):
        latest_number, step = step, 2 * step
    while step := step // 2:
        latest_number += step * files.exists(
            spark, f"{folder}/commits/{latest_number + step}.json"
        )
    if not latest_number:
        return {"number": 0, "batch_id": None, "segments": []}
    return json.loads(files.read_bytes(spark, f"{folder}/commits/{latest_number}.json"))
