"""Write streams to directories and tables with exactly-once results across restarts.

On restart, Spark replays the unfinished micro-batch with the same ID and rows, so every sink here is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from fareguard.operators.upsert import KeyedTable
from fareguard.sources import files, tables
from fareguard.sources.output import Output
from fareguard.workspace import cached

Selector = Callable[[DataFrame], DataFrame]

# By default Spark truncates JSON timestamps to milliseconds.
_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

# How often a stream checks whether the background query it depends on has failed.
POLL_INTERVAL_SECONDS = 5

_background_query: ContextVar[StreamingQuery | None] = ContextVar(
    "second_query", default=None
)


def run_stream(
    stream: DataFrame,
    output: Output,
    handle_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
    mode: str = "append",
) -> None:
    """Call ``handle_batch`` on each micro-batch until available data is processed, or indefinitely if ``every`` is set."""

    def handle_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            handle_batch(batch_df, batch_id)

    query = (
        _create_stream_writer(stream, output.path("checkpoint"), every)
        .outputMode(mode)
        .foreachBatch(handle_cached_batch)
        .start()
    )
    try:
        while not query.awaitTermination(POLL_INTERVAL_SECONDS):
            if (background_query := _background_query.get()) and (
                error := background_query.exception()
            ):
                raise error
    finally:
        query.stop()


@contextmanager
def followed(
    data_dir: str, table: str, output: Output, every: str | None
) -> Iterator[DataFrame]:
    """Yield a table as a streaming DataFrame, which must be run inside the ``with`` block.

    For JSON Lines, a background query appends lines that are not JSON objects to ``unreadable_lines``.
    For multiline CSV, a background query converts the files to Parquet in ``staged``.
    """
    spark = output.spark
    staging_dir = output.path("staged")
    if (csv_files_df := tables.stream_csv_files(spark, data_dir, table)) is not None:
        writer = _create_stream_writer(
            csv_files_df, output.path("staging_checkpoint"), every
        )
        with _run_background_query(
            writer.foreachBatch(
                partial(tables.stage_csv_files, table, staging_dir)
            ).start(),
            every,
        ):
            yield tables.stream_staged(spark, table, staging_dir)
    elif (
        corrupt_df := tables.stream_corrupt_records(spark, data_dir, table)
    ) is not None:
        writer = _create_stream_writer(
            corrupt_df, output.path("unreadable_checkpoint"), every
        )
        with _run_background_query(
            writer.start(output.path("unreadable_lines")), every
        ):
            yield tables.stream_table(spark, data_dir, table)
    else:
        yield tables.stream_table(spark, data_dir, table)


def append_to_folders(
    stream: DataFrame,
    output: Output,
    selectors: Mapping[str, Selector],
    every: str | None,
    preprocess: Selector | None = None,
) -> None:
    """Decode each micro-batch once, apply ``preprocess``, and append each selector's result to its directory.

    Output is Parquet unless the directory name ends in ``.json``. Each batch writes its own partition, which a replay
    overwrites.
    """

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        for name, selector in selectors.items():
            writer = (
                selector(preprocess(batch_df) if preprocess else batch_df)
                .write.format(_infer_format(name))
                .options(**_MICROSECOND_TIMESTAMP_OPTIONS)
            )
            writer.save(f"{output.path(name)}/batch_id={batch_id}", mode="overwrite")

    run_stream(stream, output, append_batch, every)


def read_appended(output: Output, name: str, schema: StructType | str) -> DataFrame:
    """Read all rows appended to an output directory so far."""
    if not files.exists(output.spark, output.path(name)):
        return output.spark.createDataFrame([], schema)
    return output.spark.read.load(output.path(name), _infer_format(name), schema).drop(
        "batch_id"
    )


def upsert_streaming_aggregate(
    aggregate_df: DataFrame,
    output: Output,
    name: str,
    key: Sequence[str],
    every: str | None,
) -> DataFrame:
    """Upsert a streaming aggregate into a table and return its contents. Each batch writes only the updated groups."""
    schema = StructType(list(aggregate_df.schema)).add("batch_id", "long")
    table = KeyedTable(output.spark, output.path(name), schema, key, ["batch_id"])

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_df.withColumn("batch_id", lit(batch_id).cast("bigint")))

    run_stream(aggregate_df, output, upsert_batch, every, "update")
    return table.read().drop("batch_id")


@contextmanager
def _run_background_query(query: StreamingQuery, every: str | None) -> Iterator[None]:
    """Keep a background query running during a ``with`` block. Without ``every``, wait for it to finish first."""
    token = _background_query.set(query)
    try:
        if not every:
            query.awaitTermination()
        yield
    finally:
        _background_query.reset(token)
        query.stop()


def _create_stream_writer(
    stream: DataFrame, checkpoint_dir: str, every: str | None
) -> DataStreamWriter:
    writer = stream.writeStream.format("parquet").option(
        "checkpointLocation", checkpoint_dir
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def _infer_format(name: str) -> str:
    return "json" if name.endswith(".json") else "parquet"
