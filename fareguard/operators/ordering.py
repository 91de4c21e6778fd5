"""Skew-tolerant running totals, row numbers and top-N selection that never sort a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from fareguard.functions.values import collection_literal
from fareguard.operators.lookup import lookup_join
from fareguard.workspace import materialize

# Spark pushes rank filters up to this limit below the shuffle.
MAX_RANK_PUSHDOWN_LIMIT = 1_000


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add each group's inclusive running total as ``<column>_so_far`` and its overall total as ``<column>_total``.

    A window over ``group_cols`` would send a whole group to one task. Instead, the rows are range-partitioned so
    that a large group spans many partitions. Each partition is summed independently and offset by the group's sum
    over the preceding partitions. ``order_by`` must be unique within a group, so aggregate ties first.
    """
    # Range boundaries are sampled, so materialize to keep the partitions stable across both reads.
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )

    group_window = Window.partitionBy(*group_cols).orderBy("_slice")
    preceding_partitions = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_partitions = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        partitioned_df.groupBy(*group_cols, "_slice")
        .agg(*[F.sum(name).alias(name) for name in value_cols])
        .select(
            *group_cols,
            "_slice",
            struct(
                *[
                    F.sum(name).over(preceding_partitions).alias(name)
                    for name in value_cols
                ]
            ).alias("_before"),
            struct(
                *[F.sum(name).over(all_partitions).alias(name) for name in value_cols]
            ).alias("_total"),
        )
    )

    # Union the offsets in as one extra row per group and partition, which avoids a join and handles null keys.
    running_frame, full_frame = _get_window_frames(
        Window.partitionBy(*group_cols, "_slice").orderBy(*order_by)
    )
    total_exprs = {}
    for name in value_cols:
        offset = F.max(f"_before.{name}").over(full_frame)
        total_exprs[f"{name}_so_far"] = zeroifnull(offset) + zeroifnull(
            F.sum(name).over(running_frame)
        )
        total_exprs[f"{name}_total"] = zeroifnull(
            F.max(f"_total.{name}").over(full_frame)
        )
    return (
        partitioned_df.unionByName(offsets_df, allowMissingColumns=True)
        .withColumns(total_exprs)
        .filter(col("_total").isNull())
        .drop("_slice", "_before", "_total")
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive global row numbers in the given order, using a single distributed sort."""
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {"_slice": spark_partition_id(), output_col: monotonically_increasing_id()}
        )
    )
    # The ids are consecutive within a partition, so one offset per partition makes them globally consecutive.
    partition_stats = (
        sorted_df.groupBy("_slice").agg(F.min(output_col), count("*")).collect()
    )
    offsets = [0] * (
        1 + max((partition_id for partition_id, _, _ in partition_stats), default=0)
    )
    for partition_id, first_id, row_count in sorted(partition_stats):
        offsets[partition_id] = start - first_id
        start += row_count
    return sorted_df.withColumn(
        output_col,
        col(output_col) + collection_literal(offsets, "array<bigint>")[col("_slice")],
    ).drop("_slice")


def with_file_order_row_number(
    df: DataFrame, origin_col: str, output_col: str
) -> DataFrame:
    """Add 0-based row numbers to a file scan, by file and position in the file, regardless of input splits.

    ``origin_col`` identifies each row's file and split. The rows are materialized once and are not sorted.
    """
    indexed_df = materialize(df.withColumn(output_col, monotonically_increasing_id()))
    splits_df = indexed_df.groupBy(origin_col).agg(
        F.min(output_col).alias("_first"), count("*").alias("_size")
    )
    offset = col("_size_so_far") - col("_size") - col("_first")
    split_key = to_json(origin_col).alias("_split")
    offsets_df = with_running_totals(splits_df, [], [origin_col], ["_size"]).select(
        split_key, offset.alias("_shift")
    )
    joined_df = lookup_join(
        indexed_df.select("*", split_key),
        materialize(offsets_df),
        ["_split"],
        spread_by=[output_col],
    )
    return joined_df.withColumn(output_col, col(output_col) + col("_shift")).drop(
        origin_col, "_split", "_shift"
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based rank in ``place``.

    Each task sends only its local top rows to the final shuffle. Spark's rank pushdown handles this for small ``n``;
    larger values use a salted first stage.
    """

    def select_top_n(
        candidates_df: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by))
        return candidates_df.withColumn("place", rank).filter(col("place") <= n)

    if n > MAX_RANK_PUSHDOWN_LIMIT:
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        df = select_top_n(
            df, *group_cols, pmod(xxhash64(*df.columns), lit(num_partitions))
        )
    return select_top_n(df, *group_cols)


def latest_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    version_cols: Sequence[str],
    lasting: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``version_cols``. Nulls sort lowest.

    Columns in ``lasting`` take their maximum across all versions instead, so a later null does not overwrite them.
    Partial aggregation reduces even a hot key to one row per task before the shuffle.
    """
    overwrite_cols = [
        name for name in df.columns if name not in key_cols and name not in lasting
    ]
    latest = max_by(struct(*overwrite_cols), struct(*version_cols)).alias("_latest")
    merged_df = df.groupBy(*key_cols).agg(
        latest, *[F.max(name).alias(name) for name in lasting]
    )
    return merged_df.select(*key_cols, *lasting, "_latest.*").select(*df.columns)


def _get_window_frames(window: WindowSpec) -> tuple[WindowSpec, WindowSpec]:
    """Return the running frame (up to the current row) and the unbounded frame for a window."""
    return (
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing),
    )
