"""Summary statistics with exact quartiles, for groups and columns of any size.

Spark's exact ``percentile`` holds all of a group's distinct values in one task's memory, so it is only used for groups
known to be small. Larger groups are reduced to value counts and ranked with a distributed running total, so no task
has to hold a whole group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    ceil,
    col,
    count,
    exists,
    floor,
    greatest,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    percentile,
    posexplode,
    signum,
    sqrt,
    try_divide,
    var_pop,
    when,
    xxhash64,
    zeroifnull,
)

from fareguard.functions.values import (
    collection_literal,
    finite,
    partition_group_key,
    sum_or_zero,
)
from fareguard.operators.columns import append_null_row
from fareguard.operators.lookup import lookup_join
from fareguard.operators.ordering import with_running_totals
from fareguard.workspace import materialize

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
STATISTICS = ["n", "mean", "std", "min_value", *QUARTILES, "max_value"]

# A KLL sketch of this size has a normalized rank error of at most 0.0004, with 99% confidence.
SKETCH_SIZE = 8_192
BRACKET_MARGIN = 0.001
MIN_BRACKETED_VALUES = 10_000

MAX_ROWS_IN_ONE_TASK = 250_000


def describe_groups(
    rows: DataFrame,
    group_cols: Sequence[str],
    extra_aggs: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute summary statistics of the ``value`` column for each group, ignoring nulls.

    Returns the count ``n``, ``mean``, sample standard deviation ``std``, ``min_value``, linearly interpolated quartiles
    and ``max_value``. ``extra_aggs`` maps output names to additional sums or counts to compute in the same pass.
    """
    # Join on a hash of the group key to support null keys. A collision only sends an extra group down the large-group path.
    keyed_df = rows.withColumn("_group", xxhash64(*group_cols))
    value = col("value")
    large_groups_df = materialize(
        keyed_df.groupBy("_group").count().filter(col("count") > MAX_ROWS_IN_ONE_TASK)
    )
    flagged_df = lookup_join(
        keyed_df,
        large_groups_df.withColumnRenamed("count", "_large"),
        ["_group"],
        "left",
    )
    small_group_stats_df = (
        flagged_df.filter("_large IS NULL")
        .repartition(*group_cols)
        .groupBy(*group_cols)
        .agg(
            *[
                zeroifnull(aggregate).alias(name)
                for name, aggregate in (extra_aggs or {}).items()
            ],
            count(value).alias("n"),
            avg(value).alias("mean"),
            _sample_stddev(
                var_pop(value) * count(value), count(value), F.min(value), F.max(value)
            ).alias("std"),
            F.min(value).alias("min_value"),
            *[
                percentile(value, list(QUARTILES.values()))[index].alias(name)
                for index, name in enumerate(QUARTILES)
            ],
            F.max(value).alias("max_value"),
        )
    )
    return (
        small_group_stats_df
        if large_groups_df.isEmpty()
        else small_group_stats_df.union(
            _describe_sliced(
                flagged_df.filter("_large > 0"), group_cols, extra_aggs or {}
            )
        )
    )


def _describe_sliced(
    rows: DataFrame, group_cols: Sequence[str], extra_aggs: Mapping[str, Column]
) -> DataFrame:
    value = col("value")
    weight = col("weight")
    n = F.sum("weight")
    counts_df = rows.groupBy(*group_cols, "value").agg(
        count("value").alias("weight"),
        *[aggregate.alias(name) for name, aggregate in extra_aggs.items()],
    )
    ranked_df = with_running_totals(
        counts_df.withColumn("mass", value * weight),
        group_cols,
        ["value"],
        ["weight", "mass"],
    )

    deviation = value - try_divide("mass_total", "weight_total")
    return ranked_df.groupBy(*group_cols).agg(
        *[sum_or_zero(name).alias(name) for name in extra_aggs],
        n.alias("n"),
        try_divide(F.sum("mass"), n).alias("mean"),
        _sample_stddev(
            F.sum(weight * deviation * deviation), n, F.min(value), F.max(value)
        ).alias("std"),
        F.min(value).alias("min_value"),
        *[
            _quantile(probability).alias(name)
            for name, probability in QUARTILES.items()
        ],
        F.max(value).alias("max_value"),
    )


def describe_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per ``column_name`` with ``row_count`` and the statistics of :func:`describe_groups`.

    NaN and infinities are treated as null. The first of two scans computes the moments and uses a sketch to estimate
    a narrow bracket around each quartile. The second only counts values outside the brackets, leaving under 1% of the
    values to be shuffled and ranked. If a quartile falls outside its bracket, that column is ranked in full.
    """
    values_df = _unpivot_by_index(rows, columns)
    value = col("value")
    probabilities = [
        probability + sign * BRACKET_MARGIN
        for probability in QUARTILES.values()
        for sign in (-1, 1)
    ]
    summary_df = _sketch_columns(values_df, probabilities)
    # Safe to collect: there is one summary row per column, regardless of table size.
    summaries = [row.asDict() for row in sorted(summary_df.collect())]
    column_stats = collection_literal(
        summaries, f"array<{summary_df.schema.simpleString()}>"
    )[col("position")]
    deviation = value - column_stats["mean"]

    def compute_quartiles(df: DataFrame, edges: Column) -> DataFrame:
        bracketed_df = df.select(
            "*",
            *[
                edges[index].alias(f"edge_{index}")
                for index in range(len(probabilities))
            ],
        )
        counts_df = bracketed_df.groupBy(
            "position", *_collapse_between_brackets(value, bracketed_df.columns[2:])
        ).agg(
            count(value).alias("weight"), F.sum(deviation * deviation).alias("squares")
        )
        ranked_df = with_running_totals(
            counts_df, ["position"], ["value", "side"], ["weight"]
        )
        return materialize(
            ranked_df.groupBy("position").agg(
                *[
                    _quantile(probability).alias(name)
                    for name, probability in QUARTILES.items()
                ],
                F.sum("squares").alias("squares"),
                bool_or((col("side") != 0) & _contains_quartile()).alias("missed"),
            )
        )

    quartiles_df = compute_quartiles(
        values_df,
        when(column_stats["n"] >= MIN_BRACKETED_VALUES, column_stats["quantiles"]),
    )
    if missed_positions := [
        position
        for (position,) in quartiles_df.filter("missed").select("position").collect()
    ]:
        recomputed_df = compute_quartiles(
            values_df.filter(col("position").isin(missed_positions)),
            lit(None).cast("array<double>"),
        )
        quartiles_df = quartiles_df.filter(
            ~col("position").isin(missed_positions)
        ).union(recomputed_df)
    return (
        quartiles_df.withColumns(
            {
                name: column_stats[name]
                for name in ("row_count", "n", "mean", "min_value", "max_value")
            }
        )
        .withColumn(
            "std",
            _sample_stddev(
                col("squares"), col("n"), col("min_value"), col("max_value")
            ),
        )
        .select(_column_name(columns), "row_count", *STATISTICS)
    )


def approximate_quartiles(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each column's finite values and estimate their quartiles in a single scan, using mergeable sketches."""
    summary_df = _sketch_columns(
        _unpivot_by_index(rows, columns), list(QUARTILES.values())
    )
    quartiles = [
        col("quantiles")[index].alias(name) for index, name in enumerate(QUARTILES)
    ]
    return summary_df.select(_column_name(columns), "n", *quartiles)


def _unpivot_by_index(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot to long format: ``position`` is the index in ``columns``, and ``value`` is null unless finite.

    An extra null row is appended so that every column gets a summary even if the input is empty.
    """
    exploded = posexplode(array(*[col(name).cast("double") for name in columns])).alias(
        "position", "value"
    )
    return (
        append_null_row(rows.select(*columns))
        .select(exploded)
        .withColumn("value", finite("value"))
    )


def _column_name(columns: Sequence[str]) -> Column:
    return collection_literal(list(columns), "array<string>")[col("position")].alias(
        "column_name"
    )


def _sketch_columns(values_df: DataFrame, probabilities: list[float]) -> DataFrame:
    """Return each unpivoted column's counts, mean, range and estimated ``quantiles`` at the given probabilities."""
    partial_groups = values_df.withColumn("tasks", partition_group_key()).groupBy(
        "position", "tasks"
    )
    sketches_df = partial_groups.agg(
        count("*").alias("row_count"),
        count("value").alias("n"),
        F.sum("value").alias("sum"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch"),
    )
    quantiles = kll_sketch_get_quantile_double(
        kll_merge_agg_double("sketch", SKETCH_SIZE), lit(probabilities)
    )
    return sketches_df.groupBy("position").agg(
        (F.sum("row_count") - 1).alias("row_count"),
        F.sum("n").alias("n"),
        try_divide(F.sum("sum"), F.sum("n")).alias("mean"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        when(F.sum("n") > 0, quantiles).alias("quantiles"),
    )


def _sample_stddev(
    sum_of_squares: Column, n: Column, min_value: Column, max_value: Column
) -> Column:
    """Compute the sample standard deviation from the sum of squared deviations; exactly 0 for constant values."""
    return when(
        n > 1,
        when(min_value == max_value, 0.0).otherwise(
            sqrt(try_divide(sum_of_squares, n - 1))
        ),
    )


def _quantile(probability: float) -> Column:
    """Return an aggregate that linearly interpolates ranked values at the 0-based rank ``(n - 1) * probability``."""
    rank = (col("weight_total") - 1) * probability
    lower = F.min(when(col("weight_so_far") > floor(rank), col("value")))
    upper = F.min(when(col("weight_so_far") > ceil(rank), col("value")))
    return lower + (upper - lower) * F.max(rank - floor(rank))


def _contains_quartile() -> Column:
    """Check whether a ranked row covers any of the values used to interpolate a quartile."""
    cumulative_count = col("weight_so_far")
    quartile_ranks = array(
        *[(col("weight_total") - 1) * probability for probability in QUARTILES.values()]
    )
    return exists(
        quartile_ranks,
        lambda rank: (rank > cumulative_count - col("weight") - 1)
        & (rank < cumulative_count),
    )


def _collapse_between_brackets(value: Column, edge_cols: list[str]) -> list[Column]:
    """Return an order-preserving ``(value, side)`` key that is the same for all values between two brackets.

    ``edge_cols`` names each bracket's lower and upper bound. Values inside a bracket, or with null bounds, are
    unchanged and have side 0.
    """
    clamped = greatest(value, edge_cols[0])
    for low, high in zip(edge_cols[::2], edge_cols[1::2]):
        clamped = when(value >= col(low), least(value, high)).otherwise(clamped)
    return [
        when(value.isNotNull(), clamped).alias("value"),
        signum(value - clamped).alias("side"),
    ]
