"""Gap filling and week-ahead forecasting for daily time series.

All functions take one row per series and day, so window size is bounded by the date range, not the raw row count.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    explode,
    expm1,
    greatest,
    lag,
    last,
    least,
    lit,
    log1p,
    sequence,
    struct,
    transform,
    try_divide,
    weekday,
    when,
    zeroifnull,
    zip_with,
)

WEEK = 7

# The level is an exponentially weighted mean with this half-life. Days outside the lookback window are ignored.
HALF_LIFE_DAYS = 4.0
LOOKBACK_DAYS = 28

# Weekday effects are shrunk towards 0 by a prior equivalent to this many weeks of observations.
SEASONAL_PRIOR_WEEKS = 3


def fill_calendar(
    daily_df: DataFrame, group_cols: Sequence[str], date_col: str, days_after: int = 0
) -> DataFrame:
    """Add null rows for each series' missing dates, from its first date to ``days_after`` days past its last."""
    date_ranges_df = daily_df.groupBy(*group_cols).agg(
        sequence(F.min(date_col), date_add(F.max(date_col), days_after)).alias(date_col)
    )
    return date_ranges_df.withColumn(date_col, explode(date_col)).join(
        daily_df, [*group_cols, date_col], "left"
    )


def with_forecast(
    series_df: DataFrame,
    group_cols: Sequence[str],
    date_col: str,
    value_col: str,
    half_life: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Add ``forecast_<value_col>`` to daily series with non-negative values and no missing dates.

    The log value is modelled as a slowly varying level plus a weekday effect. Both are re-estimated each day using
    only data up to that day, and their sum is the forecast for one week later, so historical forecasts have no
    look-ahead bias. The forecast is null only until the series has a value at least one week earlier.
    """
    series_window = Window.partitionBy(*group_cols).orderBy(date_col)
    weekday_window = Window.partitionBy(*group_cols, weekday(date_col)).orderBy(
        date_col
    )
    log_value = log1p(value_col)
    weekday_effect = zeroifnull(F.sum("_excess").over(weekday_window)) / (
        count("_excess").over(weekday_window) + SEASONAL_PRIOR_WEEKS
    )

    deseasonalized = when(
        log_value.isNotNull(),
        struct(col(date_col).alias("day"), (log_value - col("_effect")).alias("level")),
    )
    weights = transform(
        "_recent",
        lambda observation: F.pow(
            0.5, datediff(date_col, observation["day"]) / half_life
        ),
    )
    weighted_levels = zip_with(
        weights, "_recent.level", lambda weight, level: weight * level
    )
    level = try_divide(
        *[
            aggregate(terms, lit(0.0), lambda acc, x: acc + x)
            for terms in (weighted_levels, weights)
        ]
    )

    log_forecast = last("_level", ignorenulls=True).over(series_window) + col("_effect")
    clipped_log_forecast = least(
        greatest("_expected", lit(0.0)), lit(math.floor(math.log(sys.float_info.max)))
    )
    return (
        series_df.withColumn(
            "_excess",
            log_value - avg(log_value).over(series_window.rowsBetween(1 - WEEK, 0)),
        )
        .withColumn("_effect", weekday_effect)
        .withColumn(
            "_recent",
            collect_list(deseasonalized).over(
                series_window.rowsBetween(1 - LOOKBACK_DAYS, 0)
            ),
        )
        .withColumn("_level", level)
        .withColumn("_expected", lag(log_forecast, WEEK).over(series_window))
        .select(
            *series_df.columns,
            when(col("_expected").isNotNull(), expm1(clipped_log_forecast)).alias(
                f"forecast_{value_col}"
            ),
        )
    )


def compute_forecast_errors(
    series_df: DataFrame, group_cols: Sequence[str], date_col: str, value_col: str
) -> DataFrame:
    """Compute each series' MAE for the forecast and for a weekly seasonal naive baseline, over the same days."""
    baseline_error = F.abs(
        col(value_col)
        - lag(value_col, WEEK).over(Window.partitionBy(*group_cols).orderBy(date_col))
    )
    forecast_error = when(
        col("_repeated").isNotNull(),
        F.abs(col(value_col) - col(f"forecast_{value_col}")),
    )
    return (
        series_df.withColumn("_repeated", baseline_error)
        .groupBy(*group_cols)
        .agg(
            count(forecast_error).alias("days"),
            avg(forecast_error).alias("forecast_mae"),
            avg("_repeated").alias("repeat_mae"),
        )
    )
