"""Order-dependent time series statistics. Lags and offsets are measured in rows, not time."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    datediff,
    explode,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    min_by,
    row_number,
    sequence,
    when,
)

from firnline.functions.numbers import TOLERANCE
from firnline.operators.ordering import OrderedSeries, number_rows
from firnline.operators.resample import yearly_means
from firnline.operators.series import date_range_aggregates, filter_non_null_values
from firnline.operators.skew import lookup_join
from firnline.schemas import READING_ID, TIME_ORDER

_SHORT_WINDOW_ROWS = 16


def first_readings(
    series: DataFrame, keys: Sequence[str], n_rows: int, skip: int = 0
) -> DataFrame:
    """Return the first `n_rows` non-null readings per series after offset `skip`, with their position as `row_no`.

    Spark pushes small rank limits below the shuffle, so a long series shuffles only a few rows per task. Above the
    window group limit threshold, long series are split into ranges instead.
    """
    if skip + n_rows <= int(
        series.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        row_no = row_number().over(Window.partitionBy(*keys).orderBy(*TIME_ORDER))
        numbered_df = filter_non_null_values(series).withColumn("row_no", row_no)
    else:
        numbered_df = number_rows(
            filter_non_null_values(series),
            "row_no",
            TIME_ORDER,
            row_key=READING_ID,
            keys=keys,
        )
    selected_df = numbered_df.where(col("row_no").between(skip + 1, skip + n_rows))
    return selected_df.withColumn("row_no", col("row_no").cast("int"))


def reading_gaps(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return non-null readings with `gap_days`, the days since the previous non-null reading in the series."""

    def compute_gaps(window: WindowSpec) -> dict[str, Column]:
        return {
            "gap_days": datediff("reading_date", F.lag("reading_date").over(window))
        }

    return (
        _in_time_order(filter_non_null_values(series), keys, reach=1)
        .look_back(compute_gaps)
        .rows
    )


def sampling_intervals(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the mean and maximum gap between non-null readings per series."""
    grouped_gaps = reading_gaps(series, keys).groupBy(*keys)
    return grouped_gaps.agg(
        count("*").alias("n_values"),
        avg("gap_days").alias("mean_gap_days"),
        F.max("gap_days").alias("max_gap_days"),
    )


def rolling_means(
    series: DataFrame, keys: Sequence[str], window_sizes: Sequence[int]
) -> DataFrame:
    """Return non-null readings with `mean_<n>`, the trailing mean of n values (null until the window is full)."""
    if not window_sizes or min(window_sizes) < 1:
        raise ValueError("A rolling mean needs lengths of at least 1.")

    def compute_means(window: WindowSpec) -> dict[str, Column]:
        row_no = row_number().over(window)
        return {
            f"mean_{n}": when(row_no >= n, _trailing_sum(window, n) / n)
            for n in window_sizes
        }

    return (
        _in_time_order(
            filter_non_null_values(series), keys, reach=max(window_sizes) - 1
        )
        .look_back(compute_means)
        .rows
    )


def change_from_first(
    series: DataFrame, keys: Sequence[str], key_filter_df: DataFrame | None = None
) -> DataFrame:
    """Add `change`, each reading's value minus the first value in its series.

    If the first value is null, `change` is null for the whole series; there is no fallback to a later value.
    `key_filter_df` holds the keys of the series to keep. It filters the baselines to avoid another join on the readings.
    """
    baselines = series.groupBy(*keys).agg(
        min_by("value", _time_sort_key()).alias("baseline")
    )
    if key_filter_df is not None:
        baselines = baselines.join(key_filter_df, list(keys), "left_semi")
    joined_df = lookup_join(series, baselines, keys, row_key=READING_ID)
    return joined_df.withColumn("change", col("value") - col("baseline")).drop(
        "baseline"
    )


def missing_runs(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per run of consecutive missing readings, numbered chronologically within each series."""

    def flag_run_starts(window: WindowSpec) -> dict[str, Column]:
        return {"starts_run": F.lag(isnotnull("value"), default=True).over(window)}

    missing_readings = (
        _in_time_order(series, keys, reach=1)
        .look_back(flag_run_starts)
        .where(isnull("value"))
    )
    numbered_df = missing_readings.running_totals(
        {"run_no": col("starts_run").cast("int")}
    )
    return numbered_df.groupBy(*keys, "run_no").agg(
        *date_range_aggregates(), count("*").alias("n_missing")
    )


def autocorrelation(series: DataFrame, keys: Sequence[str], max_lag: int) -> DataFrame:
    """Compute sum(x[i] * x[i + lag]) / sum(x[i] ** 2) per series, for each lag from -`max_lag` to `max_lag`.

    Values are not mean-centred. Lags that the series is too short for are omitted.
    """
    ordered = _in_time_order(filter_non_null_values(series), keys, reach=max_lag)
    return _lag_products(
        ordered.look_back(lambda window: _lagged_values(window, max_lag)).rows,
        keys,
        max_lag,
    )


def yearly_autocorrelation(
    series: DataFrame, keys: Sequence[str], max_lag: int
) -> DataFrame:
    """Compute the autocorrelation of each series' yearly means. Years without values are skipped, not filled."""
    window = Window.partitionBy(*keys).orderBy("year")
    return _lag_products(
        yearly_means(series, keys).withColumns(_lagged_values(window, max_lag)),
        keys,
        max_lag,
    )


def _in_time_order(series: DataFrame, keys: Sequence[str], reach: int) -> OrderedSeries:
    return OrderedSeries.of(series, keys, TIME_ORDER, row_key=READING_ID, reach=reach)


def _time_sort_key() -> Column:
    """Pack date and ID into one numeric sort key. Unlike a struct, it lets Spark aggregate without sorting."""
    return expr(
        f"CAST(unix_date(reading_date) AS DECIMAL(10)) * {2**64} + sensor_reading_id"
    )


def _trailing_sum(window: WindowSpec, window_size: int) -> Column:
    """Return the rolling sum of the last `window_size` values.

    Spark recomputes a sliding window frame for every row, so large frames are built from the sums of smaller
    blocks. This takes about 2 * sqrt(`window_size`) additions per row with no loss of precision.
    """
    if window_size <= _SHORT_WINDOW_ROWS:
        return F.sum("value").over(window.rowsBetween(1 - window_size, 0))
    block_size = math.isqrt(window_size)
    block_sum = F.sum("value").over(window.rowsBetween(1 - block_size, 0))
    remainder = window_size % block_size
    lagged_sums = (
        F.lag(block_sum, offset).over(window)
        for offset in range(remainder, window_size, block_size)
    )
    return sum(
        lagged_sums,
        (
            F.sum("value").over(window.rowsBetween(1 - remainder, 0))
            if remainder
            else lit(0.0)
        ),
    )


def _lagged_values(window: WindowSpec, max_lag: int) -> dict[str, Column]:
    return {
        f"lag_{lag}": F.lag("value", lag).over(window) for lag in range(1, max_lag + 1)
    }


def _lag_products(lagged_df: DataFrame, keys: Sequence[str], max_lag: int) -> DataFrame:
    lag_cols = ["value", *(f"lag_{lag}" for lag in range(1, max_lag + 1))]
    sums = lagged_df.groupBy(*keys).agg(
        array(*(expr(f"sum(value * {lag_col})") for lag_col in lag_cols)).alias(
            "products"
        ),
        (F.max(F.abs("value")) > TOLERANCE).alias("has_signal"),
    )
    product_sum = get("products", F.abs("lag"))
    coefficient = when(col("has_signal"), product_sum / get("products", 0))
    by_lag = sums.withColumn("lag", explode(sequence(lit(-max_lag), lit(max_lag))))
    return by_lag.where(product_sum.isNotNull()).select(
        *keys, "lag", coefficient.alias("autocorrelation")
    )
