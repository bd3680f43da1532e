"""Correlations and linear trends for yearly series."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    inline,
    isnotnull,
    lead,
    posexplode,
)

from firnline.functions.statistics import pearson, slope
from firnline.operators.resample import fill_missing_years


def correlate(df: DataFrame, keys: Sequence[str], x: str, y: str) -> DataFrame:
    """Compute the year count, year range, Pearson's r and slope of y on x per key, where both columns are non-null."""
    return (
        df.dropna(subset=[x, y])
        .groupBy(*keys)
        .agg(
            count("*").alias("n_years"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            pearson(x, y).alias("pearson_r"),
            slope(y, x).alias("slope"),
        )
    )


def correlation_matrix(
    df: DataFrame, keys: Sequence[str], measure_cols: Sequence[str]
) -> DataFrame:
    """Compute the upper triangle of the correlation matrix per key, using pairwise-complete years."""
    pair_structs = [
        expr(
            f"named_struct('measure_a', '{a}', 'measure_b', '{b}', 'a', {a}, 'b', {b})"
        )
        for a, b in combinations(sorted(measure_cols), 2)
    ]
    group_keys = [*keys, "measure_a", "measure_b"]
    pairs_df = df.select(*keys, "year", inline(array(*pair_structs)))
    return correlate(pairs_df, group_keys, "a", "b").select(
        *group_keys, "n_years", "pearson_r"
    )


def cross_correlation(
    df: DataFrame, keys: Sequence[str], base_col: str, lag_col: str, max_lag: int
) -> DataFrame:
    """Correlate `base_col` in year y with `lag_col` in year y + `lag_years`, for lags from -`max_lag` to `max_lag`."""
    window = Window.partitionBy(*keys).orderBy("year")
    shifted_values = array(
        *(lead(lag_col, lag).over(window) for lag in range(-max_lag, max_lag + 1))
    )
    pairs_df = (
        fill_missing_years(df, keys)
        .withColumn("neighbours", shifted_values)
        .where(isnotnull(base_col))
        .select(
            *keys, "year", base_col, posexplode("neighbours").alias("index", lag_col)
        )
        .withColumn("lag_years", col("index") - max_lag)
    )
    return correlate(pairs_df, [*keys, "lag_years"], base_col, lag_col).select(
        *keys, "lag_years", "n_years", "pearson_r"
    )


def linear_trend(yearly_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit a least-squares regression of `value` on `year` for each series with at least two years."""
    slope_per_year = slope("value", "year")
    trends = yearly_df.groupBy(*keys).agg(
        count("*").alias("n_years"),
        F.max("year").alias("last_year"),
        (slope_per_year * 10).alias("slope_per_decade"),
        (avg("value") + slope_per_year * (F.max("year") - avg("year"))).alias(
            "fitted_last"
        ),
        F.pow(pearson("year", "value"), 2).alias("r_squared"),
    )
    return trends.where(col("n_years") >= 2)
