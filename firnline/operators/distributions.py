"""Histograms and Gaussian kernel density estimates (KDE) per series."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    collect_list,
    count,
    exp,
    explode,
    expr,
    floor,
    lag,
    lead,
    least,
    lit,
    pandas_udf,
    pmod,
    posexplode,
    rint,
    sequence,
    sqrt,
    stddev_samp,
    try_divide,
    when,
    year,
)

from firnline.functions.numbers import TOLERANCE
from firnline.functions.statistics import has_variance
from firnline.operators.series import filter_null_values, filter_non_null_values
from firnline.operators.skew import lookup_join
from firnline.schemas import READING_ID

# At this bin resolution, the kernel error is below 0.4 percent at a distance of ten bandwidths.
_CELLS_PER_BANDWIDTH = 64
_VALUES_PER_BATCH = 4096
# Number of curve points summed as separate aggregates within a single row.
_POINTS_PER_SEGMENT = 25


def histogram(
    series: DataFrame, keys: Sequence[str], n_bins: int | None = None
) -> DataFrame:
    """Compute counts and densities for equal-width bins over each series' value range, including empty bins.

    `n_bins` defaults to floor(sqrt(n)) for a series of n values. Bins include their lower edge, and the last
    bin also includes its upper edge. The range of a constant series is padded by 0.5 on each side.
    """
    non_null_df = filter_non_null_values(series)
    min_value = F.min("value")
    max_value = F.max("value")
    padding = when(min_value == max_value, 0.5).otherwise(0.0)
    bin_count = lit(n_bins) if n_bins else floor(sqrt(count("*"))).cast("int")
    bin_specs = non_null_df.groupBy(*keys).agg(
        count("*").alias("total"),
        bin_count.alias("n_bins"),
        (min_value - padding).alias("origin"),
        ((max_value - min_value + padding * 2) / bin_count).alias("width"),
    )

    origin = col("origin")
    width = col("width")
    last_bin = col("n_bins") - 1
    value_bin = least(
        floor(try_divide(col("value") - origin, width) + TOLERANCE), last_bin
    ).cast("int")
    counts = (
        lookup_join(non_null_df, bin_specs, keys, row_key=READING_ID)
        .groupBy(*bin_specs.columns, value_bin.alias("filled_bin"))
        .count()
    )

    # Each non-empty bin also generates the empty bins before it; the last one generates the trailing empty bins too.
    window = Window.partitionBy(*keys).orderBy("filled_bin")
    covered_bins = sequence(
        lag("filled_bin", default=-1).over(window) + 1,
        when(lead("filled_bin").over(window).isNull(), last_bin).otherwise(
            col("filled_bin")
        ),
    )
    bin_index = col("bin")
    n_values = when(bin_index == col("filled_bin"), col("count")).otherwise(0)
    return (
        counts.withColumn("covered", covered_bins)
        .withColumn("bin", explode("covered"))
        .select(
            *keys,
            "bin",
            (origin + bin_index * width).alias("bin_start"),
            (origin + (bin_index + 1) * width).alias("bin_end"),
            n_values.alias("n_values"),
            try_divide(n_values, col("total") * width).alias("density"),
        )
    )


def missing_year_histogram(
    series: DataFrame, keys: Sequence[str], n_bins: int = 50
) -> DataFrame:
    """Compute a histogram of missing readings by year per series. Series with no missing readings are omitted."""
    missing_years = filter_null_values(series).withColumn(
        "value", year("reading_date").cast("double")
    )
    return (
        histogram(missing_years, keys, n_bins)
        .withColumnRenamed("n_values", "n_missing")
        .drop("density")
    )


def density_curve(
    series: DataFrame, keys: Sequence[str], n_points: int = 100
) -> DataFrame:
    """Compute the exact Gaussian KDE per series, on a grid extending three bandwidths beyond its value range.

    Constant series are omitted. Values are grouped into batches of bounded size, NumPy computes a partial curve
    per batch, and Spark sums the partial curves. This avoids shuffling a row per value and grid point.
    """

    @pandas_udf("array<double>")
    def sum_kernels(batches: pd.Series, steps: pd.Series) -> pd.Series:
        distances = (
            batch[:, None] - np.arange(n_points) * step
            for batch, step in zip(batches, steps)
        )
        return pd.Series([np.exp(-0.5 * z * z).sum(axis=0) for z in distances])

    non_null_df = filter_non_null_values(series)
    padding = _scott_bandwidth() * 3
    grids = _build_grids(
        non_null_df, keys, F.min("value") - padding, F.max("value") + padding, n_points
    )
    bandwidth = col("bandwidth")
    batches_df = (
        lookup_join(non_null_df, grids, keys, row_key=READING_ID)
        .groupBy(
            *grids.columns,
            pmod(F.hash(*READING_ID), ceil(col("total") / _VALUES_PER_BATCH)),
        )
        .agg(collect_list((col("value") - col("origin")) / bandwidth).alias("bundle"))
    )
    partial_curves = batches_df.select(
        *grids.columns, sum_kernels("bundle", col("step") / bandwidth).alias("curve")
    )
    points = _sum_curves(partial_curves, grids.columns, n_points)
    return points.select(
        *keys, "point", _grid_position().alias("x"), _scaled_kernels().alias("density")
    )


def binned_density_curve(
    series: DataFrame, keys: Sequence[str], n_points: int = 100
) -> DataFrame:
    """Compute a binned Gaussian KDE for very large groups, on a grid spanning the mean +/- four standard deviations.

    Values are grouped into narrow bins, each represented by its mean and weighted by its count, so the kernel is
    evaluated per bin rather than per reading.
    """
    non_null_df = filter_non_null_values(series)
    mean = avg("value")
    half_width = stddev_samp("value") * 4
    grids = _build_grids(
        non_null_df, keys, mean - half_width, mean + half_width, n_points
    )
    bin_index = rint(
        (col("value") - col("origin")) / col("bandwidth") * _CELLS_PER_BANDWIDTH
    )
    binned_df = (
        lookup_join(non_null_df, grids, keys, row_key=READING_ID)
        .groupBy(*grids.columns, bin_index.alias("cell"))
        .agg(avg("value").alias("value"), count("*").alias("weight"))
    )
    z = (_grid_position() - col("value")) / col("bandwidth")
    exploded_df = binned_df.withColumn(
        "point", explode(sequence(lit(0), lit(n_points - 1)))
    )
    return _aggregate_densities(
        exploded_df.withColumn("kernels", exp(z * z * -0.5) * col("weight")), keys
    )


def _scott_bandwidth() -> Column:
    return stddev_samp("value") * F.pow(count("*"), -0.2)


def _build_grids(
    df: DataFrame, keys: Sequence[str], start: Column, end: Column, n_points: int
) -> DataFrame:
    if n_points < 2:
        raise ValueError("A density curve needs at least two points.")
    grids = df.groupBy(*keys).agg(
        count("*").alias("total"),
        _scott_bandwidth().alias("bandwidth"),
        start.alias("origin"),
        ((end - start) / (n_points - 1)).alias("step"),
        has_variance("value").alias("varies"),
    )
    return grids.where("varies").drop("varies")


def _grid_position() -> Column:
    return col("origin") + col("point") * col("step")


def _scaled_kernels() -> Column:
    return col("kernels") / (col("total") * col("bandwidth") * math.sqrt(2 * math.pi))


def _sum_curves(curves: DataFrame, keys: Sequence[str], n_points: int) -> DataFrame:
    """Sum each group's `curve` arrays into `kernels` per `point`, exploding to one row per point only after summing."""
    segments = curves.withColumn(
        "start", explode(sequence(lit(0), lit(n_points - 1), lit(_POINTS_PER_SEGMENT)))
    )
    sums = array(
        *(
            expr(f"sum(get(curve, start + {offset}))")
            for offset in range(_POINTS_PER_SEGMENT)
        )
    )
    return (
        segments.groupBy(*keys, "start")
        .agg(sums.alias("sums"))
        .select(*keys, "start", posexplode("sums").alias("offset", "kernels"))
        .withColumn("point", col("start") + col("offset"))
        .where(col("point") < n_points)
    )


def _aggregate_densities(partial_sums: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate partial sums of unscaled `kernels` into a density at each `point`."""
    density = _scaled_kernels()
    return partial_sums.groupBy(*keys, "point").agg(
        F.min(_grid_position()).alias("x"), F.sum(density).alias("density")
    )
