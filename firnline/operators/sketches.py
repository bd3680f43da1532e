"""Single-pass approximate aggregations using mergeable, bounded-size sketches, for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    percentile_approx,
)

from firnline.operators.series import filter_non_null_values

# The relative rank error of an approximate quantile is about 1 / RANK_ACCURACY.
RANK_ACCURACY = 1000


def approximate_quantiles(
    series: DataFrame,
    keys: Sequence[str],
    probabilities: Mapping[str, float],
    *extra_aggs: Column,
) -> DataFrame:
    """Compute `n_values`, `extra_aggs` and the named approximate quantiles for each group with non-null values."""
    estimates = percentile_approx(
        "value", list(probabilities.values()), RANK_ACCURACY
    ).alias("estimates")
    summary = (
        filter_non_null_values(series)
        .groupBy(*keys)
        .agg(count("*").alias("n_values"), *extra_aggs, estimates)
    )
    quantile_cols = {
        name: get("estimates", index) for index, name in enumerate(probabilities)
    }
    return summary.withColumns(quantile_cols).drop("estimates")


def approximate_distinct(column: str) -> Column:
    """Build a HyperLogLog aggregate that estimates the distinct ID count with a standard error of 1.6 percent."""
    return hll_sketch_estimate(hll_sketch_agg(column, 12))
