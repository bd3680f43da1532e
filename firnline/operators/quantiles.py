"""Exact quantiles and box plot statistics, computed without loading a whole group into memory."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    greatest,
    isnull,
    least,
    lit,
    when,
)

from firnline.functions.numbers import TOLERANCE
from firnline.operators.ordering import OrderedSeries
from firnline.operators.series import filter_non_null_values
from firnline.operators.skew import lookup_join, estimate_shuffle_partitions
from firnline.schemas import READING_ID
from firnline.sources.folders import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Tukey's fences lie this many interquartile ranges below Q1 and above Q3.
IQR_MULTIPLIER = 1.5


def exact_quantiles(
    series: DataFrame,
    keys: Sequence[str],
    probabilities: Mapping[str, float],
    weight: str | None = None,
    row_key: Sequence[str] = READING_ID,
    n_tasks: int | None = None,
) -> DataFrame:
    """Compute `n_values` and the named, linearly interpolated quantiles for each group with non-null values.

    The built-in `percentile` collects all distinct values of a group in one task. This function ranks them instead,
    splitting hot keys into ranges. `weight` names a frequency column: the number of equal readings a row represents.
    `n_tasks` sets the number of partitions used for ranking.
    """
    frequency = col(weight) if weight else lit(1)
    ordered = OrderedSeries.of(
        filter_non_null_values(series), keys, ["value", *row_key], row_key=row_key
    )
    ranked_df = ordered.running_totals(
        {"last_rank": frequency}, series_totals=True, n_tasks=n_tasks
    )
    n_values = col("last_rank_total")
    quantiles = (
        ranked_quantile(n_values, probability).alias(name)
        for name, probability in probabilities.items()
    )
    return ranked_df.groupBy(*keys).agg(F.max(n_values).alias("n_values"), *quantiles)


def ranked_quantile(n_values: Column, probability: float) -> Column:
    """Build a quantile aggregate of `value`. `last_rank` is the 1-based rank of the last reading a row represents."""
    rank = (n_values - 1) * probability + 1
    lower, upper = (
        F.min(when(col("last_rank") >= round_fn(rank), col("value")))
        for round_fn in (floor, ceil)
    )
    return lower + (upper - lower) * F.max(rank - floor(rank))


def outlier_side() -> Column:
    """Return 'low' or 'high' if `value` is outside the Tukey fences derived from `q1` and `q3`, otherwise null."""
    value = col("value")
    q1 = col("q1")
    q3 = col("q3")
    margin = (q3 - q1) * IQR_MULTIPLIER
    return when(value < q1 - margin - TOLERANCE, "low").when(
        value > q3 + margin + TOLERANCE, "high"
    )


def flag_outliers(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return non-null readings with their series' quartiles and a `side` column that flags outliers."""
    return _join_quartiles(
        filter_non_null_values(series), _value_counts(series, keys), keys, READING_ID
    )


def box_stats(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute quartiles, whiskers (the most extreme values within the fences) and the outlier count per series."""
    value_counts = _value_counts(series, keys)
    inlier_value = when(isnull("side"), col("value"))
    return (
        _join_quartiles(value_counts, value_counts, keys, [*keys, "value"])
        .groupBy(*keys, "n_values", *QUARTILES)
        .agg(
            least(F.min(inlier_value), "q1").alias("whisker_low"),
            greatest(F.max(inlier_value), "q3").alias("whisker_high"),
            F.sum(when(isnull("side"), 0).otherwise(col("weight"))).alias("n_outliers"),
        )
    )


def _value_counts(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Materialize each value's count per series as `weight`, so quartiles need only one scan of the readings."""
    return materialize(
        filter_non_null_values(series)
        .groupBy(*keys, "value")
        .agg(count("*").alias("weight"))
    )


def _join_quartiles(
    df: DataFrame, value_counts: DataFrame, keys: Sequence[str], row_key: Sequence[str]
) -> DataFrame:
    n_tasks = estimate_shuffle_partitions(
        value_counts.sparkSession, value_counts.count()
    )
    quartiles = exact_quantiles(
        value_counts,
        keys,
        QUARTILES,
        "weight",
        row_key=[*keys, "value"],
        n_tasks=n_tasks,
    )
    return lookup_join(df, quartiles, keys, row_key=row_key).withColumn(
        "side", outlier_side()
    )
