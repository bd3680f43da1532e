"""Iteratively remove interquartile range (IQR) outliers from each series until none remain.

The retained values always form a contiguous range of the sorted series, so values are counted and sorted once and
each iteration only narrows the bounds. A low-cardinality series is trimmed to convergence within a single task.
A high-cardinality series is ranked across partitions and trimmed with joins, one iteration at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, lit, pandas_udf, struct

from firnline.functions.numbers import TOLERANCE
from firnline.operators.ordering import OrderedSeries
from firnline.operators.quantiles import IQR_MULTIPLIER, outlier_side, ranked_quantile
from firnline.operators.series import filter_non_null_values
from firnline.operators.skew import lookup_join, rows_per_task
from firnline.sources.folders import materialize

_SUMMARY_FIELDS = {
    "n_values": "bigint",
    "n_rounds": "int",
    "n_kept": "bigint",
    "min_kept": "double",
    "max_kept": "double",
    "mean_kept": "double",
}
_QUARTILES = {"q1": 0.25, "q3": 0.75}


def trim_outliers(series_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return, per series, how many iterations removed outliers and the count, range and mean of retained values."""
    counts_df = materialize(
        filter_non_null_values(series_df)
        .groupBy(*keys, "value")
        .agg(F.count("*").alias("weight"))
    )
    sizes_df = counts_df.groupBy(*keys).agg(
        F.count("*").alias("n_distinct"), F.sum("weight").alias("n_values")
    )
    large_series_df = materialize(
        sizes_df.where(col("n_distinct") > rows_per_task(series_df.sparkSession)).drop(
            "n_distinct"
        )
    )
    if large_series_df.isEmpty():
        return _trim_within_tasks(counts_df, keys)
    small_counts_df, large_counts_df = (
        lookup_join(counts_df, large_series_df, keys, how, row_key=[*keys, "value"])
        for how in ("left_anti", "left_semi")
    )
    return _trim_within_tasks(small_counts_df, keys).unionByName(
        _trim_by_joins(large_counts_df, large_series_df, keys)
    )


def _trim_within_tasks(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    @pandas_udf(
        ", ".join(f"{name} {data_type}" for name, data_type in _SUMMARY_FIELDS.items())
    )
    def trim_udf(values: pd.Series, weights: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(_trim_single_series, values, weights), columns=list(_SUMMARY_FIELDS)
        )

    grouped_df = counts_df.groupBy(*keys).agg(
        collect_list(struct("value", "weight")).alias("counts")
    )
    return grouped_df.select(
        *keys, trim_udf("counts.value", "counts.weight").alias("summary")
    ).select(*keys, "summary.*")


def _trim_single_series(values: np.ndarray, weights: np.ndarray) -> tuple:
    sort_indices = np.argsort(values)
    values = values[sort_indices]
    weights = weights[sort_indices]
    n_values = weights.sum()
    for iteration in count():
        last_ranks = np.cumsum(weights)
        ranks = (last_ranks[-1] - 1) * np.array(list(_QUARTILES.values())) + 1
        lower, upper = values[
            np.searchsorted(last_ranks, [np.floor(ranks), np.ceil(ranks)])
        ]
        q1, q3 = lower + (upper - lower) * (ranks - np.floor(ranks))
        iqr_margin = (q3 - q1) * IQR_MULTIPLIER
        is_outlier = (values < q1 - iqr_margin - TOLERANCE) | (
            values > q3 + iqr_margin + TOLERANCE
        )
        if not is_outlier.any():
            return (
                n_values,
                iteration,
                last_ranks[-1],
                values[0],
                values[-1],
                np.average(values, weights=weights),
            )
        values = values[~is_outlier]
        weights = weights[~is_outlier]


def _trim_by_joins(
    counts_df: DataFrame, sizes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Trim outliers with iterative joins, tracking `n_below` (low outliers removed) and `n_kept` per series."""
    row_key = [*keys, "value"]
    ordered_series = OrderedSeries.of(counts_df, keys, ["value"], row_key=row_key)
    ranked_df = materialize(ordered_series.running_totals({"last_rank": col("weight")}))
    state_df = sizes_df.withColumns({"n_below": lit(0), "n_kept": col("n_values")})
    quartile_exprs = [
        ranked_quantile(col("n_kept"), quantile).alias(name)
        for name, quantile in _QUARTILES.items()
    ]
    result_dfs = []
    for iteration in count():
        retained_df = (
            lookup_join(ranked_df, state_df, keys, row_key=row_key)
            .withColumn("last_rank", col("last_rank") - col("n_below"))
            .where("last_rank BETWEEN 1 AND n_kept")
        )
        stats_df = materialize(
            lookup_join(
                retained_df,
                retained_df.groupBy(*keys).agg(*quartile_exprs),
                keys,
                row_key=row_key,
            )
            .withColumn("side", outlier_side())
            .groupBy(*state_df.columns)
            .agg(
                expr("sum(if(side = 'low', weight, 0)) AS n_low"),
                expr("sum(if(side IS NULL, weight, 0)) AS n_inside"),
                F.min("value").alias("min_kept"),
                F.max("value").alias("max_kept"),
                expr("sum(value * weight) / sum(weight) AS mean_kept"),
            )
        )
        converged_df = stats_df.where("n_inside = n_kept").withColumn(
            "n_rounds", lit(iteration)
        )
        result_dfs.append(converged_df.select(*keys, *_SUMMARY_FIELDS))
        state_df = stats_df.where("n_inside < n_kept").selectExpr(
            *keys, "n_values", "n_below + n_low AS n_below", "n_inside AS n_kept"
        )
        if state_df.isEmpty():
            return reduce(DataFrame.unionByName, result_dfs)
