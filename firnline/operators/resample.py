"""Resample series to calendar years, which bounds the length of each series to one row per year."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    collect_list,
    count,
    explode,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    year,
)

from firnline.functions.dates import year_end
from firnline.operators.quantiles import exact_quantiles
from firnline.operators.series import filter_non_null_values


def yearly_means(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute `n_values` and the mean `value` for each series and year with non-null values."""
    by_year = _with_year(filter_non_null_values(series)).groupBy(*keys, "year")
    return by_year.agg(count("*").alias("n_values"), avg("value").alias("value"))


def yearly_medians(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute `n_values` and the exact median `value` for each series and year with non-null values."""
    return exact_quantiles(_with_year(series), [*keys, "year"], {"value": 0.5})


def yearly_totals(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute `n_values` and the total `value` for each year in a series' date range, filling empty years with 0."""
    by_year = _with_year(series).groupBy(*keys, "year")
    totals = by_year.agg(
        count("value").alias("n_values"), F.sum("value").alias("value")
    )
    return fill_missing_years(totals, keys).fillna(0, ["n_values", "value"])


def fill_missing_years(yearly_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a row with null measures for each missing year between a series' first and last year.

    `yearly_df` must have one row per series and year, so the data collected per series is bounded by its year range.
    """
    measure_cols = [
        column for column in yearly_df.columns if column not in (*keys, "year")
    ]
    collected_df = yearly_df.groupBy(*keys).agg(
        sequence(F.min("year"), F.max("year")).alias("years"),
        map_from_entries(collect_list(struct("year", struct(*measure_cols)))).alias(
            "by_year"
        ),
    )
    return (
        collected_df.withColumn("year", explode("years"))
        .withColumn("measures", try_element_at("by_year", "year"))
        .select(*keys, "year", "measures.*")
    )


def label_year_end(yearly_df: DataFrame) -> DataFrame:
    """Replace `year` with `year_end`, 31 December of that year."""
    return yearly_df.withColumn("year", year_end("year")).withColumnRenamed(
        "year", "year_end"
    )


def _with_year(series: DataFrame) -> DataFrame:
    return series.withColumn("year", year("reading_date"))
