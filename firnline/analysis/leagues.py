"""Rank countries by their staged CO2 emissions and temperature anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, try_divide, year

from firnline.functions.dates import year_start
from firnline.functions.numbers import finite_or_null
from firnline.operators.ranking import with_ranks
from firnline.sources.folders import materialize

# Staged emissions have six decimal places, so totals that are equal at that precision rank as ties.
_EMISSION_DECIMALS = 6


def emission_totals(staged_co2: DataFrame) -> DataFrame:
    """Sum each country's emissions as `total_co2`, defaulting to 0 if all values are missing."""
    total = coalesce(F.sum(finite_or_null("co2")), lit(0.0))
    return (
        staged_co2.where(isnotnull("country"))
        .groupBy("country")
        .agg(total.alias("total_co2"))
    )


def peak_anomalies(staged_temperature: DataFrame) -> DataFrame:
    """Return each country's maximum monthly anomaly as `peak_anomaly`, or null if all values are missing."""
    peak = F.max(finite_or_null("monthly_anomaly"))
    return (
        staged_temperature.where(isnotnull("country"))
        .groupBy("country")
        .agg(peak.alias("peak_anomaly"))
    )


def filter_latest_year(staged_df: DataFrame) -> tuple[int | None, DataFrame]:
    """Return the latest year and its rows. The year is collected as a literal to allow predicate pushdown."""
    latest_year = staged_df.agg(year(F.max("obs_date"))).first()[0]
    return latest_year, staged_df.where(
        col("obs_date") >= year_start(lit(latest_year).cast("int"))
    )


def rank_countries(staged_co2: DataFrame, staged_temperature: DataFrame) -> DataFrame:
    """Return each country's emissions total, share and rank, along with its peak anomaly and anomaly rank."""
    metrics_df = materialize(
        emission_totals(staged_co2).join(
            peak_anomalies(staged_temperature), "country", "full"
        )
    )
    share = try_divide("total_co2", metrics_df.agg(F.sum("total_co2")).scalar())
    ranked_df = with_ranks(
        metrics_df,
        "country",
        co2_rank=F.round("total_co2", _EMISSION_DECIMALS),
        anomaly_rank=col("peak_anomaly"),
    )
    return ranked_df.select(
        "country",
        "total_co2",
        share.alias("co2_share"),
        "co2_rank",
        "peak_anomaly",
        "anomaly_rank",
    )
