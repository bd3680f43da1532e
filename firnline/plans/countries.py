"""Country-level temperature and CO2 emissions jobs.

Ranking jobs read staged rows from the tables in `data_dir`, or from the CSV datasets in `staging` if provided.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lag, lit, when

from firnline.analysis import countries, leagues, report
from firnline.analysis.countries import (
    BY_COUNTRY,
    EMISSIONS_START_DATE,
    RECENT_START_DATE,
    ROLLING_WINDOW_SIZES,
    TEMPERATURES_END_DATE,
)
from firnline.functions.numbers import finite_or_null
from firnline.measures import (
    ANOMALY,
    CO2,
    COUNTRY_MEASURES,
    FOCUS_COUNTRY,
    FOCUS_LABEL,
    Measure,
)
from firnline.models.forecasts import backtest_anomalies
from firnline.operators import resample
from firnline.operators.correlation import cross_correlation
from firnline.operators.ranking import top_n_with_focus
from firnline.sources.folders import resolve_output_path
from firnline.sources.staging import load_staged_countries
from firnline.warehouse.store import WarehouseTables


def temp_co2_correlation(
    spark: SparkSession,
    data_dir: str,
    *,
    after: date = EMISSIONS_START_DATE,
    until: date = TEMPERATURES_END_DATE,
) -> DataFrame:
    """Correlate each country's yearly mean temperature anomaly with its yearly CO2 emissions."""
    return countries.temperature_co2_correlation(
        _read_country_series(spark, data_dir), after, until
    )


def temp_co2_correlation_recent(
    spark: SparkSession, data_dir: str, *, after: date = RECENT_START_DATE
) -> DataFrame:
    """Correlate each country's recent temperature and CO2, limiting CO2 to the temperature series' date range."""
    return countries.recent_correlation(_read_country_series(spark, data_dir), after)


def temp_co2_cross_correlation(
    spark: SparkSession, data_dir: str, *, max_lag: int = 10
) -> DataFrame:
    """Cross-correlate each country's CO2 and temperature at lags of up to `max_lag` years in either direction."""
    yearly_df = countries.yearly_climate(_read_country_series(spark, data_dir))
    return cross_correlation(yearly_df, BY_COUNTRY, "co2", "temperature", max_lag)


def align_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each country's monthly temperature and yearly CO2 at a yearly grain, adding rows for missing years."""
    return resample.fill_missing_years(
        countries.yearly_climate(_read_country_series(spark, data_dir)), BY_COUNTRY
    )


def smoothed_trend_panel(
    spark: SparkSession,
    data_dir: str,
    *,
    after: date = EMISSIONS_START_DATE,
    lengths: Sequence[int] = ROLLING_WINDOW_SIZES,
) -> DataFrame:
    """Return each country's row-based rolling temperature means and yearly CO2 in long format."""
    return countries.trend_panel(_read_country_series(spark, data_dir), after, lengths)


def cumulative_co2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's yearly CO2 with its running total and change from the previous calendar year."""
    country_window = Window.partitionBy("country").orderBy("year")
    is_consecutive_year = lag("year").over(country_window) == col("year") - 1
    return resample.yearly_medians(
        _read_country_series(spark, data_dir, [CO2]), BY_COUNTRY
    ).select(
        "country",
        "year",
        col("value").alias("co2"),
        F.sum("value").over(country_window).alias("cumulative_co2"),
        when(
            is_consecutive_year, col("value") - lag("value").over(country_window)
        ).alias("yearly_change"),
    )


def country_climate_report(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the full exploratory analysis for all countries to `report` and return its overview table."""
    report_dir = f"{resolve_output_path(spark, output)}/report"
    report.write_climate_report(WarehouseTables.read(spark, data_dir), report_dir)
    return report.read_report_table(spark, report_dir, "overview")


def anomaly_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    first_test_year: int = 2004,
    n_months: int = 10,
    output: str | None = None,
) -> DataFrame:
    """Train a model on countries' lagged monthly anomalies and return its forecasts for the test years.

    Error metrics for the test years are written to `anomaly_scorecard`.
    """
    backtest = backtest_anomalies(
        _read_country_series(spark, data_dir, [ANOMALY]), first_test_year, n_months
    )
    backtest.report(f"{resolve_output_path(spark, output)}/anomaly_scorecard")
    return backtest.predictions.selectExpr(
        "country", "date", "anomaly AS actual", "prediction AS forecast"
    )


def yearly_co2_total(
    spark: SparkSession, data_dir: str, *, staging: str | None = None
) -> DataFrame:
    """Sum staged CO2 across all countries for every year in the observed date range."""
    co2_df = load_staged_countries(spark, data_dir, CO2, staging).where(
        isnotnull("obs_date")
    )
    totals_df = resample.yearly_totals(
        co2_df.select(
            col("obs_date").alias("reading_date"), finite_or_null("co2").alias("value")
        )
    )
    return resample.label_year_end(totals_df).selectExpr(
        "year_end", "value AS total_co2", "n_values"
    )


def top_emitters_vs_focus(
    spark: SparkSession,
    data_dir: str,
    *,
    staging: str | None = None,
    focus: str = FOCUS_COUNTRY,
    label: str = FOCUS_LABEL,
    n_leaders: int = 10,
) -> DataFrame:
    """Compare the highest all-time CO2 emitters with the focus country."""
    totals_df = leagues.emission_totals(
        load_staged_countries(spark, data_dir, CO2, staging)
    )
    return top_n_with_focus(totals_df, "country", "total_co2", focus, label, n_leaders)


def top_anomalies_vs_focus(
    spark: SparkSession,
    data_dir: str,
    *,
    staging: str | None = None,
    focus: str = FOCUS_COUNTRY,
    label: str = FOCUS_LABEL,
    n_leaders: int = 10,
) -> DataFrame:
    """Compare the countries with the highest monthly anomaly in the latest year with the focus country."""
    latest_year, monthly_df = leagues.filter_latest_year(
        load_staged_countries(spark, data_dir, ANOMALY, staging)
    )
    ranked_df = top_n_with_focus(
        leagues.peak_anomalies(monthly_df),
        "country",
        "peak_anomaly",
        focus,
        label,
        n_leaders,
    )
    result_df = ranked_df.withColumn("year", lit(latest_year).cast("int"))
    return result_df.select(
        "is_focus", "country", "label", "place", "year", "peak_anomaly", "shade"
    )


def country_rankings(
    spark: SparkSession, data_dir: str, *, staging: str | None = None
) -> DataFrame:
    """Rank every country by all-time CO2 and by peak temperature anomaly, with its share of emissions."""
    return leagues.rank_countries(
        *(
            load_staged_countries(spark, data_dir, measure, staging)
            for measure in (CO2, ANOMALY)
        )
    )


def _read_country_series(
    spark: SparkSession, data_dir: str, measures: Sequence[Measure] = COUNTRY_MEASURES
) -> DataFrame:
    return countries.country_series(WarehouseTables.read(spark, data_dir), measures)
