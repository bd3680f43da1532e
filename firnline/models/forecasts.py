"""Snowfall and temperature anomaly models, pooled across all locations and evaluated on held-out years."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, avg, col, trunc, year

from firnline.measures import STATION_TYPES
from firnline.models.regression import Backtest, backtest
from firnline.operators.series import filter_non_null_values
from firnline.sources.folders import materialize

SNOW_FEATURES = ("temperature", "precipitation", "sunshine")


def backtest_snowfall(station_years_df: DataFrame, first_test_year: int) -> Backtest:
    """Backtest a regression of yearly new snow on the other three measures. Negative predictions are clipped to 0."""
    examples_df = materialize(station_years_df.dropna(subset=list(STATION_TYPES)))
    return backtest(
        examples_df,
        SNOW_FEATURES,
        "new_snow",
        col("year") < first_test_year,
        at_least=0.0,
    )


def backtest_anomalies(
    temperature_df: DataFrame, first_test_year: int, n_months: int
) -> Backtest:
    """Backtest an autoregression of monthly country `anomaly` on `n_months` lags, skipping rows with a missing lag."""
    by_month = filter_non_null_values(temperature_df).groupBy(
        "country", trunc("reading_date", "month").alias("date")
    )
    monthly_df = by_month.agg(avg("value").alias("anomaly"))
    window = Window.partitionBy("country").orderBy("date")
    lag_features = {
        f"lag_{lag}": F.lag("anomaly", lag).over(window)
        for lag in range(1, n_months + 1)
    }
    has_all_lags = F.lag("date", n_months).over(window) == add_months("date", -n_months)
    examples_df = materialize(
        monthly_df.withColumns({**lag_features, "unbroken": has_all_lags})
        .where("unbroken")
        .drop("unbroken")
    )
    return backtest(
        examples_df, list(lag_features), "anomaly", year("date") < first_test_year
    )
