"""Check every climate report table and the model scorecards against hand-computed values."""

import math
from datetime import date

import numpy as np
import pytest

from firnline.analysis.report import read_report_table
from firnline.plans import countries, stations
from firnline.sources.tables import read_output
from tests.support.compare import assert_rows_equal
from tests.support.tables import write_tables

# One temperature reading per year, with the last one null. From 2001, emissions fall as temperature rises.
TEMPERATURES = {
    2000: 1.0,
    2001: 2.0,
    2002: 3.0,
    2003: 4.0,
    2004: 5.0,
    2005: 21.0,
    2006: None,
}
EMISSIONS = {2000: 0.0, 2001: 8.0, 2002: 6.0, 2003: 4.0}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    readings = [
        (year, date(year, 6, 1), None, value, None, 1)
        for year, value in TEMPERATURES.items()
    ]
    readings += [
        (year + 100, date(year, 1, 1), None, value, None, 2)
        for year, value in EMISSIONS.items()
    ]
    return write_tables(
        tmp_path_factory.mktemp("report"),
        locations=[(1, None, None, None, "A", None)],
        sensors=[(1, "temperature", 1), (2, "co2", 1)],
        sensor_readings=readings,
    )


@pytest.fixture(scope="module")
def table(spark, data_dir, empty_tables):
    """Return a report table reader after a rerun, which must overwrite an earlier report built from other data."""
    for source_dir in (empty_tables, data_dir):
        countries.country_climate_report(spark, source_dir, output=data_dir)
    return lambda name: read_report_table(spark, f"{data_dir}/report", name).drop(
        "country"
    )


def test_overview_and_box_stats_tables(table):
    expected_overview = [
        ("temperature", 6, 1, 2000, 2005, 1826 / 5, 6, 3.5),
        ("co2", 4, 0, 2000, 2003, 1096 / 3, 4.5, 5),
    ]
    assert_rows_equal(table("overview"), expected_overview)
    assert_rows_equal(
        table("box_stats"),
        [("temperature", 6, 2.25, 3.5, 4.75, 1, 5, 1), ("co2", 4, 3, 5, 6.5, 0, 8, 0)],
    )


def test_distribution_tables(table):
    bins_df = table("histograms").select(
        "sensor_type", "bin_start", "bin_end", "n_values"
    )
    assert_rows_equal(
        bins_df,
        [
            ("temperature", 1, 11, 5),
            ("temperature", 11, 21, 1),
            ("co2", 0, 4, 1),
            ("co2", 4, 8, 3),
        ],
    )
    (missing_year_bin,) = table("missing_years").where("n_missing > 0").collect()
    assert (missing_year_bin.sensor_type, missing_year_bin.n_missing) == (
        "temperature",
        1,
    )
    assert missing_year_bin.bin_start <= 2006 <= missing_year_bin.bin_end

    curve_pdf = table("density_curves").where("sensor_type = 'co2'").toPandas()
    values = np.array([*EMISSIONS.values()])
    bandwidth = values.std(ddof=1) * 4**-0.2
    kernels = np.exp(
        -(((curve_pdf.x.to_numpy()[:, None] - values) / bandwidth) ** 2) / 2
    ) / (bandwidth * math.sqrt(2 * math.pi))
    assert (curve_pdf.x.min(), curve_pdf.x.max()) == pytest.approx(
        (-3 * bandwidth, 8 + 3 * bandwidth)
    )
    np.testing.assert_allclose(curve_pdf.density, kernels.mean(axis=1))


def test_trend_and_correlation_tables(table):
    trends_df = (
        table("smoothed_trends")
        .where("value IS NOT NULL")
        .selectExpr("series", "year(date)", "value")
    )
    assert_rows_equal(
        trends_df,
        [
            ("temperature_6", 2005, 6),
            *(("co2", *emission) for emission in EMISSIONS.items()),
        ],
    )
    assert_rows_equal(table("correlation"), [(4, 2000, 2003, 5 / math.sqrt(5 * 35))])
    assert_rows_equal(table("recent_correlation"), [(3, 2001, 2003, -1)])
    lag_product_sums = {0: 496, 1: 145, 2: 110, 3: 77, 4: 47, 5: 21}
    for name in ("autocorrelation", "yearly_autocorrelation"):
        df = table(name)
        assert_rows_equal(
            df.select("lag", df.columns[-1]),
            [(lag, lag_product_sums[abs(lag)] / 496) for lag in range(-5, 6)],
        )


def test_trend_panel_accepts_custom_window_sizes(spark, data_dir):
    panel_df = countries.smoothed_trend_panel(spark, data_dir, lengths=[5]).where(
        "series != 'co2' AND value IS NOT NULL"
    )
    assert_rows_equal(
        panel_df.select("series", "value"), [("temperature_5", 3), ("temperature_5", 7)]
    )


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (countries.anomaly_forecast, "anomaly_scorecard"),
        (stations.snowfall_model, "snowfall_scorecard"),
    ],
)
def test_scorecard_metrics_match_predictions(spark, sample_tables, tmp_path, job, name):
    actual, predicted = (
        job(spark, sample_tables, output=str(tmp_path))
        .toPandas()
        .iloc[:, -2:]
        .to_numpy()
        .T
    )
    errors = predicted - actual
    expected = len(errors), math.sqrt(np.mean(errors**2)), errors.mean(), actual.std()
    assert_rows_equal(read_output(spark, f"{tmp_path}/{name}"), [expected])
