"""Validate models against dense least squares, held-out years, and synthetic data with known results."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg, expr, lit

from firnline.measures import STATION_TYPES
from firnline.models.blending import blend_stations
from firnline.models.clusters import climate_clusters
from firnline.models.forecasts import SNOW_FEATURES, backtest_snowfall
from firnline.models.outlook import (
    INTERVAL_COVERAGE,
    WARMING_HALF_LIFE_YEARS,
    project_snow,
)
from firnline.models.regression import LinearModel
from firnline.plans import countries, stations
from firnline.plans.common_sql import ENRICHED_READINGS_CTE
from firnline.plans.stations_sql import STATION_YEAR_PANEL_SQL
from tests.support.compare import assert_rows_equal, run_sql
from tests.support.tables import frame

PANEL_SCHEMA = (
    "country string, region string, year int, "
    "new_snow double, sunshine double, precipitation double, temperature double"
)


def load_station_year_panel(data_dir):
    return run_sql(STATION_YEAR_PANEL_SQL, data_dir).to_pandas()


def predict_least_squares(x_train, y_train, x_test):
    if not len(y_train):
        return [None] * len(x_test)
    weights = np.linalg.lstsq(
        np.c_[np.ones(len(y_train)), x_train], y_train, rcond=None
    )[0]
    return [weights[0] + np.dot(weights[1:], row) for row in np.asarray(x_test)]


def blend_with_dense_solver(panel_pdf):
    """Jointly solve for station baselines and yearly anomalies, then centre each connected component of years."""
    for country, country_pdf in panel_pdf.dropna(subset="temperature").groupby(
        "country"
    ):
        year_dummies = pd.get_dummies(country_pdf.year, dtype=float)
        design_matrix = np.c_[
            year_dummies, pd.get_dummies(country_pdf.region, dtype=float)
        ]
        anomalies = pd.Series(
            np.linalg.lstsq(design_matrix, country_pdf.temperature, rcond=None)[0][
                : year_dummies.shape[1]
            ],
            year_dummies.columns,
        )
        components = []
        for station_years in country_pdf.groupby("region").year.agg(set):
            overlapping = [
                component for component in components if component & station_years
            ]
            components = [
                component for component in components if not component & station_years
            ] + [station_years.union(*overlapping)]
        for component in components:
            centred = anomalies[list(component)] - anomalies[list(component)].mean()
            yield from (
                (country, year, int(year_dummies[year].sum()), anomaly)
                for year, anomaly in centred.items()
            )


def test_blend_matches_dense_least_squares(spark, any_tables):
    assert_rows_equal(
        stations.blend_station_temperatures(spark, any_tables),
        blend_with_dense_solver(load_station_year_panel(any_tables)),
    )


def test_blend_handles_sharded_country_with_long_chain_and_disconnected_components(
    spark, as_on_a_cluster
):
    rng = np.random.default_rng(3)
    rows = [
        ("Big", f"S{n}", 1800 + n + offset, rng.normal(n, 1))
        for n in range(150)
        if n != 90
        for offset in (0, 1)
    ]
    rows += [
        ("Small", "S0", 2000, 4.0),
        ("Small", "S0", 2001, 6.0),
        ("Small", "S1", 1950, 30.0),
    ]
    panel_df = frame(
        spark, "country string, region string, year int, temperature double", rows
    )
    assert_rows_equal(
        blend_stations(panel_df, "temperature"),
        blend_with_dense_solver(panel_df.toPandas()),
    )


def test_snowfall_model_matches_least_squares_fit(spark, any_tables):
    complete_pdf = load_station_year_panel(any_tables).dropna()
    feature_cols = list(SNOW_FEATURES)
    train_pdf = complete_pdf[complete_pdf.year < 2010]
    test_pdf = complete_pdf[complete_pdf.year >= 2010]
    predicted = predict_least_squares(
        train_pdf[feature_cols], train_pdf.new_snow, test_pdf[feature_cols]
    )
    expected = zip(
        test_pdf.country,
        test_pdf.region,
        test_pdf.year,
        test_pdf.new_snow,
        (snow and max(snow, 0) for snow in predicted),
    )
    assert_rows_equal(stations.snowfall_model(spark, any_tables), expected)


def test_backtest_does_not_leak_held_out_targets(spark, sample_tables):
    panel_df = stations.station_year_panel(spark, sample_tables)
    perturbed_df = panel_df.withColumn(
        "new_snow", expr("new_snow + if(year >= 2010, 1000, 0)")
    )
    baseline = backtest_snowfall(panel_df, 2010)
    perturbed = backtest_snowfall(perturbed_df, 2010)
    assert perturbed.model.weights == pytest.approx(baseline.model.weights)
    metrics = baseline.scorecard().first()
    assert metrics.rmse < metrics.target_deviation < perturbed.scorecard().first().rmse


def test_empty_training_set_predicts_null(spark):
    backtest = backtest_snowfall(
        frame(spark, PANEL_SCHEMA, [("A", "a", 2015, 1, 2, 3, 4)]), 2010
    )
    assert (
        backtest.model,
        backtest.predictions.first().prediction,
        backtest.scorecard().first().rmse,
    ) == (None,) * 3


def test_regression_handles_constant_and_collinear_features(spark):
    df = frame(
        spark,
        "x double, twice double, flat double, y double",
        [(n, 2 * n, 0.1, 3 * n + 1) for n in range(9)],
    )
    model = LinearModel.fit(df, ["x", "twice", "flat"], "y")
    assert_rows_equal(
        df.select(model.prediction().alias("y")), [(3 * n + 1,) for n in range(9)]
    )


def test_anomaly_forecast_matches_least_squares_fit(spark, any_tables):
    query = f"""
        WITH {ENRICHED_READINGS_CTE}
        SELECT country, year(reading_date) * 12 + month(reading_date) - 1 AS month, avg(finite_float) AS value
        FROM placed WHERE region IS NULL AND sensor_type = 'temperature' GROUP BY ALL
    """
    rows = (
        row
        for row in run_sql(query, any_tables).to_pylist()
        if None not in row.values()
    )
    monthly_means = {(row["country"], row["month"]): row["value"] for row in rows}
    lag_features = {
        key: [monthly_means.get((key[0], key[1] - lag)) for lag in range(1, 11)]
        for key in monthly_means
    }
    complete_keys = [key for key, lags in lag_features.items() if None not in lags]
    train_keys = [key for key in complete_keys if key[1] < 2004 * 12]
    test_keys = [key for key in complete_keys if key[1] >= 2004 * 12]
    predicted = predict_least_squares(
        [lag_features[key] for key in train_keys],
        [monthly_means[key] for key in train_keys],
        [lag_features[key] for key in test_keys],
    )
    expected = [
        (
            country,
            date(month // 12, month % 12 + 1, 1),
            monthly_means[country, month],
            forecast,
        )
        for (country, month), forecast in zip(test_keys, predicted)
    ]
    assert_rows_equal(countries.anomaly_forecast(spark, any_tables), expected)


def compute_nearest_centroid_agreement(clustered_pdf):
    features = clustered_pdf[list(STATION_TYPES)]
    z_scores = ((features - features.mean()) / features.std(ddof=0)).fillna(0)
    distances = np.linalg.norm(
        z_scores.to_numpy()[:, None]
        - z_scores.groupby(clustered_pdf.cluster).mean().to_numpy(),
        axis=2,
    )
    return (distances.argmin(axis=1) == clustered_pdf.cluster).mean()


def test_stations_are_assigned_to_nearest_centroid(spark, any_tables):
    feature_cols = list(STATION_TYPES)
    profiles_pdf = (
        load_station_year_panel(any_tables)
        .groupby(["country", "region"])[feature_cols]
        .mean()
        .dropna()
        .reset_index()
    )
    clustered_df = stations.station_climate_clusters(spark, any_tables)
    assert_rows_equal(
        clustered_df.drop("cluster"), profiles_pdf.itertuples(index=False)
    )
    clustered_pdf = clustered_df.toPandas()
    assert set(clustered_pdf.cluster) == set(range(min(4, len(clustered_pdf))))
    assert (
        clustered_pdf.empty or compute_nearest_centroid_agreement(clustered_pdf) >= 0.98
    )


@pytest.mark.parametrize(
    "kinds", [[5.0], [5.0, 9.0], [1.0, 1.001, 50.0, 1e6], [1.0, 2.0, 3.0, 4.0, 1e9]]
)
def test_identical_profiles_share_a_cluster_and_no_cluster_is_empty(spark, kinds):
    snow_values = [kinds[0]] * 200 + kinds
    panel_df = frame(
        spark,
        PANEL_SCHEMA,
        [("A", f"S{n}", 2000, value, 1, 2, 3) for n, value in enumerate(snow_values)],
    )
    assignments = (
        climate_clusters(panel_df, 4).select("new_snow", "cluster").distinct().collect()
    )
    assert len(assignments) == len(kinds)
    assert {row.cluster for row in assignments} == set(range(min(4, len(kinds))))


def test_clustering_iterates_until_convergence(spark, monkeypatch):
    monkeypatch.setattr("firnline.models.clusters._FIRST_ITERATIONS", 0)
    profiles = np.random.default_rng(5).normal(size=(60, 4)).tolist()
    panel_df = frame(
        spark,
        PANEL_SCHEMA,
        [("A", f"S{n}", 2000, *profile) for n, profile in enumerate(profiles)],
    )
    clustered_pdf = climate_clusters(panel_df, 4).toPandas()
    assert compute_nearest_centroid_agreement(clustered_pdf) >= 0.98


@pytest.fixture(scope="module")
def warming_world():
    """Generate station-year rows through 2049 with about 0.3 degrees of warming per decade and declining snowfall."""
    rng = np.random.default_rng(11)
    rows = []
    for station in range(120):
        base_temperature = rng.uniform(-2, 8)
        warming_rate = rng.normal(0.03, 0.005)
        for year in range(int(rng.choice([1950, 2005])), 2050):
            temperature = (
                base_temperature + warming_rate * (year - 2000) + rng.normal(0, 0.5)
            )
            snow = max(20 - 1.5 * temperature + rng.normal(0, 1), 0) ** 2
            rows.append(("A", f"S{station}", year, snow, None, None, temperature))
    return rows


def test_outlook_is_calibrated_on_held_out_decades(spark, warming_world):
    panel_df = frame(spark, PANEL_SCHEMA, warming_world)
    train_df = panel_df.where("year < 2020")
    test_df = panel_df.where("year >= 2040")
    baseline_df = train_df.groupBy("region").agg(avg("new_snow").alias("past_snow"))
    eval_pdf = (
        project_snow(train_df, [2040], 100.0)
        .join(test_df, "region")
        .join(baseline_df, "region")
        .toPandas()
    )

    in_interval = eval_pdf.new_snow.between(eval_pdf.snow_low, eval_pdf.snow_high)
    assert in_interval.mean() == pytest.approx(INTERVAL_COVERAGE, abs=0.06)
    assert eval_pdf.skiable_chance.mean() == pytest.approx(
        (eval_pdf.new_snow >= 100).mean(), abs=0.03
    )
    assert eval_pdf.warming_per_decade.mean() == pytest.approx(0.3, abs=0.03)
    mae = (
        eval_pdf[["projected_snow", "past_snow"]]
        .sub(eval_pdf.new_snow, axis=0)
        .abs()
        .mean()
    )
    assert mae.projected_snow < 0.6 * mae.past_snow
    assert set(eval_pdf.outlook) == {"reliable", "marginal", "unlikely"}


def test_outlook_ignores_outliers_and_handles_zero_snow_and_constant_temperature(
    spark, warming_world
):
    train_rows = [row for row in warming_world if row[2] < 2020]
    rows_with_outlier = [
        ("A", "slip", year, snow * (10 if year == 2019 else 1), *rest)
        for _, region, year, snow, *rest in train_rows
        if region == "S0"
    ]
    zero_snow_rows = [
        ("A", "snowless", year, 0.0, None, None, 12.0 + year % 3)
        for year in range(1990, 2020)
    ]
    stuck_sensor_rows = [
        ("A", "stuck", year, 200.0 + year % 7, None, None, 0.0)
        for year in range(1990, 2020)
    ]
    panel_df = frame(
        spark,
        PANEL_SCHEMA,
        train_rows + rows_with_outlier + zero_snow_rows + stuck_sensor_rows,
    )
    outlook = {
        row.region: row for row in project_snow(panel_df, [2050], 100.0).collect()
    }

    assert outlook["slip"].projected_snow == pytest.approx(
        outlook["S0"].projected_snow, rel=0.05
    )
    assert (outlook["slip"].n_slips, outlook["S0"].n_slips) == (1, 0)
    assert (outlook["snowless"].projected_snow, outlook["snowless"].outlook) == (
        0,
        "unlikely",
    )
    assert outlook["stuck"].outlook == "reliable"


def test_sparse_stations_use_pooled_estimates_and_stay_calibrated(spark, warming_world):
    panel_df = frame(spark, PANEL_SCHEMA, warming_world)
    train_df = panel_df.where("year < 2020")
    short_record_df = train_df.where("year = 2019").withColumn("country", lit("brief"))
    no_temperature_df = train_df.withColumns(
        {"country": lit("unmeasured"), "temperature": lit(None)}
    )
    outlook_df = project_snow(
        train_df.union(short_record_df).union(no_temperature_df), [2040], 100.0
    )
    eval_pdf = outlook_df.join(
        panel_df.where("year >= 2040").drop("country"), "region"
    ).toPandas()

    assert eval_pdf.groupby(["country", "basis"]).region.nunique().to_dict() == {
        ("A", "own_record"): 120,
        ("brief", "short_record"): 120,
        ("unmeasured", "no_thermometer"): 120,
    }
    coverage = (
        eval_pdf.new_snow.between(eval_pdf.snow_low, eval_pdf.snow_high)
        .groupby(eval_pdf.country)
        .mean()
    )
    assert list(coverage) == pytest.approx([INTERVAL_COVERAGE] * 3, abs=0.07)
    interval_widths = (
        (eval_pdf.snow_high - eval_pdf.snow_low).groupby(eval_pdf.country).mean()
    )
    assert interval_widths["brief"] > 1.15 * interval_widths["A"]


def test_warming_trend_includes_early_years_and_years_with_null_snowfall(spark):
    def estimate_warming(*temperatures):
        rows = [
            ("A", "S", year, 100.0 if year == 2019 else None, None, None, value)
            for year, value in temperatures
        ]
        return (
            project_snow(frame(spark, PANEL_SCHEMA, rows), [2030], 100.0)
            .first()
            .warming_per_decade
        )

    years = np.arange(1940, 2020)
    values = np.where(years < 1970, 4.0, 5.0)
    expected = (
        np.polyfit(
            years,
            values,
            1,
            w=np.sqrt(0.5 ** ((2019 - years) / WARMING_HALF_LIFE_YEARS)),
        )[0]
        * 10
    )
    assert (
        estimate_warming(*zip(years.tolist(), values.tolist()))
        == pytest.approx(expected)
        and expected > 0.05
    )


def test_outlook_has_complete_rows_and_valid_bounds_for_every_snow_station(
    spark, any_tables
):
    rows = stations.snow_outlook(spark, any_tables).collect()
    snow_pdf = load_station_year_panel(any_tables).dropna(subset="new_snow")
    assert (
        len({row[:3] for row in rows})
        == len(rows)
        == 4 * len(set(zip(snow_pdf.country, snow_pdf.region)))
    )
    for row in rows:
        null_cols = {name for name, value in row.asDict().items() if value is None}
        assert null_cols == (
            {"projected_temperature"} if row.basis == "no_thermometer" else set()
        )
        assert 0 <= row.snow_low <= row.projected_snow <= row.snow_high < float("inf")
        assert 0 <= row.skiable_chance <= 1
