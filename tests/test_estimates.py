"""Test that approximate jobs match the exact results within their error bounds."""

import math

import numpy as np
import pytest

from firnline.plans import series
from firnline.plans.common_sql import ENRICHED_READINGS_CTE
from tests.support.compare import run_sql

READING_VALUE_SQL = "coalesce(float_reading, int_reading)"
LOCATION_LEVEL_SQL = "if(region IS NULL, 'country', 'station')"


def compute_exact_groups(data_dir, keys, source):
    """Return {key: (sorted values, distinct sensor count)}, excluding groups with a null in any key column."""
    query = f"""
        WITH {ENRICHED_READINGS_CTE}
        SELECT {keys}, list({READING_VALUE_SQL}), count(DISTINCT sensor_id) FROM {source} WHERE isfinite({READING_VALUE_SQL}) GROUP BY ALL
    """
    rows = (row.values() for row in run_sql(query, data_dir).to_pylist())
    return {
        tuple(key): (np.sort(values), n_sensors)
        for *key, values, n_sensors in rows
        if None not in key
    }


def assert_quantiles_within_rank_error(values, estimates, probabilities):
    assert list(estimates) == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        ranks = [
            math.floor((probability - 0.01) * len(values)),
            math.ceil((probability + 0.01) * len(values) + 1),
        ]
        lower_bound, upper_bound = values[np.clip(ranks, 1, len(values)) - 1]
        assert lower_bound <= estimate <= upper_bound


def test_series_quartiles(spark, any_tables):
    exact = compute_exact_groups(
        any_tables, "sensor_id", "(FROM sensor_readings WHERE reading_date IS NOT NULL)"
    )
    rows = series.approx_series_quartiles(spark, any_tables).collect()
    assert sorted(row[:1] for row in rows) == sorted(exact)
    for row in rows:
        values, _ = exact[row[:1]]
        assert (row.n_values, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        assert_quantiles_within_rank_error(
            values, [row.q1, row.median, row.q3], [0.25, 0.5, 0.75]
        )


def test_yearly_distribution(spark, any_tables):
    exact = compute_exact_groups(
        any_tables, f"{LOCATION_LEVEL_SQL}, sensor_type, year(reading_date)", "placed"
    )
    rows = series.approx_yearly_distribution(spark, any_tables).collect()
    assert sorted(row[:3] for row in rows) == sorted(exact)
    for row in rows:
        values, n_sensors = exact[row[:3]]
        assert row.n_values == len(values)
        assert row.n_sensors == pytest.approx(n_sensors, rel=0.1, abs=2)
        assert_quantiles_within_rank_error(
            values, [row.p05, row.p50, row.p95], [0.05, 0.5, 0.95]
        )


def test_pooled_density(spark, any_tables):
    groups = compute_exact_groups(
        any_tables, f"{LOCATION_LEVEL_SQL}, sensor_type", "placed"
    )
    exact = {
        key: values for key, (values, _) in groups.items() if np.ptp(values) >= 1e-9
    }
    rows = sorted(series.approx_density_curve(spark, any_tables).collect())
    assert [row[:3] for row in rows] == [
        (*key, point) for key in sorted(exact) for point in range(100)
    ]
    for key, values in exact.items():
        stddev = values.std(ddof=1)
        bandwidth = stddev * len(values) ** -0.2
        grid = np.linspace(values.mean() - 4 * stddev, values.mean() + 4 * stddev, 100)
        kernels = np.exp(-0.5 * ((grid - values[:, None]) / bandwidth) ** 2)
        density = kernels.mean(axis=0) / (bandwidth * math.sqrt(2 * math.pi))
        actual = np.array([row[3:] for row in rows if row[:2] == key])
        np.testing.assert_allclose(actual[:, 0], grid, atol=1e-9)
        assert actual[:, 1].min() >= 0
        assert np.abs(actual[:, 1] - density).max() <= 0.01 * density.max()
