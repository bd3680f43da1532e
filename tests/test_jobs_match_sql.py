"""Test that jobs with a SQL equivalent match DuckDB on sample, edge-case and empty tables."""

import pytest

from firnline.plans import (
    countries,
    loading,
    loading_sql,
    series,
    stations,
)
from tests.support.compare import assert_matches_sql

# The loader generates surrogate keys, so they are excluded when comparing these jobs.
EXPECTED_SQL_BY_LOAD_JOB = {
    loading.initial_load: loading_sql.INITIAL_READINGS_SQL,
    loading.incremental_append: loading_sql.NEW_STATION_READINGS_SQL,
    loading.append_country_series: loading_sql.NEW_COUNTRY_READINGS_SQL,
}


@pytest.mark.parametrize("job", EXPECTED_SQL_BY_LOAD_JOB)
def test_load_inserts_expected_readings(spark, any_tables, job):
    inserted_df = job(spark, any_tables)
    assert_matches_sql(
        inserted_df.drop("location_id", "sensor_id", "sensor_reading_id"),
        EXPECTED_SQL_BY_LOAD_JOB[job],
        any_tables,
    )
    rows = inserted_df.toArrow().to_pylist()
    series_ids = {
        (row["country"], row.get("region"), row["sensor_type"], row["sensor_id"])
        for row in rows
    }
    assert len({row["sensor_reading_id"] for row in rows}) == len(rows)
    assert (
        len(series_ids)
        == len({key[:3] for key in series_ids})
        == len({key[3] for key in series_ids})
    )
