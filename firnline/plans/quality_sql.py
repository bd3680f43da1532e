"""DuckDB SQL for the constraint checks and location audits."""

_ALL_READINGS_CTE = """
readings AS (
    SELECT 'pending_readings' AS table_name, * FROM pending_readings
    UNION ALL SELECT 'sensor_readings', * FROM sensor_readings
)"""

ONE_READING_VIOLATIONS_SQL = f"""
WITH {_ALL_READINGS_CTE}
SELECT table_name, sensor_reading_id, sensor_id, reading_date,
       (int_reading IS NOT NULL)::INT + (float_reading IS NOT NULL)::INT + (bool_reading IS NOT NULL)::INT AS n_set
FROM readings WHERE n_set > 1
"""

PRIMARY_KEY_VIOLATIONS_SQL = f"""
WITH {_ALL_READINGS_CTE}, ids AS (
    SELECT 'locations' AS table_name, location_id AS id, false AS is_pending FROM locations
    UNION ALL SELECT 'sensors', sensor_id, false FROM sensors
    UNION ALL SELECT 'sensor_readings', sensor_reading_id, table_name = 'pending_readings' FROM readings
)
SELECT table_name, id, if(id IS NULL, 'null_id', 'repeated') AS problem, count(*) AS n_rows,
       count(*) FILTER (is_pending) AS n_pending
FROM ids GROUP BY ALL HAVING id IS NULL OR n_rows > 1
"""

FOREIGN_KEY_VIOLATIONS_SQL = f"""
WITH {_ALL_READINGS_CTE}
SELECT table_name, 'sensor_id' AS column_name, sensor_id AS missing_id, count(*) AS n_rows
FROM readings ANTI JOIN sensors USING (sensor_id) WHERE sensor_id IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'sensors', 'location_id', location_id, count(*)
FROM sensors ANTI JOIN locations USING (location_id) WHERE location_id IS NOT NULL GROUP BY ALL
"""

DOMAIN_VIOLATIONS_SQL = """
WITH texts(table_name, column_name, bad_value, most) AS (
    SELECT 'staged_stations', 'region', region, 60 FROM staged_stations
    UNION ALL SELECT 'staged_stations', 'country', country, 60 FROM staged_stations
    UNION ALL SELECT 'staged_stations', 'alpha_3', alpha_3, 3 FROM staged_stations
    UNION ALL SELECT 'staged_temperature', 'country', country, 60 FROM staged_temperature
    UNION ALL SELECT 'staged_co2', 'country', country, 60 FROM staged_co2
    UNION ALL SELECT 'sensors', 'sensor_type', sensor_type, 100 FROM sensors
)
SELECT table_name, column_name, bad_value, 'too_long' AS problem, count(*) AS n_rows
FROM texts WHERE length(bad_value) > most GROUP BY ALL
UNION ALL
SELECT 'pending_readings', 'int_reading', int_reading::VARCHAR, 'out_of_range', count(*)
FROM pending_readings WHERE int_reading NOT BETWEEN -2147483648 AND 2147483647 GROUP BY ALL
"""

CODE_PROBLEMS_SQL = """
WITH expected AS (
    SELECT location_id, country, region, alpha_3,
           (SELECT min(alpha3) FROM country_lookup WHERE db_name = country) AS expected_code
    FROM locations
), judged AS (
    SELECT *,
           CASE WHEN NOT EXISTS (FROM country_lookup WHERE db_name = country) THEN 'unknown_country'
                WHEN expected_code IS NULL THEN 'no_lookup_code'
                WHEN alpha_3 IS NULL THEN 'missing_code'
                WHEN alpha_3 <> expected_code THEN 'wrong_code'
                WHEN (SELECT count(DISTINCT db_name) FROM country_lookup WHERE alpha3 = alpha_3) > 1
                THEN 'shared_code' END AS problem
    FROM expected
)
SELECT * FROM judged WHERE problem IS NOT NULL
"""

COORDINATE_PROBLEMS_SQL = """
WITH stations AS (
    SELECT *, radians(latitude) AS a, radians(longitude) AS b
    FROM (SELECT location_id, country, region, if(isfinite(latitude), latitude, NULL) AS latitude,
                 if(isfinite(longitude), longitude, NULL) AS longitude
          FROM locations WHERE region IS NOT NULL)
), newest AS (
    SELECT country, arg_max(a, location_id) AS a, arg_max(b, location_id) AS b
    FROM stations WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 GROUP BY country, region
), centres AS (
    SELECT country, count(*) AS n, median(cos(a) * cos(b)) AS x, median(cos(a) * sin(b)) AS y, median(sin(a)) AS z,
           atan2(z, sqrt(x * x + y * y)) AS north, atan2(y, x) AS east
    FROM newest GROUP BY country
)
SELECT location_id, country, region, latitude, longitude,
       12742 * asin(sqrt(abs(sin((a - north) / 2) ** 2 + cos(a) * cos(north) * sin((b - east) / 2) ** 2)))
       AS distance_km,
       CASE WHEN a IS NULL OR b IS NULL THEN 'missing'
            WHEN distance_km > 1000 AND sin(b) * sin(north) + cos(b) * cos(north) * cos(a - east) >= cos(1000 / 6371)
                 AND (n >= 3 OR abs(latitude) > 90 OR abs(longitude) > 180)
            THEN 'swapped'
            WHEN abs(latitude) > 90 OR abs(longitude) > 180 THEN 'out_of_range'
            WHEN n < 3 AND distance_km * n > 1000 THEN 'disputed'
            WHEN distance_km > 1000 THEN 'far_off'
            WHEN coalesce(n, 1) = 1 THEN 'unverifiable' END AS problem
FROM stations LEFT JOIN centres USING (country) WHERE problem IS NOT NULL
"""

LATEST_LOCATIONS_SQL = """
SELECT country, max(location_id) AS max_location_id, max(location_id) FILTER (region IS NULL) AS country_location_id,
       arg_max(region IS NULL, location_id) AS is_country_row, count(*) AS n_locations
FROM locations WHERE country IS NOT NULL GROUP BY country
"""

STATION_IDENTITIES_SQL = """
WITH RECURSIVE stations AS (FROM locations WHERE region IS NOT NULL), links AS (
    SELECT a.location_id, b.location_id AS other FROM stations a JOIN stations b USING (country, region)
    UNION
    SELECT a.location_id, b.location_id FROM stations a JOIN stations b USING (latitude, longitude)
    WHERE isfinite(latitude) AND isfinite(longitude)
), reached(location_id, origin) AS (
    SELECT location_id, location_id FROM stations
    UNION SELECT other, origin FROM reached JOIN links USING (location_id)
)
SELECT location_id, min(origin) AS station_id, count(*) AS n_locations FROM reached GROUP BY location_id
"""
