"""DuckDB SQL for the load and repair jobs. Queries omit new ids whose assignment is left to the loader."""

from firnline.plans.common_sql import ENRICHED_READINGS_CTE, SHEET_TYPES_CTE

STATION_ROWS_CTE = f"""
{SHEET_TYPES_CTE}, station_rows AS (
    SELECT *, try(make_date(obs_year, 1, 1)) AS reading_date,
           if(isfinite(reading), if(sensor_type = 'new_snow', round(reading), reading), NULL) AS value,
           coalesce(length(country) <= 60 AND length(region) <= 60 AND obs_year BETWEEN 1000 AND 9999
                    AND sensor_type IS NOT NULL
                    AND (sensor_type <> 'new_snow' OR coalesce(value, 0) BETWEEN -2147483648 AND 2147483647),
                    false) AS is_valid
    FROM staged_stations LEFT JOIN sheet_types USING (sheet)
), first_station_rows AS (
    SELECT country, region, sensor_type, reading_date,
           if(sensor_type = 'new_snow', value, NULL)::INT AS int_reading,
           if(sensor_type <> 'new_snow', value, NULL) AS float_reading
    FROM station_rows WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY country, region, sensor_type, reading_date ORDER BY row_id) = 1
)"""

_FIRST_COUNTRY_ROWS_CTE = """
first_country_rows AS (
    SELECT country, sensor_type, obs_date AS reading_date,
           if(isfinite(value), round_even(value * scale, 0) / scale, NULL) AS float_reading
    FROM (SELECT row_id, obs_date, country, 'temperature' AS sensor_type, monthly_anomaly AS value, 1e3 AS scale
          FROM staged_temperature
          UNION ALL SELECT row_id, obs_date, country, 'co2', co2, 1e5 FROM staged_co2)
    WHERE obs_date IS NOT NULL AND length(country) <= 60
    QUALIFY row_number() OVER (PARTITION BY country, sensor_type, obs_date ORDER BY row_id) = 1
)"""

INITIAL_READINGS_SQL = f"""
WITH {STATION_ROWS_CTE}, {_FIRST_COUNTRY_ROWS_CTE}
SELECT * FROM first_station_rows UNION ALL BY NAME SELECT * FROM first_country_rows
"""

NEW_STATION_READINGS_SQL = f"""
WITH {STATION_ROWS_CTE}, {ENRICHED_READINGS_CTE}
SELECT * FROM first_station_rows ANTI JOIN placed USING (country, region, sensor_type, reading_date)
"""

NEW_COUNTRY_READINGS_SQL = f"""
WITH {_FIRST_COUNTRY_ROWS_CTE}, {ENRICHED_READINGS_CTE}
SELECT * FROM first_country_rows
ANTI JOIN (FROM placed WHERE region IS NULL) USING (country, sensor_type, reading_date)
"""

UPDATE_CONFLICTS_SQL = f"""
WITH {STATION_ROWS_CTE}, {ENRICHED_READINGS_CTE}, stored AS (
    SELECT country, region, sensor_type, reading_date, list(measured) AS held, bool_or(measured IS NULL) AS holds_null
    FROM placed GROUP BY ALL
), judged AS (
    SELECT file_id,
           CASE WHEN NOT is_valid THEN 'invalid'
                WHEN if(value IS NULL, holds_null, list_contains(held, value)) THEN 'same'
                WHEN held IS NOT NULL THEN 'conflict'
                WHEN row_id = min(row_id) OVER (PARTITION BY is_valid, country, region, sensor_type, reading_date)
                THEN 'new' ELSE 'repeated' END AS outcome
    FROM station_rows LEFT JOIN stored USING (country, region, sensor_type, reading_date)
)
SELECT file_id, count(*) FILTER (outcome = 'invalid') AS n_invalid, count(*) FILTER (outcome = 'same') AS n_same,
       count(*) FILTER (outcome = 'conflict') AS n_conflict, count(*) FILTER (outcome = 'new') AS n_new,
       count(*) FILTER (outcome = 'repeated') AS n_repeated
FROM judged GROUP BY file_id
"""

STATION_CORRECTIONS_SQL = f"""
WITH {STATION_ROWS_CTE}, {ENRICHED_READINGS_CTE}, latest AS (
    SELECT country, region, sensor_type, reading_date, arg_max(value, (issued_at, row_id)) AS new_value
    FROM station_rows WHERE is_valid AND value IS NOT NULL GROUP BY ALL
)
SELECT country, region, sensor_type, reading_date, if(sensor_reading_id IS NULL, 'insert', 'update') AS action,
       new_value, count(*) AS n_rows
FROM latest LEFT JOIN placed USING (country, region, sensor_type, reading_date)
WHERE measured IS DISTINCT FROM new_value
GROUP BY ALL
"""

BULK_COPY_STATUS_SQL = """
SELECT *,
       CASE WHEN sensor_reading_id IS NULL THEN 'null_id'
            WHEN count(*) OVER (PARTITION BY sensor_reading_id) > 1 THEN 'repeated_id'
            WHEN sensor_reading_id IN (SELECT sensor_reading_id FROM sensor_readings) THEN 'stored_id'
            WHEN sensor_id IS NOT NULL AND sensor_id NOT IN (SELECT sensor_id FROM sensors) THEN 'unknown_sensor'
            WHEN (int_reading IS NOT NULL)::INT + (float_reading IS NOT NULL)::INT
                 + (bool_reading IS NOT NULL)::INT > 1 THEN 'several_readings'
            WHEN int_reading NOT BETWEEN -2147483648 AND 2147483647 THEN 'int_range'
            ELSE 'appended' END AS status
FROM (SELECT DISTINCT * FROM pending_readings)
"""

COMPACTED_SENSORS_SQL = """
WITH places AS (
    SELECT location_id, min(location_id) OVER (PARTITION BY country, region) AS merged
    FROM locations WHERE country IS NOT NULL
), moved AS (
    SELECT sensor_id, sensor_type, coalesce(merged, location_id) AS location_id
    FROM sensors LEFT JOIN places USING (location_id)
), merged AS (
    SELECT *, if(location_id IS NULL OR sensor_type IS NULL, sensor_id,
                 min(sensor_id) OVER (PARTITION BY location_id, sensor_type)) AS survivor
    FROM moved
)
SELECT survivor AS sensor_id, location_id, sensor_type, count(DISTINCT merged.sensor_id) AS n_sensors,
       count(sensor_reading_id) AS n_before,
       count(DISTINCT (reading_date, int_reading, float_reading, bool_reading)) FILTER (reading_date IS NOT NULL)
       + count(sensor_reading_id) FILTER (reading_date IS NULL) AS n_after
FROM merged LEFT JOIN sensor_readings USING (sensor_id)
GROUP BY survivor, location_id, sensor_type
"""

WAREHOUSE_COLUMNS_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, column_name, (row_number() OVER ())::INT AS ordinal, n_rows,
           n_rows - n_filled AS n_null
    FROM (UNPIVOT (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM {table})
          ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME column_name VALUE n_filled)
    """ for table in ("locations", "sensors", "sensor_readings"))

STAGED_LOCATIONS_SQL = """
WITH staged AS (
    SELECT country, region, latitude, longitude, row_id FROM staged_stations WHERE region IS NOT NULL
    UNION ALL BY NAME SELECT country FROM staged_temperature
    UNION ALL BY NAME SELECT country FROM staged_co2
)
SELECT country, region, arg_max(latitude, row_id) FILTER (isfinite(latitude)) AS latitude,
       arg_max(longitude, row_id) FILTER (isfinite(longitude)) AS longitude,
       (SELECT min(alpha3) FROM country_lookup WHERE db_name = country) AS alpha_3, count(*) AS n_rows
FROM staged WHERE country IS NOT NULL GROUP BY country, region
"""

DIMENSION_IDS_SQL = f"""
WITH {SHEET_TYPES_CTE}, series AS (
    SELECT country, region, sensor_type FROM staged_stations JOIN sheet_types USING (sheet) WHERE region IS NOT NULL
    UNION SELECT country, NULL, 'temperature' FROM staged_temperature
    UNION SELECT country, NULL, 'co2' FROM staged_co2
), matched AS (
    SELECT n.*, min(l.location_id) AS stored_location, min(s.sensor_id) AS stored_sensor
    FROM series n
    LEFT JOIN locations l ON l.country = n.country AND l.region IS NOT DISTINCT FROM n.region
    LEFT JOIN sensors s ON s.location_id = l.location_id AND s.sensor_type = n.sensor_type
    WHERE n.country IS NOT NULL GROUP BY ALL
)
SELECT country, region, sensor_type,
       coalesce(stored_location, (SELECT coalesce(max(location_id), 0) FROM locations) + dense_rank() OVER (
           PARTITION BY stored_location ORDER BY country, region NULLS FIRST)) AS location_id,
       coalesce(stored_sensor, (SELECT coalesce(max(sensor_id), 0) FROM sensors) + row_number() OVER (
           PARTITION BY stored_sensor ORDER BY country, region NULLS FIRST, sensor_type)) AS sensor_id,
       stored_location IS NULL AS new_location, stored_sensor IS NULL AS new_sensor
FROM matched
"""

READING_IDS_SQL = """
SELECT feed, row_id,
       (SELECT coalesce(max(sensor_reading_id), 0) FROM sensor_readings)
       + row_number() OVER (ORDER BY feed DESC, row_id) AS sensor_reading_id
FROM (SELECT 'temperature' AS feed, row_id FROM staged_temperature UNION ALL SELECT 'co2', row_id FROM staged_co2)
"""
