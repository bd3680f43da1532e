"""DuckDB SQL for the published views and exports."""

from firnline.plans.common_sql import ENRICHED_READINGS_CTE

_PUBLISHED_CTE = f"""
{ENRICHED_READINGS_CTE}, published AS (
    FROM placed
    WHERE if(region IS NULL, sensor_type IN ('temperature', 'co2'),
             sensor_type IN ('new_snow', 'sunshine', 'precipitation', 'temperature'))
)"""

STATION_DATASETS_SQL = f"""
WITH {_PUBLISHED_CTE}
SELECT sensor_type AS dataset, year(reading_date)::INT AS year, country, region, measured AS reading
FROM published WHERE region IS NOT NULL
"""

COUNTRY_DATASETS_SQL = f"""
WITH {_PUBLISHED_CTE}
SELECT sensor_type AS dataset, reading_date AS date, country, alpha_3, measured AS reading
FROM published WHERE region IS NULL
"""

STATION_SNOW_DATASET_SQL = f"""
WITH {_PUBLISHED_CTE}
SELECT year(reading_date)::INT AS year, country, region, int_reading AS new_snow
FROM published WHERE sensor_type = 'new_snow'
"""

FOCUS_COUNTRY_READINGS_SQL = f"""
WITH {ENRICHED_READINGS_CTE}
SELECT sensor_reading_id, location_id, country, sensor_id, sensor_type, reading_date,
       int_reading, float_reading, bool_reading,
       row_number() OVER (PARTITION BY sensor_type ORDER BY reading_date, sensor_reading_id) AS row_no
FROM placed WHERE country = 'Quorvia' AND sensor_type IN ('temperature', 'co2')
"""

REGION_SNOW_READINGS_SQL = f"""
WITH {ENRICHED_READINGS_CTE}
SELECT sensor_reading_id, location_id, region, sensor_id, sensor_type, int_reading, reading_date,
       row_number() OVER (ORDER BY region, reading_date, sensor_reading_id) AS row_no
FROM placed WHERE region IS NOT NULL
"""

FLAT_READINGS_SQL = f"""
WITH {ENRICHED_READINGS_CTE}
SELECT sensor_reading_id, country, region, sensor_type, reading_date, int_reading, float_reading, bool_reading,
       row_number() OVER (ORDER BY country, region, sensor_type, reading_date, sensor_reading_id) AS row_no
FROM placed
"""

EXPORT_SUMMARY_SQL = f"""
WITH {_PUBLISHED_CTE}
SELECT if(published.region IS NULL, 'country_', 'station_') || sensor_type AS dataset,
       nullif(country, '') AS country, nullif(region, '') AS region, count(*) AS n_rows, count(measured) AS n_values,
       min(year(reading_date))::INT AS first_year, max(year(reading_date))::INT AS last_year,
       min(measured) AS min_value, max(measured) AS max_value
FROM published GROUP BY 1, 2, 3
"""

READINGS_PER_DECADE_SQL = f"""
WITH {ENRICHED_READINGS_CTE}
SELECT if(region IS NULL, 'country', 'station') AS level, sensor_type, (year(reading_date) // 10 * 10)::INT AS decade,
       count(*) AS n_readings, count(DISTINCT sensor_id) AS n_sensors, count(DISTINCT location_id) AS n_locations
FROM placed WHERE reading_date > DATE '1960-01-01' GROUP BY ALL
"""

PUBLISHED_SENSORS_SQL = """
SELECT sensor_id, sensor_type, country, region, count(sensor_reading_id) AS n_readings,
       count(*) FILTER (int_reading IS NOT NULL OR isfinite(float_reading) OR bool_reading IS NOT NULL) AS n_values,
       min(reading_date) AS first_date, max(reading_date) AS last_date,
       max(float_reading) FILTER (isfinite(float_reading)) AS max_float
FROM sensors LEFT JOIN locations USING (location_id) LEFT JOIN sensor_readings USING (sensor_id)
GROUP BY ALL
"""
