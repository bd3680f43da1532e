"""DuckDB SQL for the station analyses."""

from firnline.plans.common_sql import ENRICHED_READINGS_CTE, pearson_sql

_YEARLY_MEANS_CTE = f"""
{ENRICHED_READINGS_CTE}, yearly AS (
    SELECT country, region, sensor_type, year(reading_date)::INT AS year, avg(measured) AS value
    FROM placed
    WHERE country IS NOT NULL AND reading_date IS NOT NULL AND measured IS NOT NULL
      AND sensor_type IN ('new_snow', 'sunshine', 'precipitation', 'temperature')
    GROUP BY ALL
)"""

STATION_YEAR_PANEL_SQL = f"""
WITH {_YEARLY_MEANS_CTE}
SELECT country, region, year,
       max(value) FILTER (sensor_type = 'new_snow') AS new_snow,
       max(value) FILTER (sensor_type = 'sunshine') AS sunshine,
       max(value) FILTER (sensor_type = 'precipitation') AS precipitation,
       max(value) FILTER (sensor_type = 'temperature') AS temperature
FROM yearly WHERE region IS NOT NULL GROUP BY ALL
"""

PEARSON_MATRIX_SQL = f"""
WITH {_YEARLY_MEANS_CTE}
SELECT country, region, a.sensor_type AS measure_a, b.sensor_type AS measure_b, count(*) AS n_years,
       {pearson_sql("a.value", "b.value")} AS pearson_r
FROM yearly a JOIN yearly b USING (country, region, year) WHERE a.sensor_type < b.sensor_type GROUP BY ALL
"""

SNOW_BY_DECADE_SQL = f"""
SELECT *, mean_snow - arg_min(mean_snow, decade) OVER (PARTITION BY country, region) AS snow_change
FROM (SELECT country, region, year // 10 * 10 AS decade, count(new_snow) AS n_years, avg(new_snow) AS mean_snow,
             avg(temperature) AS mean_temperature
      FROM ({STATION_YEAR_PANEL_SQL}) GROUP BY ALL)
WHERE n_years > 0
"""

AGREEMENT_WITH_COUNTRY_SQL = f"""
WITH {_YEARLY_MEANS_CTE}
SELECT country, s.region, count(*) AS n_years, {pearson_sql("s.value", "c.value")} AS pearson_r,
       if(max(c.value) - min(c.value) >= 1e-9, regr_slope(s.value, c.value), NULL) AS slope
FROM yearly s JOIN yearly c USING (country, sensor_type, year)
WHERE sensor_type = 'temperature' AND s.region IS NOT NULL AND c.region IS NULL GROUP BY ALL
"""
