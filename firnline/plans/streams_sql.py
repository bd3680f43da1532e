"""DuckDB batch SQL for the expected result of each streaming job once all input has been processed."""

from firnline.plans.ingestion_sql import REPORT_LINES_CTE

CURRENT_ANOMALIES_SQL = f"""
WITH {REPORT_LINES_CTE}
SELECT country, date, monthly_anomaly, report_id FROM anomalies
QUALIFY row_number() OVER (PARTITION BY country, date ORDER BY landed_at DESC, report_id DESC, line_no DESC) = 1
"""

VALIDATION_COUNTS_SQL = """
SELECT sensor_type,
       CASE WHEN sensor_reading_id IS NULL THEN 'null_id'
            WHEN p.sensor_id IS NOT NULL AND s.sensor_id IS NULL THEN 'unknown_sensor'
            WHEN (int_reading IS NOT NULL)::INT + (float_reading IS NOT NULL)::INT
                 + (bool_reading IS NOT NULL)::INT > 1 THEN 'several_readings'
            WHEN int_reading NOT BETWEEN -2147483648 AND 2147483647 THEN 'int_range'
            ELSE 'ok' END AS status,
       count(*) AS n_rows
FROM (SELECT DISTINCT * FROM pending_readings) p LEFT JOIN sensors s ON s.sensor_id = p.sensor_id
GROUP BY ALL
"""

YEARLY_ANOMALIES_SQL = """
SELECT country, year(obs_date)::INT AS year, count(value) AS n_values, count(*) - count(value) AS n_missing,
       avg(value) AS mean_anomaly, max(value) AS peak_anomaly
FROM (SELECT *, if(isfinite(monthly_anomaly), monthly_anomaly, NULL) AS value FROM staged_temperature)
WHERE country IS NOT NULL AND obs_date IS NOT NULL GROUP BY ALL
"""

ROLLING_ANOMALIES_SQL = """
WITH revised AS (
    SELECT country, obs_date, arg_max(monthly_anomaly, row_id) AS value FROM staged_temperature
    WHERE country IS NOT NULL AND obs_date IS NOT NULL AND isfinite(monthly_anomaly) GROUP BY ALL
), histories AS (
    SELECT country, max(obs_date) AS last_date, list(value ORDER BY obs_date DESC) AS history FROM revised GROUP BY ALL
)
SELECT country, last_date, history[1] AS last_anomaly, if(len(history) >= 6, list_avg(history[:6]), NULL) AS mean_6,
       if(len(history) >= 72, list_avg(history[:72]), NULL) AS mean_72
FROM histories
"""

LATEST_STATION_READINGS_SQL = """
SELECT country, region, sheet, obs_year AS year, reading, file_id FROM staged_stations
WHERE country IS NOT NULL AND region IS NOT NULL AND obs_year IS NOT NULL AND isfinite(reading)
QUALIFY row_number() OVER (PARTITION BY country, region, sheet ORDER BY obs_year DESC, issued_at DESC, row_id DESC) = 1
"""

DELIVERIES_SQL = """
SELECT issued_at::DATE AS issue_day, sheet, count(DISTINCT file_id) AS n_files, count(*) AS n_rows,
       count(*) - count(*) FILTER (isfinite(reading)) AS n_missing,
       count(*) FILTER (obs_year <= year(issued_at) - 2) AS n_backfill
FROM staged_stations GROUP BY ALL
"""
