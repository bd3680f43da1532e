"""DuckDB reference queries for the country-level jobs."""

from firnline.plans.common_sql import ENRICHED_READINGS_CTE, pearson_sql

_COUNTRY_SERIES_CTE = f"""
{ENRICHED_READINGS_CTE}, series AS (
    SELECT country, sensor_type, sensor_reading_id, reading_date, year(reading_date)::INT AS year, finite_float AS value
    FROM placed
    WHERE region IS NULL AND country IS NOT NULL AND reading_date IS NOT NULL AND sensor_type IN ('temperature', 'co2')
), temperatures AS (
    FROM series WHERE sensor_type = 'temperature' AND value IS NOT NULL
), emissions AS (
    FROM series WHERE sensor_type = 'co2' AND value IS NOT NULL
), yearly_temperature AS (
    SELECT country, year, avg(value) AS temperature FROM temperatures GROUP BY ALL
), yearly_co2 AS (
    SELECT country, year, median(value) AS co2 FROM emissions GROUP BY ALL
)"""

_CORRELATE_PAIRS = f"""
SELECT country, count(*) AS n_years, min(year) AS first_year, max(year) AS last_year,
       {pearson_sql("temperature", "co2")} AS pearson_r
FROM means JOIN medians USING (country, year) GROUP BY country
"""

_CO2_TOTALS_CTE = """
totals AS (
    SELECT country, coalesce(sum(co2) FILTER (isfinite(co2)), 0) AS total_co2
    FROM staged_co2 WHERE country IS NOT NULL GROUP BY country
)"""


def _top_n_vs_focus_sql(table: str, score_col: str, columns: str) -> str:
    return f"""
compared AS (
    SELECT *, false AS is_focus, country AS label, (row_number() OVER (ORDER BY {score_col} DESC, country))::INT AS place
    FROM {table} QUALIFY place <= 10
    UNION ALL SELECT *, true, 'QV', NULL FROM {table} WHERE country = 'Quorvia'
)
SELECT is_focus, country, label, place, {columns}, ({score_col} - low) / if(high = low, 1, high - low) AS shade
FROM (SELECT *, min({score_col}) OVER () AS low, max({score_col}) OVER () AS high FROM compared)
"""


TEMP_CO2_CORRELATION_SQL = f"""
WITH {_COUNTRY_SERIES_CTE}, means AS (
    SELECT country, year, avg(value) AS temperature FROM temperatures WHERE reading_date > '1960-01-01' GROUP BY ALL
), medians AS (
    SELECT country, year, median(value) AS co2 FROM emissions WHERE reading_date <= '2013-01-01' GROUP BY ALL
) {_CORRELATE_PAIRS}
"""

RECENT_CORRELATION_SQL = f"""
WITH {_COUNTRY_SERIES_CTE}, means AS (
    SELECT country, year, avg(value) AS temperature FROM temperatures WHERE reading_date > '1995-01-01' GROUP BY ALL
), spans AS (
    SELECT country, make_date(min(year), 12, 31) AS opens, make_date(max(year), 12, 31) AS closes
    FROM means GROUP BY ALL
), medians AS (
    SELECT country, year, median(value) AS co2
    FROM emissions JOIN spans USING (country) WHERE reading_date BETWEEN opens AND closes GROUP BY ALL
) {_CORRELATE_PAIRS}
"""

CROSS_CORRELATION_SQL = f"""
WITH {_COUNTRY_SERIES_CTE}
SELECT c.country, t.year - c.year AS lag_years, count(*) AS n_years, {pearson_sql("temperature", "co2")} AS pearson_r
FROM yearly_co2 c JOIN yearly_temperature t ON t.country = c.country AND abs(t.year - c.year) <= 10
GROUP BY ALL
"""

ALIGNED_SERIES_SQL = f"""
WITH {_COUNTRY_SERIES_CTE}, calendar AS (
    SELECT country, unnest(generate_series(min(year), max(year)))::INT AS year
    FROM series WHERE value IS NOT NULL GROUP BY country
)
SELECT * FROM calendar LEFT JOIN yearly_temperature USING (country, year) LEFT JOIN yearly_co2 USING (country, year)
"""

TREND_PANEL_SQL = f"""
WITH {_COUNTRY_SERIES_CTE}, smoothed AS (
    SELECT *, if(count(*) OVER last_6 = 6, avg(value) OVER last_6, NULL) AS mean_6,
           if(count(*) OVER last_72 = 72, avg(value) OVER last_72, NULL) AS mean_72
    FROM temperatures
    WINDOW last_6 AS (PARTITION BY country ORDER BY reading_date, sensor_reading_id ROWS 5 PRECEDING),
           last_72 AS (PARTITION BY country ORDER BY reading_date, sensor_reading_id ROWS 71 PRECEDING)
    QUALIFY reading_date > '1960-01-01'
)
SELECT 'co2' AS series, sensor_reading_id, country, reading_date AS date, value FROM emissions
UNION ALL SELECT 'temperature_6', sensor_reading_id, country, reading_date, mean_6 FROM smoothed
UNION ALL SELECT 'temperature_72', sensor_reading_id, country, reading_date, mean_72 FROM smoothed
"""

CUMULATIVE_CO2_SQL = f"""
WITH {_COUNTRY_SERIES_CTE}
SELECT c.*, sum(c.co2) OVER (PARTITION BY c.country ORDER BY c.year) AS cumulative_co2, c.co2 - p.co2 AS yearly_change
FROM yearly_co2 c LEFT JOIN yearly_co2 p ON p.country = c.country AND p.year = c.year - 1
"""

CLIMATE_OVERVIEW_SQL = f"""
WITH {_COUNTRY_SERIES_CTE}
SELECT country, sensor_type, count(value) AS n_values, count(*) - count(value) AS n_missing,
       year(min(observed_on))::INT AS first_year, year(max(observed_on))::INT AS last_year,
       (max(observed_on) - min(observed_on)) / nullif(count(value) - 1, 0) AS mean_gap_days,
       avg(value) AS mean_value, median(value) AS median_value
FROM (SELECT *, if(value IS NULL, NULL, reading_date) AS observed_on FROM series) GROUP BY ALL
"""

YEARLY_CO2_TOTAL_SQL = """
SELECT make_date(year, 12, 31) AS year_end, coalesce(sum(co2), 0) AS total_co2, count(co2) AS n_values
FROM (SELECT unnest(generate_series(year(min(obs_date)), year(max(obs_date)))) AS year FROM staged_co2)
LEFT JOIN staged_co2 ON year(obs_date) = year AND isfinite(co2)
GROUP BY ALL
"""

TOP_EMITTERS_SQL = (
    f"WITH {_CO2_TOTALS_CTE}, {_top_n_vs_focus_sql('totals', 'total_co2', 'total_co2')}"
)

TOP_ANOMALIES_SQL = f"""
WITH peaks AS (
    SELECT country, year(obs_date)::INT AS year, max(monthly_anomaly) FILTER (isfinite(monthly_anomaly)) AS peak_anomaly
    FROM staged_temperature
    WHERE country IS NOT NULL AND year(obs_date) = (SELECT year(max(obs_date)) FROM staged_temperature)
    GROUP BY ALL
), {_top_n_vs_focus_sql("peaks", "peak_anomaly", "year, peak_anomaly")}
"""

COUNTRY_RANKINGS_SQL = f"""
WITH {_CO2_TOTALS_CTE}, peaks AS (
    SELECT country, max(monthly_anomaly) FILTER (isfinite(monthly_anomaly)) AS peak_anomaly
    FROM staged_temperature WHERE country IS NOT NULL GROUP BY country
)
SELECT country, total_co2, total_co2 / nullif(sum(total_co2) OVER (), 0) AS co2_share,
       if(total_co2 IS NULL, NULL, rank() OVER (ORDER BY round(total_co2, 6) DESC)) AS co2_rank, peak_anomaly,
       if(peak_anomaly IS NULL, NULL, rank() OVER (ORDER BY peak_anomaly DESC)) AS anomaly_rank
FROM totals FULL JOIN peaks USING (country)
"""
