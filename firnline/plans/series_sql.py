"""DuckDB SQL for the per-sensor time series statistics."""

_SERIES_CTE = """
readings AS (
    SELECT sensor_reading_id, sensor_id, reading_date, year(reading_date)::INT AS year,
           CASE WHEN float_reading IS NULL THEN int_reading WHEN isfinite(float_reading) THEN float_reading END AS value
    FROM sensor_readings
), series AS (
    FROM readings WHERE sensor_id IS NOT NULL AND reading_date IS NOT NULL
), usable AS (
    FROM series WHERE value IS NOT NULL
), yearly AS (
    SELECT sensor_id, year, avg(value) AS value FROM usable GROUP BY sensor_id, year
), calendar AS (
    SELECT sensor_id, unnest(generate_series(min(year), max(year))) AS year FROM usable GROUP BY sensor_id
)"""

_SENSOR_TIME_WINDOW = "PARTITION BY sensor_id ORDER BY reading_date, sensor_reading_id"

_OUTLIER_SIDE_EXPR = """
CASE WHEN q1 - 1.5 * (q3 - q1) - value > 1e-9 THEN 'low' WHEN value - q3 - 1.5 * (q3 - q1) > 1e-9 THEN 'high' END
"""

_IQR_FENCES_CTE = f"""
{_SERIES_CTE}, boxes AS (
    SELECT sensor_id, quantile_cont(value, 0.25) AS q1, median(value) AS median, quantile_cont(value, 0.75) AS q3
    FROM usable GROUP BY sensor_id
), fenced AS (
    SELECT *, {_OUTLIER_SIDE_EXPR} AS side FROM usable JOIN boxes USING (sensor_id)
)"""


def _histogram_cte(values_sql: str, n_bins_expr: str) -> str:
    return f"""
{_SERIES_CTE}, counted AS ({values_sql}), layouts AS (
    SELECT sensor_id, count(*) AS n, ({n_bins_expr})::INT AS k, if(min(value) = max(value), 0.5, 0) AS margin,
           min(value) - margin AS low, (max(value) + margin - low) / k AS width
    FROM counted GROUP BY sensor_id
), binned AS (
    SELECT sensor_id, value, least(floor((value - low) / width + 1e-9), k - 1) AS bin
    FROM counted JOIN layouts USING (sensor_id)
), histogram AS (
    SELECT sensor_id, bins.bin, low + bins.bin * width AS bin_start, low + (bins.bin + 1) * width AS bin_end,
           count(value) AS n_values, count(value) / any_value(n * width) AS density
    FROM (SELECT *, unnest(range(k))::INT AS bin FROM layouts) bins LEFT JOIN binned USING (sensor_id, bin)
    GROUP BY ALL
)"""


def _autocorrelation_sql(numbered_rows_sql: str) -> str:
    return f"""
WITH {_SERIES_CTE}, numbered AS ({numbered_rows_sql}), energy AS (
    SELECT sensor_id, if(max(abs(value)) > 1e-9, sum(value * value), NULL) AS squares FROM numbered GROUP BY sensor_id
), lagged AS (
    SELECT *, unnest(range(-10, 11))::INT AS lag FROM numbered
)
SELECT a.sensor_id, lag, sum(a.value * b.value) / any_value(squares) AS autocorrelation
FROM lagged a JOIN numbered b ON b.sensor_id = a.sensor_id AND b.place = a.place + lag
JOIN energy e ON e.sensor_id = a.sensor_id
GROUP BY ALL
"""


FIRST_READINGS_SQL = f"""
WITH {_SERIES_CTE}
SELECT sensor_id, (row_number() OVER ({_SENSOR_TIME_WINDOW}))::INT AS row_no, sensor_reading_id, reading_date, value
FROM usable QUALIFY row_no <= 3
"""

SERIES_COVERAGE_SQL = f"""
WITH {_SERIES_CTE}
SELECT sensor_id, sensor_type, country, region, count(sensor_reading_id) AS n_readings,
       count(sensor_reading_id) - count(value) AS n_missing,
       min(year) FILTER (value IS NOT NULL) AS first_year, max(year) FILTER (value IS NOT NULL) AS last_year
FROM sensors LEFT JOIN locations USING (location_id) LEFT JOIN readings USING (sensor_id)
GROUP BY ALL
"""

MISSING_YEAR_HISTOGRAM_SQL = f"""
WITH {_histogram_cte("SELECT sensor_id, year::DOUBLE AS value FROM series WHERE series.value IS NULL", "50")}
SELECT sensor_id, bin, bin_start, bin_end, n_values AS n_missing FROM histogram
"""

VALUE_HISTOGRAM_SQL = f"WITH {_histogram_cte('FROM usable', 'floor(sqrt(count(*)))')} SELECT * FROM histogram"

MISSING_RUNS_SQL = f"""
WITH {_SERIES_CTE}
SELECT sensor_id, row_number() OVER (PARTITION BY sensor_id ORDER BY values_before) AS run_no,
       min(reading_date) AS first_date, max(reading_date) AS last_date, count(*) AS n_missing
FROM (SELECT *, count(value) OVER ({_SENSOR_TIME_WINDOW}) AS values_before FROM series)
WHERE value IS NULL GROUP BY sensor_id, values_before
"""

READING_GAPS_SQL = f"""
WITH {_SERIES_CTE}
SELECT sensor_reading_id, sensor_id, reading_date, (reading_date - lag(reading_date) OVER ({_SENSOR_TIME_WINDOW}))::INT AS gap_days
FROM usable
"""

SAMPLING_INTERVALS_SQL = f"""
SELECT sensor_id, count(*) AS n_values, avg(gap_days) AS mean_gap_days, max(gap_days) AS max_gap_days
FROM ({READING_GAPS_SQL}) GROUP BY sensor_id
"""

YEARLY_MEAN_SQL = f"""
WITH {_SERIES_CTE}
SELECT sensor_id, make_date(year, 12, 31) AS year_end, count(value) AS n_values, avg(value) AS mean_value
FROM calendar LEFT JOIN usable USING (sensor_id, year) GROUP BY ALL
"""

YEARLY_MEDIAN_SQL = f"""
WITH {_SERIES_CTE}
SELECT sensor_id, make_date(year, 12, 31) AS year_end, median(value) AS median_value
FROM calendar LEFT JOIN usable USING (sensor_id, year) GROUP BY ALL
"""

ROLLING_MEAN_SQL = f"""
WITH {_SERIES_CTE}
SELECT sensor_reading_id, sensor_id, reading_date,
       if(count(*) OVER last_6 = 6, avg(value) OVER last_6, NULL) AS mean_6,
       if(count(*) OVER last_72 = 72, avg(value) OVER last_72, NULL) AS mean_72
FROM usable WINDOW last_6 AS ({_SENSOR_TIME_WINDOW} ROWS 5 PRECEDING), last_72 AS ({_SENSOR_TIME_WINDOW} ROWS 71 PRECEDING)
"""

CHANGE_FROM_FIRST_SQL = f"""
WITH {_SERIES_CTE}
SELECT sensor_reading_id, sensor_id, reading_date, value - first_value(value) OVER ({_SENSOR_TIME_WINDOW}) AS change
FROM series JOIN sensors USING (sensor_id) JOIN locations USING (location_id) WHERE region IS NOT NULL
"""

SERIES_TREND_SQL = f"""
WITH {_SERIES_CTE}
SELECT sensor_id, count(*) AS n_years, max(year) AS last_year, 10 * regr_slope(value, year) AS slope_per_decade,
       regr_intercept(value, year) + regr_slope(value, year) * max(year) AS fitted_last,
       if(max(value) - min(value) >= 1e-9, regr_r2(value, year), NULL) AS r_squared
FROM yearly GROUP BY sensor_id HAVING n_years >= 2
"""

AUTOCORRELATION_SQL = _autocorrelation_sql(
    f"SELECT sensor_id, value, row_number() OVER ({_SENSOR_TIME_WINDOW}) AS place FROM usable"
)

YEARLY_AUTOCORRELATION_SQL = _autocorrelation_sql(
    "SELECT sensor_id, value, row_number() OVER (PARTITION BY sensor_id ORDER BY year) AS place FROM yearly"
)

BOX_STATS_SQL = f"""
WITH {_IQR_FENCES_CTE}
SELECT sensor_id, count(*) AS n_values, q1, median, q3, least(q1, min(value) FILTER (side IS NULL)) AS whisker_low,
       greatest(q3, max(value) FILTER (side IS NULL)) AS whisker_high, count(side) AS n_outliers
FROM fenced GROUP BY sensor_id, q1, median, q3
"""

BOX_OUTLIERS_SQL = f"""
WITH {_IQR_FENCES_CTE}
SELECT sensor_reading_id, sensor_id, reading_date, value, side FROM fenced WHERE side IS NOT NULL
"""

TRIMMED_SERIES_SQL = f"""
WITH RECURSIVE {_SERIES_CTE}, passes(sensor_id, n_values, n_rounds, kept) AS (
    SELECT sensor_id, count(*), 0, list(value) FROM usable GROUP BY sensor_id
    UNION ALL
    SELECT sensor_id, n_values, n_rounds + 1, [value FOR value IN kept IF ({_OUTLIER_SIDE_EXPR}) IS NULL] AS inside
    FROM (SELECT *, list_aggregate(kept, 'quantile_cont', 0.25) AS q1, list_aggregate(kept, 'quantile_cont', 0.75) AS q3
          FROM passes)
    WHERE len(inside) < len(kept)
)
SELECT sensor_id, n_values, n_rounds, len(kept) AS n_kept, list_min(kept) AS min_kept, list_max(kept) AS max_kept,
       list_avg(kept) AS mean_kept
FROM passes QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY sensor_id)
"""

DENSITY_CURVE_SQL = f"""
WITH {_SERIES_CTE}, spans AS (
    SELECT sensor_id, stddev_samp(value) * pow(count(*), -0.2) AS h, min(value) AS low, max(value) AS high
    FROM usable GROUP BY sensor_id HAVING high - low >= 1e-9
), grid AS (
    SELECT *, low - 3 * h + (high - low + 6 * h) * point / 99 AS x
    FROM (SELECT *, unnest(range(100))::INT AS point FROM spans)
)
SELECT sensor_id, point, x, avg(exp(-pow((x - value) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density
FROM grid JOIN usable USING (sensor_id) GROUP BY ALL
"""
