"""Common table expressions shared by the DuckDB reference queries."""

ENRICHED_READINGS_CTE = """
placed AS (
    SELECT r.*, s.sensor_type, l.location_id, l.country, l.region, l.alpha_3,
           if(isfinite(float_reading), float_reading, NULL) AS finite_float,
           if(sensor_type = 'new_snow', int_reading::DOUBLE, finite_float) AS measured
    FROM sensor_readings r JOIN sensors s USING (sensor_id) JOIN locations l USING (location_id)
)"""

SHEET_TYPES_CTE = """
sheet_types(sheet, sensor_type) AS (
    VALUES ('Neuschnee', 'new_snow'), ('Sonnenscheindauer', 'sunshine'),
           ('Jahresniederschlag', 'precipitation'), ('Jahrestemperatur', 'temperature')
)"""


def pearson_sql(x: str, y: str) -> str:
    return f"if(max({x}) - min({x}) >= 1e-9 AND max({y}) - min({y}) >= 1e-9, corr({x}, {y}), NULL)"
