"""Explicit schemas and natural keys. No reader in this package infers a schema from external data."""

WAREHOUSE_SCHEMAS = {
    "locations": (
        "location_id bigint, latitude double, longitude double, region string, country string, alpha_3 string"
    ),
    "sensors": "sensor_id bigint, sensor_type string, location_id bigint",
    "sensor_readings": (
        "sensor_reading_id bigint, reading_date date, int_reading int, float_reading double, "
        "bool_reading boolean, sensor_id bigint"
    ),
}

TABLE_SCHEMAS = {
    "country_lookup": "feed_name string, url string, db_name string, alpha3 string, aliases array<string>",
    "station_lookup": "region string, region_cleaned string, latitude double, longitude double, country string",
    "trend_reports": "report_id bigint, file_name string, landed_at timestamp_ntz, status_code int, body binary",
    "co2_exports": "export_id bigint, file_name string, landed_at timestamp_ntz, status_code int, body binary",
    "station_workbooks": (
        "workbook_id bigint, file_name string, landed_at timestamp_ntz, country string, alpha_3 string, "
        "marker string, body binary"
    ),
    "staged_stations": (
        "row_id bigint, file_id bigint, issued_at timestamp_ntz, sheet string, obs_year int, country string, "
        "alpha_3 string, region string, latitude double, longitude double, reading double"
    ),
    "staged_temperature": "row_id bigint, obs_date date, country string, monthly_anomaly double",
    "staged_co2": "row_id bigint, obs_date date, country string, co2 double",
    # `int_reading` is wider than in the warehouse so that out-of-range values can be read and reported.
    "pending_readings": (
        "sensor_reading_id bigint, reading_date date, int_reading bigint, float_reading double, "
        "bool_reading boolean, sensor_id bigint"
    ),
    **WAREHOUSE_SCHEMAS,
}

READING_COLUMNS = ("int_reading", "float_reading", "bool_reading")

# A location is a station, or a whole country if its region is null.
LOCATION_KEY = ("country", "region")
SERIES_KEY = (*LOCATION_KEY, "sensor_type")
READING_KEY = (*SERIES_KEY, "reading_date")

READING_ID = ("sensor_reading_id",)
TIME_ORDER = ("reading_date", "sensor_reading_id")

# Maximum length, in characters, of each text column in the warehouse.
TEXT_LIMITS = {"region": 60, "country": 60, "alpha_3": 3, "sensor_type": 100}
