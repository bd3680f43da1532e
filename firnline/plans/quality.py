"""Read-only data quality jobs: warehouse constraint checks and location audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firnline.sources.tables import read_table
from firnline.warehouse import audits, checks
from firnline.warehouse.store import WarehouseTables


def check_one_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored and pending readings with more than one non-null reading column."""
    return checks.find_one_reading_violations(
        **_tables(spark, data_dir, "pending_readings", "sensor_readings")
    )


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate primary keys in the warehouse as if the pending readings had been appended."""
    pending_df = read_table(spark, data_dir, "pending_readings")
    return checks.find_primary_key_violations(
        WarehouseTables.read(spark, data_dir), pending_df
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored and pending rows that reference nonexistent locations or sensors."""
    tables = WarehouseTables.read(spark, data_dir)
    return checks.find_foreign_key_violations(
        tables, tables, **_tables(spark, data_dir, "pending_readings")
    )


def check_column_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming values that exceed the warehouse's string length limits or integer range."""
    names = (
        "staged_stations",
        "staged_temperature",
        "staged_co2",
        "sensors",
        "pending_readings",
    )
    return checks.find_domain_violations(**_tables(spark, data_dir, *names))


def audit_country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations whose alpha-3 code is missing, differs from the lookup or is shared by multiple countries."""
    return audits.find_country_code_problems(
        read_table(spark, data_dir, "locations"),
        read_table(spark, data_dir, "country_lookup"),
    )


def audit_station_coordinates(
    spark: SparkSession, data_dir: str, *, max_km: float = 1000.0
) -> DataFrame:
    """Find stations whose coordinates are missing, swapped, unverifiable or far from the country's other stations."""
    return audits.find_coordinate_problems(
        read_table(spark, data_dir, "locations"), max_km
    )


def max_location_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's most recently inserted location and whether it is the country-level row."""
    return audits.get_latest_locations(read_table(spark, data_dir, "locations"))


def link_station_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link location rows that refer to the same station across duplicate inserts, renames and relocations."""
    return audits.resolve_station_identities(read_table(spark, data_dir, "locations"))


def _tables(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in names}
