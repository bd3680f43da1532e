"""Jobs that create, load and maintain a warehouse. In this module, `output` is the warehouse directory.

Jobs that modify existing rows operate on the warehouse at `output`. If it does not exist, it is initialised from a
copy of the tables in `data_dir`, leaving the source tables unchanged.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnotnull, year

from firnline.functions.readings import numeric_value
from firnline.measures import ANOMALY, CO2
from firnline.operators.ordering import number_rows
from firnline.schemas import READING_KEY, SERIES_KEY
from firnline.sources.folders import Folder, resolve_output_path
from firnline.sources.staging import StagedData, load_staged_countries, staged_stations
from firnline.sources.tables import read_table, unused_folders
from firnline.warehouse import (
    bulk,
    checks,
    compaction,
    corrections,
    dimensions,
    loader,
    views,
)
from firnline.warehouse.observations import (
    all_observations,
    country_observations,
    station_file_observations,
    station_observations,
)
from firnline.warehouse.store import (
    Warehouse,
    WarehouseTables,
    get_or_create_working_copy,
)


def create_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an empty warehouse in `data_dir` and return its column statistics. Existing tables are preserved."""
    return describe_warehouse(spark, Warehouse(spark, data_dir).create().root)


def rebuild_warehouse(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Recreate and reload the three tables, then return row and null counts for every column."""
    warehouse = Warehouse(spark, resolve_output_path(spark, output))
    if Folder(spark, warehouse.root).uri == Folder(spark, data_dir).uri:
        raise ValueError(
            "A warehouse cannot be rebuilt in the folder that it is filled from."
        )
    with warehouse.rebuilding() as new_warehouse:
        new_warehouse.append(WarehouseTables.read(spark, data_dir))
    return describe_warehouse(spark, warehouse.root)


def describe_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordinal position, row count and null count of every column in the three tables."""

    def describe_table(table_name: str, df: DataFrame) -> DataFrame:
        stats_sql = ", ".join(
            f"struct('{column}' AS column_name, {ordinal} AS ordinal, count(*) AS n_rows, "
            f"count(*) - count({column}) AS n_null)"
            for ordinal, column in enumerate(df.columns, start=1)
        )
        return df.selectExpr(f"array({stats_sql}) AS columns").selectExpr(
            f"'{table_name}' AS table_name", "inline(columns)"
        )

    tables = WarehouseTables.read(spark, data_dir).by_name()
    return reduce(DataFrame.union, map(describe_table, tables, tables.values()))


def initial_load(
    spark: SparkSession,
    data_dir: str,
    *,
    staging: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Normalise all six staged series, from their tables or a `staging` directory, into a new warehouse."""
    staged_data = (
        StagedData.from_csv(spark, staging)
        if staging
        else StagedData.from_tables(spark, data_dir)
    )
    warehouse = Warehouse(spark, resolve_output_path(spark, output)).create()
    loaded_df = _load_and_read_back(
        warehouse,
        all_observations(staged_data),
        read_table(spark, data_dir, "country_lookup"),
    )
    return loaded_df.select(
        *READING_KEY,
        "int_reading",
        "float_reading",
        "location_id",
        "sensor_id",
        "sensor_reading_id",
    )


def incremental_append(
    spark: SparkSession,
    data_dir: str,
    *,
    station_csv: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Append staged station rows, or the files at `station_csv`, skipping records that already exist."""
    warehouse = get_or_create_working_copy(spark, data_dir, output)
    appended_df = _load_and_read_back(
        warehouse, _read_station_observations(warehouse, data_dir, station_csv)
    )
    return appended_df.select(
        *READING_KEY, "int_reading", "float_reading", "sensor_id", "sensor_reading_id"
    )


def resume_station_load(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Resume an interrupted station load, validate warehouse integrity, and return per-sensor statistics."""
    warehouse = Warehouse(spark, resolve_output_path(spark, output)).create()
    loader.load(
        warehouse, station_observations(read_table(spark, data_dir, "staged_stations"))
    )
    tables = warehouse.read()
    checks.validate_integrity(tables)
    value_col = numeric_value()
    sensor_stats_df = tables.sensor_readings.groupBy("sensor_id").agg(
        count("*").alias("n_readings"),
        count_if(value_col.isNull()).alias("n_missing"),
        year(F.min("reading_date")).alias("first_year"),
        year(F.max("reading_date")).alias("last_year"),
        F.min(value_col).alias("min_value"),
        F.max(value_col).alias("max_value"),
    )
    summary_df = views.join_to_all_sensors(
        tables, sensor_stats_df, ["n_readings", "n_missing"]
    )
    return summary_df.select(*SERIES_KEY, *sensor_stats_df.drop("sensor_id").columns)


def append_country_series(
    spark: SparkSession,
    data_dir: str,
    *,
    staging: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Append country temperatures and CO2, from their tables or a `staging` directory, to an existing warehouse."""
    temperature_df, co2_df = (
        load_staged_countries(spark, data_dir, measure, staging)
        for measure in (ANOMALY, CO2)
    )
    observations_df = country_observations(temperature_df, co2_df)
    countries_df = read_table(spark, data_dir, "country_lookup")
    appended_df = _load_and_read_back(
        get_or_create_working_copy(spark, data_dir, output),
        observations_df,
        countries_df,
    )
    return appended_df.select(
        "country",
        "sensor_type",
        "reading_date",
        "float_reading",
        "sensor_id",
        "sensor_reading_id",
    )


def upsert_station_corrections(
    spark: SparkSession,
    data_dir: str,
    *,
    station_csv: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Upsert station rows into the warehouse, replacing existing values with the most recently issued ones."""
    warehouse = get_or_create_working_copy(spark, data_dir, output)
    return corrections.upsert(
        warehouse, _read_station_observations(warehouse, data_dir, station_csv)
    )


def update_conflict_report(
    spark: SparkSession, data_dir: str, *, staging: str | None = None
) -> DataFrame:
    """Preview an update by counting invalid, existing, conflicting, new and duplicate rows per station file."""
    observations_df = station_observations(staged_stations(spark, data_dir, staging))
    return loader.preview_load(WarehouseTables.read(spark, data_dir), observations_df)


def bulk_copy_readings(
    spark: SparkSession,
    data_dir: str,
    *,
    pending_csv: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Bulk-append pending readings, quarantining rows that violate warehouse constraints."""
    if pending_csv:
        pending_df = bulk.read_pending_csv(spark, pending_csv)
    else:
        pending_df = read_table(spark, data_dir, "pending_readings")
    return bulk.bulk_copy(
        get_or_create_working_copy(spark, data_dir, output), pending_df
    )


def compact_warehouse(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Merge duplicate locations and sensors and deduplicate readings. `output` may be the same as `data_dir`."""
    return compaction.compact(
        WarehouseTables.read(spark, data_dir),
        Warehouse(spark, resolve_output_path(spark, output)),
    )


def list_unused_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List directories no longer referenced by the tables in a warehouse or other output directory.

    Age does not identify them, because an unchanged decade partition keeps its original files. This job deletes
    nothing; the listed directories can be removed once all readers that started before it have finished.
    """
    output_dirs = (Folder(spark, path) for path in Folder(spark, data_dir).find("*"))
    rows = [
        (folder.uri, folder.n_bytes())
        for output_dir in output_dirs
        for folder in unused_folders(output_dir)
    ]
    return spark.createDataFrame(rows, "path string, n_bytes bigint")


def derive_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct staged locations with their last known coordinates and country codes."""
    countries_df = read_table(spark, data_dir, "country_lookup")
    locations_df = dimensions.derive_location_attributes(
        _read_staged_rows_with_location(spark, data_dir),
        countries_df,
        count("*").alias("n_rows"),
    )
    return locations_df.select(
        "country", "region", "latitude", "longitude", "alpha_3", "n_rows"
    )


def assign_dimension_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up location and sensor ids for each staged series, assigning new ids above the current maximums."""
    locations_df, sensors_df = (
        read_table(spark, data_dir, name) for name in ("locations", "sensors")
    )
    series_df = (
        _read_staged_rows_with_location(spark, data_dir)
        .where(isnotnull("sensor_type"))
        .select(*SERIES_KEY)
        .distinct()
    )
    max_ids = dimensions.highest_ids(location_id=[locations_df], sensor_id=[sensors_df])
    matched_df = dimensions.match_series(series_df, locations_df, sensors_df)
    resolved_df = dimensions.assign_new_series_ids(
        matched_df, max_ids["location_id"], max_ids["sensor_id"]
    )
    return resolved_df.select(
        *SERIES_KEY, "location_id", "sensor_id", "new_location", "new_sensor"
    )


def assign_reading_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequential ids to staged temperature rows, then CO2 rows, starting after the maximum reading id."""
    feed_dfs = (
        read_table(spark, data_dir, f"staged_{feed}").selectExpr(
            f"'{feed}' AS feed", f"{feed_index} AS turn", "row_id"
        )
        for feed_index, feed in enumerate(("temperature", "co2"))
    )
    max_ids = dimensions.highest_ids(
        sensor_reading_id=[read_table(spark, data_dir, "sensor_readings")]
    )
    sort_cols = ["turn", "row_id"]
    staged_df = reduce(DataFrame.union, feed_dfs)
    return number_rows(
        staged_df,
        "sensor_reading_id",
        sort_cols,
        row_key=sort_cols,
        after=max_ids["sensor_reading_id"],
    ).drop("turn")


def _load_and_read_back(
    warehouse: Warehouse,
    observations_df: DataFrame,
    countries_df: DataFrame | None = None,
) -> DataFrame:
    previous_max_id = loader.load(warehouse, observations_df, countries_df)
    return views.get_readings_after(warehouse.read(), previous_max_id)


def _read_station_observations(
    warehouse: Warehouse, data_dir: str, station_csv: str | None
) -> DataFrame:
    if station_csv:
        return station_file_observations(warehouse, station_csv)
    return station_observations(
        read_table(warehouse.spark, data_dir, "staged_stations")
    )


def _read_staged_rows_with_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged rows that have a location, including invalid rows. Only station rows have a non-null `sheet`."""
    observations_df = all_observations(StagedData.from_tables(spark, data_dir))
    return observations_df.where(
        "country IS NOT NULL AND (sheet IS NULL OR region IS NOT NULL)"
    )
