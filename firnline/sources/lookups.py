"""Country and station lookup tables: file I/O and mapping of feed spellings to canonical names."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    from_json,
    lit,
    map_from_entries,
    pmod,
    posexplode,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from firnline.schemas import TABLE_SCHEMAS
from firnline.sources.csv_files import read_csv
from firnline.sources.folders import Folder, resolve_current_path

_COUNTRY_ENTRY_SCHEMA = (
    "struct<url: string, db_name: string, alpha3: string, aliases: array<string>>"
)
_COUNTRIES_PER_FILE = 5_000
_SINGLE_COUNTRY_STATION_SCHEMA = (
    "region string, region_cleaned string, latitude double, longitude double"
)


def write_country_lookup(countries_df: DataFrame, path: str) -> None:
    """Write the lookup as JSON files of bounded size, each a single object keyed by feed name."""
    n_files = max(1, math.ceil(countries_df.count() / _COUNTRIES_PER_FILE))
    entry = struct("feed_name", struct("url", "db_name", "alpha3", "aliases"))
    json_df = countries_df.groupBy(pmod(xxhash64("feed_name"), lit(n_files))).agg(
        to_json(map_from_entries(sort_array(collect_list(entry)))).alias("value")
    )
    with Folder(countries_df.sparkSession, path).new_version() as version:
        json_df.select("value").write.option("maxRecordsPerFile", 1).text(version.path)


def read_country_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read the JSON objects at `path` as one row per key. Fails on a malformed file instead of dropping entries."""
    json_df = spark.read.text(resolve_current_path(spark, path), wholetext=True)
    entries = from_json(
        "value", f"map<string, {_COUNTRY_ENTRY_SCHEMA}>", {"mode": "FAILFAST"}
    )
    return json_df.select(explode(entries).alias("feed_name", "entry")).select(
        "feed_name", "entry.*"
    )


def read_station_lookup(
    spark: SparkSession, path: str, country: str | None = None
) -> DataFrame:
    """Read a CSV file with the header Region, Region_cleaned, Latitude, Longitude, Country.

    The file of a single country has no Country column; pass its `country` instead.
    """
    if country is None:
        return read_csv(
            spark, resolve_current_path(spark, path), TABLE_SCHEMAS["station_lookup"]
        )
    return read_csv(
        spark, resolve_current_path(spark, path), _SINGLE_COUNTRY_STATION_SCHEMA
    ).withColumn("country", lit(country))


def countries_by_header(countries_df: DataFrame) -> DataFrame:
    """Map each export `header` to one `country`, preferring aliases over feed names, then the lowest `db_name`."""
    aliases_df = countries_df.select(
        explode("aliases").alias("header"), lit(0).alias("precedence"), "db_name"
    )
    feed_names_df = countries_df.select(
        col("feed_name").alias("header"), lit(1).alias("precedence"), "db_name"
    )
    best_match = F.min(struct("precedence", "db_name"))
    return (
        aliases_df.unionByName(feed_names_df)
        .groupBy("header")
        .agg(best_match["db_name"].alias("country"))
    )


def stations_by_header(stations_df: DataFrame) -> DataFrame:
    """Map each `country` and `header` to one station, preferring raw over cleaned names, then the lowest raw name."""
    names_df = stations_df.select(
        "*", posexplode(array("region", "region_cleaned")).alias("precedence", "header")
    )
    best_match = F.min(
        struct("precedence", "region", "region_cleaned", "latitude", "longitude")
    )
    return (
        names_df.groupBy("country", "header")
        .agg(best_match.alias("best"))
        .select(
            "country",
            "header",
            col("best.region_cleaned").alias("region"),
            "best.latitude",
            "best.longitude",
        )
    )


def country_codes(countries_df: DataFrame) -> DataFrame:
    """Return one row per `db_name`, as `country`, with its lowest code as `alpha_3`. Codes are not unique."""
    return countries_df.groupBy(col("db_name").alias("country")).agg(
        F.min("alpha3").alias("alpha_3")
    )
