"""Staged CSV datasets: the normalized form of the feeds, between ingestion and the warehouse."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    min_by,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    struct,
    translate,
    try_element_at,
    xxhash64,
)

from firnline.concurrency import run_in_parallel
from firnline.functions.dates import year_start
from firnline.functions.numbers import finite_or_null
from firnline.measures import ANOMALY, CO2, STATION_MEASURES, STATION_SHEETS, Measure
from firnline.operators.skew import lookup_join
from firnline.sources.csv_files import (
    MALFORMED_LINE,
    line_position,
    read_csv,
    read_csv_permissive,
    write_csv,
)
from firnline.sources.folders import Folder, resolve_current_path, materialize
from firnline.sources.tables import read_table

# The leading header fields of a station file; the measure's sheet name follows as the last field.
STATION_HEADER = ("Year", "Country", "alpha_3", "Region", "Latitude", "Longitude")
# The name of the period column in country files. Both columns hold a date.
PERIOD_HEADER = {ANOMALY: "date", CO2: "year"}

_STATION_FIELDS = "year int, country string, alpha_3 string, region string, latitude double, longitude double"


class StagedData(NamedTuple):
    """Unvalidated rows of all six series, structured like the three staged tables.

    `row_id` orders the rows of each DataFrame by arrival. It can be of any sortable type.
    """

    stations: DataFrame
    temperature: DataFrame
    co2: DataFrame

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> StagedData:
        return cls(
            *(
                read_table(spark, data_dir, f"staged_{name}")
                for name in ("stations", "temperature", "co2")
            )
        )

    @classmethod
    def from_csv(cls, spark: SparkSession, folder: str) -> StagedData:
        """Read the six datasets that `write_csv` wrote to a staging folder."""
        country_dfs = (
            _read_staged_countries(spark, folder, measure) for measure in PERIOD_HEADER
        )
        return cls(_read_staged_stations(spark, folder), *country_dfs)

    @property
    def countries(self) -> dict[Measure, DataFrame]:
        return {ANOMALY: self.temperature, CO2: self.co2}

    def stacked(self) -> DataFrame:
        """Union all series into one DataFrame with `dataset`, `date`, `country`, `region` and `reading`."""
        dataset_names = [measure.staged_dataset for measure in STATION_MEASURES]
        dataset = try_element_at(
            map_from_arrays(lit(list(STATION_SHEETS)), lit(dataset_names)), "sheet"
        )
        stations_df = self.stations.select(
            dataset.alias("dataset"),
            year_start("obs_year").alias("date"),
            "country",
            "region",
            "reading",
        )
        country_dfs = (
            df.select(
                lit(measure.staged_dataset),
                "obs_date",
                "country",
                lit(None),
                measure.feed_column,
            )
            for measure, df in self.countries.items()
        )
        return reduce(DataFrame.union, country_dfs, stations_df)

    def write_csv(self, folder: str) -> None:
        """Write one dataset per series, atomically replacing the folder's previous version."""
        write_csv_datasets(
            {**_build_station_datasets(self.stations), **_build_country_datasets(self)},
            folder,
        )


class StationFiles(NamedTuple):
    """Well-formed rows from station files, and one reject per empty file, unknown header or malformed line."""

    rows: DataFrame
    rejects: DataFrame


def staged_stations(
    spark: SparkSession, data_dir: str, staging: str | None = None
) -> DataFrame:
    """Load staged station rows from the `staging` folder if given, otherwise from the table in `data_dir`."""
    return (
        _read_staged_stations(spark, staging)
        if staging
        else read_table(spark, data_dir, "staged_stations")
    )


def load_staged_countries(
    spark: SparkSession, data_dir: str, measure: Measure, staging: str | None = None
) -> DataFrame:
    """Load a staged country series from the `staging` folder if given, otherwise from the table in `data_dir`."""
    if staging:
        return _read_staged_countries(spark, staging, measure)
    return read_table(spark, data_dir, f"staged_{measure.sensor_type}")


def write_csv_datasets(datasets: Mapping[str, DataFrame], folder: str) -> None:
    """Write named CSV datasets in parallel as a single new version of `folder`."""
    spark = next(iter(datasets.values())).sparkSession
    with Folder(spark, folder).new_version() as version:
        run_in_parallel(
            spark,
            *(
                partial(write_csv, df, f"{version.path}/{name}")
                for name, df in datasets.items()
            ),
        )


def write_station_files(stations_df: DataFrame, folder: str) -> None:
    """Write staged station rows as one dataset per measure, skipping rows from unknown sheets."""
    write_csv_datasets(_build_station_datasets(stations_df), folder)


def read_station_files(spark: SparkSession, paths: str | list[str]) -> StationFiles:
    """Read station data from a file, a folder or a list of files. Each file's header identifies its measure.

    The rows have the columns of `staged_stations`. A file's modification time is used as both its issue time and its
    arrival time.
    """
    paths = resolve_current_path(spark, paths) if isinstance(paths, str) else paths
    headers_df = materialize(_read_file_headers(spark, paths))
    raw_df = read_csv_permissive(spark, paths, f"{_STATION_FIELDS}, reading double")
    issued_at = col("modified_at").cast("timestamp_ntz").alias("issued_at")
    arrival_order = struct(issued_at, "line").alias("row_id")
    df = raw_df.select(
        "*", issued_at, arrival_order, col("line.file").alias("file_path")
    )

    valid_files_df = headers_df.where(isnotnull("sheet")).select("file_path", "sheet")
    df = lookup_join(df, valid_files_df, ["file_path"], row_key=["row_id"])
    valid_df = df.where(isnull(MALFORMED_LINE)).select(
        "row_id",
        xxhash64("file_path").alias("file_id"),
        "issued_at",
        "sheet",
        col("year").alias("obs_year"),
        *(
            nullif(name, lit("")).alias(name)
            for name in ("country", "alpha_3", "region")
        ),
        *(
            finite_or_null(name).alias(name)
            for name in ("latitude", "longitude", "reading")
        ),
    )
    reason_expr = "if(header IS NULL, 'empty_file', 'unknown_header') AS reason"
    bad_files_df = headers_df.where(isnull("sheet")).selectExpr(
        "file_path", "header AS line", reason_expr
    )
    bad_lines_df = df.where(isnotnull(MALFORMED_LINE)).selectExpr(
        "file_path", MALFORMED_LINE, "'malformed_line'"
    )
    return StationFiles(valid_df, bad_files_df.union(bad_lines_df))


def write_indexed_files(staged: StagedData, folder: str) -> None:
    """Write the country series pandas-style, with the row index in an unnamed first column."""
    write_csv_datasets(_build_country_datasets(staged, col("row_id").alias("")), folder)


def read_indexed_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a country series with a leading index column, returning `date`, `country` and `value`."""
    df = read_csv(
        spark,
        path,
        "row_number string, date date, country string, value double",
        check_header=False,
    )
    return df.select(
        "date",
        nullif("country", lit("")).alias("country"),
        finite_or_null("value").alias("value"),
    )


def read_indexed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read and union both country series written by `write_indexed_files`, with `feed` identifying each."""
    root = resolve_current_path(spark, folder)
    feed_dfs = (
        read_indexed_file(spark, f"{root}/{measure.staged_dataset}").withColumn(
            "feed", lit(measure.sensor_type)
        )
        for measure in PERIOD_HEADER
    )
    return reduce(DataFrame.unionByName, feed_dfs).select(
        "feed", "date", "country", "value"
    )


def _read_staged_stations(spark: SparkSession, folder: str) -> DataFrame:
    root = resolve_current_path(spark, folder)
    measure_dfs = (
        read_csv(
            spark,
            f"{root}/{measure.staged_dataset}",
            f"{_STATION_FIELDS}, {measure.feed_column} double",
        )
        .withColumns(
            {"row_id": line_position(), "file_id": xxhash64("_metadata.file_path")}
        )
        .withColumnsRenamed({"year": "obs_year", measure.feed_column: "reading"})
        .withColumn("sheet", lit(measure.feed_column))
        for measure in STATION_MEASURES
    )
    return reduce(DataFrame.unionByName, measure_dfs)


def _read_staged_countries(
    spark: SparkSession, folder: str, measure: Measure
) -> DataFrame:
    """Read a dataset in the `StagedData.write_csv` format, or in the indexed format if its first column is unnamed."""
    path = f"{resolve_current_path(spark, folder)}/{measure.staged_dataset}"
    period_column = PERIOD_HEADER[measure]
    header = spark.read.text(path, recursiveFileLookup=True).first()
    if header and header.value.startswith(","):
        df = read_indexed_file(spark, path)
    else:
        df = read_csv(
            spark,
            path,
            f"{period_column} date, country string, {measure.feed_column} double",
        )
    return df.withColumn("row_id", line_position()).toDF(
        "obs_date", "country", measure.feed_column, "row_id"
    )


def _build_station_datasets(stations_df: DataFrame) -> dict[str, DataFrame]:
    columns = (
        "obs_year",
        "country",
        "alpha_3",
        "region",
        "latitude",
        "longitude",
        "reading",
    )
    return {
        measure.staged_dataset: stations_df.where(col("sheet") == measure.feed_column)
        .select(*columns)
        .toDF(*STATION_HEADER, measure.feed_column)
        for measure in STATION_MEASURES
    }


def _build_country_datasets(
    staged: StagedData, *leading_columns: Column
) -> dict[str, DataFrame]:
    return {
        measure.staged_dataset: df.select(
            *leading_columns,
            col("obs_date").alias(PERIOD_HEADER[measure]),
            "country",
            measure.feed_column,
        )
        for measure, df in staged.countries.items()
    }


def _read_file_headers(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Return each file's first line (null if the file is empty) and, for a valid station header, its sheet name."""
    lines_df = spark.read.text(paths, recursiveFileLookup=True)
    first_block_df = lines_df.where("_metadata.file_block_start = 0")
    indexed_df = first_block_df.select(
        "_metadata.file_path", "value", monotonically_increasing_id().alias("sequence")
    )
    # Scans skip empty files, so add them from the file listing, normalizing its local paths to match the scan's.
    listed_paths = [path.replace(":///", ":/", 1) for path in lines_df.inputFiles()]
    file_listing = pa.table({"file_path": pa.array(listed_paths, pa.string())})
    all_files_df = indexed_df.unionByName(
        spark.createDataFrame(file_listing), allowMissingColumns=True
    )
    headers_df = all_files_df.groupBy("file_path").agg(
        min_by("value", "sequence").alias("header")
    )
    pattern = rf"\A{','.join(STATION_HEADER)},({'|'.join(STATION_SHEETS)})\z"
    normalized_header = translate("header", '"\N{BYTE ORDER MARK}', "")
    return headers_df.withColumn(
        "sheet", nullif(regexp_extract(normalized_header, pattern, 1), lit(""))
    )
