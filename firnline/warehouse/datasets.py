"""The six published datasets and their CSV export."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    isnotnull,
    lit,
    when,
    year,
)

from firnline.functions.dates import year_start
from firnline.functions.readings import at_level, measured_value
from firnline.measures import MEASURES, STATION, Measure
from firnline.operators.skew import sort_balanced
from firnline.session import session_settings
from firnline.sources.csv_files import read_csv
from firnline.sources.folders import (
    resolve_current_path,
    materialize,
    releasing_scratch,
)
from firnline.sources.staging import write_csv_datasets
from firnline.warehouse.store import WarehouseTables
from firnline.warehouse.views import enrich_readings

DATASETS = {measure.published_dataset: measure for measure in MEASURES}

# Allow more concurrent file writers than datasets; otherwise each task sorts all its rows for the partitioned write.
_CONCURRENT_WRITER_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": str(len(DATASETS) + 1)
}


def published_readings(
    tables: WarehouseTables, measures: Sequence[Measure]
) -> DataFrame:
    """Return the unsorted readings of `measures`, with the numeric value as `reading`. Null values are kept."""
    levels = {measure.level for measure in measures}
    level = next(iter(levels)) if len(levels) == 1 else None
    readings = enrich_readings(
        tables, level, sorted({measure.sensor_type for measure in measures})
    )
    dataset = coalesce(
        *(
            when(
                at_level(measure.level) & (col("sensor_type") == measure.sensor_type),
                measure.published_dataset,
            )
            for measure in measures
        )
    )
    return readings.select(
        dataset.alias("dataset"),
        "sensor_type",
        "sensor_reading_id",
        "reading_date",
        "country",
        "region",
        "alpha_3",
        measured_value().alias("reading"),
    ).where(isnotnull("dataset"))


def published_dataset(tables: WarehouseTables, name: str) -> DataFrame:
    """Return one of `DATASETS`, sorted by region or country, with its value column named after the sensor type."""
    if name not in DATASETS:
        raise ValueError(
            f"There is no dataset {name!r}; choose from {', '.join(DATASETS)}."
        )
    return _format_for_export(
        published_readings(tables, [DATASETS[name]]), DATASETS[name]
    )


@releasing_scratch()
def write_exports(tables: WarehouseTables, folder: str) -> None:
    """Write all six datasets as sorted CSV. The tables are joined once, and each sort reads only its own partition."""
    with session_settings(tables.locations.sparkSession, _CONCURRENT_WRITER_SETTINGS):
        readings = materialize(
            published_readings(tables, MEASURES), partition_by=["dataset"]
        )
    datasets = {
        name: _format_for_export(readings.where(col("dataset") == name), measure)
        for name, measure in DATASETS.items()
    }
    write_csv_datasets(datasets, folder)


def read_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Read all six exported datasets into one DataFrame: `dataset`, `country`, `region`, `date` and `reading`."""
    root = resolve_current_path(spark, folder)

    def read_dataset(name: str, measure: Measure) -> DataFrame:
        is_station = measure.level == STATION
        keys = (
            "year int, country string, region string"
            if is_station
            else "date date, country string, alpha_3 string"
        )
        return read_csv(
            spark,
            f"{root}/{name}",
            f"{keys}, {measure.sensor_type} {_value_type(measure)}",
        ).select(
            lit(name).alias("dataset"),
            "country",
            (col("region") if is_station else lit(None).cast("string")).alias("region"),
            (year_start("year") if is_station else col("date")).alias("date"),
            col(measure.sensor_type).cast("double").alias("reading"),
        )

    return reduce(
        DataFrame.unionByName,
        (read_dataset(name, measure) for name, measure in DATASETS.items()),
    )


def _value_type(measure: Measure) -> str:
    return "int" if measure.reading_column == "int_reading" else "double"


def _format_for_export(readings: DataFrame, measure: Measure) -> DataFrame:
    """Sort the readings and select the export columns.

    Date and id break ties, which makes the order deterministic and lets Spark split a skewed location.
    """
    value = col("reading").cast(_value_type(measure)).alias(measure.sensor_type)
    if measure.level == STATION:
        location_columns = ["region", "country"]
        columns = [year("reading_date").alias("year"), "country", "region"]
    else:
        location_columns = ["country"]
        columns = [col("reading_date").alias("date"), "country", "alpha_3"]
    order = map(
        asc_nulls_last, [*location_columns, "reading_date", "sensor_reading_id"]
    )
    return sort_balanced(readings, *order).select(*columns, value)
