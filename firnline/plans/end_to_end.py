"""Run the end-to-end pipeline as a single job."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from firnline.concurrency import run_in_parallel
from firnline.sources.feeds import Feeds, report_rejects
from firnline.sources.folders import materialize, resolve_output_path
from firnline.sources.staging import StagedData
from firnline.sources.workbooks import SheetLayout
from firnline.warehouse.datasets import read_exports, write_exports
from firnline.warehouse.loader import load
from firnline.warehouse.observations import all_observations
from firnline.warehouse.store import Warehouse


def feeds_to_exports(
    spark: SparkSession,
    data_dir: str,
    *,
    landing: str | None = None,
    country: str | None = None,
    alpha_3: str | None = None,
    marker: str | None = None,
    country_lookup_json: str | None = None,
    station_lookup_csv: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Process landing files into `staging`, a rebuilt `warehouse` and `exports`, and return all exported rows.

    Each stage does a full refresh and publishes a new version, so rerunning after an interruption produces the same
    exports. The warehouse is loaded from the cleaned DataFrames rather than the staging CSVs, which lack the source
    positions used as tie-breakers when deduplicating readings.
    """
    output_dir = resolve_output_path(spark, output)
    layout = SheetLayout(marker=marker)
    feeds = Feeds(
        spark,
        data_dir,
        landing,
        country,
        alpha_3,
        layout,
        country_lookup_json,
        station_lookup_csv,
    )
    staged_data = StagedData(
        *run_in_parallel(spark, *(partial(materialize, df) for df in feeds.tidy()))
    )
    warehouse = Warehouse(spark, f"{output_dir}/warehouse")
    with warehouse.rebuilding() as new_warehouse:
        run_in_parallel(
            spark,
            lambda: load(new_warehouse, all_observations(staged_data), feeds.countries),
            lambda: staged_data.write_csv(f"{output_dir}/staging"),
            lambda: report_rejects(
                feeds.bad_sources(), f"{output_dir}/rejected_sources"
            ),
        )
    write_exports(warehouse.read(), f"{output_dir}/exports")
    return read_exports(spark, f"{output_dir}/exports")
