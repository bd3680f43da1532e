"""Test that task sizes stay bounded as input grows, without changing results. All test data is synthetic."""

import re
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, spark_partition_id

from firnline.analysis import report
from firnline.operators import distributions
from firnline.operators.skew import ROWS_PER_TASK_SETTING, join_null_safe, lookup_join
from firnline.session import session_settings
from firnline.sources.folders import resolve_current_path
from firnline.warehouse import checks, datasets, loader
from firnline.warehouse.observations import country_observations
from firnline.warehouse.store import Warehouse, WarehouseTables
from tests.support.compare import assert_rows_equal, assert_tables_equal
from tests.support.tables import frame, make_monthly_readings, write_tables

# Tasks target 100 rows here; allow headroom because hash and sampled range partitioning are not perfectly even.
MAX_ROWS_PER_TASK = 250


@pytest.fixture
def small_tasks(spark):
    with session_settings(spark, {ROWS_PER_TASK_SETTING: "20"}):
        yield


@pytest.fixture
def no_broadcast(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@contextmanager
def executed_plans(spark):
    """Yield a list that is populated on exit with the physical plans executed inside the block."""

    def get_sql_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return spark._jsparkSession.sharedState().statusStore().executionsList()

    spark.range(1).collect()
    baseline_id = get_sql_executions().last().executionId()
    plans = []
    yield plans
    recent = get_sql_executions().takeRight(100)
    executions = map(recent.apply, range(recent.size()))
    plans += [
        execution.physicalPlanDescription()
        for execution in executions
        if execution.executionId() > baseline_id
    ]


def get_max_partition_size(df):
    return max(
        Counter(
            row.task for row in df.withColumn("task", spark_partition_id()).collect()
        ).values()
    )


def create_country_warehouse(spark, output_dir, series_lengths):
    """Create warehouse tables with one country per series length, each with that many monthly temperatures."""
    ids = range(1, len(series_lengths) + 1)
    series = (
        make_monthly_readings([float(n * n % 17) for n in range(length)], id_)
        for id_, length in zip(ids, series_lengths)
    )
    data_dir = write_tables(
        output_dir,
        locations=[(id_, None, None, None, f"C{id_:03}", None) for id_ in ids],
        sensors=[(id_, "temperature", id_) for id_ in ids],
        sensor_readings=[row for rows in series for row in rows][::-1],
    )
    return WarehouseTables.read(spark, data_dir)


def test_export_sorts_in_bounded_tasks_and_preserves_global_order(
    spark, tmp_path, small_tasks
):
    tables = create_country_warehouse(spark, tmp_path / "data", [100, 1200, 200])
    with executed_plans(spark) as plans:
        datasets.write_exports(tables, f"{tmp_path}/exports")
    files = sorted(
        Path(
            resolve_current_path(spark, f"{tmp_path}/exports"), "country_temperature"
        ).glob("*.csv")
    )
    rows_by_file = [
        [line.split(",") for line in file.read_text().splitlines()[1:]]
        for file in files
    ]
    exported_keys = [
        (country, day) for rows in rows_by_file for day, country, *_ in rows
    ]
    assert len(exported_keys) == 1500 and exported_keys == sorted(set(exported_keys))
    assert max(map(len, rows_by_file)) <= MAX_ROWS_PER_TASK
    (partitioning_plan,) = (plan for plan in plans if "sensor_readings.parquet" in plan)
    assert ") Sort" not in partitioning_plan


@pytest.mark.parametrize("n_null", [1, 900])
def test_primary_key_check_runs_in_bounded_tasks(spark, small_tasks, n_null):
    stored_df = spark.range(2000).toDF("sensor_reading_id")
    pending_df = stored_df.union(spark.range(n_null).selectExpr("bigint(NULL)"))
    tables = WarehouseTables(
        frame(spark, "locations", []), frame(spark, "sensors", []), stored_df
    )
    violations_df = checks.find_primary_key_violations(tables, pending_df)
    expected_duplicates = [
        ("sensor_readings", id_, "repeated", 2, 1) for id_ in range(2000)
    ]
    assert_rows_equal(
        violations_df,
        [*expected_duplicates, ("sensor_readings", None, "null_id", n_null, n_null)],
    )
    assert get_max_partition_size(violations_df) <= MAX_ROWS_PER_TASK


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize(
    "key", ["id % 500", "if(id < 900, id % 2, id % 500)"], ids=["even", "hot"]
)
def test_large_lookup_join_runs_in_bounded_tasks(
    spark, small_tasks, no_broadcast, key, nulls_match
):
    facts_df = spark.range(2000).selectExpr("id", f"int(nullif({key}, 0)) AS key")
    lookup_df = spark.range(450).selectExpr("nullif(id, 0) AS key", "id * 2 AS label")
    joined_df = lookup_join(
        facts_df, lookup_df, ["key"], "left", row_key=["id"], nulls_match=nulls_match
    )
    expected_df = (
        join_null_safe(facts_df, lookup_df, ["key"], "left")
        if nulls_match
        else facts_df.join(lookup_df, "key", "left")
    )
    assert_tables_equal(joined_df.toArrow(), expected_df.toArrow())
    assert get_max_partition_size(joined_df) <= MAX_ROWS_PER_TASK


def test_one_decade_of_readings_is_written_in_bounded_tasks(
    spark, tmp_path, small_tasks
):
    tables = create_country_warehouse(spark, tmp_path / "data", [100] * 15)
    warehouse = Warehouse(spark, tmp_path / "warehouse").create()
    warehouse.append(tables)
    stored_df = warehouse.read().sensor_readings
    assert_tables_equal(stored_df.toArrow(), tables.sensor_readings.toArrow())
    assert (
        max(Counter(stored_df.select(input_file_name()).collect()).values())
        <= MAX_ROWS_PER_TASK
    )


def test_load_deduplicates_readings_in_bounded_tasks(spark, tmp_path, small_tasks):
    # The last 500 rows duplicate the first date; deduplication keeps only the first row for that date.
    date_expr = "date_add(DATE '2000-01-01', int(if(id < 1500, id, 0))) AS obs_date"
    staged_df = spark.range(2000).selectExpr(
        "id AS row_id", date_expr, "'A' AS country", "double(id) AS monthly_anomaly"
    )
    observations = country_observations(staged_df, frame(spark, "staged_co2", []))
    readings_df = loader.plan_load(
        Warehouse(spark, tmp_path).create(), observations
    ).rows.sensor_readings
    assert_rows_equal(
        readings_df.select("float_reading"), [(float(n),) for n in range(1500)]
    )
    assert_rows_equal(
        readings_df.select("sensor_reading_id"), [(n + 1,) for n in range(1500)]
    )
    rows_per_file_df = (
        readings_df.withColumn("file", input_file_name()).groupBy("file").count()
    )
    assert rows_per_file_df.agg(F.max("count")).first()[0] <= MAX_ROWS_PER_TASK


@pytest.mark.parametrize("n_points", [2, 60])
def test_density_curve_aggregates_without_grouping_by_point(spark, capsys, n_points):
    series_df = spark.range(9000).selectExpr(
        "id % 1 AS key", "id AS sensor_reading_id", "sqrt(id) AS value"
    )
    values = np.sqrt(np.arange(9000))
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    grid = np.linspace(-3 * bandwidth, values.max() + 3 * bandwidth, n_points)
    density = (
        np.exp(-0.5 * ((grid[:, None] - values) / bandwidth) ** 2).mean(axis=1)
        / bandwidth
        / np.sqrt(2 * np.pi)
    )
    curve_df = distributions.density_curve(series_df, ["key"], n_points)
    assert_rows_equal(
        curve_df, [(0, point, grid[point], density[point]) for point in range(n_points)]
    )
    curve_df.explain()
    assert not re.search(r"keys=\[[^]]*point#", capsys.readouterr().out)


def test_report_shuffles_readings_only_once(spark, tmp_path, small_tasks, no_broadcast):
    tables = create_country_warehouse(spark, tmp_path / "data", [15] * 40)
    report_dir = f"{tmp_path}/report"
    with executed_plans(spark) as plans:
        report.write_climate_report(tables, report_dir)
    for name, n_rows in {
        "smoothed_trends": 30,
        "autocorrelation": 21,
        "yearly_autocorrelation": 3,
    }.items():
        (plan,) = (plan for plan in plans if f"/v000001/{name}," in plan)
        assert "Exchange" not in plan
        assert report.read_report_table(spark, report_dir, name).count() == 40 * n_rows
    for name in ("overview", "histograms", "density_curves"):
        (plan,) = (plan for plan in plans if f"/v000001/{name}," in plan)
        assert not re.search(r"\) Exchange\nInput .*\bvalue#", plan)
    assert not spark.catalog.listTables(pattern="firnline_*")
