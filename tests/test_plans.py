"""Check the jobs' physical plans for pushdown, column pruning and redundant scans."""

import re

import pytest

from firnline.operators.skew import ROWS_PER_TASK_SETTING
from firnline.plans import countries, series, stations
from firnline.session import session_settings


def get_physical_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_tables, capsys):
    plan = get_physical_plan(
        countries.smoothed_trend_panel(spark, sample_tables), capsys
    )
    pushed_filters = " ".join(re.findall("PushedFilters: .*", plan))
    assert all(
        predicate in pushed_filters
        for predicate in ("IsNull(region)", "In(sensor_type", "IsNotNull(reading_date)")
    )
    assert not re.search("ReadSchema: .*(int_reading|bool_reading|latitude)", plan)


def test_preview_applies_limit_before_shuffle(spark, sample_tables, capsys):
    assert re.search(
        r"row_number\(\), 3, Partial",
        get_physical_plan(series.preview_rows(spark, sample_tables), capsys),
    )


@pytest.mark.parametrize(
    ("job", "most_scans"), [(series.box_stats, 1), (series.box_outliers, 2)]
)
def test_planning_does_not_rescan_readings(spark, sample_tables, job, most_scans):
    def get_sql_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return spark._jsparkSession.sharedState().statusStore().executionsList()

    spark.range(1).collect()
    baseline_id = get_sql_executions().last().executionId()
    with session_settings(spark, {ROWS_PER_TASK_SETTING: "5000"}):
        job(spark, sample_tables).collect()
    recent = get_sql_executions().takeRight(50)
    job_executions = (
        execution
        for execution in map(recent.apply, range(recent.size()))
        if execution.executionId() > baseline_id
    )
    scan_flags = [
        "sensor_readings.parquet" in execution.physicalPlanDescription()
        for execution in job_executions
    ]
    assert len(scan_flags) > 2 and sum(scan_flags) == most_scans
