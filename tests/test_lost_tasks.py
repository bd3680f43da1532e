"""Test that retrying a task that failed after emitting rows does not drop or duplicate any rows."""

from pyspark import TaskContext
from pyspark.sql.functions import col

from firnline.operators.ordering import number_rows_unordered, number_rows
from firnline.plans.loading_sql import NEW_STATION_READINGS_SQL
from firnline.schemas import READING_KEY
from firnline.sources.tables import read_table
from firnline.warehouse.loader import load
from firnline.warehouse.observations import station_observations
from firnline.warehouse.store import get_or_create_working_copy
from firnline.warehouse.views import get_readings_after
from tests.support.compare import assert_matches_sql, assert_rows_equal


def fail_first_task_attempt(df):
    """Return the same rows, but make every task that reads them fail at the end of its first attempt."""

    def inject_failure(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError

    return df.mapInArrow(inject_failure, df.schema)


def test_row_numbering_is_correct_after_task_retry(spark, as_on_a_cluster):
    df = fail_first_task_attempt(spark.range(2000, numPartitions=4))
    assert_rows_equal(
        number_rows(df, "place", [-col("id")], row_key=["id"]),
        [(i, 2000 - i) for i in range(2000)],
    )
    assert_rows_equal(
        number_rows_unordered(df, "place").select("place"),
        [(i + 1,) for i in range(2000)],
    )


def test_load_is_correct_after_task_retry(spark, awkward_tables, tmp_path):
    warehouse = get_or_create_working_copy(spark, awkward_tables, str(tmp_path))
    staged_df = fail_first_task_attempt(
        read_table(spark, awkward_tables, "staged_stations")
    )
    previous_max_id = load(warehouse, station_observations(staged_df))
    inserted_df = get_readings_after(warehouse.read(), previous_max_id).select(
        *READING_KEY, "int_reading", "float_reading"
    )
    assert_matches_sql(inserted_df, NEW_STATION_READINGS_SQL, awkward_tables)
