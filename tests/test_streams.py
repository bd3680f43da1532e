"""Test that streaming results are independent of micro-batch boundaries, restarts and batch replays."""

import os
from dataclasses import replace
from datetime import date
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from firnline.plans import loading, loading_sql, streams, streams_sql
from firnline.schemas import TABLE_SCHEMAS
from firnline.session import session_settings
from firnline.sources.tables import read_output
from firnline.streaming.runner import BUCKETS_SETTING, KeyedTable, StreamJob
from tests.support.compare import assert_matches_sql, assert_rows_equal
from tests.support.files import REPORT_HEADER, format_report_line, encode_lines
from tests.support.tables import frame

STREAM_CASES = {
    streams.stream_append: ("staged_stations", loading_sql.NEW_STATION_READINGS_SQL),
    streams.stream_ingest_reports: ("trend_reports", streams_sql.CURRENT_ANOMALIES_SQL),
    streams.stream_validate_readings: (
        "pending_readings",
        streams_sql.VALIDATION_COUNTS_SQL,
    ),
    streams.stream_yearly_anomaly: (
        "staged_temperature",
        streams_sql.YEARLY_ANOMALIES_SQL,
    ),
    streams.stream_rolling_anomaly: (
        "staged_temperature",
        streams_sql.ROLLING_ANOMALIES_SQL,
    ),
    streams.stream_latest_station_reading: (
        "staged_stations",
        streams_sql.LATEST_STATION_READINGS_SQL,
    ),
    streams.stream_delivery_monitor: ("staged_stations", streams_sql.DELIVERIES_SQL),
}


def simulate_file_arrivals(source_dir, data_dir, table_name):
    """Set up a data directory with one empty table, then write one file to it on each subsequent iteration."""
    for other_table in set(TABLE_SCHEMAS) - {table_name}:
        (data_dir / f"{other_table}.parquet").symlink_to(
            Path(source_dir, f"{other_table}.parquet")
        )
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir()
    yield
    table = pq.read_table(Path(source_dir, f"{table_name}.parquet"))
    # Deliver station files in reverse row order to simulate out-of-order arrival from parallel writes.
    table = (
        table.sort_by([("row_id", "descending")])
        if table_name == "staged_stations"
        else table
    )
    rows_per_file = len(table) // 3 + 1
    for part in range(3):
        pq.write_table(
            table.slice(part * rows_per_file, rows_per_file),
            table_dir / f"{part}.parquet",
        )
        os.utime(table_dir / f"{part}.parquet", (1_600_000_000 + part,) * 2)
        yield


@pytest.mark.parametrize("job", STREAM_CASES)
def test_results_are_independent_of_batching_restarts_and_replays(
    spark, awkward_tables, tmp_path, monkeypatch, job
):
    table_name, expected_sql = STREAM_CASES[job]
    arrivals = simulate_file_arrivals(awkward_tables, tmp_path, table_name)
    original_start = StreamJob.start

    def run_stream():
        return job(
            spark, str(tmp_path), output=str(tmp_path / "out"), files_per_batch=1
        )

    def start_and_fail_before_commit(stream_job, **trigger):
        def write_and_fail(batch_df, batch_id):
            stream_job.write_batch(batch_df, batch_id)
            raise InterruptedError

        return original_start(
            replace(stream_job, write_batch=write_and_fail), **trigger
        )

    next(arrivals)
    assert run_stream().isEmpty()
    next(arrivals)
    assert not run_stream().isEmpty()
    list(arrivals)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(StreamJob, "start", start_and_fail_before_commit)
        run_stream()
    assert_matches_sql(run_stream(), expected_sql, awkward_tables)
    output_files = set(tmp_path.glob("out/**/*.parquet"))
    assert_matches_sql(run_stream(), expected_sql, awkward_tables)
    assert set(tmp_path.glob("out/**/*.parquet")) == output_files
    assert any(tmp_path.glob("out/checkpoint/state/**/*.changelog")) == (
        job is streams.stream_validate_readings
    )


def test_later_report_upserts_only_the_months_it_contains(
    spark, awkward_tables, tmp_path
):
    options = {"landing": str(tmp_path / "landing"), "output": str(tmp_path / "out")}
    mtimes = count(1_600_000_000)

    def write_report(relative_path, *lines):
        path = tmp_path / "landing" / relative_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(encode_lines(REPORT_HEADER, *lines))
        os.utime(path, (next(mtimes),) * 2)

    write_report(
        "monday/quorvia-TAVG-Trend.txt",
        format_report_line(2000, 1, "1.0"),
        format_report_line(2000, 2, "2.0"),
    )
    streams.stream_ingest_reports(spark, awkward_tables, **options)
    write_report("tuesday/quorvia-TAVG-Trend.txt", format_report_line(2000, 2, "NaN"))
    write_report("tuesday/atl%E4ntis-TAVG-Trend.txt")
    current_df = streams.stream_ingest_reports(spark, awkward_tables, **options)

    expected = [(date(2000, 1, 1), 1.0), (date(2000, 2, 1), None)]
    assert_rows_equal(current_df.select("date", "monthly_anomaly"), expected)
    assert_rows_equal(
        read_output(spark, f"{tmp_path}/out/anomalies").select(
            "date", "monthly_anomaly"
        ),
        expected,
    )
    rejected_df = read_output(spark, f"{tmp_path}/out/rejected_sources")
    assert_rows_equal(
        rejected_df.select("file_name", "reason"),
        [("atl%E4ntis-TAVG-Trend.txt", "unknown_country")],
    )


def test_station_files_are_loaded_in_arrival_order(spark, tmp_path):
    warehouse_dir = str(tmp_path / "warehouse")
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    files = {
        "z [1] 100%.csv": ("Neuschnee", 12),
        "a.csv": ("Neuschnee", 99),
        "b.csv": ("Jahrestemperatur", 4.5),
    }
    for mtime_offset, (file_name, (sheet, value)) in enumerate(
        {**files, "fog.csv": ("Nebeltage", 1)}.items()
    ):
        header = f"Year,Country,alpha_3,Region,Latitude,Longitude,{sheet}"
        (landing_dir / file_name).write_text(
            f"{header}\n1950,Northland,NRT,Höhe,,,{value}\n", "utf-8"
        )
        os.utime(landing_dir / file_name, (1_600_000_000 + mtime_offset,) * 2)

    assert_rows_equal(
        loading.create_warehouse(spark, warehouse_dir).select("n_rows"), [(0,)] * 15
    )
    appended_df = streams.stream_append(
        spark, warehouse_dir, landing=str(landing_dir), output=warehouse_dir
    )
    assert_rows_equal(
        appended_df.select("int_reading", "float_reading"), [(12, None), (None, 4.5)]
    )
    assert_rows_equal(
        read_output(spark, f"{warehouse_dir}/quarantine/station_files").select(
            "reason"
        ),
        [("unknown_header",)],
    )


def test_keyed_table_deduplicates_on_read_and_compacts_only_changed_buckets(
    spark, tmp_path
):
    schema = "key int, revision int"

    def open_table():
        return KeyedTable(spark, str(tmp_path), schema, ["key"], ["revision"])

    table = open_table()
    table.upsert(frame(spark, schema, [(1, 0)]))
    (unchanged_bucket,) = tmp_path.glob("*/bucket=*")
    for revision in [*range(23), 5]:
        table.upsert(frame(spark, schema, [(0, revision)]))
    assert 2 < read_output(spark, str(tmp_path)).count() < 10
    assert_rows_equal(open_table().read(), [(0, 22), (1, 0)])
    assert_rows_equal(
        open_table().read_around(frame(spark, schema, [(1, 9)])), [(1, 0)]
    )

    open_table().fold()
    assert_rows_equal(read_output(spark, str(tmp_path)), [(0, 22), (1, 0)])
    assert [batch_dir.name for batch_dir in unchanged_bucket.iterdir()] == ["batch=1"]


def test_keyed_table_preserves_initial_bucket_count(spark, tmp_path):
    schema = "key int, revision int"
    for revision, n_buckets in enumerate(["3", "7"]):
        with session_settings(spark, {BUCKETS_SETTING: n_buckets}):
            table = KeyedTable(spark, str(tmp_path), schema, ["key"], ["revision"])
        table.upsert(frame(spark, schema, [(key, revision) for key in range(50)]))
    table.fold()
    assert sorted(bucket.name for bucket in tmp_path.glob("*/bucket=*")) == [
        "bucket=0",
        "bucket=1",
        "bucket=2",
    ]
    assert_rows_equal(table.read(), [(key, 1) for key in range(50)])
