"""Tests for warehouse loads, upserts and maintenance jobs, including failure recovery and idempotency."""

import csv
import math
import shutil
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from firnline.plans import loading
from firnline.sources.folders import Folder
from firnline.sources.staging import StagedData
from firnline.sources.tables import MissingTableError, Table, read_output
from firnline.warehouse import audits, bulk, checks, corrections, loader
from firnline.warehouse.catalogue import SeriesCatalogue
from firnline.warehouse.observations import station_observations
from firnline.warehouse.store import (
    Warehouse,
    WarehouseTables,
    get_or_create_working_copy,
)
from tests.support.compare import assert_rows_equal
from tests.support.tables import frame, write_tables

Y2000 = date(2000, 1, 1)
Y2001 = date(2001, 1, 1)
Y2002 = date(2002, 1, 1)

# Höhe is duplicated. Sensor 12 and location 6 do not exist, so the rows that reference them are orphans.
LOCATIONS = [
    (1, 47.0, 9.0, "Höhe", "Northland", "NRT"),
    (3, None, None, None, "Northland", "NRT"),
]
LOCATIONS += [(5, 47.1, 9.1, "Höhe", "Northland", "NRT")]
SENSORS = [(4, "co2", 3), (7, "new_snow", 5), (9, "new_snow", 1), (11, "sunshine", 6)]
READINGS = [
    (20, Y2000, 100, None, None, 9),
    (21, Y2000, 100, None, None, 7),
    (22, Y2001, None, math.nan, None, 9),
    (23, Y2000, None, 1.5, None, 4),
    (30, Y2000, None, 8.0, None, 12),
]


def make_staged_station_row(
    row_id, sheet, year, region, reading, latitude=None, issued=datetime(2022, 1, 1)
):
    return (
        row_id,
        1,
        issued,
        sheet,
        year,
        "Northland",
        "NRX",
        region,
        latitude,
        7.0,
        reading,
    )


STAGED_STATIONS = [
    make_staged_station_row(1, "Neuschnee", 2000, "Höhe", 100.2),
    make_staged_station_row(2, "Neuschnee", 2001, "Höhe", 55.0),
    make_staged_station_row(
        3, "Neuschnee", 2002, "Höhe", 2.5, issued=datetime(2023, 1, 1)
    ),
    make_staged_station_row(4, "Neuschnee", 2002, "Höhe", 9.0),
    make_staged_station_row(5, "Neuschnee", 2002, "Höhe", 9.0),
    make_staged_station_row(6, "Jahrestemperatur", 2000, "Anna", 4.25, latitude=46.0),
    make_staged_station_row(
        7, "Sonnenscheindauer", 2000, "Anna", math.nan, latitude=46.5
    ),
    make_staged_station_row(
        8, "Jahrestemperatur", 2001, "Anna", 4.5, latitude=math.nan
    ),
    make_staged_station_row(9, "Nebeltage", 2000, "Anna", 1.0),
    make_staged_station_row(10, "Neuschnee", 20, "Anna", 1.0),
]


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(
        tmp_path / "data",
        country_lookup=[
            ("Île Verte", "x", "Ile Verte", "ILV", []),
            ("Northland", "y", "Northland", "LONG", []),
        ],
        locations=LOCATIONS,
        sensors=SENSORS,
        sensor_readings=READINGS,
        staged_stations=STAGED_STATIONS,
        staged_temperature=[(1, Y2000, "Ile Verte", 0.0625)],
        staged_co2=[(1, Y2000, "Northland", 2.0), (2, None, "Northland", 2.0)],
    )


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "warehouse")


def content(spark, root):
    return [
        sorted(map(repr, table.collect()))
        for table in WarehouseTables.read(spark, root)
    ]


def read_quarantine(spark, root, name=loader.QUARANTINE_TABLE):
    return read_output(spark, Warehouse(spark, root).quarantine_path(name))


@contextmanager
def stopping_before(monkeypatch, version):
    """Inject a failure after `version` is fully written but before it is committed, and assert that the block raises."""
    original_mark = Folder.mark

    def mark_or_fail(folder, name):
        if folder.path.endswith(version):
            raise InterruptedError
        original_mark(folder, name)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "mark", mark_or_fail)
        yield


def test_incremental_append_adds_only_new_rows_and_is_idempotent(
    spark, data_dir, output
):
    appended_df = loading.incremental_append(spark, data_dir, output=output)
    assert sorted(row.sensor_reading_id for row in appended_df.collect()) == [
        31,
        32,
        33,
        34,
    ]
    assert_rows_equal(
        appended_df.select("reading_date", "int_reading", "float_reading", "sensor_id"),
        [
            (Y2002, 3, None, 7),
            (Y2000, None, None, 13),
            (Y2000, None, 4.25, 14),
            (Y2001, None, 4.5, 14),
        ],
    )
    locations_df, sensors_df, readings_df = WarehouseTables.read(spark, output)
    assert_rows_equal(
        locations_df, [*LOCATIONS, (7, 46.5, 7.0, "Anna", "Northland", "NRX")]
    )
    assert_rows_equal(
        sensors_df, [*SENSORS, (13, "sunshine", 7), (14, "temperature", 7)]
    )
    assert_rows_equal(readings_df.where("sensor_reading_id <= 30"), READINGS)

    snapshot = content(spark, output)
    assert loading.incremental_append(spark, data_dir, output=output).isEmpty()
    assert content(spark, output) == snapshot
    assert_rows_equal(
        read_quarantine(spark, output).select(
            "row_id", "region", "value", "reason", "n_rows"
        ),
        [
            ("2", "Höhe", 55, "conflict", 1),
            ("4", "Höhe", 9, "conflict", 2),
            ("9", "Anna", 1, "unknown_sheet", 1),
            ("10", "Anna", 1, "bad_year", 1),
        ],
    )


def test_load_materializes_readings_once_before_writing_table(
    spark, data_dir, output, monkeypatch
):
    original_write = DataFrameWriter.parquet
    written_paths = []

    def write_and_record(writer, path, *args, **options):
        if "reading_date" in writer._df.columns:
            written_paths.append(path)
        original_write(writer, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record)
    loading.initial_load(spark, data_dir, output=output)
    assert [path.startswith(output) for path in written_paths] == [False, True]


def test_null_conflicts_with_non_null_but_equal_values_do_not_conflict(spark, output):
    values_by_year = {
        2000: [None, 5.0],
        2001: [5.0, None, None],
        2002: [None, None],
        2003: [5.0, 5.0],
    }
    observations = [
        (year, value) for year, values in values_by_year.items() for value in values
    ]
    rows = [
        make_staged_station_row(n, "Jahrestemperatur", year, "Anna", value)
        for n, (year, value) in enumerate(observations)
    ]
    warehouse = Warehouse(spark, output).create()
    loader.load(warehouse, station_observations(frame(spark, "staged_stations", rows)))
    stored_df = warehouse.readings.read().selectExpr(
        "year(reading_date)", "float_reading"
    )
    assert_rows_equal(
        stored_df, [(year, values[0]) for year, values in values_by_year.items()]
    )
    assert_rows_equal(
        read_quarantine(spark, output).select("row_id", "value", "n_rows"),
        [("1", 5, 1), ("3", None, 2)],
    )


def test_initial_load_from_staged_csv_uses_lookup_country_codes(
    spark, data_dir, output, tmp_path
):
    StagedData.from_tables(spark, data_dir).write_csv(f"{tmp_path}/staging")
    loaded_df = loading.initial_load(
        spark, data_dir, staging=f"{tmp_path}/staging", output=output
    )
    assert_rows_equal(
        loaded_df.where("region IS NULL OR year(reading_date) = 2002")[
            "sensor_type", "int_reading", "float_reading"
        ],
        [("temperature", None, 0.062), ("co2", None, 2.0), ("new_snow", 3, None)],
    )
    tables = WarehouseTables.read(spark, output)
    assert checks.count_violations(tables) == {}
    # Staged files are ingested in path order, so Anna's temperature row comes after the sunshine row.
    assert_rows_equal(
        tables.locations.select(
            "location_id", "country", "region", "latitude", "alpha_3"
        ),
        [
            (1, "Ile Verte", None, None, "ILV"),
            (2, "Northland", None, None, None),
            (3, "Northland", "Anna", 46.0, None),
            (4, "Northland", "Höhe", None, None),
        ],
    )


def test_incremental_append_loads_station_csv_and_quarantines_malformed_lines(
    spark, data_dir, output, tmp_path
):
    csv_path = tmp_path / "update.csv"
    # The second line is deliberately malformed.
    lines = ["2020,Northland,NRT,Höhe,,,12.0", "soon,Northland,NRT,Höhe,,,1"]
    csv_path.write_text(
        "\n".join(["Year,Country,alpha_3,Region,Latitude,Longitude,Neuschnee", *lines]),
        "utf-8",
    )
    appended_df = loading.incremental_append(
        spark, data_dir, station_csv=str(csv_path), output=output
    )
    assert_rows_equal(
        appended_df,
        [("Northland", "Höhe", "new_snow", date(2020, 1, 1), 12, None, 7, 31)],
    )
    assert_rows_equal(
        read_quarantine(spark, output, "station_files").select("line", "reason"),
        [(lines[1], "malformed_line")],
    )


@pytest.mark.parametrize("failing_table", WarehouseTables._fields)
def test_load_resumes_after_partial_write_to_any_table(
    spark, data_dir, output, monkeypatch, failing_table
):
    def fail_after_one_row(warehouse, rows):
        for name, table in warehouse.tables.items():
            if name == failing_table:
                table.append(
                    rows.by_name()[name]
                    .orderBy(table.schema.names[0], ascending=False)
                    .limit(1)
                )
                raise InterruptedError
            table.append(rows.by_name()[name])

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "append", fail_after_one_row)
        loading.resume_station_load(spark, data_dir, output=output)
    snapshot_at_failure = content(spark, output)

    assert_rows_equal(
        loading.resume_station_load(spark, data_dir, output=output).drop("country"),
        [
            ("Höhe", "new_snow", 3, 0, 2000, 2002, 3, 100),
            ("Anna", "temperature", 2, 0, 2000, 2001, 4.25, 4.5),
            ("Anna", "sunshine", 1, 1, 2000, 2000, None, None),
        ],
    )
    assert all(
        set(before) <= set(after)
        for before, after in zip(snapshot_at_failure, content(spark, output))
    )


def test_integrity_violation_fails_load_before_any_rows_are_written(
    spark, data_dir, output, monkeypatch
):
    original_new_rows = SeriesCatalogue.new_rows

    def new_rows_without_sensors(catalogue, incoming_df):
        rows = original_new_rows(catalogue, incoming_df)
        return rows._replace(sensors=rows.sensors.limit(0))

    monkeypatch.setattr(SeriesCatalogue, "new_rows", new_rows_without_sensors)
    with pytest.raises(
        checks.IntegrityError, match="missing_parent in sensor_readings"
    ):
        loading.initial_load(spark, data_dir, output=output)
    assert content(spark, output) == [[], [], []]


def test_count_violations_covers_every_rule(spark):
    tables = WarehouseTables(
        frame(
            spark,
            "locations",
            [
                (1, None, None, "R" * 61, "A", "LONG"),
                (None, None, None, None, "A", None),
            ],
        ),
        frame(spark, "sensors", [(1, "co2", 1), (1, "co2", 2), (2, None, None)]),
        frame(
            spark,
            "sensor_readings",
            [(1, None, 0, None, False, 1), (2, None, None, None, None, 3)],
        ),
    )
    assert checks.count_violations(tables) == {
        ("locations", "too_long"): 2,
        ("locations", "null_id"): 1,
        ("sensors", "repeated"): 2,
        ("sensors", "missing_parent"): 1,
        ("sensor_readings", "several_readings"): 1,
        ("sensor_readings", "missing_parent"): 1,
    }


def test_coordinate_audit_handles_antimeridian(spark):
    positions = {
        "west": (-17.0, 179.5),
        "east": (-17.5, -179.5),
        "south": (-18.0, 179.9),
        "north": (-16.0, -179.9),
        "swapped": (179.0, -17.0),
        "far_off": (17.0, 179.0),
        "out_of_range": (-17.0, 1795.0),
        "missing": (math.nan, 179.0),
    }
    rows = [
        (n, *position, name, "Isles", None)
        for n, (name, position) in enumerate(positions.items())
    ]
    problems_df = audits.find_coordinate_problems(
        frame(spark, "locations", rows), max_km=500
    )
    assert_rows_equal(
        problems_df.select("region", "problem"),
        [(name, name) for name in list(positions)[4:]],
    )


def test_coordinate_audit_covers_countries_with_few_stations(spark):
    rows = [(n, 47.0, 9.0, "thrice", "Pair", None) for n in range(3)] + [
        (3, 9.0, 47.0, "once", "Pair", None)
    ]
    rows += [(4, 1.0, 1.0, "near", "Agreed", None), (5, 2.0, 2.0, "by", "Agreed", None)]
    rows += [
        (6, 1.0, 1.0, "alone", "Single", None),
        (7, 1.0, 1.0, "stateless", None, None),
    ]
    problems_df = audits.find_coordinate_problems(
        frame(spark, "locations", rows), max_km=500
    )
    expected = [
        *((n, "disputed") for n in range(4)),
        (6, "unverifiable"),
        (7, "unverifiable"),
    ]
    assert_rows_equal(problems_df.select("location_id", "problem"), expected)


def test_upsert_preserves_ids_recovers_from_failure_and_is_idempotent(
    spark, data_dir, output, monkeypatch
):
    get_or_create_working_copy(spark, data_dir, output)
    with stopping_before(monkeypatch, "sensor_readings/v000001/_manifest/v000002"):
        loading.upsert_station_corrections(spark, data_dir, output=output)
    assert_rows_equal(WarehouseTables.read(spark, output).sensor_readings, READINGS)

    changes_df = loading.upsert_station_corrections(spark, data_dir, output=output)
    expected = [("update", 55), ("insert", 3), ("insert", 4.25), ("insert", 4.5)]
    assert_rows_equal(changes_df.select("action", "new_value"), expected)
    corrected_rows = [
        (22, Y2001, 55, None, None, 9) if row[0] == 22 else row for row in READINGS
    ]
    assert_rows_equal(
        WarehouseTables.read(spark, output).sensor_readings.where(
            "sensor_reading_id <= 30"
        ),
        corrected_rows,
    )

    snapshot = content(spark, output)
    assert loading.upsert_station_corrections(spark, data_dir, output=output).isEmpty()
    assert content(spark, output) == snapshot


def test_small_update_reads_and_writes_only_affected_decade_partition(
    spark, data_dir, output
):
    warehouse = get_or_create_working_copy(spark, data_dir, output)
    old_row = (90, date(1950, 1, 1), 5, None, None, 9)
    warehouse.readings.append(frame(spark, "sensor_readings", [old_row]))
    (old_file,) = Path(output).glob("sensor_readings/*/decade=1950/*/*.parquet")
    original_bytes = old_file.read_bytes()
    # Corrupt the file so that any job that opens it fails.
    old_file.write_bytes(bytes(len(original_bytes)))

    def make_observations(year):
        return station_observations(
            frame(
                spark,
                "staged_stations",
                [make_staged_station_row(1, "Neuschnee", year, "Höhe", 7.0)],
            )
        )

    loader.load(warehouse, make_observations(2005))
    corrections.upsert(warehouse, make_observations(2001))
    old_file.write_bytes(original_bytes)
    assert list(Path(output).glob("sensor_readings/*/decade=1950/*/*.parquet")) == [
        old_file
    ]
    changed_rows = [
        (22, Y2001, 7, None, None, 9),
        (91, date(2005, 1, 1), 7, None, None, 7),
    ]
    assert_rows_equal(
        warehouse.read().sensor_readings,
        [old_row, *changed_rows, *(row for row in READINGS if row[0] != 22)],
    )


def test_small_file_compaction_recovers_from_failure_and_skips_full_files(
    spark, output, monkeypatch
):
    monkeypatch.setattr("firnline.warehouse.store._MERGE_AFTER_LOADS", 3)
    monkeypatch.setattr("firnline.sources.partitioned._FULL_BATCH_BYTES", 10_000)
    readings_table = Warehouse(spark, output).create().readings
    initial_rows = [
        (0, date(1950, 1, 1), 5, None, None, 9),
        *((n, Y2000, n, None, None, n) for n in range(1, 3000)),
    ]
    new_rows = [(n, Y2001, None, n / 8, None, 9) for n in range(3000, 3004)]

    def append(*rows):
        readings_table.append(frame(spark, "sensor_readings", rows))

    def get_active_files():
        return {
            row[0]
            for row in readings_table.read()
            .selectExpr("input_file_name()")
            .distinct()
            .collect()
        }

    append(*initial_rows)
    initial_files = get_active_files()
    append(new_rows[0])
    append(new_rows[1])
    with stopping_before(monkeypatch, "_manifest/v000005"):
        append(new_rows[2])
    assert len(get_active_files() - initial_files) == 3
    assert_rows_equal(readings_table.read(), initial_rows + new_rows[:3])

    append(new_rows[3])
    assert len(get_active_files() ^ initial_files) == 1
    assert_rows_equal(readings_table.read(), initial_rows + new_rows)
    assert readings_table.highest_ids() == {
        "sensor_reading_id": 3003,
        "sensor_id": 2999,
    }


def test_folders_listed_as_unused_are_safe_to_remove(
    spark, data_dir, output, tmp_path, monkeypatch
):
    assert loading.list_unused_folders(spark, data_dir).isEmpty()
    readings_table = get_or_create_working_copy(spark, data_dir, output).readings
    readings_table.replace(
        frame(spark, "sensor_readings", [*READINGS, (90, None, 5, None, None, 9)])
    )
    readings_table.append(
        frame(spark, "sensor_readings", READINGS[:2]), superseding=[2000]
    )
    with stopping_before(monkeypatch, "_manifest/v000003"):
        readings_table.append(frame(spark, "sensor_readings", READINGS[2:]))

    folder_rows = (
        loading.list_unused_folders(spark, output).where("n_bytes > 0").collect()
    )
    unused_paths = {Path(row.path.removeprefix("file:")) for row in folder_rows}
    expected = ["v000001", "v000002/decade=2000/batch=1", "v000002/_manifest/v000001"]
    assert unused_paths == {Path(output, "sensor_readings", name) for name in expected}

    vacuumed_dir = str(tmp_path / "slim")
    shutil.copytree(
        output,
        vacuumed_dir,
        ignore=lambda folder, names: [
            name for name in names if Path(folder, name) in unused_paths
        ],
    )
    assert content(spark, vacuumed_dir) == content(spark, output)
    Warehouse(spark, vacuumed_dir).readings.append(
        frame(spark, "sensor_readings", READINGS[2:])
    )
    assert_rows_equal(
        WarehouseTables.read(spark, vacuumed_dir).sensor_readings,
        [*READINGS, (90, None, 5, None, None, 9)],
    )


def test_unpartitioned_table_is_partitioned_on_first_change(spark, data_dir, output):
    readings_df = frame(spark, "sensor_readings", READINGS)
    Table(spark, f"{output}/sensor_readings", readings_df.schema).replace(readings_df)
    assert_rows_equal(
        get_or_create_working_copy(spark, data_dir, output).read().sensor_readings,
        READINGS,
    )
    for expected in ([("Ile Verte", "temperature", Y2000, 0.062, 13, 31)], []):
        assert_rows_equal(
            loading.append_country_series(spark, data_dir, output=output), expected
        )
    assert_rows_equal(
        read_output(spark, f"{output}/sensor_readings"),
        [*READINGS, (31, Y2000, None, 0.062, None, 13)],
    )
    assert_rows_equal(
        read_quarantine(spark, output).select("reason"), [("conflict",), ("no_date",)]
    )


def test_bulk_copy_from_csv_appends_only_valid_rows_and_is_idempotent(
    spark, data_dir, output, tmp_path
):
    csv_path = tmp_path / "pending.csv"
    header = "sensor_reading_id,reading_date,int_reading,float_reading,bool_reading,sensor_id"
    lines = [
        "40,2002-01-01,,NaN,,4",
        "40,2002-01-01,,NaN,,4",
        "41,,,,,",
        "20,,1,,,9",
        "42,,2147483648,,,9",
    ]
    csv_path.write_text("\n".join([header, *lines]), "utf-8")
    for _ in range(2):
        loading.bulk_copy_readings(
            spark, data_dir, pending_csv=str(csv_path), output=output
        )
        appended_rows = [
            (40, Y2002, None, math.nan, None, 4),
            (41, None, None, None, None, None),
        ]
        assert_rows_equal(
            WarehouseTables.read(spark, output).sensor_readings,
            READINGS + appended_rows,
        )
        rejected_df = read_quarantine(spark, output, "pending_readings").select(
            "sensor_reading_id", "status"
        )
        assert_rows_equal(rejected_df, [(20, "stored_id"), (42, "int_range")])


def test_bulk_copy_skips_readings_scan_when_ids_exceed_stored_max(
    spark, data_dir, output
):
    warehouse = get_or_create_working_copy(spark, data_dir, output)
    original_contents = {
        file: file.read_bytes()
        for file in Path(output).glob("sensor_readings/*/decade=*/*/*.parquet")
    }
    # Corrupt the files so that any job that opens them fails.
    for file, data in original_contents.items():
        file.write_bytes(bytes(len(data)))

    def copy_and_get_statuses(*ids):
        pending_df = frame(
            spark, "pending_readings", [(n, Y2002, 1, None, None, 9) for n in ids]
        )
        return dict(
            bulk.bulk_copy(warehouse, pending_df)
            .select("sensor_reading_id", "status")
            .collect()
        )

    assert original_contents and copy_and_get_statuses(31, None) == {
        31: "appended",
        None: "null_id",
    }
    for file, data in original_contents.items():
        file.write_bytes(data)
    assert copy_and_get_statuses(20, 25, 31, 32) == {
        20: "stored_id",
        25: "appended",
        31: "stored_id",
        32: "appended",
    }


def test_in_place_compaction_is_idempotent(spark, data_dir, output):
    loading.compact_warehouse(spark, data_dir, output=output)
    locations_df, sensors_df, readings_df = WarehouseTables.read(spark, output)
    assert_rows_equal(locations_df, LOCATIONS[:2])
    assert_rows_equal(
        sensors_df, [(4, "co2", 3), (7, "new_snow", 1), (11, "sunshine", 6)]
    )
    assert_rows_equal(
        readings_df.select("sensor_reading_id", "sensor_id"),
        [(20, 7), (22, 7), (23, 4), (30, 12)],
    )
    snapshot = content(spark, output)
    loading.compact_warehouse(spark, output, output=output)
    assert content(spark, output) == snapshot


def test_rebuilding_twice_does_not_duplicate_rows(spark, data_dir, output):
    for _ in range(2):
        loading.rebuild_warehouse(spark, data_dir, output=output)
    assert content(spark, output) == content(spark, data_dir)


@pytest.mark.parametrize(
    "stop",
    [*(f"{name}/v000002" for name in WarehouseTables._fields), "_manifest/v000001"],
)
def test_interrupted_rebuild_does_not_expose_incomplete_tables_or_lose_data(
    spark, data_dir, output, monkeypatch, stop
):
    loading.rebuild_warehouse(spark, data_dir, output=output)
    with stopping_before(monkeypatch, stop):
        loading.rebuild_warehouse(spark, data_dir, output=output)
    if "_manifest" not in stop:
        with pytest.raises(MissingTableError):
            content(spark, output)
        loading.rebuild_warehouse(spark, data_dir, output=output)
    assert content(spark, output) == content(spark, data_dir)


def test_rebuild_rejects_source_path_as_output(spark, data_dir):
    with pytest.raises(ValueError, match="filled from"):
        loading.rebuild_warehouse(spark, data_dir, output=f"file://{data_dir}/../data/")


def test_append_matches_columns_by_name_and_drop_removes_tables(spark, output):
    warehouse = Warehouse(spark, output).drop().create()
    readings_table = warehouse.tables["sensor_readings"]
    readings_table.append(
        frame(
            spark,
            "sensor_id int, float_reading double, sensor_reading_id int",
            [(2, 0.5, 1)],
        )
    )
    assert_rows_equal(readings_table.read(), [(1, None, None, 0.5, None, 2)])
    with pytest.raises(ValueError, match="colour"):
        readings_table.append(frame(spark, "colour string", [("red",)]))
    with pytest.raises(MissingTableError):
        warehouse.drop().read()
