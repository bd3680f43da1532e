"""Test CSV and JSON round trips and the reporting of rejected records."""

import json
import math
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from firnline.concurrency import run_in_parallel
from firnline.measures import CO2
from firnline.session import session_settings
from firnline.sources import lookups, staging
from firnline.sources.folders import (
    SHARED_FOLDER_SETTING,
    Folder,
    resolve_current_path,
    materialize,
    releasing_scratch,
)
from tests.support.compare import assert_rows_equal
from tests.support.tables import frame

CSV_HEADER = "Year,Country,alpha_3,Region,Latitude,Longitude"
SPECIAL_CHARACTER_NAMES = [
    " outer ",
    'a "b", c',
    '"',
    "back\\",
    "\\n",
    "two\nlines",
    "cr\rlf\r\nend",
]
SPECIAL_CHARACTER_NAMES += ["#hash", "null", "e\u0301 😀", "\t", "a.b"]


def test_station_files_round_trip_special_characters_and_extreme_values(
    spark, tmp_path
):
    rows = [
        (
            i,
            1,
            datetime(2021, 1, 1),
            sheet,
            2000,
            name,
            None,
            name,
            0.1 + 0.2,
            -1e-300,
            1e22,
        )
        for i, name in enumerate(SPECIAL_CHARACTER_NAMES)
        for sheet in ("Neuschnee", "Jahrestemperatur")
    ]
    blank_row = (
        0,
        1,
        datetime(2021, 1, 1),
        "Neuschnee",
        None,
        "",
        None,
        None,
        math.inf,
        None,
        math.nan,
    )
    staging.write_station_files(
        frame(spark, "staged_stations", [*rows, blank_row, blank_row]), str(tmp_path)
    )
    result = staging.read_station_files(spark, str(tmp_path))
    expected = [row[3:] for row in rows] + [("Neuschnee", *[None] * 7)] * 2
    assert_rows_equal(result.rows.drop("row_id", "file_id", "issued_at"), expected)
    assert result.rejects.isEmpty()


def test_unknown_headers_and_malformed_lines_are_reported(spark, tmp_path):
    # The malformed lines are synthetic test data.
    malformed_lines = ["2001,A,AAA,a,1,2,much", "2002,A,AAA", "2003,A,AAA,a,1,2,3,4"]
    lines = [
        f"\N{BYTE ORDER MARK}{CSV_HEADER},Neuschnee",
        "2000,A,AAA,a,1,2,3",
        *malformed_lines,
    ]
    (tmp_path / "snow 100%.csv").write_bytes("\r\n".join(lines).encode())
    (tmp_path / "fog.csv").write_text(
        f"{CSV_HEADER},Nebeltage\n2000,A,AAA,a,1,2,3\n", "utf-8"
    )
    result = staging.read_station_files(spark, str(tmp_path))
    assert_rows_equal(result.rows.select("sheet", "obs_year"), [("Neuschnee", 2000)])
    expected = [
        (f"{CSV_HEADER},Nebeltage", "unknown_header"),
        *((line, "malformed_line") for line in malformed_lines),
    ]
    assert_rows_equal(result.rejects.select("line", "reason"), expected)


def test_rejects_only_unclosed_quote_line_and_empty_file(spark, tmp_path):
    valid_lines = [f"{year},A,AAA,a,1,2,3" for year in range(1900, 1999)]
    # The line with an unclosed quote is synthetic test data.
    unclosed_quote_line = '1800,A,AAA,"a,1,2,3'
    quoted_lines = ['1999,A,AAA,"b, ""c""",1,2,3', '2000,A,,"two\nlines",,,']
    lines = [
        f"{CSV_HEADER},Neuschnee",
        valid_lines[0],
        unclosed_quote_line,
        *valid_lines[1:],
        *quoted_lines,
    ]
    (tmp_path / "snow 100%.csv").write_text("\n".join(lines), "utf-8")
    (tmp_path / "no thing.csv").touch()
    result = staging.read_station_files(spark, str(tmp_path))
    expected = [
        *((year, "a") for year in range(1900, 1999)),
        (1999, 'b, "c"'),
        (2000, "two\nlines"),
    ]
    assert (
        result.rows.orderBy("row_id").select("obs_year", "region").collect() == expected
    )
    assert_rows_equal(
        result.rejects.select("line", "reason"),
        [(unclosed_quote_line, "malformed_line"), (None, "empty_file")],
    )


def test_indexed_files_start_with_an_unnamed_column(spark, tmp_path):
    rows = [
        *(
            (i, date(1500, 2, 1), name, 1.5)
            for i, name in enumerate(SPECIAL_CHARACTER_NAMES)
        ),
        (99, None, None, None),
    ]
    tables = [
        ("staged_stations", []),
        ("staged_temperature", rows),
        ("staged_co2", rows[:1]),
    ]
    staging.write_indexed_files(
        staging.StagedData(*(frame(spark, *table) for table in tables)), str(tmp_path)
    )
    expected = [*(("temperature", *row[1:]) for row in rows), ("co2", *rows[0][1:])]
    assert_rows_equal(staging.read_indexed_files(spark, str(tmp_path)), expected)
    assert_rows_equal(
        staging.load_staged_countries(spark, "unused", CO2, str(tmp_path)).drop(
            "row_id"
        ),
        [rows[0][1:]],
    )
    assert (
        next(tmp_path.glob("*/co2/*.csv")).read_text("utf-8")
        == ",year,country,co2\n0,1500-02-01, outer ,1.5\n"
    )


def test_large_country_lookup_is_split_into_valid_json_files(spark, tmp_path):
    rows = [
        (name, "%EE", name, None, [name])
        for name in [*SPECIAL_CHARACTER_NAMES, "", "A", "a"]
    ]
    rows += [(f"Land {i}", "land", "Land", "LND", None) for i in range(12_000)]
    lookups.write_country_lookup(frame(spark, "country_lookup", rows), str(tmp_path))
    assert_rows_equal(
        lookups.read_country_lookup(spark, str(tmp_path)).drop("aliases"),
        [row[:4] for row in rows],
    )
    json_parts = [
        json.loads(file.read_text("utf-8")) for file in tmp_path.glob("*/part-*")
    ]
    assert len(json_parts) == 3
    aliases = {
        name: entry.get("aliases")
        for part in json_parts
        for name, entry in part.items()
    }
    assert aliases == {row[0]: row[4] for row in rows}


def test_only_committed_version_becomes_current(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    with folder.new_version() as first_version:
        assert folder.current_version() is None
    with pytest.raises(InterruptedError), folder.new_version() as aborted_version:
        aborted_version.mark("half-written")
        raise InterruptedError
    assert resolve_current_path(spark, str(tmp_path)) == first_version.path
    with folder.new_version() as third_version:
        assert not third_version.has("half-written")
    assert resolve_current_path(spark, str(tmp_path)) == third_version.path
    assert Path(first_version.path).exists()


def test_materialize_writes_to_shared_folder(spark, tmp_path):
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {SHARED_FOLDER_SETTING: str(tmp_path)}):
            files = materialize(spark.range(3)).inputFiles()
    assert files and all(str(tmp_path) in file for file in files)


def test_scratch_cleanup_deletes_only_folders_created_in_context(spark):
    outer_folder = Folder.scratch(spark)
    with releasing_scratch():
        inner_folders = [
            Folder.scratch(spark),
            *run_in_parallel(spark, lambda: Folder.scratch(spark)),
        ]
        for folder in [outer_folder, *inner_folders]:
            folder.mark("content")
    assert [folder.has("content") for folder in [outer_folder, *inner_folders]] == [
        True,
        False,
        False,
    ]


def test_scratch_raises_on_cluster_without_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        Folder.scratch(SimpleNamespace(conf={}, sparkContext=context))
