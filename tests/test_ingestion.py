"""Test workbook ingestion and end-to-end jobs against a Python reference implementation and small examples."""

import csv
import json
import math
import os
import re
from datetime import date

import pytest

from firnline.measures import STATION_MEASURES
from firnline.plans import countries, end_to_end, ingestion_sql
from firnline.sources.tables import read_output
from tests.support import by_hand
from tests.support.compare import assert_rows_equal, run_sql
from tests.support.files import (
    REPORT_HEADER,
    format_report_line,
    encode_lines,
    build_workbook_bytes,
)
from tests.support.tables import write_tables

MEASURE_BY_SHEET = {measure.feed_column: measure for measure in STATION_MEASURES}

COUNTRY_LOOKUP = [
    ("Northland", "northland", "Northland", "NRT", ["Old Northland"]),
    ("Île Verte", "%EEle-verte", "Ile Verte", "ILV", []),
]
SNOW_SHEET = {
    1: ["Title"],
    6: [None, "Höhe", "St. Anna 1)", "Nowhere"],
    7: ["Altitude", 2400, 600, 100],
    8: [1930, 700, 40, 1],
    9: [1931, 810, "...", 2],
    10: [1932, 765, 55, 3],
    11: [2019, 700.5, None, 4],
    13: ["1) Footnote"],
}


def fetch_sql_rows(query, data_dir):
    return [tuple(row.values()) for row in run_sql(query, data_dir).to_pylist()]


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    (landing_dir / "later").mkdir(parents=True)
    export_lines = (
        "Banner",
        ";Northland;Île Verte;Old Northland;Atlantis",
        "1960;10.5;0.123456;2.0;7",
        "1961;11.0;;2.5;8",
    )
    # The error page and the corrupt workbook are synthetic test data.
    files = {
        "%EEle-verte-TAVG-Trend.txt": encode_lines(
            REPORT_HEADER, " ", format_report_line(1799, 12, "-0.412")
        ),
        "northland-TAVG-Trend.txt": b"<html>Try again later</html>",
        "later/%EEle-verte-TAVG-Trend.txt": encode_lines(
            REPORT_HEADER, format_report_line(1799, 12, "9"), line_end="\r\n"
        ),
        "emissions.csv": encode_lines(*export_lines, "", "Footer"),
        "yearbook.xlsx": build_workbook_bytes({"Neuschnee": SNOW_SHEET}),
        "broken.xlsx": b"PK not a workbook",
    }
    for mtime_offset, (name, body) in enumerate(files.items()):
        (landing_dir / name).write_bytes(body)
        os.utime(landing_dir / name, (1_600_000_000 + mtime_offset,) * 2)
    return str(landing_dir)


def test_exports_keep_first_valid_value_per_key(spark, any_tables):
    candidates = []
    for position, (
        _,
        sheet,
        year,
        country,
        _,
        region,
        _,
        _,
        value,
    ) in by_hand.get_expected_station_rows(any_tables):
        if sheet == "Neuschnee" and value is not None:
            value = math.copysign(math.floor(abs(value) + 0.5), value)
        if len(region) <= 60 and (sheet != "Neuschnee" or abs(value or 0) < 2**31):
            dataset = MEASURE_BY_SHEET[sheet].published_dataset
            candidates.append(
                (position, (dataset, country, region, date(year, 1, 1)), value)
            )
    anomalies_sql = f"WITH {ingestion_sql.REPORT_LINES_CTE} SELECT * EXCLUDE (landed_at) FROM anomalies"
    emissions_sql = f"WITH {ingestion_sql.EMISSIONS_CTE} SELECT * FROM emissions"
    for dataset, query, scale in [
        ("country_temperature", anomalies_sql, 1e3),
        ("country_co2", emissions_sql, 1e5),
    ]:
        for source_id, line_no, reading_date, country, value in fetch_sql_rows(
            query, any_tables
        ):
            candidates.append(
                (
                    (source_id, line_no),
                    (dataset, country, None, reading_date),
                    value and round(value * scale) / scale,
                )
            )
    first_value_by_key = {
        key: value
        for _, key, value in sorted(
            candidates, key=lambda candidate: candidate[0], reverse=True
        )
    }
    expected = [
        (*key, value) for key, value in first_value_by_key.items() if len(key[1]) <= 60
    ]
    assert_rows_equal(end_to_end.feeds_to_exports(spark, any_tables), expected)


def test_pipeline_produces_same_exports_after_interruption(
    spark, landing, tmp_path, monkeypatch
):
    stations = [("Höhe", "Höhe", 47.25, 9.5, "Northland")]
    data_dir = write_tables(
        tmp_path / "lookups", country_lookup=COUNTRY_LOOKUP, station_lookup=stations
    )
    options = {
        "landing": landing,
        "country": "Northland",
        "marker": "Höhe",
        "output": str(tmp_path / "out"),
    }

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(end_to_end, "write_exports", interrupt)
        end_to_end.feeds_to_exports(spark, data_dir, **options)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(end_to_end, "load", interrupt)
        end_to_end.feeds_to_exports(spark, data_dir, **options)
    assert read_output(spark, f"{tmp_path}/out/warehouse/sensor_readings").count() == 8
    exported_df = end_to_end.feeds_to_exports(spark, data_dir, **options)

    assert_rows_equal(
        exported_df.where("dataset != 'country_co2'").selectExpr(
            "dataset", "year(date)", "reading"
        ),
        [
            ("country_temperature", 1799, -0.412),
            ("station_new_snow", 1931, 810),
            ("station_new_snow", 1932, 765),
            ("station_new_snow", 2019, 701),
        ],
    )
    headers = {
        file.parent.name: next(csv.reader(file.read_text("utf-8").splitlines()))
        for file in (tmp_path / "out/staging/v000003").glob("*/*.csv")
    }
    assert len(headers) == 6
    assert headers["co2"] == ["year", "country", "co2"]
    assert headers["station_snow"] == [
        "Year",
        "Country",
        "alpha_3",
        "Region",
        "Latitude",
        "Longitude",
        "Neuschnee",
    ]
