"""Generate small edge-case tables with dirty data but valid keys. All names, values and corrupt files are synthetic.

Values are sampled from short lists so that duplicates, ties and key collisions across tables are common.
"""

import math
from datetime import date, datetime
from random import Random

from firnline.measures import STATION_SHEETS, STATION_TYPES
from tests.support.files import (
    REPORT_HEADER,
    format_report_line,
    encode_lines,
    build_workbook_bytes,
)

COUNTRIES = [
    "Quorvia",
    "Quorvia",
    "Île Verte",
    'Say "A", B',
    "quorvia ",
    "😀" * 60,
    "C" * 61,
    None,
]
REGIONS = [
    "Höhe",
    "Höhe",
    " St. Anna ",
    "Back\\slash",
    "Two\nlines",
    "Ｚone",
    "R" * 61,
    None,
]
COUNTRY_CODES = ["QUO", "ILV", "quo", "LONG", None]
NULL_AND_NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]
TIMESTAMPS = [
    datetime(2021, 3, 28, 2, 30),
    datetime(2021, 12, 31, 23, 59, 59),
    datetime(2023, 1, 1),
]


def generate_edge_case_tables(seed):
    rng = Random(seed)
    return {
        **_build_lookup_tables(),
        **_generate_landing_tables(rng),
        **_generate_staging_tables(rng),
        **_generate_warehouse_tables(rng),
    }


def _random_ids(rng, n_rows):
    return rng.sample(range(-5, n_rows * 3), n_rows)


def _random_value(rng, *edge_values):
    candidates = [
        round(rng.gauss(3, 2), 4),
        round(rng.paretovariate(0.9), 1),
        rng.choice([*NULL_AND_NON_FINITE_VALUES, *edge_values]),
    ]
    return rng.choices(candidates, [6, 1, 2])[0]


def _random_date(rng, years):
    year = rng.choice(years)
    dates = [
        date(year, 1, 1),
        date(year, rng.randint(1, 12), 1),
        date(year, 12, 31),
        None,
    ]
    return rng.choices(dates, [10, 10, 1, 1])[0]


def _random_coordinate(rng):
    return rng.choice(
        [
            46.5,
            7.25,
            0.0,
            -0.0,
            round(rng.uniform(-90, 90), 2),
            *NULL_AND_NON_FINITE_VALUES[:3],
        ]
    )


def _build_lookup_tables():
    countries = [
        ("Quorvia", "quorvia", "Quorvia", "QUO", ["Old Quorvia", "Shared", None]),
        ("Quorvia (mainland)", "quorvia", "Quorvia", None, None),
        (
            "Île Verte",
            "%EEle-verte",
            "Île Verte",
            "QUO",
            ["Shared", "Quorvia (mainland)"],
        ),
        ("St. A's", "a.b", 'Say "A", B', "LONG", []),
        (" spaced ", "%EEle-verte", "C" * 61, None, []),
    ]
    stations = [
        ("Höhe", "Höhe", 47.25, 9.5, "Quorvia"),
        ("St. Anna 2)", "St. Anna", None, 7.5, "Quorvia"),
        ("St. Anna 1)", "St. Anna", 46.5, 7.75, "Quorvia"),
        ("Alias", "Höhe", 1.0, 2.0, "Quorvia"),
        ("A & B", ' "A", & B ', 3.0, math.nan, "Quorvia"),
        ("Höhe", "R" * 61, 5.0, 6.0, "Île Verte"),
    ]
    return {"country_lookup": countries, "station_lookup": stations}


def _generate_landing_tables(rng):
    def generate_downloads(file_names, make_lines):
        for file_id in _random_ids(rng, 16):
            body = rng.choices(
                [
                    encode_lines(*make_lines(), line_end=rng.choice(["\n", "\r\n"])),
                    None,
                    b"",
                ],
                [12, 1, 1],
            )
            status = rng.choices([200, 404, None], [12, 1, 1])
            yield file_id, rng.choice(file_names), rng.choice(
                TIMESTAMPS
            ), *status, *body

    def random_numeric_string():
        return rng.choice(
            "0.0625 -1.5 +2 .5 3. 1e2 1e999 NaN 0x1p3 1d 1,25 *****".split()
        )

    def make_report_lines():
        years = ["1999", "2000", "2000", "200", "2000*"]
        months = [1, 2, "03", 12, 12, 0, 13, "1.0"]
        lines = [
            format_report_line(
                rng.choice(years), rng.choice(months), random_numeric_string()
            )
            for _ in range(25)
        ]
        lines += [
            " ",
            "",
            "% note",
            " % indented",
            lines[0] + " 1",
            lines[1][:-7],
            lines[2].replace(" ", "\t"),
        ]
        rng.shuffle(lines)
        return [
            "% Île",
            lines[0],
            rng.choices([REPORT_HEADER, f" {REPORT_HEADER}"], [7, 1])[0],
            *lines,
        ]

    def make_export_lines():
        names = [
            "Quorvia",
            "Old Quorvia",
            "Shared",
            "Île Verte",
            "Quorvia (mainland)",
            "St. A's",
            "Atlantis",
            "",
        ]
        headers = rng.choices(names, k=rng.randint(1, 5))
        years = rng.choices(["1960", "1961", "1961", "1987*", "60"], k=8)
        lines = [
            ";".join(
                [year, *(rng.choice([random_numeric_string(), ""]) for _ in headers)]
            )
            for year in years
        ]
        header = rng.choices(["", "year"], [7, 1])[0] + ";" + ";".join(headers)
        return [
            "Banner",
            "",
            lines[0],
            header,
            *lines,
            lines[1] + ";1",
            "1962",
            "",
            "Footer;;",
            lines[2],
        ]

    def make_sheet():
        headers = [
            "Höhe",
            *rng.choices(
                ["St. Anna", "St. Anna 2)", "Alias", "A & B", "X 1) 12) ", 7, None], k=4
            ),
        ]
        years = [1930, 1931, 1932, 1932, 1950.5, "1951", None, 2020, 2019, 1933]
        labels = ["Altitude", *(year for year in years if rng.random() < 0.93)]
        values = [12.5, -0.5, 3, 40, 7.25, 3e9, "...", "17", "", None]
        rows = {
            1: ["Title"],
            rng.choice([6, 6, 6, 4]): [
                None,
                *rng.sample(headers, rng.choice([5, 5, 5, 2])),
            ],
        }
        for row_no, label in enumerate(labels, start=7):
            rows[row_no] = [label, *rng.choices(values, [4] * 8 + [1] * 2, k=5)]
        return rows

    def make_workbook_row(workbook_id):
        sheets = {
            name: make_sheet()
            for name in rng.sample([*STATION_SHEETS, "Notes & more"], 4)
        }
        body = build_workbook_bytes(sheets, inline=rng.random() < 0.3)
        body = rng.choices([body, body[: len(body) // 2], None], [10, 1, 1])[0]
        country = rng.choice(["Quorvia", "Quorvia", "Quorvia", "Île Verte", "Atlantis"])
        return (
            workbook_id,
            "book.xlsx",
            rng.choice(TIMESTAMPS),
            country,
            rng.choice(COUNTRY_CODES),
            "Höhe",
            body,
        )

    report_names = [
        f"{slug}-TAVG-Trend.txt"
        for slug in ("quorvia", "%EEle-verte", "a.b", "atlantis")
    ]
    return {
        "trend_reports": list(
            generate_downloads([*report_names, "quorvia"], make_report_lines)
        ),
        "co2_exports": list(generate_downloads(["emissions.csv"], make_export_lines)),
        "station_workbooks": [
            make_workbook_row(workbook_id) for workbook_id in _random_ids(rng, 14)
        ],
    }


def _generate_staging_tables(rng):
    def make_station_row(row_id):
        source = (
            rng.randint(1, 6),
            rng.choice(TIMESTAMPS),
            rng.choice([*STATION_SHEETS, "Nebeltage"]),
        )
        year = rng.choice(
            [1995, 1995, 1996, 2003, 2013, 2020, 2022, 1000, 999, 10_000, None]
        )
        location = (
            rng.choice(COUNTRIES),
            rng.choice(COUNTRY_CODES),
            rng.choice(REGIONS),
        )
        if rng.random() < 0.3:
            source = (*source[:2], "Jahrestemperatur")
            year = 1995
            location = ("Quorvia", "QUO", "Höhe")
        value = _random_value(
            rng, 2.5, -2.5, 3.0, 2147483647.4, 2147483647.5, -2147483648.5
        )
        return (
            row_id,
            *source,
            year,
            *location,
            _random_coordinate(rng),
            _random_coordinate(rng),
            value,
        )

    def make_country_row(row_id):
        name = rng.choice(
            [
                *COUNTRIES,
                *COUNTRIES,
                f"Land {rng.randint(1, 15)}",
                f"Tie {rng.randint(1, 15)}",
            ]
        )
        value = (
            rng.choice([None, 8.0])
            if str(name).startswith("Tie")
            else _random_value(rng, 0.0625, 0.5015, 0.000025)
        )
        return row_id, _random_date(rng, [1500, *range(1993, 2006), 2013]), name, value

    return {
        "staged_stations": [
            make_station_row(row_id) for row_id in _random_ids(rng, 900)
        ],
        "staged_temperature": [
            make_country_row(row_id) for row_id in _random_ids(rng, 1200)
        ],
        "staged_co2": [make_country_row(row_id) for row_id in _random_ids(rng, 500)],
    }


def _generate_warehouse_tables(rng):
    locations = [
        (1001, 46.5, 7.25, "Höhe", "Quorvia", "QUO"),
        (1002, None, None, None, "Quorvia", "QUO"),
    ]
    for location_id in _random_ids(rng, 40):
        attributes = (
            rng.choice([*REGIONS, None, None, None]),
            rng.choice(COUNTRIES),
            rng.choice(COUNTRY_CODES),
        )
        locations.append(
            (location_id, _random_coordinate(rng), _random_coordinate(rng), *attributes)
        )

    sensor_types = [*STATION_TYPES, "temperature", "co2", "co2", "Co2", "T" * 101, None]
    location_ids = [
        *(location[0] for location in locations),
        *[1001, 1002] * 10,
        1003,
        None,
    ]
    sensors = [
        (1001, "temperature", 1001),
        (1002, "temperature", 1002),
        (1003, "co2", 1002),
    ]
    sensors += [
        (sensor_id, rng.choice(sensor_types), rng.choice(location_ids))
        for sensor_id in _random_ids(rng, 120)
    ]
    sensor_ids = [
        *(sensor[0] for sensor in sensors[:110]),
        *[1001] * 70,
        *[1002] * 50,
        *[1003] * 15,
        1004,
        None,
    ]

    def make_reading_row(reading_id, int_values):
        sensor_id = rng.choice(sensor_ids)
        float_value = {0: 0.0, 1: 2.5, 2: None}.get(
            (sensor_id or 3) % 20 if (sensor_id or 0) < 1000 else 3, _random_value(rng)
        )
        years = [1960, 1961, *range(1994, 2007), 2013, 2014]
        reading_date = (
            date(1995, 1, 1)
            if sensor_id in (1001, 1003) and rng.random() < 0.5
            else _random_date(rng, years)
        )
        int_value = rng.choice(int_values)
        bool_value = rng.choice([True, False])
        value_combinations = [
            (None, float_value, None),
            (int_value, None, None),
            (int_value, float_value, bool_value),
            (None, None, bool_value),
        ]
        return (
            reading_id,
            reading_date,
            *rng.choices(value_combinations, [20, 6, 1, 1])[0],
            sensor_id,
        )

    stored = [
        make_reading_row(reading_id, [0, 3, 3, 40])
        for reading_id in _random_ids(rng, 5000)
    ]
    pending_ids = [*range(14_900, 15_200), *[15_500, None] * 40]
    pending = [
        make_reading_row(rng.choice(pending_ids), [3, 2**31 - 1, 2**31, -(2**31) - 1])
        for _ in range(300)
    ]
    return {
        "locations": locations,
        "sensors": sensors,
        "sensor_readings": stored,
        "pending_readings": pending + pending[:60],
    }
