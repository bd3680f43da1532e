"""Pure-Python reference implementation of workbook ingestion, since SQL cannot read workbooks."""

import io
import re
import zipfile
from functools import cache
from xml.dom import minidom

from firnline.measures import STATION_SHEETS
from tests.support.tables import read_table_rows


@cache
def opened_workbooks(data_dir):
    """Return each workbook row paired with its sheets as {name: {(row, column): value}}, or None if unreadable."""
    return [
        (workbook, _parse_workbook(workbook["body"]))
        for workbook in read_table_rows(data_dir, "station_workbooks")
    ]


def iter_measure_sheets(data_dir):
    for workbook, sheets in opened_workbooks(data_dir):
        yield from (
            (workbook, sheet_name, cells)
            for sheet_name, cells in (sheets or {}).items()
            if sheet_name in STATION_SHEETS
        )


def find_marker_row(cells, marker):
    return min(
        (row for (row, _), value in cells.items() if value == marker), default=None
    )


def find_year_row(cells, year):
    return min(
        (
            row
            for (row, column), value in cells.items()
            if column == 1 and value == year
        ),
        default=None,
    )


def get_column_headers(cells, header_row):
    return {
        col: text
        for (row, col), text in cells.items()
        if row == header_row and col > 1 and isinstance(text, str)
    }


def get_expected_station_rows(data_dir):
    """Yield the expected ingestion output as ((workbook ID, row, column), record) pairs."""
    lookup = sorted(
        read_table_rows(data_dir, "station_lookup"),
        key=lambda station: station["region"],
    )
    for workbook, sheet_name, cells in iter_measure_sheets(data_dir):
        first_row = find_year_row(cells, 1931)
        last_row = find_year_row(cells, 2019)
        country_stations = [
            station for station in lookup if station["country"] == workbook["country"]
        ]
        for column, header in get_column_headers(
            cells, find_marker_row(cells, workbook["marker"])
        ).items():
            matches = [
                station
                for field in ("region", "region_cleaned")
                for station in country_stations
                if station[field] == header
            ]
            if not (matches and first_row and last_row):
                continue
            location = [
                matches[0][field]
                for field in ("region_cleaned", "latitude", "longitude")
            ]
            for row in range(first_row, last_row + 1):
                if _parse_year(cells, row):
                    metadata = (
                        workbook["workbook_id"],
                        sheet_name,
                        _parse_year(cells, row),
                        workbook["country"],
                        workbook["alpha_3"],
                    )
                    yield (workbook["workbook_id"], row, column), (
                        *metadata,
                        *location,
                        _get_numeric_cell(cells, row, column),
                    )


def get_expected_fixed_header_rows(data_dir):
    """Yield the expected fixed-header scan rows, each ending with its column's value in the first data row."""
    for workbook, sheet_name, cells in iter_measure_sheets(data_dir):
        station_headers = get_column_headers(cells, 6)
        rows_after_header = sorted({row for row, _ in cells if row > 6})
        data_rows = [
            row
            for row in rows_after_header
            if all((row, column) in cells for column in station_headers)
        ][1:]
        for row in data_rows:
            for column, header in station_headers.items():
                position = (
                    workbook["workbook_id"],
                    sheet_name,
                    row,
                    column,
                    _parse_year(cells, row),
                )
                values = (
                    _get_numeric_cell(cells, row, column),
                    _get_numeric_cell(cells, data_rows[0], column),
                )
                yield *position, re.sub(r" *\d+\) *\Z", "", header), *values


def _get_numeric_cell(cells, row, column):
    value = cells.get((row, column))
    return value if isinstance(value, float) else None


def _parse_year(cells, row):
    value = _get_numeric_cell(cells, row, 1)
    return (
        int(value)
        if value is not None and value.is_integer() and 1000 <= value <= 9999
        else None
    )


def _parse_workbook(body):
    try:
        archive = zipfile.ZipFile(io.BytesIO(body or b""))
    except zipfile.BadZipFile:
        return None

    def read_elements(member, tag):
        return (
            minidom.parse(archive.open(member)).getElementsByTagName(tag)
            if member in archive.namelist()
            else []
        )

    def extract_text(node, tag):
        parts = (
            part
            for part in node.getElementsByTagName(tag)
            if part.parentNode.tagName != "rPh"
        )
        return "".join(child.data for part in parts for child in part.childNodes)

    shared_strings = [
        extract_text(item, "t") for item in read_elements("xl/sharedStrings.xml", "si")
    ]
    relationships = read_elements("xl/_rels/workbook.xml.rels", "Relationship")
    members = {
        rel.getAttribute("Id"): f"xl/{rel.getAttribute('Target')}"
        for rel in relationships
    }
    sheets = {}
    for sheet in read_elements("xl/workbook.xml", "sheet"):
        cells = sheets[sheet.getAttribute("name")] = {}
        for cell in read_elements(members[sheet.getAttribute("r:id")], "c"):
            letters, row = re.fullmatch(
                r"([A-Z]+)(\d+)", cell.getAttribute("r")
            ).groups()
            column = sum(
                (ord(letter) - 64) * 26**exponent
                for exponent, letter in enumerate(reversed(letters))
            )
            raw = extract_text(cell, "v")
            value = (
                shared_strings[int(raw)]
                if cell.getAttribute("t") == "s"
                else float(raw) if raw else extract_text(cell, "t")
            )
            if value != "":
                cells[int(row), column] = value
    return sheets
