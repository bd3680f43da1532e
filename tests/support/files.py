"""Build the contents of landing files for tests. All data is synthetic."""

import io
import zipfile
from xml.sax.saxutils import escape, quoteattr

REPORT_HEADER = "% Year, Month,  Anomaly, Unc.,   Anomaly, Unc."

_SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def format_report_line(year, month, anomaly):
    return f"  {year} {month:>4} {anomaly:>8}  0.210" + "    NaN" * 8


def encode_lines(*lines, line_end="\n"):
    return line_end.join(lines).encode("latin-1")


def build_workbook_bytes(sheets, inline=False, overrides=None):
    """Build an `.xlsx` file from {sheet name: {row number: cells}}. `overrides` replaces entire ZIP members."""
    shared_strings = []

    def render_cell(row_no, column, value):
        address = f"{chr(64 + column // 26) if column >= 26 else ''}{chr(65 + column % 26)}{row_no}"
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value}</v></c>'
        text_runs = f'<r><t xml:space="preserve">{escape(value[:2])}</t></r><r><t>{escape(value[2:])}</t></r>'
        if inline:
            return f'<c r="{address}" t="inlineStr"><is>{text_runs}</is></c>'
        shared_strings.append(f"<si>{text_runs}<rPh><t>reading aid</t></rPh></si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(row_no, values):
        cells = (
            render_cell(row_no, column, value)
            for column, value in enumerate(values)
            if value is not None
        )
        return f'<row r="{row_no}">{"".join(cells)}</row>'

    members, sheets_xml = {}, ""
    relationships_xml = f'<Relationship Id="strings" Type="{_RELATIONSHIPS_NAMESPACE}/sharedStrings" Target="/xl/sharedStrings.xml"/>'
    for index, (name, rows) in enumerate(sheets.items()):
        member = f"worksheets/sheet{len(sheets) - index}.xml"
        rows_xml = "".join(
            render_row(row_no, values) for row_no, values in rows.items()
        )
        members[f"xl/{member}"] = (
            f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>"
        )
        sheets_xml += (
            f'<sheet name={quoteattr(name)} sheetId="{index + 1}" r:id="link{index}"/>'
        )
        relationships_xml += f'<Relationship Id="link{index}" Type="{_RELATIONSHIPS_NAMESPACE}/worksheet" Target="{member}"/>'
    members["xl/workbook.xml"] = (
        f'<workbook {_SPREADSHEET_XMLNS} xmlns:r="{_RELATIONSHIPS_NAMESPACE}"><sheets>{sheets_xml}</sheets></workbook>'
    )
    members["xl/_rels/workbook.xml.rels"] = (
        f"<Relationships>{relationships_xml}</Relationships>"
    )
    members["xl/sharedStrings.xml"] = (
        f"<sst {_SPREADSHEET_XMLNS}>{''.join(shared_strings)}</sst>"
    )

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for member, content in {**members, **(overrides or {})}.items():
            archive.writestr(member, content)
    return buffer.getvalue()
