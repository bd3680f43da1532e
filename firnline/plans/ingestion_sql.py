"""DuckDB reference queries for text feed ingestion. Workbooks are excluded: they are ZIP files SQL cannot read."""


def _numbered_lines_sql(table: str, id_col: str, header_prefix: str) -> str:
    """Build a subquery that splits downloads into numbered lines, decoding Latin-1 by mapping \\xNN to \\u00NN."""
    return rf"""(
    WITH split AS (
        SELECT * EXCLUDE (body),
               ('"' || replace(body::VARCHAR, '\x', '\u00') || '"')::JSON ->> '$' AS text,
               regexp_split_to_array(text, '\r?\n') AS lines
        FROM {table} WHERE status_code = 200
    ), numbered AS (
        SELECT * EXCLUDE (text, lines), unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no FROM split
    )
    SELECT *, min(line_no) FILTER (starts_with(line, '{header_prefix}')) OVER (PARTITION BY {id_col}) AS header_no
    FROM numbered
)"""


def _parse_number_sql(text_expr: str) -> str:
    number_pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    cast_expr = f"try_cast({text_expr} AS DOUBLE)"
    return f"if(regexp_full_match({text_expr}, '{number_pattern}') AND isfinite({cast_expr}), {cast_expr}, NULL)"


REPORT_LINES_CTE = rf"""
report_lines AS (
    SELECT *, regexp_extract_all(line, '[^ \t]+') AS fields,
           CASE WHEN len(fields) <> 12 THEN 'field_count'
                WHEN NOT regexp_full_match(fields[1], '\d\d\d\d') THEN 'bad_year'
                WHEN NOT regexp_full_match(fields[2], '\d+') OR try_cast(fields[2] AS DOUBLE) NOT BETWEEN 1 AND 12
                THEN 'bad_month' END AS reason
    FROM {_numbered_lines_sql("trend_reports", "report_id", "% Year, Month,")}
    WHERE line_no > header_no
), anomalies AS (
    SELECT report_id, landed_at, line_no, make_date(fields[1]::INT, fields[2]::INT, 1) AS date, db_name AS country,
           {_parse_number_sql("fields[3]")} AS monthly_anomaly
    FROM report_lines JOIN country_lookup ON file_name = url || '-TAVG-Trend.txt'
    WHERE reason IS NULL
)"""

_EXPORT_LINES_CTE = rf"""
all_export_lines AS {_numbered_lines_sql("co2_exports", "export_id", ";")},
export_lines AS (
    SELECT l.*, split(l.line, ';') AS fields, split(h.line, ';') AS headers,
           CASE WHEN len(fields) <> len(headers) THEN 'field_count'
                WHEN NOT regexp_full_match(fields[1], '\d\d\d\d') THEN 'bad_year' END AS reason
    FROM all_export_lines l JOIN all_export_lines h USING (export_id)
    WHERE h.line_no = h.header_no AND l.line_no > l.header_no
), export_cells AS (
    SELECT export_id, line_no, col_no, fields[1]::INT AS year, headers[col_no] AS header,
           {_parse_number_sql("fields[col_no]")} AS co2
    FROM (SELECT *, generate_subscripts(fields, 1)::INT AS col_no FROM export_lines WHERE reason IS NULL)
    WHERE col_no > 1
)"""

TREND_REPORT_LINES_SQL = rf"""
WITH {REPORT_LINES_CTE}
SELECT report_id, line_no, regexp_replace(file_name, '-TAVG-Trend\.txt$', '') AS slug,
       fields[1]::INT AS year, fields[2]::INT AS month,
       {_parse_number_sql("fields[3]")} AS monthly_anomaly, {_parse_number_sql("fields[4]")} AS monthly_unc,
       {_parse_number_sql("fields[5]")} AS annual_anomaly, {_parse_number_sql("fields[6]")} AS annual_unc,
       {_parse_number_sql("fields[7]")} AS five_year_anomaly, {_parse_number_sql("fields[8]")} AS five_year_unc,
       {_parse_number_sql("fields[9]")} AS ten_year_anomaly, {_parse_number_sql("fields[10]")} AS ten_year_unc,
       {_parse_number_sql("fields[11]")} AS twenty_year_anomaly, {_parse_number_sql("fields[12]")} AS twenty_year_unc
FROM report_lines WHERE reason IS NULL
"""

MONTHLY_ANOMALIES_SQL = (
    f"WITH {REPORT_LINES_CTE} SELECT date, country, monthly_anomaly FROM anomalies"
)

EXPORT_CELLS_SQL = f"WITH {_EXPORT_LINES_CTE} SELECT * FROM export_cells"

EMISSIONS_CTE = f"""
{_EXPORT_LINES_CTE}, owners AS (
    SELECT header, coalesce((SELECT min(db_name) FROM country_lookup WHERE list_contains(aliases, header)),
                            (SELECT min(db_name) FROM country_lookup WHERE feed_name = header)) AS country
    FROM (SELECT DISTINCT header FROM export_cells)
), emissions AS (
    SELECT export_id, line_no, make_date(year, 1, 1) AS year, country, sum(co2) AS co2
    FROM export_cells JOIN owners USING (header)
    WHERE country IS NOT NULL
    GROUP BY export_id, line_no, export_cells.year, country
)"""

YEARLY_EMISSIONS_SQL = (
    f"WITH {EMISSIONS_CTE} SELECT export_id, year, country, co2 FROM emissions"
)

BAD_LINES_SQL = f"""
WITH {REPORT_LINES_CTE}, {_EXPORT_LINES_CTE}
SELECT 'report' AS feed, report_id AS source_id, line_no, line, reason
FROM report_lines WHERE reason IS NOT NULL AND len(fields) > 0 AND NOT starts_with(line, '%')
UNION ALL
SELECT 'export', export_id, line_no, line, reason
FROM export_lines
QUALIFY reason IS NOT NULL AND NOT bool_or(line = '') OVER (PARTITION BY export_id ORDER BY line_no)
"""
