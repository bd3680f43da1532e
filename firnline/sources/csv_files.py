"""CSV I/O for all staged and published files: a header row, quotes escaped by doubling, and whitespace preserved."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat_ws,
    from_csv,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    struct,
)
from pyspark.sql.types import StructType

from firnline.sources.folders import materialize

MALFORMED_LINE = "malformed_line"

_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Quoted names may contain line breaks, so files are not splittable. Writers therefore keep files small.
_READ_OPTIONS = {**_CSV_DIALECT, "multiLine": True, "recursiveFileLookup": True}
_PERMISSIVE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": MALFORMED_LINE,
}
_ROWS_PER_FILE = 2_000_000
# A field is either fully quoted or does not start with a quote.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,\r\n]*+)'


def write_csv(rows: DataFrame, path: str) -> None:
    """Write a new CSV dataset. Nulls and empty strings are both written as empty fields."""
    rows.write.options(
        **_CSV_DIALECT, emptyValue="", maxRecordsPerFile=_ROWS_PER_FILE
    ).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: str, check_header: bool = True
) -> DataFrame:
    """Read CSV files, failing on a malformed record or, with `check_header`, on a header mismatch."""
    return spark.read.options(
        **_READ_OPTIONS, mode="FAILFAST", enforceSchema=not check_header
    ).csv(path, schema)


def read_csv_permissive(
    spark: SparkSession, paths: str | list[str], schema: str
) -> DataFrame:
    """Read CSV files without letting a malformed line affect other records.

    Adds `line` (the row's position), `modified_at` (of its file) and `malformed_line` (its raw text, if malformed).
    An unbalanced quote makes Spark's reader merge the following lines into one record. Files with multiline records
    are therefore re-read in full and split by a strict grammar, falling back to single lines where it does not match.
    """
    permissive_schema = f"{schema}, {MALFORMED_LINE} string"
    fields = StructType.fromDDL(schema)
    modified_at = col("_metadata.file_modification_time").alias("modified_at")
    raw_df = spark.read.options(**_READ_OPTIONS, **_PERMISSIVE_OPTIONS).csv(
        paths, permissive_schema
    )
    # Parse all columns once: with column pruning, Spark only detects malformed fields in the selected columns.
    df = materialize(raw_df.select("*", line_position().alias("line"), modified_at))
    row_text = concat_ws(
        ",", *(name for name, dtype in raw_df.dtypes if dtype == "string")
    )
    multiline_files = (
        df.where(row_text.rlike(r"[\r\n]")).agg(collect_set("line.file")).first()[0]
    )
    if not multiline_files:
        return df

    text_df = spark.read.text(paths, wholetext=True, recursiveFileLookup=True)
    pattern = rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(fields) - 1}}}(?![^\r\n])|[^\r\n]++"
    records_df = text_df.where(col("_metadata.file_path").isin(multiline_files)).select(
        col("_metadata.file_path").alias("file"),
        modified_at,
        posexplode(regexp_extract_all("value", lit(pattern), 0)).alias(
            "sequence", "record"
        ),
    )
    options = {
        name: str(value) for name, value in (_CSV_DIALECT | _PERMISSIVE_OPTIONS).items()
    }
    parsed_fields = inline(array(from_csv("record", permissive_schema, options)))
    parsed_df = records_df.where("sequence > 0").select("*", parsed_fields)
    recovered_df = parsed_df.withColumn(
        "line", struct("file", col("sequence").cast("long").alias("sequence"))
    )
    return df.where(~col("line.file").isin(multiline_files)).union(
        materialize(recovered_df.select(df.columns))
    )


def line_position() -> Column:
    """Return a sort key that orders lines by file, then by position in the file. Only valid on a file scan."""
    return struct(
        col("_metadata.file_path").alias("file"),
        monotonically_increasing_id().alias("sequence"),
    )
