"""Expressions for parsing raw text files into lines and cleaning names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    contains,
    decode,
    length,
    lit,
    regexp_replace,
    split,
    transform,
)

from firnline.schemas import TEXT_LIMITS


def latin1_lines(content: Column | str) -> Column:
    """Decode a Latin-1 file and split it on LF or CRLF line endings."""
    return split(decode(content, "ISO-8859-1"), r"\r?\n")


def has_line_starting(content: Column, prefix: str) -> Column:
    """Check whether any line of a Latin-1 file starts with `prefix`, without splitting the file."""
    return contains(concat(lit(b"\n"), content), lit(b"\n" + prefix.encode("latin-1")))


def first_line_starting(lines: Column | str, prefix: str) -> Column:
    """Return the 1-based index of the first line that starts with `prefix`, or 0 if there is none.

    The result is non-nullable; otherwise Spark would infer a null check and split every file again to evaluate it.
    """
    position = array_position(
        transform(lines, lambda line: line.startswith(prefix)), True
    )
    return coalesce(position.cast("int"), lit(0))


def strip_footnote(name: Column) -> Column:
    """Remove one trailing footnote marker such as " 1)". Digits and brackets elsewhere in the name are preserved."""
    return regexp_replace(name, r" *[0-9]+\) *\z", "")


def too_long(column: str) -> Column:
    """Check whether a text column exceeds the warehouse's character limit. Return null for null input."""
    return length(column) > TEXT_LIMITS[column]
