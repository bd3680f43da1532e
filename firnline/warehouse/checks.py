"""Integrity checks that return the warehouse's constraint violations. Parquet itself enforces no constraints."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    expr,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    when,
)

from firnline.functions.numbers import outside_int32
from firnline.functions.readings import count_non_null_readings
from firnline.functions.text import too_long
from firnline.operators.skew import aggregate_balanced
from firnline.schemas import TEXT_LIMITS
from firnline.warehouse.store import ID_COLUMNS, WarehouseTables


class IntegrityError(RuntimeError):
    """Raised when rows violate the warehouse's integrity constraints."""

    def __init__(self, violations: Mapping[tuple[str, str], int]) -> None:
        self.violations = dict(violations)
        details = (
            f"{n_rows} x {problem} in {table}"
            for (table, problem), n_rows in sorted(violations.items())
        )
        super().__init__(f"Rows break the warehouse's rules: {', '.join(details)}.")


def find_one_reading_violations(**readings: DataFrame) -> DataFrame:
    """Return the rows of the named tables that have more than one non-null reading column."""
    columns = [
        "sensor_reading_id",
        "sensor_id",
        "reading_date",
        count_non_null_readings().alias("n_set"),
    ]
    return _union_all(
        df.select(_table_name(name), *columns) for name, df in readings.items()
    ).where("n_set > 1")


def find_primary_key_violations(
    tables: WarehouseTables, pending: DataFrame | None = None
) -> DataFrame:
    """Return the null and duplicate ids of each table, as if the `pending` readings were already appended."""
    sources = [(name, df, False) for name, df in tables.by_name().items()]
    if pending is not None:
        sources.append(("sensor_readings", pending, True))
    # Encode the table name as an integer to keep rows narrow in the single shuffle of all ids.
    names = list(ID_COLUMNS)
    ids = _union_all(
        df.selectExpr(
            f"{names.index(name)} AS table_no",
            f"{ID_COLUMNS[name]} AS id",
            f"{is_pending} AS is_pending",
        )
        for name, df, is_pending in sources
    )
    # Duplicate ids need a synthetic row key. It is only used for size estimation and is not part of the result.
    keyed_ids = ids.withColumn("place", monotonically_increasing_id())
    counts = count("*").alias("n_rows"), count_if("is_pending").alias("n_pending")
    return (
        aggregate_balanced(keyed_ids, ["table_no", "id"], *counts, row_key=["place"])
        .where("id IS NULL OR n_rows > 1")
        .select(
            get(lit(names), "table_no").alias("table_name"),
            "id",
            when(isnull("id"), "null_id").otherwise("repeated").alias("problem"),
            "n_rows",
            "n_pending",
        )
    )


def find_foreign_key_violations(
    children: WarehouseTables, parents: WarehouseTables, **extra_readings: DataFrame
) -> DataFrame:
    """Return the non-null foreign keys in `children` and `extra_readings` that are missing from `parents`.

    Rows are aggregated by key before the join, so a hot sensor key contributes only one row to it.
    """
    readings = {"sensor_readings": children.sensor_readings, **extra_readings}
    foreign_keys = [("sensors", children.sensors, "location_id", parents.locations)]
    foreign_keys += [
        (name, df, "sensor_id", parents.sensors) for name, df in readings.items()
    ]
    return _union_all(
        child.where(isnotnull(column))
        .groupBy(column)
        .agg(count("*").alias("n_rows"))
        .join(parent, column, "left_anti")
        .select(
            _table_name(name),
            lit(column).alias("column_name"),
            col(column).alias("missing_id"),
            "n_rows",
        )
        for name, child, column, parent in foreign_keys
    )


def find_domain_violations(**tables: DataFrame) -> DataFrame:
    """Return the distinct values that exceed the length or range of the warehouse column of the same name."""

    def find_invalid_values(name: str, df: DataFrame) -> DataFrame:
        checks = [
            (column, too_long(column), "too_long")
            for column in TEXT_LIMITS
            if column in df.columns
        ]
        if "int_reading" in df.columns:
            checks.append(
                ("int_reading", outside_int32(col("int_reading")), "out_of_range")
            )
        results = [
            when(
                fails,
                expr(
                    f"struct('{column}' column_name, string({column}) bad_value, '{problem}' problem)"
                ),
            )
            for column, fails, problem in checks
        ]
        any_fails = reduce(
            lambda acc, condition: acc | condition, (fails for _, fails, _ in checks)
        )
        return df.where(any_fails).select(
            _table_name(name), inline(array_compact(array(*results)))
        )

    violations = _union_all(
        find_invalid_values(name, df) for name, df in tables.items()
    )
    return violations.groupBy(*violations.columns).agg(count("*").alias("n_rows"))


def count_violations(
    tables: WarehouseTables, stored: WarehouseTables | None = None
) -> dict[tuple[str, str], int]:
    """Count the violating rows in `tables` by table and problem. Foreign keys may also reference rows in `stored`."""
    parents = tables
    if stored is not None:
        locations = tables.locations.unionByName(stored.locations)
        sensors = tables.sensors.unionByName(stored.sensors)
        parents = tables._replace(locations=locations, sensors=sensors)
    multi_value_readings = find_one_reading_violations(
        sensor_readings=tables.sensor_readings
    )
    violations = [
        find_primary_key_violations(tables),
        find_foreign_key_violations(tables, parents).withColumn(
            "problem", lit("missing_parent")
        ),
        find_domain_violations(locations=tables.locations, sensors=tables.sensors),
        multi_value_readings.selectExpr(
            "table_name", "'several_readings' AS problem", "1 AS n_rows"
        ),
    ]
    summary = _union_all(
        df.select("table_name", "problem", "n_rows") for df in violations
    )
    return {
        (table, problem): n
        for table, problem, n in summary.groupBy("table_name", "problem")
        .sum()
        .collect()
    }


def validate_integrity(
    tables: WarehouseTables, stored: WarehouseTables | None = None
) -> None:
    """Raise `IntegrityError` if `tables` violate any constraint."""
    violations = count_violations(tables, stored)
    if violations:
        raise IntegrityError(violations)


def _table_name(name: str) -> Column:
    return lit(name).alias("table_name")


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
