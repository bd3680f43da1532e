"""Write and read small tables without going through Spark."""

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from firnline.operators.skew import ROWS_PER_TASK_SETTING
from firnline.schemas import TABLE_SCHEMAS

CLUSTER_LIKE_CONF = {
    ROWS_PER_TASK_SETTING: "60",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def build_arrow_table(schema, rows):
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[dtype])
        for name, dtype in map(str.split, schema.split(", "))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def frame(spark, schema, rows):
    """Create a DataFrame from tuples. `schema` is a DDL string or a table name."""
    return spark.createDataFrame(
        build_arrow_table(TABLE_SCHEMAS.get(schema, schema), rows)
    )


def write_tables(data_dir, **rows_by_table):
    """Write every table to `data_dir` as Parquet and return its path. Unspecified tables are empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            build_arrow_table(schema, rows_by_table.get(name, [])),
            Path(data_dir, f"{name}.parquet"),
        )
    return str(data_dir)


def read_table_rows(data_dir, name):
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def make_monthly_readings(values, sensor_id=1, year=2000):
    """Build `sensor_readings` rows with one value per month."""
    return [
        (
            sensor_id * 100_000 + i,
            date(year + i // 12, i % 12 + 1, 1),
            None,
            value,
            None,
            sensor_id,
        )
        for i, value in enumerate(values)
    ]
