"""Compare results with a floating-point tolerance, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from firnline.schemas import TABLE_SCHEMAS


def run_sql(query, data_dir):
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return pa.table(connection.sql(query))


def assert_matches_sql(df, query, data_dir):
    assert_tables_equal(df.toArrow(), run_sql(query, data_dir))


def assert_rows_equal(df, expected):
    """Assert that the DataFrame's rows match the expected tuples, in any order."""
    actual = df.toArrow()
    rows = [dict(zip(actual.column_names, row, strict=True)) for row in expected]
    assert_tables_equal(actual, pa.Table.from_pylist(rows, actual.schema))


def assert_tables_equal(actual, expected):
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    actual = _sort_for_comparison(actual)
    expected = _sort_for_comparison(expected)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-12,
                atol=1e-9,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            mismatch_index = next(
                i
                for i, (a, b) in enumerate(
                    zip(actual_col.to_pylist(), expected_col.to_pylist())
                )
                if a != b
            )
            raise AssertionError(
                f"{actual.slice(mismatch_index, 1).to_pylist()} != {expected.slice(mismatch_index, 1).to_pylist()}"
            )


def _sort_for_comparison(table):
    """Sort by non-float columns, then floats cast to float32 to mask rounding noise, then full-precision floats."""
    float_cols = [
        column for column in table.columns if pa.types.is_floating(column.type)
    ]
    non_float_cols = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    float32_cols = [column.cast(pa.float32(), safe=False) for column in float_cols]
    sort_keys = pa.table(
        {
            str(i): column
            for i, column in enumerate([*non_float_cols, *float32_cols, *float_cols])
        }
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
