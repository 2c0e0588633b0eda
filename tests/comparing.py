"""Helpers for comparing Spark results with DuckDB or with each other, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with every table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{source}'")
        return connection.sql(sql).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort rows deterministically, converting list columns to strings."""

    def stringify_lists(column: pa.ChunkedArray) -> pa.ChunkedArray:
        if not pa.types.is_list(column.type):
            return column
        return pa.chunked_array(
            [[str(value) for value in column.to_pylist()]], pa.string()
        )

    columns = [stringify_lists(column) for column in table.columns]
    # Sort by non-float columns first so that floating-point error does not determine the order.
    sort_keys = [column for column in columns if not pa.types.is_floating(column.type)]
    sort_keys += [
        pc.round(column, 9) for column in columns if pa.types.is_floating(column.type)
    ]
    names = [str(i) for i in range(len(sort_keys))]
    indices = pc.sort_indices(
        pa.table(sort_keys, names), [(name, "ascending") for name in names]
    )
    return pa.table(columns, table.column_names).take(indices)


def _normalize_type(dtype: pa.DataType) -> str:
    return (
        f"list of {_normalize_type(dtype.value_type)}"
        if pa.types.is_list(dtype)
        else str(dtype)
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, including duplicate rows."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    schemas = [
        [(f.name, _normalize_type(f.type)) for f in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], schemas
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for name, actual_col, expected_col in zip(
        actual.column_names, _sort_table(actual), _sort_table(expected)
    ):
        assert (
            actual_col.is_null() == expected_col.is_null()
        ), f"the nulls of {name} differ"
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-12, err_msg=name
            )
        else:
            mismatch_mask = pc.not_equal(actual_col, expected_col)
            assert actual_col == expected_col, (
                name,
                actual_col.filter(mismatch_mask)[0],
                expected_col.filter(mismatch_mask)[0],
            )
