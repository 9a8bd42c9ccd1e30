"""Helpers for running the SQL definitions and comparing results as multisets of rows."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order. Float tolerance is 1e-6."""
    actual = _to_arrow_table(actual)
    expected = _to_arrow_table(expected)
    assert _schema_signature(actual) == _schema_signature(expected)
    assert actual.num_rows == expected.num_rows
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        is_equal = pc.equal(actual_col, expected_col).fill_null(True).to_numpy()
        if pa.types.is_floating(actual_col.type):
            is_equal = np.isclose(
                actual_col.to_numpy(), expected_col.to_numpy(), 0, 1e-6, equal_nan=True
            )
        is_equal = (
            is_equal & pc.equal(actual_col.is_null(), expected_col.is_null()).to_numpy()
        )
        mismatch_indices = np.flatnonzero(~is_equal)
        assert not len(mismatch_indices), (
            f"{name} differs in {len(mismatch_indices)} of {actual.num_rows} rows:\n"
            f"  actual   {actual.slice(mismatch_indices[0], 1).to_pylist()}\n"
            f"  expected {expected.slice(mismatch_indices[0], 1).to_pylist()}"
        )


def _to_arrow_table(data: DataFrame | pa.Table) -> pa.Table:
    return data.toArrow() if isinstance(data, DataFrame) else data


def _schema_signature(table: pa.Table) -> list[tuple]:
    return [
        (
            field.name,
            [field.type.value_type] if pa.types.is_list(field.type) else field.type,
        )
        for field in table.schema
    ]


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by non-float columns, then by floats quantized so typical values avoid bin edges."""
    columns, exact_keys, float_keys = {}, {}, {}
    for name, column in zip(table.column_names, table.columns):
        if pa.types.is_list(column.type):
            column = pa.array(map(str, column.to_pylist()), pa.string())
        columns[name] = column
        if pa.types.is_floating(column.type):
            float_keys[name] = pc.floor(pc.add(pc.multiply(column, 100.0), 0.371))
        else:
            exact_keys[name] = column
    sort_keys = pa.table({**exact_keys, **float_keys})
    order = pc.sort_indices(
        sort_keys, [(name, "ascending") for name in sort_keys.column_names]
    )
    return pa.table(columns).take(order)
