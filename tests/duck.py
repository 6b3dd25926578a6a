"""Helpers for comparing Spark results against DuckDB."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

TABLES = (
    "train_clicks",
    "score_clicks",
    "train_shards",
    "uploads",
    "saved_models",
    "model_centres",
    "model_weights",
    "model_nodes",
)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with each table in ``data_dir`` registered as a same-named view."""
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(data_dir, f"{table}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
    return connection


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding."""
    assert actual.column_names == expected.column_names
    for name in actual.column_names:
        assert _normalize_type(actual[name].type) == _normalize_type(
            expected[name].type
        ), name
    assert actual.num_rows == expected.num_rows
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_cols = [
        name for name in actual.column_names if name not in float_cols
    ] + float_cols
    for actual_row, expected_row in zip(
        _sorted_rows(actual, sort_cols), _sorted_rows(expected, sort_cols), strict=True
    ):
        assert actual_row == expected_row or actual_row == tuple(
            map(_approx_if_float, expected_row)
        )


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )


def _normalize_type(data_type: pa.DataType) -> str:
    return (
        f"list of {data_type.value_type}"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _sorted_rows(table: pa.Table, sort_cols: list[str]) -> list[tuple]:
    rows = zip(*(table[name].to_pylist() for name in sort_cols), strict=True)
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
