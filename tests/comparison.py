"""Helpers for comparing a job's output with its reference SQL query in DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

RELATIVE_TOLERANCE = 1e-9


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a SQL query in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding error."""
    schemas = [
        list(zip(table.column_names, table.schema.types))
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], schemas
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        if actual_row != expected_row:
            mismatched = [
                name
                for name in actual_row
                if not _values_match(actual_row[name], expected_row[name])
            ]
            assert (
                not mismatched
            ), f"{mismatched} differ: {actual_row} is not {expected_row}"


def _sorted_rows(table: pa.Table) -> list[dict]:
    sortable_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_keys]).to_pylist()


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=RELATIVE_TOLERANCE, abs_tol=1e-12)
    return actual == expected
