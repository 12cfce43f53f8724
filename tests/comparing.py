"""Helpers for comparing Spark and DuckDB results over the same Parquet files."""

from __future__ import annotations

import math
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run `sql` in DuckDB with each table in `data_dir` registered as a view."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return pa.table(connection.sql(sql))


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing doubles with a tolerance."""
    assert actual.column_names == expected.column_names
    assert list(map(_normalize_type_name, actual.schema.types)) == list(
        map(_normalize_type_name, expected.schema.types)
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    sort_columns = sorted(
        actual.column_names, key=lambda name: "double" in str(actual[name].type)
    )
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual, sort_columns), _to_sorted_rows(expected, sort_columns)
    ):
        assert actual_row == expected_row or _values_match(
            actual_row, expected_row
        ), f"{sort_columns}: {actual_row} is not {expected_row}"


def _normalize_type_name(kind: pa.DataType) -> str:
    if pa.types.is_list(kind) or pa.types.is_large_list(kind):
        return f"list of {_normalize_type_name(kind.value_type)}"
    return "string" if "string" in str(kind) else str(kind).split("[")[0]


def _to_sorted_rows(table: pa.Table, columns: list[str]) -> list[tuple]:
    return sorted(zip(*(table[name].to_pylist() for name in columns)), key=_sort_key)


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return (1, [_sort_key(element) for element in value])
    if value is None or value != value:
        return (0, value is None)
    return (1, round(value, 7) if isinstance(value, float) else value)


def _values_match(found, wanted) -> bool:
    if isinstance(found, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by `explain`."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()
