"""Helpers for comparing tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TOLERANCE = 1e-9


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a SQL statement in DuckDB with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.sql(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return pa.table(connection.sql(sql))


def list_parquet_files(directory: Path) -> set[Path]:
    """Recursively list the Parquet part files in a directory. Spark gives each new file a unique name."""
    return set(directory.rglob("part-*.parquet"))


def rows_of(table: DataFrame | pa.Table | list) -> list[tuple]:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        return list(zip(*(column.to_pylist() for column in table.columns)))
    return [tuple(row) for row in table]


def assert_same_rows(
    actual: DataFrame | pa.Table | list, expected: DataFrame | pa.Table | list
) -> None:
    """Assert that both tables have the same rows and duplicate counts in any order, comparing floats within ``TOLERANCE``."""
    if not isinstance(actual, list) and not isinstance(expected, list):
        assert actual.schema.names == expected.schema.names
    actual, expected = (
        sorted(rows_of(table), key=_sort_key) for table in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert got == wanted or (
            len(got) == len(wanted) and all(map(_is_close, got, wanted))
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with floats last, so floating-point error rarely affects row order."""
    exact_keys = [
        (1, value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    float_keys = [
        (0, 0) if math.isnan(value) else (1, round(value, 7))
        for value in row
        if isinstance(value, float)
    ]
    return [value is None for value in row], exact_keys, float_keys


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-13, abs_tol=TOLERANCE) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
