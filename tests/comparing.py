"""Assertion helpers for comparing Spark results with expected rows and DuckDB queries."""

from collections.abc import Iterable, Sequence
from math import isclose, isnan
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillguard.plans.data_folder import TABLES, table_path


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB, registering a view for each table present in ``data_dir``."""
    with duckdb.connect(
        config={"memory_limit": "4GB", "temp_directory": ""}
    ) as connection:
        for name in TABLES:
            path = Path(table_path(data_dir, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(sql))


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query."""
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert_same_rows(_to_row_tuples(actual), _to_row_tuples(expected))


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, comparing floats to nine significant digits."""
    if isinstance(actual, DataFrame):
        actual = actual.collect()
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _to_row_tuples(table: pa.Table) -> Iterable[tuple]:
    return zip(*(column.to_pylist() for column in table.columns), strict=True)


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [f"{value:.6g}" for value in row if isinstance(value, float)]


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = isnan(found) and isnan(wanted)
        return both_nan or isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
