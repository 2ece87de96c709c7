"""Helpers for comparing results, ignoring row order and floating-point rounding error."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, Row

from lodgelens.queries.definitions import load_sql_definition
from lodgelens.schemas import INPUT_SCHEMAS
from lodgelens.storage.folder import Folder

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


@dataclass(frozen=True)
class Result:
    dtypes: list[tuple[str, str]]
    rows: list[Row]


def run_sql_definition(name: str, data_dir: Path, **overrides: pa.Table) -> Result:
    """Run a SQL definition in DuckDB on ``data_dir``; ``overrides`` replaces tables by name."""
    connection = duckdb.connect()
    connection.execute("SET enable_progress_bar = false")
    for table in INPUT_SCHEMAS:
        if table in overrides:
            connection.register(table, overrides[table])
        else:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
    result = connection.sql(load_sql_definition(name))
    types = [_SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types]
    make_row = Row(*result.columns)
    return Result(
        list(zip(result.columns, types)), [make_row(*row) for row in result.fetchall()]
    )


def assert_same_result(actual: Result, expected: Result) -> None:
    assert actual.dtypes == expected.dtypes
    assert_same_rows(actual.rows, expected.rows)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_is_close, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(expected)


def get_parquet_mtimes(folder: Folder) -> dict[str, int]:
    """Map each Parquet file under the folder to its mtime, to detect which files a job wrote."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(folder.path).rglob("*.parquet")
    }


def _sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            f"{value:.6e}" if isinstance(value, float) else "" for value in row
        ]

    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, rows), key=sort_key)


def _is_close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-13)
    return a == b
