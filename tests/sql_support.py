"""Helpers that run DuckDB SQL on a dataset."""

import math

import duckdb
from pyspark.sql import DataFrame

from dockwatch.plans import sql
from dockwatch.sources.dataset import SCHEMAS
from tests.support import rows_of, sort_key

_SQL_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the dataset's tables registered as views."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection


def query(data_dir: str, statement: str) -> list[tuple]:
    """Return the sorted rows of a DuckDB query, which may reference the library's common CTEs."""
    return sorted(
        connect(data_dir).execute(sql.with_common_ctes(statement)).fetchall(),
        key=sort_key,
    )


def assert_matches_sql(df: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that the DataFrame's column names, types and rows match the SQL result."""
    result = connect(data_dir).execute(statement)
    column_types = [(column[0], str(column[1])) for column in result.description]
    assert df.dtypes == [
        (name, _SQL_TYPES.get(dtype, dtype.lower())) for name, dtype in column_types
    ]
    actual = rows_of(df)
    expected = sorted(result.fetchall(), key=sort_key)
    assert len(actual) == len(expected)
    for row, expected_row in zip(actual, expected):
        assert row == expected_row or all(
            map(_close, row, expected_row)
        ), f"{row} is not {expected_row}"


def _close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
