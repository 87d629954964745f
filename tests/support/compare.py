"""Helpers for comparing Spark results with DuckDB reference results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.jobs.definitions import build_query, prepend_ctes

RUN_TIMESTAMP_COLUMNS = ("loaded_at", "_modelled_at")


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.sql(
            f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{file_pattern}')"
        )
    return connection


def run_reference_sql(job_name: str, data_dir: str | Path) -> pa.Table:
    """Run a job's SQL definition in DuckDB and return the result as an Arrow table."""
    return connect(data_dir).sql(build_query(job_name)).to_arrow_table()


def select(data_dir: str | Path, query: str) -> list[tuple]:
    """Run a DuckDB query over the tables in `data_dir`, with the SQL definitions available as CTEs."""
    return connect(data_dir).sql(prepend_ctes(query)).fetchall()


def rows_of(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame, or only the given columns, as tuples without reordering the rows."""
    return [
        tuple(row) for row in (frame.select(*columns) if columns else frame).collect()
    ]


def sort_rows(rows: list[tuple]) -> list[tuple]:
    """Sort rows with nulls first. Floats are compared last so rounding errors cannot reorder the rows."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-12, abs_tol=1e-7)
    return found == wanted


def assert_same_rows(found: list[tuple], wanted: list[tuple]) -> None:
    """Assert that two lists contain the same rows, including duplicates, in any order."""
    for found_row, wanted_row in zip(sort_rows(found), sort_rows(wanted)):
        rows_match = len(found_row) == len(wanted_row) and all(
            map(_is_close, found_row, wanted_row)
        )
        assert (
            rows_match
        ), f"found {found_row}, wanted {wanted_row} ({len(found)} rows against {len(wanted)})"
    assert len(found) == len(wanted), f"found {len(found)} rows, wanted {len(wanted)}"


def assert_matches(frame: DataFrame, wanted: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring run timestamp columns."""
    found = frame.drop(*RUN_TIMESTAMP_COLUMNS).toArrow()
    found_schema, wanted_schema = (
        [(field.name, field.type) for field in table.schema]
        for table in (found, wanted)
    )
    assert (
        found_schema == wanted_schema
    ), f"found {found_schema}, wanted {wanted_schema}"
    assert_same_rows(_to_tuples(found), _to_tuples(wanted))
