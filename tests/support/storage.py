"""Helpers for inspecting table files and injecting write failures."""

from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import isnotnull, raise_error, when

INJECTED_FAILURE_MESSAGE = "stopped on purpose"


def get_table_path(table) -> Path:
    """Return the local directory of a warehouse table."""
    return Path(table.location.uri.removeprefix("file:"))


def get_file_mtimes(table) -> dict[str, int]:
    """Return the modification time of each file in a warehouse table, keyed by relative path."""
    table_dir = get_table_path(table)
    return {
        str(path.relative_to(table_dir)): path.stat().st_mtime_ns
        for path in table_dir.rglob("*")
        if path.is_file()
    }


def max_sort_fallback_rows(output_dir: Path, max_open_files: int) -> int:
    """Return the most rows written by any task that hit `max_open_files` and fell back to a sort-based write."""
    row_counts_by_task = defaultdict(list)
    for file in output_dir.rglob("part-*.parquet"):
        row_counts_by_task[file.name.partition(".")[0]].append(
            pq.read_metadata(file).num_rows
        )
    return max(
        sum(row_counts) if len(row_counts) >= max_open_files else 0
        for row_counts in row_counts_by_task.values()
    )


def inject_task_failure(df: DataFrame, column: str) -> DataFrame:
    """Return a DataFrame that fails any task evaluating a non-null value of the given string column."""
    return df.withColumn(
        column,
        when(isnotnull(column), raise_error(INJECTED_FAILURE_MESSAGE).cast("string")),
    )


def spy_on_partitioned_writes(spark, monkeypatch) -> list[bool]:
    """Return a list that records whether Spark would sort the rows before each subsequent month-partitioned write."""
    sort_flags = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, path, mode=None, partition_by=None, **options):
        if "transaction_month" in (partition_by or ()):
            sort_flags.append(
                spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
            )
        original_parquet(writer, path, mode, partition_by, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return sort_flags
