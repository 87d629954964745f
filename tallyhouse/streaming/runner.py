"""Helpers for reading file streams and running streaming queries against a warehouse."""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, lit, raise_error, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyhouse.operators.frames import create_literal_df
from tallyhouse.storage.files import Location
from tallyhouse.storage.tables import AppendTable, KeyedTable, SnapshotTable
from tallyhouse.storage.warehouse import Warehouse

# Process a backlog in micro-batches of this many files, so an interruption loses at most one batch of work.
FILES_PER_BATCH = 5_000
# Sentinel values by type that never occur in a sheet. Spark reads them as the default for a column missing from a file.
_MISSING_COLUMN_SENTINELS = {
    "string": r"'\uFFFFabsent'",
    "int": "-2147480011",
    "double": "-1.2345E308D",
    "date": "DATE '0002-03-04'",
}


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream existing and new Parquet files from a directory, or a single file, with an explicit schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if Location(spark, path).is_file():
        # The file source requires a directory or glob, so use a glob that matches only this file.
        parent_dir, _, file_name = path.rpartition("/")
        path = f"{parent_dir}/{{{file_name}}}"
    return reader.parquet(path)


def read_validated_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    optional: Collection[str] = (),
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet stream, failing any batch that uses a column missing from a file unless it is `optional`.

    Otherwise the column would be read as null and the rows permanently stored or aggregated. The error names the
    file: fix it under the same name and restart the stream. Validation runs in the scan, so no file is opened twice.
    """
    read_schema = StructType.fromDDL(schema)
    validated_columns = {}
    for field in read_schema:
        if field.name not in optional:
            sentinel = _MISSING_COLUMN_SENTINELS[field.dataType.simpleString()]
            column = col(field.name)
            field.metadata = {"EXISTS_DEFAULT": sentinel}
            error_expr = raise_error(
                concat("_metadata.file_path", lit(f" lacks the column {field.name}"))
            )
            validated_columns[field.name] = when(
                column == expr(sentinel), error_expr
            ).otherwise(column)
    return read_parquet_stream(spark, path, read_schema, files_per_batch).withColumns(
        validated_columns
    )


@dataclass(frozen=True)
class StreamHandle:
    """A running streaming query, its sink table, and the schema of the result columns to read from that table."""

    query: StreamingQuery
    table: AppendTable | KeyedTable | SnapshotTable
    schema: str

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and read the sink table. Return an empty result if it was never written."""
        self.query.awaitTermination()
        if not self.table.exists():
            return create_literal_df(self.table.spark, [], self.schema)
        return self.table.read().select(*StructType.fromDDL(self.schema).names)


def start_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    warehouse: Warehouse,
    name: str,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its ID to `process_batch`, checkpointing in the warehouse.

    If `every` is a trigger interval such as '5 minutes', the query runs until stopped. Otherwise it processes
    the available data and terminates. In both cases a restart resumes from the checkpoint and may replay the
    last micro-batch with the same ID, so `process_batch` must be idempotent.

    Spark computes every column of a micro-batch even if unused, so select only the required columns in `stream_df`.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", warehouse.folder("checkpoints", name))
        .trigger(**trigger)
        .start()
    )
