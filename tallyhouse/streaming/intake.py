"""Streaming ingestion of workbook files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, when

from tallyhouse.functions.money import sum_money
from tallyhouse.operators.cleaning import clean_transactions
from tallyhouse.operators.frames import cached
from tallyhouse.operators.staging import stage_transactions, find_invalid_values
from tallyhouse.schemas import TRANSACTIONS
from tallyhouse.sources import workbooks
from tallyhouse.storage.warehouse import AUDIT, STAGING, Warehouse
from tallyhouse.streaming.runner import (
    FILES_PER_BATCH,
    StreamHandle,
    read_parquet_stream,
    start_stream,
)

log = logging.getLogger(__name__)

INTAKE_LOG_DDL = (
    "file_name string, outcome string, landed_rows bigint, missing_distributor_rows bigint, "
    "sales_revenue_ngn decimal(28,2), oversized_values bigint"
)
_BINARY_FILE_DDL = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_LINEAGE_COLUMNS = ("file_name", "sheet_row")


def read_workbook_stream(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream workbooks from the `workbooks` table under `path` if present, otherwise from files of any name."""
    if table_path := workbooks.find_workbook_table(spark, path):
        return read_parquet_stream(
            spark, table_path, workbooks.FILES_DDL, files_per_batch
        )
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return workbooks.as_workbook_files(
        reader.load(path, "binaryFile", _BINARY_FILE_DDL)
    )


def _build_log_entries(
    blocks_df: DataFrame, landed_df: DataFrame, oversized_df: DataFrame
) -> DataFrame:
    totals_df = landed_df.groupBy("file_name").agg(
        count("*").alias("landed_rows"),
        count_if("has_missing_distributor").alias("missing_distributor_rows"),
        sum_money(when(~col("is_returned"), col("revenue_ngn"))).alias(
            "sales_revenue_ngn"
        ),
    )
    outcomes_df = workbooks.file_records(blocks_df).select(
        "file_name", workbooks.file_outcome().alias("outcome")
    )
    oversized_counts_df = oversized_df.groupBy("file_name").agg(
        count("*").alias("oversized_values")
    )
    return (
        outcomes_df.join(totals_df, "file_name", "left")
        .join(oversized_counts_df, "file_name", "left")
        .fillna(0)
    )


def start_workbook_intake(
    path: str,
    warehouse: Warehouse,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamHandle:
    """Load accepted files' transactions into `staging.landed_transactions` and log every file in `audit.intake_log`.

    A bad file must not fail the stream, so values that overflow their staging type are loaded as null and
    recorded with their file, row and column in `audit.oversized_values`.
    """
    spark = warehouse.spark
    landing_table = warehouse.append_table(STAGING, "landed_transactions")
    oversized_table = warehouse.append_table(AUDIT, "oversized_values")
    intake_log = warehouse.append_table(AUDIT, "intake_log")
    is_binary_source = workbooks.find_workbook_table(spark, path) is None

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_binary_source:
            # A zero-byte file triggers a micro-batch but produces no row in it.
            batch_df = batch_df.unionByName(
                workbooks.find_empty_files(
                    batch_df.sparkSession.read.format("binaryFile").load(path)
                )
            )
        if intake_log.exists():
            batch_df = batch_df.join(
                intake_log.read().select("file_name"), "file_name", "left_anti"
            )
        with cached(workbooks.unpack_workbooks(batch_df, [TRANSACTIONS])) as blocks_df:
            accepted_df = blocks_df.filter(workbooks.file_outcome() == "accepted")
            cleaned_df = clean_transactions(
                workbooks.read_sheet(accepted_df, TRANSACTIONS)
            )
            landing_table.append(
                stage_transactions(cleaned_df, keep=_LINEAGE_COLUMNS, strict=False),
                batch_id,
            )
            if oversized_count := oversized_table.append(
                find_invalid_values(cleaned_df, TRANSACTIONS, _LINEAGE_COLUMNS),
                batch_id,
            ):
                log.warning(
                    "%d values were too large and landed as null, which %s lists",
                    oversized_count,
                    oversized_table.name,
                )
            intake_log.append(
                _build_log_entries(
                    blocks_df,
                    landing_table.read([batch_id]),
                    oversized_table.read([batch_id]),
                ),
                batch_id,
            )

    files_df = read_workbook_stream(spark, path, files_per_batch)
    return StreamHandle(
        start_stream(files_df, ingest_batch, warehouse, "workbook_intake", every),
        intake_log,
        INTAKE_LOG_DDL,
    )
