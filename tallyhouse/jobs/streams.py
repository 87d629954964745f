"""Jobs that read an input table as a stream, process all available files, and stop.

When restarted with the same warehouse, each job processes only new files. A file that is missing a required
column fails the job before any data from that micro-batch is written.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs.inputs import load_staged, stage_deliveries
from tallyhouse.operators.cleaning import clean_transactions
from tallyhouse.operators.staging import stage_transactions
from tallyhouse.schemas import DISTRIBUTORS, MONTHLY_TARGETS, PRODUCTS, TRANSACTIONS
from tallyhouse.sources.extracts import Extracts, delivery_ddl
from tallyhouse.storage.warehouse import Warehouse, WarehouseLike
from tallyhouse.streaming import deliveries, intake, monitors
from tallyhouse.streaming.runner import FILES_PER_BATCH, read_validated_stream


def _read_transaction_stream(
    spark: SparkSession, data_dir: str, files_per_batch: int
) -> DataFrame:
    path = Extracts(spark, data_dir).path("sheet_transactions")
    stream = read_validated_stream(
        spark, path, TRANSACTIONS.ddl, TRANSACTIONS.derived, files_per_batch
    )
    return stage_transactions(clean_transactions(stream))


def _read_delivery_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream staged deliveries with no batch size limit, since a limit could split a delivery across batches."""
    path = Extracts(spark, data_dir).path("daily_transactions")
    return stage_deliveries(
        read_validated_stream(
            spark, path, delivery_ddl(TRANSACTIONS), TRANSACTIONS.derived
        )
    )


def stream_load_transactions(
    spark: SparkSession, data_dir: str, warehouse: WarehouseLike = None
) -> DataFrame:
    """Append new transactions from incoming deliveries exactly once, and return all appended rows."""
    (initial_load,) = load_staged(spark, data_dir, TRANSACTIONS)
    flow = deliveries.start_transaction_load(
        _read_delivery_stream(spark, data_dir),
        initial_load,
        Warehouse.at(spark, warehouse),
    )
    appended = flow.finish().filter("delivered_on IS NOT NULL")
    return appended.select(
        "transaction_id",
        "delivered_on",
        "transaction_date",
        "product_id",
        "distributor_id",
        "quantity",
        "revenue_ngn",
        "transaction_status",
        "is_returned",
    )


def stream_status_changes(
    spark: SparkSession, data_dir: str, warehouse: WarehouseLike = None
) -> DataFrame:
    """Record status changes to existing transactions from incoming deliveries."""
    (initial_load,) = load_staged(spark, data_dir, TRANSACTIONS)
    stream = _read_delivery_stream(spark, data_dir)
    return deliveries.start_status_changes(
        stream, initial_load, Warehouse.at(spark, warehouse)
    ).finish()


def stream_workbook_intake(
    spark: SparkSession,
    data_dir: str,
    warehouse: WarehouseLike = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest transactions from incoming workbooks and return the ingestion log with each file's outcome."""
    warehouse = Warehouse.at(spark, warehouse)
    return intake.start_workbook_intake(
        data_dir, warehouse, files_per_batch=files_per_batch
    ).finish()


def stream_category_revenue(
    spark: SparkSession,
    data_dir: str,
    warehouse: WarehouseLike = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update a table of monthly sales per category, with no cutoff for late-arriving transactions."""
    (products,) = load_staged(spark, data_dir, PRODUCTS)
    stream = _read_transaction_stream(spark, data_dir, files_per_batch)
    return monitors.start_category_revenue(
        stream, products, Warehouse.at(spark, warehouse)
    ).finish()


def stream_weekly_returns(
    spark: SparkSession,
    data_dir: str,
    warehouse: WarehouseLike = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update a table of return rates per region over seven-day sliding windows."""
    (distributors,) = load_staged(spark, data_dir, DISTRIBUTORS)
    stream = _read_transaction_stream(spark, data_dir, files_per_batch)
    return monitors.start_weekly_returns(
        stream, distributors, Warehouse.at(spark, warehouse)
    ).finish()


def stream_target_attainment(
    spark: SparkSession,
    data_dir: str,
    warehouse: WarehouseLike = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update a table of monthly target attainment as transactions arrive."""
    (targets,) = load_staged(spark, data_dir, MONTHLY_TARGETS)
    stream = _read_transaction_stream(spark, data_dir, files_per_batch)
    attainment = monitors.start_target_attainment(
        stream, targets, Warehouse.at(spark, warehouse)
    ).finish()
    return attainment.filter("target_revenue_ngn IS NOT NULL")
