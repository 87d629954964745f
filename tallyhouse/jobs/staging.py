"""Jobs that clean or stage a single sheet."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import resolve_run_timestamp
from tallyhouse.jobs.inputs import load_cleaned, load_staged
from tallyhouse.operators.staging import get_staging_partition_columns
from tallyhouse.quality.warnings import record_cleaning_warnings
from tallyhouse.schemas import (
    CALENDAR,
    DISTRIBUTORS,
    MONTHLY_TARGETS,
    PRODUCTS,
    SALESPERSONS,
    TRANSACTIONS,
    Sheet,
)
from tallyhouse.storage.warehouse import STAGING, Warehouse, WarehouseLike


def clean_transactions(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime | None = None,
    warehouse: WarehouseLike = None,
) -> DataFrame:
    """Clean transactions for the raw layer and record warnings for missing distributors and unexpected statuses."""
    run_at = resolve_run_timestamp(run_at)
    transactions = load_cleaned(spark, data_dir, TRANSACTIONS, run_at)
    record_cleaning_warnings(transactions, Warehouse.at(spark, warehouse), run_at)
    return transactions


def clean_monthly_targets(
    spark: SparkSession, data_dir: str, run_at: datetime | None = None
) -> DataFrame:
    """Clean monthly targets for the raw layer and compute their achievement."""
    return load_cleaned(spark, data_dir, MONTHLY_TARGETS, run_at)


def clean_distributors(
    spark: SparkSession, data_dir: str, run_at: datetime | None = None
) -> DataFrame:
    """Clean distributors for the raw layer, trimming whitespace from regions."""
    return load_cleaned(spark, data_dir, DISTRIBUTORS, run_at)


def clean_salespersons(
    spark: SparkSession, data_dir: str, run_at: datetime | None = None
) -> DataFrame:
    """Clean salespersons for the raw layer, trimming whitespace from regions."""
    return load_cleaned(spark, data_dir, SALESPERSONS, run_at)


def _publish_staging_model(
    sheet: Sheet,
    spark: SparkSession,
    data_dir: str,
    warehouse: WarehouseLike,
    run_at: datetime | None,
) -> DataFrame:
    (model,) = load_staged(spark, data_dir, sheet, run_at=run_at)
    return Warehouse.at(spark, warehouse).publish(
        model, STAGING, sheet.model, partitions=get_staging_partition_columns(sheet)
    )


def stage_transactions(
    spark: SparkSession,
    data_dir: str,
    warehouse: WarehouseLike = None,
    run_at: datetime | None = None,
) -> DataFrame:
    """Publish the transaction staging model used by all reports, with recomputed decimal amounts and a return flag."""
    return _publish_staging_model(TRANSACTIONS, spark, data_dir, warehouse, run_at)


def stage_monthly_targets(
    spark: SparkSession,
    data_dir: str,
    warehouse: WarehouseLike = None,
    run_at: datetime | None = None,
) -> DataFrame:
    """Publish the target staging model, with each target's achievement and month start date."""
    return _publish_staging_model(MONTHLY_TARGETS, spark, data_dir, warehouse, run_at)


def stage_products(
    spark: SparkSession,
    data_dir: str,
    warehouse: WarehouseLike = None,
    run_at: datetime | None = None,
) -> DataFrame:
    """Publish the product staging model, with price and cost cast to decimal."""
    return _publish_staging_model(PRODUCTS, spark, data_dir, warehouse, run_at)


def stage_distributors(
    spark: SparkSession,
    data_dir: str,
    warehouse: WarehouseLike = None,
    run_at: datetime | None = None,
) -> DataFrame:
    """Publish the distributor staging model, with regions trimmed."""
    return _publish_staging_model(DISTRIBUTORS, spark, data_dir, warehouse, run_at)


def stage_salespersons(
    spark: SparkSession,
    data_dir: str,
    warehouse: WarehouseLike = None,
    run_at: datetime | None = None,
) -> DataFrame:
    """Publish the salesperson staging model, with regions trimmed and the recurring target cast to decimal."""
    return _publish_staging_model(SALESPERSONS, spark, data_dir, warehouse, run_at)


def stage_calendar(
    spark: SparkSession, data_dir: str, warehouse: WarehouseLike = None
) -> DataFrame:
    """Publish the calendar staging model, with source values unchanged."""
    return _publish_staging_model(CALENDAR, spark, data_dir, warehouse, None)
