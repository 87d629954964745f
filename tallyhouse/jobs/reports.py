"""Jobs that each publish one mart or gold report directly from the source sheets."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs.inputs import load_staged
from tallyhouse.operators.staging import get_staging_partition_columns
from tallyhouse.reports import gold, marts
from tallyhouse.reports.gold import REPORT_QUARTER, REPORT_YEAR
from tallyhouse.schemas import (
    CALENDAR,
    DISTRIBUTORS,
    MONTHLY_TARGETS,
    PRODUCTS,
    SALESPERSONS,
    TRANSACTIONS,
)
from tallyhouse.storage.warehouse import GOLD, MARTS, Warehouse, WarehouseLike


def top_products(
    spark: SparkSession,
    data_dir: str,
    warehouse: WarehouseLike = None,
    year: int = REPORT_YEAR,
    limit: int = 5,
) -> DataFrame:
    """Publish a view of the top products by revenue for a year, excluding returns."""
    report = gold.top_products(
        *load_staged(spark, data_dir, TRANSACTIONS, PRODUCTS), year, limit
    )
    return Warehouse.at(spark, warehouse).publish(report, GOLD, "top_products", "view")


def region_mom_growth(
    spark: SparkSession,
    data_dir: str,
    warehouse: WarehouseLike = None,
    year: int = REPORT_YEAR,
    quarter: int = REPORT_QUARTER,
    limit: int = 1,
) -> DataFrame:
    """Publish a view of the region with the highest month-over-month revenue growth within a quarter."""
    report = gold.region_mom_growth(
        *load_staged(spark, data_dir, TRANSACTIONS, DISTRIBUTORS), year, quarter, limit
    )
    return Warehouse.at(spark, warehouse).publish(
        report, GOLD, "region_mom_growth", "view"
    )


def salesperson_achievement(
    spark: SparkSession, data_dir: str, warehouse: WarehouseLike = None
) -> DataFrame:
    """Publish a view of each salesperson's achievement against their monthly targets."""
    report = gold.salesperson_achievement(
        *load_staged(spark, data_dir, MONTHLY_TARGETS, SALESPERSONS)
    )
    return Warehouse.at(spark, warehouse).publish(
        report, GOLD, "salesperson_achievement", "view"
    )


def distributor_return_rate(
    spark: SparkSession, data_dir: str, warehouse: WarehouseLike = None, limit: int = 1
) -> DataFrame:
    """Publish a view of the distributor with the highest return rate by transaction count."""
    report = gold.distributor_return_rate(
        *load_staged(spark, data_dir, TRANSACTIONS, DISTRIBUTORS), limit
    )
    return Warehouse.at(spark, warehouse).publish(
        report, GOLD, "distributor_return_rate", "view"
    )


def rolling_category_revenue(
    spark: SparkSession,
    data_dir: str,
    warehouse: WarehouseLike = None,
    periods: int = 3,
) -> DataFrame:
    """Publish a view of each category's monthly revenue with a rolling sum and average."""
    report = gold.rolling_category_revenue(
        *load_staged(spark, data_dir, TRANSACTIONS, PRODUCTS), periods
    )
    return Warehouse.at(spark, warehouse).publish(
        report, GOLD, "rolling_category_revenue", "view"
    )


def sales_performance(
    spark: SparkSession, data_dir: str, warehouse: WarehouseLike = None
) -> DataFrame:
    """Publish the mart that compares each monthly target with reported and verified revenue."""
    mart = marts.sales_performance(
        *load_staged(spark, data_dir, MONTHLY_TARGETS, SALESPERSONS, TRANSACTIONS)
    )
    return Warehouse.at(spark, warehouse).publish(mart, MARTS, "sales_performance")


def distributor_summary(
    spark: SparkSession,
    data_dir: str,
    warehouse: WarehouseLike = None,
    run_at: datetime | None = None,
) -> DataFrame:
    """Publish the mart that summarizes volume, returns, revenue and profit per distributor."""
    mart = marts.distributor_summary(
        *load_staged(spark, data_dir, TRANSACTIONS, DISTRIBUTORS), run_at
    )
    return Warehouse.at(spark, warehouse).publish(mart, MARTS, "distributor_summary")


def product_summary(
    spark: SparkSession, data_dir: str, warehouse: WarehouseLike = None
) -> DataFrame:
    """Publish the mart that summarizes volume, revenue, profit and margin per product."""
    mart = marts.product_summary(*load_staged(spark, data_dir, TRANSACTIONS, PRODUCTS))
    return Warehouse.at(spark, warehouse).publish(mart, MARTS, "product_summary")


def distributor_product_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each distributor's purchases, returns and revenue share by product."""
    return marts.distributor_product_breakdown(
        *load_staged(spark, data_dir, TRANSACTIONS)
    )


def transactions_wide(
    spark: SparkSession, data_dir: str, warehouse: WarehouseLike = None
) -> DataFrame:
    """Publish a denormalized transactions table, partitioned by month, that analysts can query without joins."""
    models = load_staged(
        spark, data_dir, TRANSACTIONS, PRODUCTS, DISTRIBUTORS, SALESPERSONS, CALENDAR
    )
    mart = marts.transactions_wide(*models)
    partition_columns = get_staging_partition_columns(TRANSACTIONS)
    return Warehouse.at(spark, warehouse).publish(
        mart, MARTS, "transactions_wide", partitions=partition_columns
    )
