"""Jobs that each run one analytical query over the source sheets."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import (
    baskets,
    distributors,
    reconciliation,
    revenue,
    salesforce,
    sketches,
)
from tallyhouse.jobs.inputs import load_staged
from tallyhouse.reports.gold import REPORT_YEAR
from tallyhouse.schemas import (
    CALENDAR,
    DISTRIBUTORS,
    MONTHLY_TARGETS,
    PRODUCTS,
    SALESPERSONS,
    TRANSACTIONS,
)
from tallyhouse.storage.warehouse import MARTS, Warehouse, WarehouseLike


def reconcile_reported_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each salesperson's reported monthly revenue against their transactions."""
    return reconciliation.reconcile_reported_revenue(
        *load_staged(spark, data_dir, MONTHLY_TARGETS, TRANSACTIONS)
    )


def reconcile_dimension_joins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile total sales before and after joining to each dimension."""
    models = load_staged(
        spark, data_dir, TRANSACTIONS, PRODUCTS, DISTRIBUTORS, SALESPERSONS
    )
    return reconciliation.reconcile_dimension_joins(*models)


def top_products_by_region_quarter(
    spark: SparkSession, data_dir: str, limit: int = 5
) -> DataFrame:
    """Return the top-selling products per region and quarter."""
    return revenue.top_products_by_region_quarter(
        *load_staged(spark, data_dir, TRANSACTIONS, DISTRIBUTORS), limit
    )


def region_growth_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled monthly revenue series per region, with month-over-month and year-over-year growth."""
    return revenue.compute_regional_growth(
        *load_staged(spark, data_dir, TRANSACTIONS, DISTRIBUTORS)
    )


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all revenue totals and subtotals by region, category and quarter for pivot tables and dashboards."""
    return revenue.build_revenue_cube(
        *load_staged(spark, data_dir, TRANSACTIONS, DISTRIBUTORS, PRODUCTS)
    )


def calendar_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's revenue for every calendar day, with month-to-date figures."""
    return revenue.calendar_daily_revenue(
        *load_staged(spark, data_dir, TRANSACTIONS, PRODUCTS, CALENDAR)
    )


def discount_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the discount amount and remaining margin per category and discount level."""
    return revenue.compute_discount_margin(
        *load_staged(spark, data_dir, TRANSACTIONS, PRODUCTS)
    )


def revenue_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly revenue by status: completed, pending, returned or other."""
    return revenue.revenue_by_status(*load_staged(spark, data_dir, TRANSACTIONS))


def revenue_bridge(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Decompose each category's year-over-year revenue change into volume, price, discount and assortment effects."""
    return revenue.build_revenue_bridge(
        *load_staged(spark, data_dir, TRANSACTIONS, PRODUCTS), year
    )


def salesperson_ytd_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank salespersons within each team and month by year-to-date target attainment."""
    return salesforce.rank_by_ytd_attainment(
        *load_staged(spark, data_dir, MONTHLY_TARGETS, SALESPERSONS)
    )


def target_miss_streaks(
    spark: SparkSession, data_dir: str, min_months: int = 3
) -> DataFrame:
    """Find each salesperson's streaks of consecutive months below target, with their period and total shortfall."""
    return salesforce.find_target_miss_streaks(
        *load_staged(spark, data_dir, MONTHLY_TARGETS), min_months
    )


def sales_territories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer territories as connected components of salespersons linked by shared distributors."""
    return salesforce.find_sales_territories(
        *load_staged(spark, data_dir, TRANSACTIONS)
    )


def distributor_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Pareto analysis of revenue concentration across distributors."""
    return distributors.compute_revenue_pareto(
        *load_staged(spark, data_dir, TRANSACTIONS)
    )


def distributor_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distributor retention and revenue by cohort month and months since onboarding."""
    return distributors.compute_cohort_activity(
        *load_staged(spark, data_dir, TRANSACTIONS, DISTRIBUTORS)
    )


def distributor_trailing_returns(
    spark: SparkSession, data_dir: str, days: int = 90
) -> DataFrame:
    """Compute the rolling return rate and time since previous activity per distributor and active day."""
    return distributors.compute_rolling_return_rate(
        *load_staged(spark, data_dir, TRANSACTIONS), days
    )


def smoothed_distributor_revenue(
    spark: SparkSession, data_dir: str, as_of_month: date = date(2024, 12, 1)
) -> DataFrame:
    """Estimate each distributor's smoothed monthly revenue level and trend."""
    return distributors.smooth_monthly_revenue(
        *load_staged(spark, data_dir, TRANSACTIONS), as_of_month
    )


def lapsed_distributors(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 12, 31)
) -> DataFrame:
    """Find regular buyers inactive for far longer than their usual purchase interval, with the revenue at risk."""
    return distributors.find_lapsed_distributors(
        *load_staged(spark, data_dir, TRANSACTIONS, DISTRIBUTORS), as_of
    )


def product_affinity(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Find the products that distributors order together with each product."""
    return baskets.compute_product_affinity(
        *load_staged(spark, data_dir, TRANSACTIONS), limit
    )


def frequent_product_sets(
    spark: SparkSession, data_dir: str, min_share: float = 0.0005, min_visits: int = 3
) -> DataFrame:
    """Find frequent itemsets of products ordered in the same visit, as candidates for bundling."""
    return baskets.find_frequent_itemsets(
        *load_staged(spark, data_dir, TRANSACTIONS), min_share, min_visits
    )


def approx_active_distributors(
    spark: SparkSession, data_dir: str, warehouse: WarehouseLike = None
) -> DataFrame:
    """Publish monthly buyer sketches per product and use them to estimate distinct buyers for any period."""
    monthly = sketches.build_monthly_buyer_sketches(
        *load_staged(spark, data_dir, TRANSACTIONS)
    )
    return sketches.estimate_active_distributors(
        Warehouse.at(spark, warehouse).publish(monthly, MARTS, "buyer_sketches")
    )


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and upper quantiles of revenue per sale, by category and month."""
    return sketches.estimate_revenue_quantiles(
        *load_staged(spark, data_dir, TRANSACTIONS, PRODUCTS)
    )


def approx_heavy_return_pairs(
    spark: SparkSession,
    data_dir: str,
    report_share: float = 0.001,
    ignore_share: float = 0.0005,
) -> DataFrame:
    """Estimate the most frequent distributor-product pairs (heavy hitters) among returns in a single pass."""
    return sketches.find_frequent_return_pairs(
        *load_staged(spark, data_dir, TRANSACTIONS), report_share, ignore_share
    )
