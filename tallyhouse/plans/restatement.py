"""Apply late-arriving rows to a monthly product summary by overwriting only the affected partitions."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit, zeroifnull

from tallyhouse.functions.dates import month_start, shift_month
from tallyhouse.functions.money import MONEY_TOTAL_TYPE, sum_money
from tallyhouse.operators.frames import filter_sales
from tallyhouse.storage.scratch import materialize_with_metrics
from tallyhouse.storage.tables import Table

log = logging.getLogger(__name__)

_GROUP_KEYS = ("month_start", "product_id")


def _monthly_sales(transactions: DataFrame) -> DataFrame:
    return (
        filter_sales(transactions, "transaction_date")
        .groupBy(month_start(), "product_id")
        .agg(count("*").alias("lines"), sum_money("revenue_ngn").alias("revenue"))
    )


def _collect_months(df: DataFrame) -> set[date]:
    return {month for (month,) in df.select("month_start").distinct().collect()}


def _summarize(existing_df: DataFrame, late_sales_df: DataFrame) -> DataFrame:
    base_revenue = sum_money("revenue_before_ngn")
    late_revenue = sum_money("revenue")
    return (
        existing_df.select(*_GROUP_KEYS, "revenue_before_ngn")
        .unionByName(late_sales_df, allowMissingColumns=True)
        .groupBy(*_GROUP_KEYS)
        .agg(
            base_revenue.alias("revenue_before_ngn"),
            zeroifnull(F.sum("lines")).alias("appended_sales"),
            (base_revenue + late_revenue)
            .cast(MONEY_TOTAL_TYPE)
            .alias("revenue_after_ngn"),
        )
    )


def _opening_summary(initial_df: DataFrame) -> DataFrame:
    return _monthly_sales(initial_df).select(
        *_GROUP_KEYS,
        col("revenue").alias("revenue_before_ngn"),
        lit(0).cast("bigint").alias("appended_sales"),
        col("revenue").alias("revenue_after_ngn"),
    )


def initialize_summary(summary: Table, initial_df: DataFrame) -> None:
    """Write sales revenue per month and product from staged transactions, partitioned by month."""
    summary.replace(_opening_summary(initial_df), partition_by="month_start")


def restate_months(
    summary: Table, initial_df: DataFrame, appended_df: DataFrame
) -> list[date]:
    """Restate the summary with all staged transactions appended since `initial_df`; return the rewritten months.

    Months that already reflect their appended sales are skipped, so a rerun writes nothing. Baseline
    revenue comes from the summary itself. `initial_df` is read only for months missing from the summary,
    which also restores any partition lost during an interrupted overwrite.
    """
    month = col("month_start")
    late_sales_df, metrics = materialize_with_metrics(
        _monthly_sales(appended_df), months=collect_set(month)
    )
    existing_df = summary.read().filter(month.isin(metrics["months"]))
    applied_df = existing_df.select(
        *_GROUP_KEYS,
        "appended_sales",
        col("revenue_after_ngn") - col("revenue_before_ngn"),
    )
    stale_months = sorted(_collect_months(late_sales_df.subtract(applied_df)))
    if missing_months := sorted(set(stale_months) - _collect_months(existing_df)):
        date_col = col("transaction_date")
        backfill_df = initial_df.filter(
            (date_col >= missing_months[0])
            & (date_col < shift_month(missing_months[-1], 1))
        )
        existing_df = existing_df.unionByName(
            _opening_summary(backfill_df).filter(month.isin(missing_months))
        )
    if stale_months:
        summary.replace_partitions(
            _summarize(existing_df, late_sales_df).filter(month.isin(stale_months)),
            "month_start",
        )
    log.info("%s: %d months restated", summary.name, len(stale_months))
    return stale_months
