"""Distributor revenue concentration, retention and trend analytics. All inputs are staging models.

Transactions are pre-aggregated to one row per distributor, or per distributor and day or month, so large
accounts do not cause data skew.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_from_unix_date,
    datediff,
    desc,
    lag,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_divide,
    try_element_at,
    unix_date,
    zeroifnull,
)

from tallyhouse.functions.dates import month_index, month_start, shift_month
from tallyhouse.functions.money import sum_money, percent, rate
from tallyhouse.functions.nulls import all_not_null
from tallyhouse.operators.frames import filter_sales
from tallyhouse.operators.ordering import with_running_total


def compute_revenue_pareto(transactions: DataFrame) -> DataFrame:
    """Rank distributors by sales revenue, with cumulative revenue and its share of the total."""
    totals = (
        filter_sales(transactions, "distributor_id")
        .groupBy("distributor_id")
        .agg(F.sum("revenue_ngn").alias("total_revenue_ngn"))
        .filter(all_not_null("total_revenue_ngn"))
    )
    return with_running_total(
        totals, "total_revenue_ngn", [desc("total_revenue_ngn"), "distributor_id"]
    ).select(
        "distributor_id",
        "total_revenue_ngn",
        "position",
        col("running_total").alias("cumulative_revenue_ngn"),
        percent("running_total", "grand_total").alias("cumulative_share_pct"),
    )


def compute_cohort_activity(
    transactions: DataFrame, distributors: DataFrame
) -> DataFrame:
    """Compute monthly active distributors, retention and revenue for each onboarding-month cohort."""
    cohort_members = (
        distributors.filter(all_not_null("distributor_id", "onboarding_date"))
        .groupBy("distributor_id")
        .agg(month_start(F.min("onboarding_date")).alias("cohort_month"))
    )
    cohort_sizes = cohort_members.groupBy("cohort_month").agg(
        count("*").alias("cohort_size")
    )
    cohort_age = month_index("month_start") - month_index("cohort_month")
    return (
        filter_sales(transactions, "distributor_id", "transaction_date")
        .groupBy("distributor_id", month_start())
        .agg(F.sum("revenue_ngn").alias("revenue"))
        .join(cohort_members, "distributor_id")
        .filter("month_start >= cohort_month")
        .groupBy("cohort_month", cohort_age.alias("months_since"))
        .agg(
            count("*").alias("active_distributors"),
            sum_money("revenue").alias("revenue_ngn"),
        )
        .join(cohort_sizes, "cohort_month")
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_distributors",
            rate("active_distributors", "cohort_size").alias("retention_pct"),
            "revenue_ngn",
        )
    )


def compute_rolling_return_rate(transactions: DataFrame, days: int = 90) -> DataFrame:
    """Compute the rolling return rate over the last `days` days for each distributor and trading day.

    Also reports the number of days since the distributor's previous trading day.
    """
    distributor_window = Window.partitionBy("distributor_id").orderBy("day")

    def rolling_sum(column: str) -> Column:
        # Subtracting two running totals takes one pass; a sliding frame would be re-aggregated for every row.
        expired = F.sum(column).over(
            distributor_window.rangeBetween(Window.unboundedPreceding, -days)
        )
        return F.sum(column).over(distributor_window) - zeroifnull(expired)

    count_col = f"transactions_{days}d"
    returns_col = f"returns_{days}d"
    return (
        transactions.filter(all_not_null("distributor_id", "transaction_date"))
        .groupBy("distributor_id", unix_date("transaction_date").alias("day"))
        .agg(count("*").alias("lines"), count_if("is_returned").alias("returns"))
        .withColumns(
            {
                count_col: rolling_sum("lines"),
                returns_col: rolling_sum("returns"),
                "before": lag("day").over(distributor_window),
            }
        )
        .select(
            "distributor_id",
            date_from_unix_date("day").alias("transaction_date"),
            count_col,
            returns_col,
            rate(returns_col, count_col).alias(f"return_rate_{days}d_pct"),
            (col("day") - col("before")).alias("days_since_previous"),
        )
    )


def find_lapsed_distributors(
    transactions: DataFrame,
    distributors: DataFrame,
    as_of: date,
    missed_orders: int = 4,
    min_trading_days: int = 5,
    min_silent_days: int = 30,
) -> DataFrame:
    """Find distributors whose inactivity at `as_of` exceeds `missed_orders` times their mean gap between sales.

    `min_trading_days` ensures enough history to estimate the gap, and `min_silent_days` avoids flagging a daily
    buyer after a short break. `listed_active` shows whether the distributor dimension still marks them as active.
    """
    last_sale_date = F.max("transaction_date")
    active_flags = distributors.groupBy("distributor_id").agg(
        bool_or("is_active").alias("listed_active")
    )
    inactive_days = col("silent_days")
    return (
        filter_sales(transactions, "distributor_id")
        .filter(col("transaction_date") <= as_of)
        .groupBy("distributor_id", "transaction_date")
        .agg(F.sum("revenue_ngn").alias("revenue"))
        .groupBy("distributor_id")
        .agg(
            last_sale_date.alias("last_sale_on"),
            count("*").alias("trading_days"),
            try_divide(
                datediff(last_sale_date, F.min("transaction_date")), count("*") - 1
            ).alias("usual_gap_days"),
            datediff(lit(as_of), last_sale_date).alias("silent_days"),
            sum_money("revenue").alias("revenue_ngn"),
        )
        .filter(col("trading_days") >= min_trading_days)
        .filter(
            (inactive_days >= min_silent_days)
            & (inactive_days > missed_orders * col("usual_gap_days"))
        )
        .join(active_flags, "distributor_id", "left")
    )


def smooth_monthly_revenue(
    transactions: DataFrame,
    as_of_month: date,
    level_weight: float = 0.5,
    trend_weight: float = 0.2,
) -> DataFrame:
    """Apply Holt's linear smoothing to each distributor's monthly revenue, from its first month to `as_of_month`.

    Returns the final level and trend; months without sales count as 0. The recurrence is an array
    aggregate over one value per month, so it runs in the JVM.
    """
    last_month = month_index(lit(as_of_month))
    series = (
        filter_sales(transactions, "distributor_id")
        .filter(col("transaction_date") < shift_month(as_of_month, 1))
        .groupBy("distributor_id", month_index("transaction_date").alias("month"))
        .agg(sum_money("revenue_ngn").cast("double").alias("revenue"))
        .groupBy("distributor_id")
        .agg(
            F.min("month").alias("first_month"),
            map_from_entries(collect_list(struct("month", "revenue"))).alias("revenue"),
        )
    )

    def update_state(state: Column, month: Column) -> Column:
        observed = coalesce(try_element_at("revenue", month), lit(0.0))
        level = level_weight * observed + (1 - level_weight) * (
            state.level + state.trend
        )
        trend = trend_weight * (level - state.level) + (1 - trend_weight) * state.trend
        return struct(level.alias("level"), trend.alias("trend"))

    month_count = last_month - col("first_month") + 1
    remaining_months = F.slice(sequence("first_month", last_month), 2, month_count)
    initial_state = struct(
        try_element_at("revenue", "first_month").alias("level"), lit(0.0).alias("trend")
    )
    return series.withColumn(
        "final", aggregate(remaining_months, initial_state, update_state)
    ).select(
        "distributor_id",
        month_count.alias("months"),
        col("final.level").alias("level_ngn"),
        col("final.trend").alias("trend_ngn"),
    )
