"""The five business reports in the gold layer.

Each report is a Spark SQL template with placeholders for its staging models. Substituting table names
defines a catalog view; binding DataFrames runs it as a regular DataFrame transformation.

A fact row counts once per matching dimension row. To reproduce this fan-out without joining individual facts,
each query pre-aggregates the facts by join key and multiplies by the dimension row count (`copies`).
"""

from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.functions.dates import shift_month
from tallyhouse.functions.money import (
    MONEY_TOTAL_TYPE,
    percent_sql,
    safe_divide_sql,
    rate_sql,
)

REPORT_YEAR = 2024
REPORT_QUARTER = 3


def _date_range_predicate(start_date: date, months: int, by_month: bool) -> str:
    """Build a range predicate directly on the date column so that predicate pushdown can skip row groups.

    For a table partitioned `by_month`, also filter on the partition column to enable partition pruning.
    """
    end_date = shift_month(start_date, months)
    predicate = f"transaction_date >= DATE '{start_date}' AND transaction_date < DATE '{end_date}'"
    return (
        f"{predicate} AND transaction_month >= {start_date:%Y%m} AND transaction_month < {end_date:%Y%m}"
        if by_month
        else predicate
    )


def top_products_sql(
    year: int = REPORT_YEAR, limit: int = 5, *, by_month: bool = False
) -> str:
    """Build the SQL template for `top_products`."""
    return f"""
        WITH sold AS (
            SELECT product_id, sum(revenue_ngn) AS revenue, sum(quantity) AS units, count(transaction_id) AS lines
            FROM {{stage_transactions}}
            WHERE NOT is_returned AND {_date_range_predicate(date(year, 1, 1), 12, by_month)}
            GROUP BY product_id
        ), listed AS (
            SELECT product_id, product_name, category, count(*) AS copies FROM {{stage_products}} GROUP BY ALL
        )
        SELECT product_id, product_name, category,
               CAST(revenue * copies AS {MONEY_TOTAL_TYPE}) AS total_revenue_ngn,
               units * copies AS total_units_sold,
               lines * copies AS total_transactions
        FROM sold JOIN listed USING (product_id)
        ORDER BY total_revenue_ngn DESC NULLS FIRST, product_id, product_name NULLS LAST, category NULLS LAST
        LIMIT {limit:d}
    """


def top_products(
    transactions: DataFrame,
    products: DataFrame,
    year: int = REPORT_YEAR,
    limit: int = 5,
) -> DataFrame:
    """Return the products in the product dimension with the highest sales revenue in a year.

    Products with sales but null total revenue sort first to make the missing prices visible.
    """
    query = top_products_sql(year, limit)
    return transactions.sparkSession.sql(
        query, stage_transactions=transactions, stage_products=products
    )


def region_mom_growth_sql(
    year: int = REPORT_YEAR,
    quarter: int = REPORT_QUARTER,
    limit: int = 1,
    *,
    by_month: bool = False,
) -> str:
    """Build the SQL template for `region_mom_growth`."""
    if quarter not in (1, 2, 3, 4):
        raise ValueError(f"The quarter must be 1 to 4, not {quarter}")
    quarter_start = date(year, 3 * quarter - 2, 1)
    return f"""
        WITH bought AS (
            SELECT distributor_id, trunc(transaction_date, 'month') AS month_start, sum(revenue_ngn) AS revenue
            FROM {{stage_transactions}}
            WHERE NOT is_returned AND {_date_range_predicate(shift_month(quarter_start, -1), 4, by_month)}
            GROUP BY ALL
        ), listed AS (
            SELECT distributor_id, region, count(*) AS copies FROM {{stage_distributors}} GROUP BY ALL
        ), regional AS (
            SELECT region, month_start, CAST(sum(revenue * copies) AS {MONEY_TOTAL_TYPE}) AS revenue_ngn
            FROM bought JOIN listed USING (distributor_id)
            GROUP BY ALL
        ), paired AS (
            SELECT *, lag(revenue_ngn) OVER months AS prev_revenue_ngn
            FROM regional
            WINDOW months AS (PARTITION BY region ORDER BY month_start)
        )
        SELECT *, {percent_sql("revenue_ngn - prev_revenue_ngn", "prev_revenue_ngn")} AS mom_growth_pct
        FROM paired
        WHERE revenue_ngn IS NOT NULL AND prev_revenue_ngn != 0
        ORDER BY mom_growth_pct DESC, region NULLS LAST, month_start
        LIMIT {limit:d}
    """


def region_mom_growth(
    transactions: DataFrame,
    distributors: DataFrame,
    year: int = REPORT_YEAR,
    quarter: int = REPORT_QUARTER,
    limit: int = 1,
) -> DataFrame:
    """Return the distributor region and month with the highest month-over-month revenue growth in a quarter.

    Each month is compared with the region's previous month with sales, looking back no further than the
    month before the quarter. That month is only a baseline and never appears in the result.
    """
    query = region_mom_growth_sql(year, quarter, limit)
    return transactions.sparkSession.sql(
        query, stage_transactions=transactions, stage_distributors=distributors
    )


def salesperson_achievement_sql() -> str:
    """Build the SQL template for `salesperson_achievement`."""
    return f"""
        WITH record AS (
            SELECT salesperson_id, count(*) AS months,
                   count(achievement_pct) AS rated, sum(achievement_pct) AS points,
                   min(achievement_pct) AS worst, max(achievement_pct) AS best,
                   sum(actual_revenue_ngn) AS actual, sum(target_revenue_ngn) AS target
            FROM {{stage_monthly_targets}}
            GROUP BY salesperson_id
        ), listed AS (
            SELECT salesperson_id, salesperson_name, region, team, count(*) AS copies
            FROM {{stage_salespersons}}
            GROUP BY ALL
        )
        SELECT salesperson_id, salesperson_name, region, team,
               months * copies AS months_recorded,
               CAST({safe_divide_sql("points", "rated")} AS decimal(8,2)) AS avg_achievement_pct,
               worst AS min_achievement_pct,
               best AS max_achievement_pct,
               CAST(actual * copies AS {MONEY_TOTAL_TYPE}) AS total_actual_revenue_ngn,
               CAST(target * copies AS {MONEY_TOTAL_TYPE}) AS total_target_revenue_ngn
        FROM record JOIN listed USING (salesperson_id)
        ORDER BY avg_achievement_pct DESC NULLS FIRST, salesperson_id
    """


def salesperson_achievement(targets: DataFrame, salespersons: DataFrame) -> DataFrame:
    """Return the mean, min and max monthly achievement per salesperson in the dimension, highest mean first.

    The mean is not weighted by target size.
    """
    query = salesperson_achievement_sql()
    return targets.sparkSession.sql(
        query, stage_monthly_targets=targets, stage_salespersons=salespersons
    )


def distributor_return_rate_sql(limit: int = 1) -> str:
    """Build the SQL template for `distributor_return_rate`."""
    return f"""
        WITH traded AS (
            SELECT distributor_id, count(*) AS lines, count_if(is_returned) AS sent_back
            FROM {{stage_transactions}}
            WHERE distributor_id IS NOT NULL
            GROUP BY distributor_id
        ), listed AS (
            SELECT distributor_id, distributor_name, region, outlet_type, count(*) AS copies
            FROM {{stage_distributors}}
            GROUP BY ALL
        )
        SELECT distributor_id, distributor_name, region, outlet_type,
               lines * coalesce(copies, 1) AS total_transactions,
               sent_back * coalesce(copies, 1) AS returned_transactions,
               {rate_sql("sent_back", "lines")} AS return_rate_pct
        FROM traded LEFT JOIN listed USING (distributor_id)
        ORDER BY return_rate_pct DESC, distributor_id,
                 distributor_name NULLS LAST, region NULLS LAST, outlet_type NULLS LAST
        LIMIT {limit:d}
    """


def distributor_return_rate(
    transactions: DataFrame, distributors: DataFrame, limit: int = 1
) -> DataFrame:
    """Find the distributor with the highest return rate, with no minimum transaction count."""
    query = distributor_return_rate_sql(limit)
    return transactions.sparkSession.sql(
        query, stage_transactions=transactions, stage_distributors=distributors
    )


def rolling_category_revenue_sql(periods: int = 3) -> str:
    """Build the SQL template for `rolling_category_revenue`."""
    if periods < 1:
        raise ValueError(f"A moving window needs at least one period, not {periods}")
    return f"""
        WITH sold AS (
            SELECT product_id, trunc(transaction_date, 'month') AS month_start, sum(revenue_ngn) AS revenue
            FROM {{stage_transactions}}
            WHERE NOT is_returned
            GROUP BY ALL
        ), listed AS (
            SELECT product_id, category, count(*) AS copies FROM {{stage_products}} GROUP BY ALL
        ), series AS (
            SELECT category, month_start, CAST(sum(revenue * copies) AS {MONEY_TOTAL_TYPE}) AS revenue
            FROM sold JOIN listed USING (product_id)
            GROUP BY category, month_start
        ), moving AS (
            SELECT *, sum(revenue) OVER recent AS total, count(revenue) OVER recent AS months
            FROM series
            WINDOW recent AS (PARTITION BY category ORDER BY month_start NULLS LAST ROWS {periods - 1:d} PRECEDING)
        )
        SELECT category, month_start,
               revenue AS monthly_revenue_ngn,
               CAST(total AS {MONEY_TOTAL_TYPE}) AS rolling_{periods}m_revenue_ngn,
               {safe_divide_sql("total", "months")} AS rolling_{periods}m_avg_revenue_ngn
        FROM moving
        ORDER BY category NULLS LAST, month_start NULLS LAST
    """


def rolling_category_revenue(
    transactions: DataFrame, products: DataFrame, periods: int = 3
) -> DataFrame:
    """Return monthly sales revenue per category, with a rolling sum and mean over `periods` months with sales."""
    query = rolling_category_revenue_sql(periods)
    return transactions.sparkSession.sql(
        query, stage_transactions=transactions, stage_products=products
    )
