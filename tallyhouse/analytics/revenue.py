"""Revenue breakdowns by region, category, discount, status and day. All inputs are staging models."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    grouping,
    grouping_id,
    inline,
    lag,
    lead,
    lit,
    sequence,
    struct,
    trunc,
    when,
    zeroifnull,
)

from tallyhouse.functions.dates import month_index, month_start, quarter_start
from tallyhouse.functions.money import (
    MONEY_TOTAL_TYPE,
    sum_money,
    percent,
    safe_divide_sql,
)
from tallyhouse.functions.nulls import all_not_null
from tallyhouse.operators.frames import filter_sales
from tallyhouse.operators.joins import with_category, with_region
from tallyhouse.operators.ordering import top_per_group


def top_products_by_region_quarter(
    transactions: DataFrame, distributors: DataFrame, limit: int = 5
) -> DataFrame:
    """Return the top products by sales revenue for each distributor region and quarter."""
    distributor_sales = (
        filter_sales(transactions, "transaction_date", "product_id", "revenue_ngn")
        .groupBy("distributor_id", quarter_start(), "product_id")
        .agg(F.sum("revenue_ngn").alias("revenue"), F.sum("quantity").alias("units"))
    )
    totals = (
        with_region(distributor_sales, distributors)
        .groupBy("region", "quarter_start", "product_id")
        .agg(
            sum_money("revenue").alias("total_revenue_ngn"),
            F.sum("units").alias("total_units_sold"),
        )
    )
    ranked = top_per_group(
        totals,
        ["region", "quarter_start"],
        [desc("total_revenue_ngn"), "product_id"],
        limit,
    )
    return ranked.select(
        "region",
        "quarter_start",
        "position",
        "product_id",
        "total_revenue_ngn",
        "total_units_sold",
    )


def compute_regional_growth(
    transactions: DataFrame, distributors: DataFrame
) -> DataFrame:
    """Compute monthly revenue per region with month-over-month and year-over-year growth.

    Gaps between a region's first and last sales months are filled with 0, so that a lag of one or twelve
    rows corresponds to the same number of months.
    """
    distributor_sales = (
        filter_sales(transactions, "transaction_date")
        .groupBy("distributor_id", month_start())
        .agg(F.sum("revenue_ngn").alias("revenue"))
    )
    monthly = (
        with_region(distributor_sales, distributors)
        .groupBy("region", "month_start")
        .agg(F.sum("revenue").alias("revenue"))
    )
    region_window = Window.partitionBy("region").orderBy("month_start")
    month = month_index("month_start")
    return (
        monthly.withColumn(
            "empty_months", zeroifnull(lead(month).over(region_window) - month - 1)
        )
        .withColumn("later", explode(sequence(lit(0), "empty_months")))
        .select(
            "region",
            add_months("month_start", "later").alias("month_start"),
            zeroifnull(when(col("later") == 0, col("revenue")))
            .cast(MONEY_TOTAL_TYPE)
            .alias("revenue_ngn"),
        )
        .withColumn("last_month", lag("revenue_ngn", 1).over(region_window))
        .withColumn("last_year", lag("revenue_ngn", 12).over(region_window))
        .select(
            "region",
            "month_start",
            "revenue_ngn",
            percent("revenue_ngn - last_month", "last_month").alias("mom_growth_pct"),
            percent("revenue_ngn - last_year", "last_year").alias("yoy_growth_pct"),
        )
    )


def build_revenue_cube(
    transactions: DataFrame, distributors: DataFrame, products: DataFrame
) -> DataFrame:
    """Build a cube of totals over region, category and quarter, with exact distinct distributor counts.

    `rolled_up` is a bitmask of the rolled-up dimensions: 4 for region, 2 for category and 1 for quarter.
    Category and quarter are rolled up per distributor, which turns the distinct count into a row count. Each
    distributor has one region, so counts are additive across regions, which are rolled up last.
    """
    is_sale = ~col("is_returned")
    measures = (
        "transactions",
        "returned_transactions",
        "revenue_ngn",
        "gross_profit_ngn",
    )
    sum_exprs = [F.sum(measure).alias(measure) for measure in measures]
    per_distributor = (
        with_category(transactions, products)
        .groupBy("distributor_id", "category", quarter_start())
        .agg(
            count("*").alias("transactions"),
            count_if("is_returned").alias("returned_transactions"),
            F.sum(when(is_sale, col("revenue_ngn"))).alias("revenue_ngn"),
            F.sum(when(is_sale, col("gross_profit_ngn"))).alias("gross_profit_ngn"),
        )
    )
    distributor_cols = ["distributor_id", "region"]
    cube_cols = ["category", "quarter_start"]
    grouping_sets = [
        distributor_cols + cols
        for cols in (cube_cols, ["category"], ["quarter_start"], [])
    ]
    per_region = (
        with_region(per_distributor, distributors)
        .groupingSets(grouping_sets, *distributor_cols, *cube_cols)
        .agg(grouping_id().alias("level"), *sum_exprs)
        .groupBy("region", "level", *cube_cols)
        .agg(count("distributor_id").alias("distributors"), *sum_exprs)
    )
    return (
        per_region.groupingSets(
            [["region", "level", *cube_cols], ["level", *cube_cols]],
            "region",
            "level",
            *cube_cols,
        )
        .agg(
            grouping("region").alias("all_regions"),
            F.sum("distributors").alias("distributors"),
            *sum_exprs,
        )
        .select(
            (4 * col("all_regions") + col("level")).cast("int").alias("rolled_up"),
            "region",
            *cube_cols,
            "transactions",
            "returned_transactions",
            "distributors",
            zeroifnull("revenue_ngn").cast(MONEY_TOTAL_TYPE).alias("revenue_ngn"),
            zeroifnull("gross_profit_ngn")
            .cast(MONEY_TOTAL_TYPE)
            .alias("gross_profit_ngn"),
        )
    )


def calendar_daily_revenue(
    transactions: DataFrame, products: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Compute daily and month-to-date revenue per category and calendar day, counting days without sales as 0."""
    days = (
        calendar.filter(all_not_null("date"))
        .groupBy("date")
        .agg(bool_or("is_weekend").alias("is_weekend"))
    )
    # The array has one entry per distinct day, so its size is bounded by the calendar's date range.
    date_spine = days.agg(collect_list(struct("date", "is_weekend"))).scalar()
    valid_products = products.filter(all_not_null("product_id", "category"))
    categories = (
        valid_products.groupBy("product_id")
        .agg(F.min("category").alias("category"))
        .select("category")
        .distinct()
    )
    daily_sales = (
        with_category(filter_sales(transactions, "transaction_date"), products)
        .groupBy("category", col("transaction_date").alias("date"))
        .agg(count("*").alias("lines"), F.sum("revenue_ngn").alias("revenue"))
    )
    mtd_window = Window.partitionBy("category", trunc("date", "month")).orderBy("date")
    return (
        categories.withColumn("days", date_spine)
        .select("category", inline("days"))
        .join(daily_sales, ["category", "date"], "left")
        .select(
            "date",
            "category",
            col("is_weekend").eqNullSafe(True).alias("is_weekend"),
            zeroifnull("lines").alias("sales_rows"),
            zeroifnull("revenue").alias("revenue_ngn"),
            zeroifnull(F.sum("revenue").over(mtd_window))
            .cast(MONEY_TOTAL_TYPE)
            .alias("month_to_date_ngn"),
        )
    )


def compute_discount_margin(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Compute discount totals, revenue, margin and below-cost sale counts per category and discount level."""
    return (
        with_category(filter_sales(transactions), products)
        .groupBy("category", "discount_pct")
        .agg(
            count("*").alias("sales_rows"),
            zeroifnull(F.sum("quantity")).alias("units_sold"),
            sum_money("discount_amount_ngn").alias("discount_ngn"),
            sum_money("revenue_ngn").alias("revenue_ngn"),
            sum_money("gross_profit_ngn").alias("gross_profit_ngn"),
            count_if(col("gross_profit_ngn") < 0).alias("below_cost_rows"),
        )
        .withColumn("gross_margin_pct", percent("gross_profit_ngn", "revenue_ngn"))
    )


def revenue_by_status(transactions: DataFrame) -> DataFrame:
    """Break down revenue by transaction status for each month, payment method and delivery status.

    The reports include everything except returns, so this shows how much of their revenue is unconfirmed.
    """
    group_cols = ["month_start", "payment_method", "delivery_status"]
    known_statuses = ("Completed", "Pending", "Returned")
    status = col("transaction_status")
    bucket = when(status.isin(*known_statuses), status).otherwise("Other")
    return (
        transactions.groupBy(
            month_start(), "payment_method", "delivery_status", bucket.alias("bucket")
        )
        .agg(count("*").alias("lines"), F.sum("revenue_ngn").alias("revenue"))
        .groupBy(*group_cols)
        .agg(
            F.sum("lines").alias("transactions"),
            *(
                sum_money(when(col("bucket") == name, col("revenue"))).alias(
                    f"{name.lower()}_ngn"
                )
                for name in (*known_statuses, "Other")
            ),
        )
    )


def build_revenue_bridge(
    transactions: DataFrame, products: DataFrame, year: int
) -> DataFrame:
    """Decompose each category's year-over-year change in sales revenue into four additive effects.

    Volume is the change in each product's units, valued at its prior-year mean price. Price is the remaining
    change in pre-discount revenue, and discount is the effect of the change in discount amounts. Products
    without positive units in both years are not comparable, so their change is attributed to the range effect.
    """
    day = col("transaction_date")
    measures = {
        "units": "quantity",
        "revenue": "revenue_ngn",
        "discount": "discount_amount_ngn",
    }
    yearly_totals = (
        filter_sales(transactions, "revenue_ngn")
        .filter((day >= date(year - 1, 1, 1)) & (day < date(year + 1, 1, 1)))
        .withColumn("period", when(F.year(day) == year, "now").otherwise("before"))
        .groupBy("product_id")
        .pivot("period", ["before", "now"])
        .agg(*(F.sum(column).alias(name) for name, column in measures.items()))
        .fillna(0)
    )
    is_comparable = expr("before_units > 0 AND now_units > 0")
    revenue_change = col("now_revenue") - col("before_revenue")
    volume_effect = expr(
        safe_divide_sql(
            "(before_revenue + before_discount) * (now_units - before_units)",
            "before_units",
        )
    )
    discount_effect = col("before_discount") - col("now_discount")
    return (
        with_category(yearly_totals, products)
        .groupBy("category")
        .agg(
            sum_money("before_revenue").alias("prior_revenue_ngn"),
            sum_money(when(is_comparable, volume_effect)).alias("volume_effect_ngn"),
            sum_money(
                when(is_comparable, revenue_change - volume_effect - discount_effect)
            ).alias("price_effect_ngn"),
            sum_money(when(is_comparable, discount_effect)).alias(
                "discount_effect_ngn"
            ),
            sum_money(when(~is_comparable, revenue_change)).alias("range_effect_ngn"),
            sum_money("now_revenue").alias("revenue_ngn"),
        )
    )
