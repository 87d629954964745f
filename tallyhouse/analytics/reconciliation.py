"""Revenue reconciliation reports. All inputs are staging models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, when

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.money import MONEY_TOTAL_TYPE, sum_money
from tallyhouse.functions.nulls import all_not_null
from tallyhouse.operators.frames import create_literal_df, filter_sales, union_all


def reconcile_reported_revenue(
    targets: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Compare reported revenue with sales revenue per salesperson and month; either side may be missing."""
    reported = targets.filter(
        all_not_null("salesperson_id", "month_start_date")
    ).select(
        "salesperson_id",
        col("month_start_date").alias("month_start"),
        "actual_revenue_ngn",
        lit(True).alias("is_target"),
    )
    sales = filter_sales(transactions, "salesperson_id", "transaction_date").select(
        "salesperson_id", month_start(), "revenue_ngn", lit(False).alias("is_target")
    )
    return (
        reported.unionByName(sales, allowMissingColumns=True)
        .groupBy("salesperson_id", "month_start")
        .agg(
            count_if("is_target").alias("target_rows"),
            sum_money("actual_revenue_ngn").alias("reported_revenue_ngn"),
            count_if(~col("is_target")).alias("sales_rows"),
            sum_money("revenue_ngn").alias("verified_revenue_ngn"),
        )
        .withColumn(
            "difference_ngn",
            (col("reported_revenue_ngn") - col("verified_revenue_ngn")).cast(
                MONEY_TOTAL_TYPE
            ),
        )
    )


def reconcile_dimension_joins(
    transactions: DataFrame,
    products: DataFrame,
    distributors: DataFrame,
    salespersons: DataFrame,
) -> DataFrame:
    """Report the sales revenue each dimension's inner join loses to null or unmatched keys or gains from duplicates."""
    dimensions = {
        "product": products,
        "distributor": distributors,
        "salesperson": salespersons,
    }
    dimension_keys = union_all(
        df.select(lit(name).alias("dimension"), col(f"{name}_id").alias("key"))
        for name, df in dimensions.items()
    )
    revenue_by_key = (
        filter_sales(transactions)
        .unpivot(
            "revenue_ngn",
            [col(f"{name}_id").alias(name) for name in dimensions],
            "dimension",
            "key",
        )
        .groupBy("dimension", "key")
        .agg(F.sum("revenue_ngn").alias("revenue"))
        .join(
            dimension_keys.groupBy("dimension", "key").agg(count("*").alias("copies")),
            ["dimension", "key"],
            "left",
        )
    )
    all_dimensions = create_literal_df(
        transactions.sparkSession, ([name] for name in dimensions), "dimension string"
    )
    revenue = col("revenue")
    match_count = col("copies")
    return (
        revenue_by_key.unionByName(all_dimensions, allowMissingColumns=True)
        .groupBy("dimension")
        .agg(
            sum_money(revenue).alias("sales_revenue_ngn"),
            sum_money(when(isnull("key"), revenue)).alias("null_key_ngn"),
            sum_money(when(all_not_null("key") & match_count.isNull(), revenue)).alias(
                "unknown_key_ngn"
            ),
            sum_money(revenue * (match_count - 1)).alias("repeated_key_ngn"),
            sum_money(revenue * match_count).alias("matched_revenue_ngn"),
        )
    )
