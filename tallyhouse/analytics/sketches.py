"""Approximate aggregations using bounded-size sketches, where an exact result would shuffle every sales row."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    expr,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.nulls import all_not_null
from tallyhouse.operators.frames import filter_sales
from tallyhouse.operators.joins import with_category

# Per-task sketches are first merged in this many groups, so that no single task receives all of them.
_MERGE_GROUPS = 256


def build_monthly_buyer_sketches(
    transactions: DataFrame, precision: int = 13
) -> DataFrame:
    """Build a HyperLogLog sketch of the distributors that bought each product in each month.

    At the default precision a sketch takes at most 8 KB and has a standard error of about 1.1%.
    """
    # Hash the ids first because the sketch ignores empty strings.
    buyer_sketch = hll_sketch_agg(xxhash64("distributor_id"), precision)
    return (
        filter_sales(transactions, "product_id", "distributor_id", "transaction_date")
        .groupBy("product_id", month_start())
        .agg(buyer_sketch.alias("buyers"))
    )


def estimate_active_distributors(sketches: DataFrame) -> DataFrame:
    """Estimate each product's distinct buyers per month ('2024-07'), per year ('2024') and overall ('all')."""
    periods = array(
        date_format("month_start", "yyyy-MM"),
        date_format("month_start", "yyyy"),
        lit("all"),
    )
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("product_id", "period")
        .agg(hll_sketch_estimate(hll_union_agg("buyers")).alias("active_distributors"))
    )


def estimate_revenue_quantiles(
    transactions: DataFrame, products: DataFrame, rank_error: float = 0.00025
) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of sale value per category and month.

    Each estimate is an observed value whose rank is off by at most `rank_error` times the group size.
    """
    percentiles = (50, 90, 99)
    estimates = percentile_approx(
        "revenue_ngn", [p / 100 for p in percentiles], math.ceil(1 / rank_error)
    )
    return (
        with_category(filter_sales(transactions, "transaction_date"), products)
        .groupBy("category", month_start())
        .agg(count("revenue_ngn").alias("sales_rows"), estimates.alias("estimates"))
        .filter("sales_rows > 0")
        .withColumns(
            {
                f"p{p}_ngn": col("estimates")[index]
                for index, p in enumerate(percentiles)
            }
        )
        .drop("estimates")
    )


def find_frequent_return_pairs(
    transactions: DataFrame, report_share: float = 0.001, ignore_share: float = 0.0005
) -> DataFrame:
    """Find distributor-product pairs with a large share of all returns, using a frequent-items sketch.

    Pairs with at least `report_share` of the returns are always reported, and pairs below `ignore_share`
    never are. Each estimate is off by at most `ignore_share` of all returns.
    """
    if not 0 < ignore_share < report_share:
        raise ValueError("ignore_share must lie between 0 and report_share")
    max_error = min(ignore_share, report_share - ignore_share)
    # A sketch of this size never undercounts, and overcounts by less than two thirds of the allowed error.
    sketch_size = math.ceil(4 / max_error)
    pair_sql = "to_json(array(distributor_id, product_id))"
    top_k_sql = f"approx_top_k_estimate(sketch, {math.ceil(1 / ignore_share)})"
    return (
        transactions.filter(
            col("is_returned") & all_not_null("distributor_id", "product_id")
        )
        .select(
            expr(pair_sql).alias("pair"),
            (spark_partition_id() % _MERGE_GROUPS).alias("merge_group"),
        )
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(pair, {sketch_size})").alias("sketch"),
            count("*").alias("returns"),
        )
        # Group by a constant so that empty input yields no rows; merging zero sketches raises an error.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {sketch_size})").alias("sketch"),
            F.sum("returns").alias("returns"),
        )
        .select("returns", inline(expr(top_k_sql)))
        .filter(col("count") >= col("returns") * (report_share - max_error / 4))
        .withColumn("ids", from_json("item", "array<string>"))
        .selectExpr(
            "ids[0] AS distributor_id",
            "ids[1] AS product_id",
            "count AS estimated_returns",
        )
    )
