"""Market basket analysis. A visit groups the sales from one salesperson to one distributor on one day."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    explode,
    size,
    sort_array,
)

from tallyhouse.operators.frames import filter_sales
from tallyhouse.operators.itemsets import frequent_itemsets, top_cooccurring_items
from tallyhouse.storage.scratch import materialize_with_metrics

_VISIT = ("distributor_id", "salesperson_id", "transaction_date")


def _build_visit_baskets(transactions: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct products per visit and the visit count. Basket size is bounded by the product catalog."""
    baskets = (
        filter_sales(transactions, *_VISIT, "product_id")
        .groupBy(*_VISIT)
        .agg(sort_array(collect_set("product_id")).alias("items"))
    )
    materialized, metrics = materialize_with_metrics(
        baskets.select("items"), visits=count("*")
    )
    return materialized, metrics["visits"]


def compute_product_affinity(transactions: DataFrame, limit: int = 5) -> DataFrame:
    """Return the products most often sold in the same visit as each product.

    `confidence` is the fraction of the product's visits that include the companion product. `lift` is that
    confidence divided by the companion's share of all visits.
    """
    baskets, visit_count = _build_visit_baskets(transactions)
    item_counts = baskets.select(explode("items").alias("item")).groupBy("item").count()
    confidence = col("shared") / col("item_visits")
    return (
        top_cooccurring_items(baskets, limit)
        .join(item_counts.toDF("item", "item_visits"), "item")
        .join(item_counts.toDF("companion", "companion_visits"), "companion")
        .select(
            col("item").alias("product_id"),
            "position",
            col("companion").alias("companion_id"),
            col("shared").alias("shared_visits"),
            confidence.alias("confidence"),
            (confidence / (col("companion_visits") / visit_count)).alias("lift"),
        )
    )


def find_frequent_itemsets(
    transactions: DataFrame, min_share: float = 0.0005, min_visits: int = 3
) -> DataFrame:
    """Find sets of two or more products with support of at least `min_share` and at least `min_visits` visits."""
    baskets, visit_count = _build_visit_baskets(transactions)
    # Parse the share as an exact decimal: floating-point error could raise the threshold by one.
    min_support_count = max(
        min_visits, math.ceil(Fraction(str(min_share)) * visit_count)
    )
    return (
        frequent_itemsets(baskets, min_support_count)
        .filter("size(itemset) > 1")
        .select(
            array_join("itemset", ",").alias("product_ids"),
            size("itemset").alias("set_size"),
            col("baskets").alias("visits"),
            (col("baskets") / visit_count).alias("support"),
        )
    )
