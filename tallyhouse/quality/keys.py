"""Diagnostics for fixing keys at the source: mistyped IDs and dimension keys with conflicting attributes."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, lower, when

from tallyhouse.functions.money import sum_money
from tallyhouse.functions.nulls import all_not_null
from tallyhouse.functions.text import strip_whitespace
from tallyhouse.operators.frames import union_all
from tallyhouse.schemas import Sheet


def key_repairs(
    transactions: DataFrame,
    products: DataFrame,
    distributors: DataFrame,
    salespersons: DataFrame,
) -> DataFrame:
    """Suggest fixes for unknown IDs that match exactly one dimension ID, ignoring case and surrounding whitespace.

    Reports join on exact IDs, so the sales revenue shown is dropped or misattributed until the ID is fixed.
    """
    dimensions = {
        "product_id": products,
        "distributor_id": distributors,
        "salesperson_id": salespersons,
    }
    dimension_ids = union_all(
        df.unpivot([], column, "column_name", "typed_id")
        for column, df in dimensions.items()
    )
    normalized_id = lower(strip_whitespace("typed_id")).alias("folded")
    unambiguous_ids = (
        dimension_ids.groupBy("column_name", normalized_id)
        .agg(
            F.min("typed_id").alias("suggested_id"),
            F.max("typed_id").alias("alternative"),
        )
        .filter("suggested_id = alternative")
    )
    sales_revenue = when(~col("is_returned"), col("revenue_ngn")).alias("revenue")
    return (
        transactions.unpivot(
            [sales_revenue], list(dimensions), "column_name", "typed_id"
        )
        .groupBy("column_name", "typed_id")
        .agg(
            count("*").alias("transactions"),
            sum_money("revenue").alias("sales_revenue_ngn"),
        )
        .select("*", normalized_id)
        .join(unambiguous_ids, ["column_name", "folded"])
        # Valid IDs map to themselves. An anti join would be pushed below the aggregation and sort every fact row.
        .filter("typed_id != suggested_id")
        .select(
            "column_name",
            "typed_id",
            "suggested_id",
            "transactions",
            "sales_revenue_ngn",
        )
    )


def find_attribute_conflicts(dimensions: Mapping[Sheet, DataFrame]) -> DataFrame:
    """Return each key and column with conflicting non-null values, with the distinct count and string min and max."""
    unpivoted = union_all(
        df.select(*(col(column).cast("string") for column in sheet.columns))
        .withColumnRenamed(sheet.key, "key_value")
        .unpivot("key_value", None, "column_name", "value")
        .withColumn("model", lit(sheet.model))
        for sheet, df in dimensions.items()
    )
    return (
        unpivoted.filter(all_not_null("key_value", "value"))
        .distinct()
        .groupBy("model", "key_value", "column_name")
        .agg(
            count("*").alias("distinct_values"),
            F.min("value").alias("least_value"),
            F.max("value").alias("greatest_value"),
        )
        .filter("distinct_values > 1")
    )
