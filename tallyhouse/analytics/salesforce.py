"""Salesperson target attainment and sales territory analytics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    when,
    year,
)

from tallyhouse.functions.dates import month_index
from tallyhouse.functions.money import MONEY_TOTAL_TYPE, percent
from tallyhouse.functions.nulls import all_not_null
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import join_null_safe, lookup, join_dimension_attributes
from tallyhouse.operators.ordering import first_per_group
from tallyhouse.storage.scratch import materialize


def deduplicate_targets(targets: DataFrame) -> DataFrame:
    """Keep one staged target per salesperson and month: the valid record with the highest id."""
    key_cols = ["salesperson_id", "month_start_date"]
    valid_targets = targets.filter(
        all_not_null(*key_cols, "actual_revenue_ngn") & (col("target_revenue_ngn") > 0)
    )
    order_by = [
        desc_nulls_last(column)
        for column in ("record_id", "actual_revenue_ngn", "target_revenue_ngn")
    ]
    return first_per_group(valid_targets, key_cols, order_by)


def rank_by_ytd_attainment(targets: DataFrame, salespersons: DataFrame) -> DataFrame:
    """Rank salespersons within each team and month by year-to-date target attainment; ties share a rank.

    Team sizes can be heavily skewed, so ranks are computed over the distinct scores per team and month and
    then joined back. Scores have two decimal places, which keeps their cardinality low for any team size.
    """
    ytd_window = Window.partitionBy("salesperson_id", year("month_start_date")).orderBy(
        "month_start_date"
    )
    attainment = (
        join_dimension_attributes(
            deduplicate_targets(targets), salespersons, "salesperson_id", "team"
        )
        .select(
            "salesperson_id",
            "month_start_date",
            "team",
            F.sum("target_revenue_ngn").over(ytd_window).alias("ytd_target_ngn"),
            F.sum("actual_revenue_ngn").over(ytd_window).alias("ytd_actual_ngn"),
        )
        .withColumn("ytd_achievement_pct", percent("ytd_actual_ngn", "ytd_target_ngn"))
    )
    rank_keys = ["team", "month_start_date", "ytd_achievement_pct"]
    rank_window = Window.partitionBy("team", "month_start_date").orderBy(
        desc("ytd_achievement_pct")
    )
    rank = F.sum("count").over(rank_window) - col("count") + 1
    ranks = (
        attainment.groupBy(*rank_keys)
        .count()
        .select(*rank_keys, rank.cast("int").alias("team_rank"))
    )
    return join_null_safe(attainment, ranks, rank_keys, "left")


def find_target_miss_streaks(targets: DataFrame, min_months: int = 3) -> DataFrame:
    """Find streaks of at least `min_months` consecutive calendar months in which a salesperson missed the target."""
    shortfall = col("target_revenue_ngn") - col("actual_revenue_ngn")
    # Gaps and islands: month index minus row number is constant within a streak, so it serves as the streak id.
    row_number = F.row_number().over(
        Window.partitionBy("salesperson_id").orderBy("month_start_date")
    )
    return (
        deduplicate_targets(targets)
        .filter(shortfall > 0)
        .withColumn("run", month_index("month_start_date") - row_number)
        .groupBy("salesperson_id", "run")
        .agg(
            F.min("month_start_date").alias("first_month"),
            F.max("month_start_date").alias("last_month"),
            count("*").cast("int").alias("months"),
            F.sum(shortfall).cast(MONEY_TOTAL_TYPE).alias("shortfall_ngn"),
        )
        .filter(col("months") >= min_months)
        .drop("run")
    )


def find_sales_territories(transactions: DataFrame) -> DataFrame:
    """Group salespersons into territories, the connected components formed by shared distributors.

    Each distributor's salespersons are linked only to its lead, the one with the lowest id. The edge count
    for a national account is therefore linear in its number of salespersons rather than quadratic.
    """
    pair_cols = ("salesperson_id", "distributor_id")
    pairs = transactions.filter(all_not_null(*pair_cols)).select(*pair_cols).distinct()
    leads = pairs.groupBy("distributor_id").agg(F.min("salesperson_id").alias("lead"))
    edges = materialize(
        lookup(pairs, leads, ["distributor_id"])
        .groupBy("salesperson_id", "lead")
        .count()
    )

    distributors_led = when(
        col("salesperson_id") == col("lead"), col("count")
    ).otherwise(0)
    territories = connected_components(edges.select("salesperson_id", "lead")).toDF(
        "salesperson_id", "territory_id"
    )
    members = (
        edges.groupBy("salesperson_id")
        .agg(F.sum(distributors_led).alias("distributors_led"))
        .join(territories, "salesperson_id", "left")
        .withColumn("territory_id", coalesce("territory_id", "salesperson_id"))
    )
    territory_sizes = members.groupBy("territory_id").agg(
        count("*").alias("salespersons"),
        F.sum("distributors_led").alias("distributors"),
    )
    return lookup(
        members.select("salesperson_id", "territory_id"),
        territory_sizes,
        ["territory_id"],
    )
