"""Anomaly detection for daily revenue by region and by category."""

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    explode,
    lit,
    sequence,
    unix_date,
)

from tallyhouse.functions.money import sum_money
from tallyhouse.functions.nulls import all_not_null
from tallyhouse.functions.text import title_case
from tallyhouse.learning import seasonality
from tallyhouse.operators.frames import filter_sales, union_all
from tallyhouse.operators.joins import with_category, with_region
from tallyhouse.storage.scratch import materialize

# Pickle the fitting module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(seasonality)

_SERIES_KEYS = ["dimension", "member"]


def build_daily_series(
    transactions: DataFrame,
    distributors: DataFrame,
    products: DataFrame,
    calendar: DataFrame,
) -> DataFrame:
    """Build a daily sales revenue series for each region and each category, from its first sale to the end of the data.

    Calendar days without sales are zero-filled so that ongoing outages are also detected. Regions are grouped
    case-insensitively. Sales are pre-aggregated by date and join key before the dimension join.
    """

    def aggregate_daily(join_key: str) -> DataFrame:
        sales = filter_sales(transactions, "transaction_date")
        return sales.groupBy(join_key, col("transaction_date").alias("date")).agg(
            F.sum("revenue_ngn").alias("revenue")
        )

    revenue_by_dimension = {
        "region": with_region(
            aggregate_daily("distributor_id"),
            distributors.withColumn("region", title_case("region")),
        ),
        "category": with_category(aggregate_daily("product_id"), products),
    }
    daily_totals = materialize(
        union_all(
            df.groupBy(
                lit(dimension).alias("dimension"),
                col(dimension).alias("member"),
                "date",
            ).agg(F.sum("revenue").alias("revenue"))
            for dimension, df in revenue_by_dimension.items()
        )
    )
    epoch_day = unix_date("date")
    observed = daily_totals.where(all_not_null("member"))
    date_spine = (
        observed.groupBy(*_SERIES_KEYS)
        .agg(F.min(epoch_day).alias("first_day"))
        .withColumn("last_day", daily_totals.agg(F.max(epoch_day)).scalar())
        .withColumn("day", explode(sequence("first_day", "last_day")))
        .select(*_SERIES_KEYS, date_from_unix_date("day").alias("date"))
        .join(calendar, "date", "left_semi")
    )
    combined = observed.unionByName(date_spine, allowMissingColumns=True)
    return combined.groupBy(*_SERIES_KEYS, "date").agg(
        sum_money("revenue").alias("revenue_ngn")
    )


def flag_anomalies(series: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Score each day from `build_daily_series` against its series' trend, day-of-week effects and seasonality.

    `is_anomaly` is true if a day is more than `threshold` standard deviations above or below the expected value.
    Each series is fitted in a single task and has one row per day regardless of sales volume. If a series
    cannot be fitted, `is_anomaly` is null and `unscored_because` gives the reason.
    """
    schema = f"{series.schema.toDDL()}, expected_ngn double, score double, unscored_because string"
    scored = series.groupBy(*_SERIES_KEYS).applyInPandas(
        seasonality.score_series, schema
    )
    return scored.withColumn("is_anomaly", F.abs("score") > threshold)
