"""Product demand models: seasonal forecasting and discount response."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    exp,
    get,
    greatest,
    least,
    lit,
    ln,
    posexplode,
    regr_intercept,
    regr_slope,
    try_divide,
    when,
    zeroifnull,
)

from tallyhouse.functions.dates import month_index, shift_month
from tallyhouse.operators.frames import filter_sales
from tallyhouse.operators.joins import with_category
from tallyhouse.storage.scratch import materialize

# Number of recent months used to measure year-over-year growth.
_GROWTH_MONTHS = 6
# Monthly exponential decay factor used when computing a product's share of its category.
_SHARE_DECAY = 0.9


def _sum_units_where(condition: Column) -> Column:
    return zeroifnull(F.sum(when(condition, col("units"))))


def _forecast_category_demand(history: DataFrame, months: int) -> DataFrame:
    """Return each category's monthly unit forecast (`outlook`) and its decay-weighted historical units."""
    age = col("age")
    months_known = col("months_known")
    growth_months = least(lit(_GROWTH_MONTHS), months_known - 12)
    growth = try_divide(
        _sum_units_where(age <= growth_months),
        _sum_units_where((age - 12).between(1, growth_months)),
    )
    recent_mean = _sum_units_where(age <= _GROWTH_MONTHS) / least(
        lit(_GROWTH_MONTHS), F.max(months_known)
    )
    # Fall back to the recent mean with a year of history or less, which is too little to estimate seasonality.
    forecasts = [
        coalesce(_sum_units_where(age == 12 - offset) * growth, recent_mean)
        for offset in range(months)
    ]
    return (
        history.groupBy("category", "age")
        .agg(F.sum("units").alias("units"), F.sum("decayed").alias("decayed"))
        .withColumn("months_known", F.max(age).over(Window.partitionBy("category")))
        .groupBy("category")
        .agg(
            array(*forecasts).alias("outlook"),
            F.sum("decayed").alias("category_decayed"),
        )
    )


def forecast_demand(
    transactions: DataFrame, products: DataFrame, first_month: date, months: int = 3
) -> DataFrame:
    """Forecast each catalog product's units for `months` months from the sales before `first_month`.

    Seasonality is estimated per category because product-level sales are too noisy. The category forecast is
    the same month of last year scaled by recent growth, and is allocated to products by their historical share.
    The result also includes actual units and, as a naive baseline, the units of the last observed month.
    """
    if first_month.day != 1 or not 1 <= months <= 12:
        raise ValueError(
            "A forecast starts on the first day of a month and covers 1 to 12 months"
        )
    age = col("age")
    monthly_sales = materialize(
        filter_sales(transactions)
        .filter(col("transaction_date") < shift_month(first_month, months))
        .groupBy(
            "product_id",
            (month_index(lit(first_month)) - month_index("transaction_date")).alias(
                "age"
            ),
        )
        .agg(zeroifnull(F.sum("quantity")).alias("units"))
        .join(products, "product_id", "left_semi")
        .transform(with_category, products)
        .fillna({"category": ""})
        .withColumn("decayed", when(age > 0, col("units") * F.pow(_SHARE_DECAY, age)))
    )
    product_sales = monthly_sales.groupBy("product_id", "category").agg(
        F.sum("decayed").alias("decayed"),
        _sum_units_where(age == 1).alias("baseline_units"),
        array(*(_sum_units_where(age == -offset) for offset in range(months))).alias(
            "sold"
        ),
    )
    forecast_units = try_divide("decayed", "category_decayed") * get("outlook", "ahead")
    return (
        product_sales.filter("decayed IS NOT NULL")
        .join(
            _forecast_category_demand(monthly_sales.filter(age > 0), months), "category"
        )
        .select("*", posexplode("sold").alias("ahead", "actual_units"))
        .select(
            "product_id",
            add_months(lit(first_month), "ahead").alias("month_start"),
            "actual_units",
            "baseline_units",
            greatest(forecast_units, lit(0.0)).alias("forecast_units"),
        )
    )


def compute_forecast_errors(forecast: DataFrame) -> DataFrame:
    """Return total actual units and the total absolute error of the forecast and of the baseline."""
    actual = col("actual_units")
    return forecast.agg(
        F.sum(actual).alias("actual_units"),
        F.sum(F.abs(col("forecast_units") - actual)).alias("forecast_error"),
        F.sum(F.abs(col("baseline_units") - actual)).alias("baseline_error"),
    )


def fit_discount_response(transactions: DataFrame) -> DataFrame:
    """Fit quantity = base_quantity * factor_per_point ** discount_pct per product by log-linear least squares.

    Expects cleaned transactions, whose discounts are not rounded yet. Excludes sales at a 100% discount, which
    carry no demand signal, and products with only one distinct discount.
    """
    discount = col("discount_pct")
    log_quantity = ln("quantity")
    return (
        filter_sales(transactions, "product_id")
        .filter((col("quantity") > 0) & (discount >= 0) & (discount < 100))
        .groupBy("product_id")
        .agg(
            count("*").alias("observations"),
            exp(regr_intercept(log_quantity, discount)).alias("base_quantity"),
            exp(regr_slope(log_quantity, discount)).alias("factor_per_point"),
            (F.min(discount) < F.max(discount)).alias("discount_varies"),
        )
        .filter("discount_varies")
        .drop("discount_varies")
    )
