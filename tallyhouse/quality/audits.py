"""Data quality audits for issues that the declarative rules cannot detect."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    date_from_unix_date,
    desc,
    explode,
    isnull,
    last,
    last_day,
    month,
    quarter,
    sequence,
    struct,
    unix_date,
    weekday,
    when,
    xxhash64,
    year,
    zeroifnull,
)

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.money import round_cents
from tallyhouse.functions.nulls import all_not_null
from tallyhouse.operators.cleaning import conform_to_schema, derive_financials
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordering import first_per_group
from tallyhouse.quality.checks import find_duplicate_values
from tallyhouse.schemas import TRANSACTIONS
from tallyhouse.storage.scratch import materialize

_DUPLICATE_MATCH_COLUMNS = (
    "transaction_date",
    "distributor_id",
    "salesperson_id",
    "product_id",
    "quantity",
    "unit_price_ngn",
    "discount_pct",
)


def find_formula_errors(sheet: DataFrame, tolerance: float = 2.0) -> DataFrame:
    """Return cells in a raw transaction sheet whose formula result differs from the recomputed amount.

    Sheets round to whole units, so differences up to `tolerance` are allowed. A null on only one side is an error.
    """
    original_amounts = {
        f"typed_{column}": col(column) for column in TRANSACTIONS.derived
    }
    comparison_df = derive_financials(
        conform_to_schema(sheet, TRANSACTIONS).withColumns(original_amounts)
    )
    stack_args = ", ".join(
        f"'{column}', typed_{column}, {column}" for column in TRANSACTIONS.derived
    )
    stack_expr = f"stack({len(TRANSACTIONS.derived)}, {stack_args}) AS (column_name, sheet_value, derived_value)"
    return (
        comparison_df.selectExpr("transaction_id", stack_expr)
        .withColumn(
            "difference", round_cents(col("sheet_value") - col("derived_value"))
        )
        .filter(
            (F.abs("difference") > tolerance)
            | (isnull("sheet_value") != isnull("derived_value"))
        )
    )


def find_calendar_errors(calendar: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return calendar dates that are missing, duplicated or have wrong attributes, with their transaction counts."""
    date_col = col("date")
    expected_attributes = {
        "year": year(date_col),
        "quarter": quarter(date_col),
        "month": month(date_col),
        "is_weekend": weekday(date_col) >= 5,
        "is_month_end": date_col == last_day(date_col),
    }
    non_null_dates = calendar.filter(all_not_null("date"))
    error_flags = non_null_dates.groupBy("date").agg(
        (count("*") > 1).alias("repeated"),
        *(
            bool_or(~expected.eqNullSafe(col(name))).alias(name)
            for name, expected in expected_attributes.items()
        ),
    )
    date_range = non_null_dates.agg(
        sequence(F.min(unix_date(date_col)), F.max(unix_date(date_col))).alias("days")
    )
    date_spine = date_range.select(explode("days").alias("day")).select(
        date_from_unix_date("day").alias("date")
    )
    daily_counts = (
        transactions.filter(all_not_null("transaction_date"))
        .groupBy(col("transaction_date").alias("date"))
        .count()
    )
    return (
        error_flags.join(date_spine, "date", "full")
        .join(daily_counts, "date", "full")
        .withColumns(
            {"missing": isnull("repeated"), "transactions": zeroifnull("count")}
        )
        .unpivot(
            ["date", "transactions"],
            ["missing", "repeated", *expected_attributes],
            "problem",
            "found",
        )
        .filter("found")
        .select("date", "problem", "transactions")
    )


def find_duplicate_sales(transactions: DataFrame) -> DataFrame:
    """Find duplicate sales entered under different IDs, which a key uniqueness check would miss.

    Duplicates are rare, so rows are prefiltered on a hash of the match columns before the exact comparison.
    """
    hashed = transactions.filter(
        all_not_null("transaction_id", *_DUPLICATE_MATCH_COLUMNS)
    ).withColumn("details", xxhash64(*_DUPLICATE_MATCH_COLUMNS))
    return (
        hashed.join(find_duplicate_values(hashed, "details"), "details", "left_semi")
        .groupBy(*_DUPLICATE_MATCH_COLUMNS, "transaction_id")
        .count()
        .groupBy(*_DUPLICATE_MATCH_COLUMNS)
        .agg(
            count("*").alias("id_count"),
            F.sum("count").alias("row_count"),
            F.min("transaction_id").alias("first_id"),
            F.max("transaction_id").alias("last_id"),
        )
        .filter("id_count > 1")
    )


def find_price_outliers(transactions: DataFrame, factor: float = 2.0) -> DataFrame:
    """Return cleaned transactions priced above or below the product's monthly median by more than `factor` times.

    The exact median is computed from row counts per price. High-volume products have many rows but few
    distinct prices, so no task has to hold all of a product's rows.
    """
    group_keys = ["product_id", "month_start"]
    price = col("unit_price_ngn")
    median = col("median_price_ngn")
    valid_df = transactions.filter(
        all_not_null("product_id", "transaction_date")
        & (price > 0)
        & (price < float("inf"))
    )
    valid_df = valid_df.select(
        "transaction_id", "transaction_date", "product_id", price, month_start()
    )

    cumulative_window = Window.partitionBy(*group_keys).orderBy(price)
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    midpoint_offset = 2 * F.sum("count").over(cumulative_window) - F.sum("count").over(
        full_window
    )
    lower_median = F.min(when(col("past_middle") >= 0, price)).over(full_window)
    upper_median = F.min(when(col("past_middle") > 0, price)).over(full_window)
    outlier_prices = (
        valid_df.groupBy(*group_keys, price)
        .count()
        .withColumn("past_middle", midpoint_offset)
        .select(
            *group_keys,
            price,
            ((lower_median + upper_median) / 2).alias("median_price_ngn"),
        )
        .filter((price > median * factor) | (price < median / factor))
    )
    return valid_df.join(
        materialize(outlier_prices), [*group_keys, "unit_price_ngn"]
    ).select(
        "transaction_id",
        "transaction_date",
        "product_id",
        price,
        median,
        (price / median).alias("price_ratio"),
    )


def suggest_distributors(transactions: DataFrame) -> DataFrame:
    """Suggest a distributor for each transaction that is missing one.

    An as-of join picks the salesperson's most frequent distributor on that day, or on the latest earlier day
    that has one. It runs on one row per salesperson and day, so the window size is bounded by the number of
    days regardless of transaction volume.
    """
    join_keys = ["salesperson_id", "transaction_date"]
    unassigned = transactions.filter(isnull("distributor_id")).select(
        "transaction_id", *join_keys
    )
    daily_counts = (
        transactions.filter(all_not_null(*join_keys))
        .groupBy(*join_keys, "distributor_id")
        .count()
    )
    # Days with no known distributor keep their null row and are forward-filled from earlier days.
    top_distributors = first_per_group(
        daily_counts,
        join_keys,
        [isnull("distributor_id"), desc("count"), "distributor_id"],
    )
    evidence = when(
        all_not_null("distributor_id"),
        struct("distributor_id", "transaction_date", "count"),
    )
    as_of_window = Window.partitionBy("salesperson_id").orderBy("transaction_date")
    forward_filled = top_distributors.select(
        *join_keys,
        last(evidence, ignorenulls=True).over(as_of_window).alias("evidence"),
    )
    return lookup(unassigned, forward_filled, join_keys).select(
        "transaction_id",
        "transaction_date",
        "salesperson_id",
        col("evidence.distributor_id").alias("suggested_distributor_id"),
        col("evidence.transaction_date").alias("evidence_date"),
        zeroifnull("evidence.count").alias("evidence_rows"),
    )
