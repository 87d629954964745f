"""Running totals over a stream of staged transactions.

Sales can arrive months late, so no watermark is used. Every row is aggregated by its event date, and the result
matches a batch run regardless of micro-batch boundaries.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    date_sub,
    explode,
    inline_outer,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.money import MONEY_TOTAL_TYPE, sum_money, rate
from tallyhouse.functions.nulls import all_not_null
from tallyhouse.operators.frames import cached, filter_sales
from tallyhouse.operators.joins import with_category, with_region
from tallyhouse.storage.tables import KeyedTable
from tallyhouse.storage.warehouse import MARTS, Warehouse
from tallyhouse.streaming.runner import StreamHandle, start_stream

CATEGORY_REVENUE_DDL = "category string, month_start date, sales_rows bigint, units_sold bigint, revenue_ngn decimal(28,2)"
WEEKLY_RETURNS_DDL = "region string, window_start date, transactions bigint, returned_transactions bigint, return_rate_pct decimal(5,2)"
TARGET_ATTAINMENT_DDL = (
    "salesperson_id string, month_start_date date, target_revenue_ngn decimal(18,2), "
    "revenue_to_date_ngn decimal(28,2), reached_on date"
)

_TARGET_KEYS = ["salesperson_id", "month_start_date"]


def start_category_revenue(
    transactions: DataFrame,
    products: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamHandle:
    """Maintain sales counts, units and revenue per category and month in `marts.category_revenue`.

    The state has one row per category and month, so it stays small and is written in full after each micro-batch.
    """
    totals_df = (
        with_category(filter_sales(transactions, "transaction_date"), products)
        .groupBy("category", month_start())
        .agg(
            count("*").alias("sales_rows"),
            zeroifnull(F.sum("quantity")).alias("units_sold"),
            sum_money("revenue_ngn").alias("revenue_ngn"),
        )
    )
    table = warehouse.snapshot_table(MARTS, "category_revenue")

    def write_snapshot(snapshot_df: DataFrame, _: int) -> None:
        table.replace(snapshot_df)

    query = start_stream(
        totals_df, write_snapshot, warehouse, "category_revenue", every, "complete"
    )
    return StreamHandle(query, table, CATEGORY_REVENUE_DDL)


def start_weekly_returns(
    transactions: DataFrame,
    distributors: DataFrame,
    warehouse: Warehouse,
    days: int = 7,
    every: str | None = None,
) -> StreamHandle:
    """Maintain regional return rates in `marts.weekly_returns`, over windows of `days` days that slide daily.

    Each micro-batch is pre-aggregated by distributor and day before the distributor join, then by region and day
    before being exploded into windows. A streaming aggregation would join and explode every input row.
    """
    table = warehouse.snapshot_table(MARTS, "weekly_returns")
    daily_keys = ("distributor_id", "transaction_date")
    valid_df = transactions.filter(all_not_null(*daily_keys)).select(
        *daily_keys, "is_returned"
    )

    def sum_counts(df: DataFrame, *group_by: str) -> DataFrame:
        count_columns = ("transactions", "returned_transactions")
        return df.groupBy(*group_by).agg(
            *(F.sum(column).alias(column) for column in count_columns)
        )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        daily_df = batch_df.groupBy(*daily_keys).agg(
            count("*").alias("transactions"),
            count_if("is_returned").alias("returned_transactions"),
        )
        window_starts = array(
            *(date_sub("transaction_date", offset) for offset in range(days))
        )
        regional_df = sum_counts(
            with_region(daily_df, distributors), "region", "transaction_date"
        )
        windows_df = regional_df.withColumn("window_start", explode(window_starts))
        if table.exists():
            windows_df = windows_df.unionByName(table.read(), allowMissingColumns=True)
        totals_df = sum_counts(windows_df, "region", "window_start")
        table.replace(
            totals_df.withColumn(
                "return_rate_pct", rate("returned_transactions", "transactions")
            ),
            batch_id,
        )

    return StreamHandle(
        start_stream(valid_df, merge_batch, warehouse, "weekly_returns", every),
        table,
        WEEKLY_RETURNS_DDL,
    )


def start_target_attainment(
    transactions: DataFrame,
    targets: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamHandle:
    """Track each salesperson's monthly revenue against target, and the date it was met, in `marts.target_attainment`.

    Late or negative sales can move that date in either direction, so each row also stores daily revenue (at most
    31 values). A micro-batch upserts only the affected rows. Months without a target are tracked too, so a stream
    restarted with new or revised targets can apply them without missing any sales.
    """
    table = warehouse.keyed_table(MARTS, "target_attainment", _TARGET_KEYS)
    _update_targets(table, targets)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        daily_df = batch_df.groupBy(*_TARGET_KEYS, "day").agg(
            sum_money("revenue_ngn").alias("revenue")
        )
        with cached(
            daily_df.groupBy(*_TARGET_KEYS).agg(
                _collect_daily_revenue().alias("new_days")
            )
        ) as incoming_df:
            updated_df = (
                incoming_df.join(table.read_keys(incoming_df), _TARGET_KEYS, "left")
                # On replay, skip rows that an earlier attempt of this batch already updated.
                .filter(isnull("last_batch") | (col("last_batch") < batch_id))
                .withColumn("days", coalesce(concat("days", "new_days"), "new_days"))
                .withColumn("last_batch", lit(batch_id).cast("bigint"))
            )
            table.upsert(_compute_attainment(updated_df))

    sales_df = filter_sales(transactions, "salesperson_id", "transaction_date").select(
        "salesperson_id",
        month_start().alias("month_start_date"),
        col("transaction_date").alias("day"),
        "revenue_ngn",
    )
    return StreamHandle(
        start_stream(sales_df, upsert_batch, warehouse, "target_attainment", every),
        table,
        TARGET_ATTAINMENT_DDL,
    )


def _update_targets(attainment_table: KeyedTable, targets: DataFrame) -> None:
    """Apply the highest positive target per salesperson and month, upserting only rows whose target changed."""
    max_targets_df = (
        targets.filter(all_not_null(*_TARGET_KEYS) & (col("target_revenue_ngn") > 0))
        .groupBy(*_TARGET_KEYS)
        .agg(F.max("target_revenue_ngn").alias("target_revenue_ngn"))
    )
    if not attainment_table.exists():
        initial_values = {
            "last_batch": lit(None).cast("bigint"),
            "revenue_to_date_ngn": lit(0).cast(MONEY_TOTAL_TYPE),
            "reached_on": lit(None).cast("date"),
            "days": lit(None).cast(
                f"array<struct<day: date, revenue: {MONEY_TOTAL_TYPE}>>"
            ),
        }
        attainment_table.upsert(max_targets_df.withColumns(initial_values))
        return
    stored_df = attainment_table.read().withColumnRenamed(
        "target_revenue_ngn", "stored_target"
    )
    changed_df = stored_df.join(max_targets_df, _TARGET_KEYS, "full").filter(
        "stored_target IS DISTINCT FROM target_revenue_ngn"
    )
    if not changed_df.isEmpty():
        attainment_table.upsert(_compute_attainment(changed_df))


def _collect_daily_revenue() -> Column:
    return collect_list(when(all_not_null("day"), struct("day", "revenue")))


def _compute_attainment(df: DataFrame) -> DataFrame:
    """Sum daily revenue per salesperson and month, and find the first day whose running total meets the target."""
    group_by = [*_TARGET_KEYS, "target_revenue_ngn", "last_batch"]
    cumulative_window = Window.partitionBy(*_TARGET_KEYS).orderBy("day")
    return (
        df.select(*group_by, inline_outer("days"))
        .groupBy(*group_by, "day")
        .agg(sum_money("revenue").alias("revenue"))
        .withColumn(
            "is_reached",
            F.sum("revenue").over(cumulative_window) >= col("target_revenue_ngn"),
        )
        .groupBy(*group_by)
        .agg(
            sum_money("revenue").alias("revenue_to_date_ngn"),
            F.min(when(col("is_reached"), col("day"))).alias("reached_on"),
            _collect_daily_revenue().alias("days"),
        )
    )
