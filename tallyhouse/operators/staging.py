"""Transform cleaned rows into the staging models that reports read, with fixed columns and exact types.

Doubles are cast to decimals here, so downstream sums are exact. A value that overflows its type fails the job.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    format_string,
    lit,
    make_date,
    raise_error,
    when,
)

from tallyhouse.functions.dates import transaction_month
from tallyhouse.functions.money import MONEY_TYPE, MONEY_SUFFIX, to_decimal
from tallyhouse.functions.nulls import all_not_null
from tallyhouse.schemas import (
    CALENDAR,
    DISTRIBUTORS,
    MONTHLY_TARGETS,
    PRODUCTS,
    SALESPERSONS,
    TRANSACTIONS,
    Sheet,
)

_PERCENT_TYPES = {"discount_pct": "decimal(5,2)", "achievement_pct": "decimal(8,2)"}
# Amounts and percentages within these bounds cannot overflow, so the trial cast is skipped.
_SAFE_AMOUNT, _SAFE_PERCENT = 10**15, 999
# Approximate limit of Spark's date range.
_MAX_YEAR = 5_800_000


def _decimal_type(column: str) -> str | None:
    return MONEY_TYPE if column.endswith(MONEY_SUFFIX) else _PERCENT_TYPES.get(column)


def _select_exact(
    raw: DataFrame, columns: Iterable[str], strict: bool = True
) -> DataFrame:
    select_exprs = []
    for name in columns:
        decimal_type = _decimal_type(name)
        select_exprs.append(
            to_decimal(name, decimal_type, strict=strict).alias(name)
            if decimal_type
            else name
        )
    return raw.select(*select_exprs)


def _staging_failure_conditions(sheet: Sheet) -> dict[str, str]:
    """Map each column that can fail staging to a SQL predicate matching its invalid values."""
    conditions = {
        name: f"abs({name}) > {_SAFE_AMOUNT if dtype == MONEY_TYPE else _SAFE_PERCENT} AND try_cast({name} AS {dtype}) IS NULL"
        for name in sheet.columns
        if (dtype := _decimal_type(name))
    }
    if sheet is MONTHLY_TARGETS:
        conditions["month"] = "year IS NOT NULL AND month NOT BETWEEN 1 AND 12"
        conditions["year"] = (
            f"month IS NOT NULL AND year NOT BETWEEN -{_MAX_YEAR} AND {_MAX_YEAR}"
        )
    return conditions


def count_invalid_rows(raw: DataFrame, sheet: Sheet) -> int:
    """Count the cleaned rows that would fail staging."""
    conditions = _staging_failure_conditions(sheet).values()
    return (
        raw.selectExpr(f"count_if({' OR '.join(conditions)})").first()[0]
        if conditions
        else 0
    )


def find_invalid_values(raw: DataFrame, sheet: Sheet, keep: Sequence[str]) -> DataFrame:
    """Return the `keep` columns, `column_name` and `value` for each cleaned value that would fail staging."""
    value_exprs = (
        f"if({condition}, struct('{name}', double({name})), NULL)"
        for name, condition in _staging_failure_conditions(sheet).items()
    )
    array_expr = f"CAST(array({', '.join(value_exprs)}) AS array<struct<column_name: string, value: double>>)"
    return raw.selectExpr(*keep, f"inline(array_compact({array_expr}))")


def get_staging_partition_columns(sheet: Sheet) -> dict[str, Column]:
    """Return the partition columns of a sheet's staging table, so date-filtered reports can prune by month."""
    return {"transaction_month": transaction_month()} if sheet is TRANSACTIONS else {}


def stage_transactions(
    raw: DataFrame, *, keep: Sequence[str] = (), strict: bool = True
) -> DataFrame:
    """Build the transaction staging model, with the `keep` columns appended.

    If `strict` is False, an amount that overflows its type becomes null instead of failing the job.
    """
    columns = [
        *TRANSACTIONS.columns,
        "has_missing_distributor",
        "is_returned",
        "loaded_at",
        *keep,
    ]
    return _select_exact(raw, columns, strict)


def stage_monthly_targets(raw: DataFrame) -> DataFrame:
    """Build the monthly target staging model, adding `month_start_date`. An invalid month fails the job."""
    month_error = raise_error(
        format_string("A target has the impossible month %d-%d", "year", "month")
    )
    first_day = coalesce(
        make_date("year", "month", lit(1)),
        when(all_not_null("year", "month"), month_error),
    )
    columns = [*MONTHLY_TARGETS.columns, "loaded_at"]
    columns.insert(columns.index("month") + 1, "month_start_date")
    return _select_exact(raw.withColumn("month_start_date", first_day), columns)


def stage_products(raw: DataFrame) -> DataFrame:
    """Build the product staging model."""
    return _select_exact(raw, [*PRODUCTS.columns, "loaded_at"])


def stage_distributors(raw: DataFrame) -> DataFrame:
    """Build the distributor staging model."""
    return _select_exact(raw, [*DISTRIBUTORS.columns, "loaded_at"])


def stage_salespersons(raw: DataFrame) -> DataFrame:
    """Build the salesperson staging model."""
    return _select_exact(raw, [*SALESPERSONS.columns, "loaded_at"])


def stage_calendar(raw: DataFrame) -> DataFrame:
    """Build the calendar staging model, which has no load timestamp."""
    return _select_exact(raw, CALENDAR.columns)


_STAGERS = {
    PRODUCTS: stage_products,
    DISTRIBUTORS: stage_distributors,
    SALESPERSONS: stage_salespersons,
    CALENDAR: stage_calendar,
    TRANSACTIONS: stage_transactions,
    MONTHLY_TARGETS: stage_monthly_targets,
}


def stage(raw: DataFrame, sheet: Sheet) -> DataFrame:
    """Stage the cleaned rows of any of the six sheets."""
    return _STAGERS[sheet](raw)
