"""Clean manually entered sheet data for the raw layer.

No step drops rows or triggers a shuffle. Invalid values are flagged for the data quality rules to report. Every
step also supports streaming DataFrames, and columns not declared in the sheet's schema pass through.
"""

from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnull,
    lit,
    raise_error,
    rint,
    try_divide,
    when,
)

from tallyhouse.functions.dates import parse_date, resolve_run_timestamp
from tallyhouse.functions.money import round_cents
from tallyhouse.functions.nulls import nan_to_null
from tallyhouse.functions.text import (
    normalize_name,
    equals_normalized,
    strip_whitespace,
    title_case,
)
from tallyhouse.schemas import (
    ACCEPTED_STATUSES,
    CALENDAR,
    DISTRIBUTORS,
    MONTHLY_TARGETS,
    PRODUCTS,
    SALESPERSONS,
    TRANSACTIONS,
    Sheet,
)


class MissingColumnsError(ValueError):
    """Raised when a sheet is missing required columns."""

    def __init__(self, sheet: Sheet, columns: list[str]):
        super().__init__(f"{sheet.tab} lacks the columns {', '.join(columns)}")
        self.columns = columns


def normalize_columns(rows: DataFrame) -> DataFrame:
    """Normalize headers into column names. Raises `ValueError` if any resulting name is empty or duplicated."""
    headers = rows.columns
    names = [normalize_name(header) for header in headers]
    name_counts = Counter(names)
    invalid_headers = [
        header
        for header, name in zip(headers, names)
        if not name or name_counts[name] > 1
    ]
    if invalid_headers:
        raise ValueError(
            f"These headers give empty or equal column names: {invalid_headers}"
        )
    return rows if names == headers else rows.toDF(*names)


def coerce_types(rows: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to their declared types. NaN becomes null, and integer casts round half to even."""
    casts = {}
    for name, source_type in rows.dtypes:
        target_type = types.get(name)
        if target_type == "double":
            casts[name] = nan_to_null(
                name if source_type == target_type else col(name).cast(target_type)
            )
        elif target_type == "int" and source_type != target_type:
            casts[name] = rint(nan_to_null(col(name).cast("double"))).cast(target_type)
        elif target_type and source_type != target_type:
            casts[name] = col(name).cast(target_type)
    return rows.withColumns(casts) if casts else rows


def require_columns(rows: DataFrame, sheet: Sheet) -> DataFrame:
    """Normalize headers and put the sheet's columns first, in schema order. Only derived columns may be missing.

    Any other missing column raises `MissingColumnsError`: it would load as nulls, and the loaded keys would then
    block the corrected rows.
    """
    rows = normalize_columns(rows)
    actual = rows.columns
    if actual[: len(sheet.columns)] == list(sheet.columns):
        return rows
    if missing := [
        name
        for name in sheet.columns
        if name not in actual and name not in sheet.derived
    ]:
        raise MissingColumnsError(sheet, missing)
    exprs = (
        name if name in actual else lit(None).cast(dtype).alias(name)
        for name, dtype in sheet.columns.items()
    )
    return rows.select(*exprs, *(name for name in actual if name not in sheet.columns))


def text_date_columns(rows: DataFrame, sheet: Sheet) -> list[str]:
    """Return the sheet's date columns that are string-typed in `rows`. Headers must already be normalized."""
    return [
        name
        for name, dtype in rows.dtypes
        if dtype == "string" and sheet.columns.get(name) == "date"
    ]


def parse_dates(
    rows: DataFrame, sheet: Sheet, date_format: str | None, *, strict: bool = True
) -> DataFrame:
    """Parse date strings using only the declared format. Invalid values raise, or become null if not `strict`."""
    for name in text_date_columns(rows, sheet):
        text = col(name)
        parse_error = when(
            text.isNotNull(), raise_error(concat(lit(f"{name} is no date: "), text))
        )
        parsed = parse_date(strip_whitespace(text), date_format)
        rows = rows.withColumn(
            name, coalesce(parsed, parse_error) if strict else parsed
        )
    return rows


def conform_to_schema(rows: DataFrame, sheet: Sheet) -> DataFrame:
    """Conform columns and types to the sheet's schema."""
    return coerce_types(require_columns(rows, sheet), sheet.columns)


def flag_missing(rows: DataFrame, column: str, flag: str) -> DataFrame:
    """Add a boolean `flag` column that is true where `column` is null."""
    return rows.withColumn(flag, isnull(column))


def fill_text(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace nulls in the given columns with empty strings."""
    return rows.withColumns({column: coalesce(column, lit("")) for column in columns})


def standardize_text(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Trim leading and trailing whitespace from the given columns, preserving case."""
    return rows.withColumns({column: strip_whitespace(column) for column in columns})


def standard_status(status: Column) -> Column:
    """Trim and title-case a status.

    About 90% of statuses are already valid and skip the regular expressions.
    """
    return when(status.isin(*ACCEPTED_STATUSES), status).otherwise(
        title_case(strip_whitespace(status))
    )


def flag_returns(rows: DataFrame) -> DataFrame:
    """Add `is_returned`. All non-returned rows count as sales, even if their status is pending or unknown."""
    return rows.withColumn(
        "is_returned", equals_normalized("transaction_status", "returned")
    )


def derive_financials(rows: DataFrame) -> DataFrame:
    """Recompute discount, revenue and profit, because the source sheet's formulas are unreliable."""
    gross_amount = col("quantity") * col("unit_price_ngn")
    return (
        rows.withColumn(
            "discount_amount_ngn", round_cents(gross_amount * col("discount_pct") / 100)
        )
        .withColumn(
            "revenue_ngn", round_cents(gross_amount - col("discount_amount_ngn"))
        )
        .withColumn(
            "gross_profit_ngn", round_cents(col("revenue_ngn") - col("cogs_ngn"))
        )
    )


def derive_achievement(rows: DataFrame) -> DataFrame:
    """Recompute `achievement_pct` as actual revenue over target, or null unless the target is positive."""
    target = col("target_revenue_ngn")
    achievement_pct = round_cents(try_divide("actual_revenue_ngn", target) * 100)
    return rows.withColumn("achievement_pct", when(target > 0, achievement_pct))


def stamp_loaded_at(rows: DataFrame, run_at: datetime | None = None) -> DataFrame:
    """Add a `loaded_at` column with the same timestamp for every row."""
    return rows.withColumn("loaded_at", lit(resolve_run_timestamp(run_at)))


def clean_transactions(rows: DataFrame, run_at: datetime | None = None) -> DataFrame:
    """Flag missing distributors and returns, normalize status and notes, and recompute the amounts."""
    return (
        conform_to_schema(rows, TRANSACTIONS)
        .transform(derive_financials)
        .transform(flag_missing, "distributor_id", "has_missing_distributor")
        .transform(flag_returns)
        .withColumn("transaction_status", standard_status(col("transaction_status")))
        .transform(fill_text, ["notes"])
        .transform(stamp_loaded_at, run_at)
    )


def clean_monthly_targets(rows: DataFrame, run_at: datetime | None = None) -> DataFrame:
    """Conform monthly targets to their schema and compute the achievement percentage."""
    return stamp_loaded_at(
        derive_achievement(conform_to_schema(rows, MONTHLY_TARGETS)), run_at
    )


def clean_products(rows: DataFrame, run_at: datetime | None = None) -> DataFrame:
    """Conform products to their schema."""
    return stamp_loaded_at(conform_to_schema(rows, PRODUCTS), run_at)


def clean_distributors(rows: DataFrame, run_at: datetime | None = None) -> DataFrame:
    """Conform distributors to their schema and trim `region`."""
    return stamp_loaded_at(
        standardize_text(conform_to_schema(rows, DISTRIBUTORS), ["region"]), run_at
    )


def clean_salespersons(rows: DataFrame, run_at: datetime | None = None) -> DataFrame:
    """Conform salespersons to their schema and trim `region`."""
    return stamp_loaded_at(
        standardize_text(conform_to_schema(rows, SALESPERSONS), ["region"]), run_at
    )


def clean_calendar(rows: DataFrame, run_at: datetime | None = None) -> DataFrame:
    """Conform the calendar to its schema. Date attributes are not recomputed, so source errors stay visible."""
    return stamp_loaded_at(conform_to_schema(rows, CALENDAR), run_at)


_CLEANERS = {
    PRODUCTS: clean_products,
    DISTRIBUTORS: clean_distributors,
    SALESPERSONS: clean_salespersons,
    CALENDAR: clean_calendar,
    TRANSACTIONS: clean_transactions,
    MONTHLY_TARGETS: clean_monthly_targets,
}


def clean(
    rows: DataFrame,
    sheet: Sheet,
    run_at: datetime | None = None,
    *,
    date_format: str | None = None,
    strict_dates: bool = True,
) -> DataFrame:
    """Clean the rows of any of the six sheets. Date strings are parsed with `parse_dates`."""
    parsed_df = parse_dates(
        normalize_columns(rows), sheet, date_format, strict=strict_dates
    )
    return _CLEANERS[sheet](parsed_df, run_at)
