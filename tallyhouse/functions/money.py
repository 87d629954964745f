"""Arithmetic helpers for monetary amounts.

Two rounding modes apply. Cleaning uses doubles and rounds half to even. From staging onward, amounts are
decimals, sums are exact and ratios round half away from zero. The ratio helpers are also available as SQL
strings, because catalog views are defined in SQL.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, rint, zeroifnull

from tallyhouse.functions.nulls import nan_to_null

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(28,2)"
MONEY_SUFFIX = "_ngn"


def round_cents(amount: Column) -> Column:
    """Round a double to two decimal places by scaling it first; `round` and `bround` break ties differently."""
    return nan_to_null(rint(amount * 100) / 100)


def to_decimal(column: str, decimal_type: str, *, strict: bool = True) -> Column:
    """Cast a column to a decimal. Values that do not fit raise an error if `strict`, otherwise become null.

    A plain cast would silently return null for infinity, and also on overflow when ANSI mode is disabled.
    """
    cast_sql = f"try_cast(`{column}` AS {decimal_type})"
    if not strict:
        return expr(cast_sql)
    error_sql = (
        f"raise_error(concat('{column} does not fit {decimal_type}: ', `{column}`))"
    )
    return expr(f"coalesce({cast_sql}, if(`{column}` IS NULL, NULL, {error_sql}))")


def sum_money(amount: Column | str) -> Column:
    """Return the exact sum of an amount, or 0 if the group has no non-null values."""
    return zeroifnull(F.sum(amount)).cast(MONEY_TOTAL_TYPE)


def control_total(columns: Iterable[str]) -> Column:
    """Sum all monetary columns in `columns` into one checksum for validating a copy of a table."""
    sum_exprs = [
        f"coalesce(sum(`{column}`), 0)"
        for column in columns
        if column.endswith(MONEY_SUFFIX)
    ]
    return expr(" + ".join(sum_exprs) or "0")


def raw_control_total(columns: Iterable[str]) -> Column:
    """Return `control_total` as a double, rounded to mask floating-point error that depends on summation order."""
    return F.round(control_total(columns).cast("double"), 3)


def safe_divide_sql(dividend: str, divisor: str) -> str:
    """Build SQL that divides numbers of up to two decimal places and rounds to two; null if the divisor is 0.

    Spark's decimal division rounds to as few as six places, so rounding its result risks a double-rounding
    error. Truncating the quotient to three places avoids this. Integer arithmetic is faster than decimal
    arithmetic, so it is used whenever the scaled operands fit in a bigint.
    """
    dividend = f"({dividend})"
    divisor = f"nullif({divisor}, 0)"
    fits_bigint = f"abs({dividend}) < {10**13} AND abs({divisor}) < {10**13}"
    integer_quotient = f"bigint({dividend} * 100000) div bigint({divisor} * 100)"
    decimal_quotient = (
        f"({dividend} * 1000 - {dividend} * 1000 % {divisor}) / {divisor}"
    )
    return f"CAST(if({fits_bigint}, {integer_quotient}, {decimal_quotient}) * 0.001 AS {MONEY_TOTAL_TYPE})"


def percent_sql(amount: str, total: str) -> str:
    """Build SQL for `amount` as a percentage of `total`, to two decimal places; null if `total` is 0."""
    return safe_divide_sql(f"({amount}) * 100", total)


def rate_sql(subset_count: str, total_count: str) -> str:
    """Build SQL for `subset_count` as a percentage of the `total_count` that includes it, to two decimal places."""
    return f"CAST((({subset_count}) * 100000 div nullif({total_count}, 0)) * 0.001 AS decimal(5,2))"


def percent(amount: str, total: str) -> Column:
    """Return `percent_sql` as a Column. The arguments are column names or SQL expressions."""
    return expr(percent_sql(amount, total))


def rate(subset_count: str, total_count: str) -> Column:
    """Return `rate_sql` as a Column. The arguments are column names or SQL expressions."""
    return expr(rate_sql(subset_count, total_count))
