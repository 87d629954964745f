"""Calendar arithmetic that does not depend on the session's time zone."""

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    trunc,
    try_to_timestamp,
    unix_seconds,
)


def parse_date(text: Column, date_format: str | None = None) -> Column:
    """Parse a date string using a format such as 'dd/MM/yyyy' (ISO by default), returning null if it is invalid."""
    if date_format is None:
        return text.try_cast("date")
    utc_timestamp = try_to_timestamp(concat(text, lit(" Z")), lit(f"{date_format} X"))
    return date_from_unix_date(floor(unix_seconds(utc_timestamp) / 86_400).cast("int"))


def month_start(date_col: Column | str = "transaction_date") -> Column:
    """Return the first day of the month as a column named `month_start`."""
    return trunc(date_col, "month").alias("month_start")


def transaction_month() -> Column:
    """Return the partition key for stored transactions as a yyyyMM integer, such as 202407."""
    return F.year("transaction_date") * 100 + F.month("transaction_date")


def quarter_start(date_col: Column | str = "transaction_date") -> Column:
    """Return the first day of the calendar quarter as a column named `quarter_start`."""
    return trunc(date_col, "quarter").alias("quarter_start")


def month_index(date_col: Column | str) -> Column:
    """Return an index that increases by one per calendar month, including across year boundaries."""
    return F.year(date_col) * 12 + F.month(date_col)


def shift_month(day: date, months: int) -> date:
    """Shift `day` by `months` months and return the first day of the resulting month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, 1)


def resolve_run_timestamp(run_at: datetime | None = None) -> datetime:
    """Return the run timestamp for output rows, defaulting to now. A fixed value is stable across task retries."""
    return run_at or datetime.now(timezone.utc)
