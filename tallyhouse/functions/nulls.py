"""Predicates and conversions for null and NaN values."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, nanvl


def nan_to_null(column: Column | str) -> Column:
    """Replace NaN with null. Spark otherwise treats NaN as a value greater than any other number."""
    return nanvl(column, lit(None))


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike `dropna`, this predicate is pushed down to Parquet scans."""
    return expr(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))
