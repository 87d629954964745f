"""Table and column profiling for raw input data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, when

from tallyhouse.operators.frames import create_literal_df, union_all

# SQL templates that cast a column to double, for types where the cast is lossless.
_NUMERIC_CAST_SQL = {
    "double": "nanvl(`{}`, NULL)",
    "float": "nanvl(double(`{}`), NULL)",
    "int": "double(`{}`)",
    "boolean": "double(`{}`)",
    "date": "double(unix_date(`{}`))",
}


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row and column counts of each table."""
    return union_all(
        df.select(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            lit(len(df.columns)).alias("column_count"),
        )
        for name, df in tables.items()
    )


def _cell_struct_sql(slot: int, column: str, data_type: str) -> str:
    """Build a column's (slot, number, text) stack entry. Numbers stay numeric because formatting them is slow."""
    if data_type in _NUMERIC_CAST_SQL:
        return f"{slot}, {_NUMERIC_CAST_SQL[data_type].format(column)}, string(NULL)"
    return f"{slot}, double(NULL), string(`{column}`)"


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return exact counts of missing (null or NaN) and distinct values for every column of every table.

    All columns share one scan and one shuffle keyed by value, so the work for a high-cardinality column
    is distributed across the cluster.
    """
    column_metadata, unpivoted_dfs = [], []
    for name, df in tables.items():
        slots = list(enumerate(df.dtypes, start=len(column_metadata)))
        column_metadata += [
            (slot, name, column, len(slots)) for slot, (column, _) in slots
        ]
        stack_args = ", ".join(
            _cell_struct_sql(slot, column, data_type)
            for slot, (column, data_type) in slots
        )
        unpivoted_dfs.append(
            df.selectExpr(f"stack({len(slots)}, {stack_args}) AS (slot, number, text)")
        )

    is_missing = isnull("number") & isnull("text")
    column_stats = (
        union_all(unpivoted_dfs)
        .groupBy("slot", "number", "text")
        .count()
        .groupBy("slot")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(is_missing, col("count"))).alias("missing_count"),
            count_if(~is_missing).alias("distinct_count"),
        )
    )
    schema = "slot int, table_name string, column_name string, column_count int"
    return (
        create_literal_df(column_stats.sparkSession, column_metadata, schema)
        .join(column_stats, "slot", "left")
        .select(
            "table_name",
            "column_name",
            "row_count",
            "column_count",
            "missing_count",
            "distinct_count",
        )
        .fillna(0)
    )
