"""Helpers for filtering and combining DataFrames."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.functions.nulls import all_not_null


def filter_sales(transactions_df: DataFrame, *required_cols: str) -> DataFrame:
    """Filter to non-returned transactions with no nulls in `required_cols`."""
    sales_df = transactions_df.where("NOT is_returned")
    return sales_df.where(all_not_null(*required_cols)) if required_cols else sales_df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by name. All must have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def repartition_for_fanout(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions, by `keys` if given, before a step that multiplies the row count.

    Spark sizes tasks by their input, so a small input with high fan-out would otherwise run on very few tasks.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes, without scanning any data."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the context. Spark recomputes partitions if an executor is lost."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows, such as settings or counts.

    Converting via Arrow embeds the rows in the query plan, so Spark knows their size and needs no Python worker.
    """
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
