"""Order-dependent operations that avoid processing a whole group in one task.

Spark processes each window partition in a single task. Where a group can be arbitrarily large, the rows
are instead range-partitioned into slices of roughly equal size. The window runs within each slice, and
state from the preceding slices is joined in as one summary row.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    when,
)

from tallyhouse.operators.frames import create_literal_df
from tallyhouse.operators.joins import join_null_safe
from tallyhouse.storage.scratch import materialize

# Groups up to this size are cheap to process in a single task.
MAX_GROUP_ROWS = 10_000


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in `position`.

    Spark applies the limit within each task before the shuffle, so skewed groups stay cheap.
    """
    position = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= limit)


def first_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, group_by, order_by, 1).drop("position")


def has_skewed_group(
    df: DataFrame, group_by: Sequence[str], max_rows: int = MAX_GROUP_ROWS
) -> bool:
    """Return whether any group has more than `max_rows` rows."""
    return not df.groupBy(*group_by).count().filter(col("count") > max_rows).isEmpty()


def _assign_range_partitions(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition the rows and add the partition ID as `_slice`.

    Range boundaries are sampled, so the result is materialized to keep them consistent in downstream steps.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn("_slice", spark_partition_id())
    )


def with_lag(
    df: DataFrame,
    column: str,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    split: bool,
) -> DataFrame:
    """Add `previous`: the value of `column` in the group's preceding row, or null for the first row.

    With `split`, groups can be of any size, at the cost of materializing the rows once.
    """
    if not split:
        return df.withColumn(
            "previous",
            lag(column).over(Window.partitionBy(*group_by).orderBy(*order_by)),
        )

    slice_keys = [*group_by, "_slice"]
    slice_window = Window.partitionBy(*slice_keys).orderBy(*order_by)
    numbered_df = _assign_range_partitions(df, [*group_by, *order_by]).withColumns(
        {
            "_row": row_number().over(slice_window),
            "previous": lag(column).over(slice_window),
        }
    )
    boundary_values_df = (
        numbered_df.groupBy(*slice_keys)
        .agg(max_by(column, "_row").alias("_last"))
        .select(
            *slice_keys,
            lag("_last")
            .over(Window.partitionBy(*group_by).orderBy("_slice"))
            .alias("_handed"),
        )
    )
    return (
        join_null_safe(numbered_df, boundary_values_df, slice_keys, "left")
        .withColumn(
            "previous",
            when(col("_row") == 1, col("_handed")).otherwise(col("previous")),
        )
        .drop("_slice", "_row", "_handed")
    )


def with_running_total(
    df: DataFrame, column: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a global row number as `position`, and the `running_total` and `grand_total` of a non-null column."""
    partitioned_df = _assign_range_partitions(df, order_by)
    # Collects at most one row per shuffle partition, regardless of input size.
    slice_stats = sorted(
        partitioned_df.groupBy("_slice").agg(count("*"), F.sum(column)).collect()
    )
    row_offsets = accumulate((row_count for _, row_count, _ in slice_stats), initial=0)
    total_offsets = list(accumulate((total for _, _, total in slice_stats), initial=0))
    total_type = dict(df.dtypes)[column]
    offsets_df = create_literal_df(
        df.sparkSession,
        zip((slice_id for slice_id, _, _ in slice_stats), row_offsets, total_offsets),
        f"_slice int, _rows_before bigint, _total_before {total_type}",
    )
    running_window = (
        Window.partitionBy("_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned_df.join(offsets_df, "_slice").select(
        *df.columns,
        (col("_rows_before") + row_number().over(running_window)).alias("position"),
        (col("_total_before") + F.sum(column).over(running_window))
        .cast(total_type)
        .alias("running_total"),
        lit(total_offsets[-1]).cast(total_type).alias("grand_total"),
    )
