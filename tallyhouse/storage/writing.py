"""Helpers for writing partitioned Parquet without buffering all of a task's rows in memory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, desc, xxhash64

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FILES = 64
# Each open file buffers one compressed row group.
_ROW_GROUP_BYTES = 16 << 20


def with_row_count(df: DataFrame) -> tuple[DataFrame, Observation]:
    """Return the observed DataFrame and an observation whose `rows` metric holds the row count after the write."""
    observation = Observation()
    return df.observe(observation, count("*").alias("rows")), observation


def _configure_concurrent_writers(spark: SparkSession) -> int:
    """Enable concurrent output file writers unless already configured, and return the per-task limit.

    The setting is never restored, since that would fail a write in another thread that was planned without a sort.
    """
    if spark.conf.get(OPEN_FILES_SETTING, None) is None:
        spark.conf.set(OPEN_FILES_SETTING, OPEN_FILES)
    return max(int(spark.conf.get(OPEN_FILES_SETTING)), 0)


def _repartition_for_writer_limit(
    df: DataFrame, partition_by: Sequence[str], max_writers: int
) -> DataFrame:
    """Leave the largest output partitions unshuffled and rebalance any others into tasks of bounded size.

    A task that reaches `max_writers` output partitions sorts all its remaining rows, even if a few outliers caused it.
    """
    partition_hash = xxhash64(*partition_by)
    counts_df = df.groupBy(partition_hash.alias("folder")).count()
    largest_partitions = [
        row.folder
        for row in counts_df.orderBy(desc("count"), "folder").take(max_writers)
    ]
    if len(largest_partitions) < max_writers:
        return df
    is_large_partition = partition_hash.isin(largest_partitions[:-1])
    return df.filter(is_large_partition).union(
        df.filter(~is_large_partition).hint("rebalance", *partition_by)
    )


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str]) -> int:
    """Overwrite `path` with `df`, optionally partitioned by the given columns, and return the number of rows written.

    By default, Spark sorts each task's rows by the partition columns, which takes many times the task's input size.
    This writes rows directly to their files and shuffles only the partitions that do not fit the writer limit.
    Partitioned writes evaluate `df` more than once, so it must be deterministic.
    """
    if not partition_by:
        observed_df, observation = with_row_count(df)
        observed_df.write.parquet(path, "overwrite")
    else:
        max_writers = _configure_concurrent_writers(df.sparkSession)
        observed_df, observation = with_row_count(
            _repartition_for_writer_limit(df, partition_by, max_writers)
        )
        observed_df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
            path, "overwrite", list(partition_by)
        )
    return observation.get["rows"]
