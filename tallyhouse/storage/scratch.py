"""Scratch space on shared storage, so intermediate results survive executor loss."""

import tempfile
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallyhouse.storage.files import Location


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can read and write"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch directory under `spark.checkpoint.dir` that is deleted on application exit."""
    return Location(spark, _get_checkpoint_dir(spark)).new_temporary_folder(
        f"tallyhouse-{uuid4().hex}"
    )


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, so it is computed only once.

    This truncates the lineage and gives Spark accurate size statistics for choosing a join strategy.
    """
    spark = rows.sparkSession
    path = f"{new_scratch_folder(spark)}/rows"
    rows.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and return it with the aggregate metrics observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return materialized_df, observation.get
