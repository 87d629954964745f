"""Helpers for handling input columns with arbitrary names.

Operators pack their pass-through columns into a `row` struct to avoid name collisions with intermediate
columns. A result column overwrites a pass-through column of the same name.
"""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, exp, struct

from tallyhouse.llm.arrays import SLICE_ROWS, iter_text_slices
from tallyhouse.llm.memory import releasing
from tallyhouse.storage.scratch import materialize

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def pack_row(rows: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Pack `columns` (all columns by default) into a struct named `row`."""
    return struct(*map(named, columns or rows.columns)).alias("row")


def unpack_with_results(rows: DataFrame, /, **results: Column) -> DataFrame:
    """Unpack the `row` struct into top-level columns and append the result columns."""
    passthrough = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in results
    ]
    return rows.select(
        *(col("row")[name].alias(name) for name in passthrough),
        *(value.alias(name) for name, value in results.items()),
    )


def materialize_metrics(
    metrics: DataFrame, text_column: str
) -> tuple[DataFrame, DataFrame]:
    """Materialize metrics for a two-pass operator, returning the DataFrame to fit on and the one to score.

    If `row` contains the text column, metrics are recomputed for scoring, which is cheaper than storing the text.
    """
    if text_column in metrics.schema["row"].dataType.names:
        return materialize(metrics.drop("row")), metrics
    materialized = materialize(metrics)
    return materialized, materialized


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit. Results are unaffected.

    Text columns fill the default 64 MB batch, and each task holds several copies of a batch on and off the heap.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], result_type: str, max_rows: int = SLICE_ROWS
) -> Callable[[Column], Column]:
    """Wrap a vectorised function returning one value per text as an Arrow UDF. Nulls are passed as empty strings."""

    @releasing
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            slices = iter_text_slices(texts, max_rows=max_rows)
            yield pa.concat_arrays(
                [func(texts[row_slice].fill_null("")) for row_slice in slices]
            )

    limit_arrow_batch_size(SparkSession.active())
    # Mark as nondeterministic so Spark does not inline the UDF into every filter on its result and re-evaluate it.
    return arrow_udf(apply, result_type).asNondeterministic()


def logistic(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-log_odds))


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
