"""Table load strategies: full replacement, or incremental append of rows with new keys."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, broadcast, lit, struct

from tallyhouse.operators.frames import cached
from tallyhouse.operators.joins import KeyProbe, join_null_safe

log = logging.getLogger(__name__)


class ReadableTable(Protocol):
    """A table in the warehouse or in a database."""

    name: str

    def exists(self) -> bool:
        """Return whether the table exists. A failed check raises rather than returning False."""

    def read(self) -> DataFrame:
        """Read the stored rows."""


class ReplaceableTable(ReadableTable, Protocol):
    """A table that supports full replacement, used for dimensions."""

    def replace(self, df: DataFrame) -> int:
        """Overwrite the table with `df` and return the row count. Existing rows are preserved on failure."""


class AppendableTable(ReadableTable, Protocol):
    """A table that supports appends, used for facts."""

    def append(self, df: DataFrame) -> int:
        """Append `df` atomically and return the number of rows written."""


@dataclass(frozen=True)
class LoadCounts:
    """Counts of incoming and already stored rows for one load."""

    incoming_rows: int
    already_stored_rows: int = 0

    @property
    def new_rows(self) -> int:
        """The number of rows the load writes."""
        return self.incoming_rows - self.already_stored_rows


def load_replace(df: DataFrame, table: ReplaceableTable) -> LoadCounts:
    """Overwrite a dimension. Empty input means it was not delivered, so an existing table is left unchanged."""
    if table.exists() and df.isEmpty():
        log.info("%s: the load is empty, the stored rows stay", table.name)
        return LoadCounts(0)
    counts = LoadCounts(table.replace(df))
    log.info("%s: replaced with %d rows", table.name, counts.incoming_rows)
    return counts


def find_existing_keys(
    incoming_df: DataFrame, existing_df: DataFrame, key: str
) -> DataFrame:
    """Return the distinct keys present in both DataFrames, using null-safe matching. Reads only the key column."""
    probe = KeyProbe(incoming_df, [key])
    candidates_df = probe.narrow(existing_df.select(key))
    if probe.exact:
        return broadcast(candidates_df.distinct())
    # Both sides share one shuffle, and partial aggregation reduces a skewed key to one row per task.
    tagged_df = candidates_df.withColumn("side", lit(1)).union(
        incoming_df.select(key, lit(2))
    )
    return (
        tagged_df.groupBy(key)
        .agg(bit_or("side").alias("sides"))
        .filter("sides = 3")
        .select(key)
    )


def count_load_rows(flagged_df: DataFrame) -> LoadCounts:
    """Count all incoming rows and those flagged as `_stored`."""
    return LoadCounts(*flagged_df.selectExpr("count(*)", "count(_stored)").first())


def load_incremental(df: DataFrame, table: AppendableTable, key: str) -> LoadCounts:
    """Append only rows whose key is not yet in the table, making the load idempotent.

    Existing rows are never updated, and rows with duplicate keys within the load are all kept for the data
    quality rules to report. Nothing is written to an existing table if there are no new rows.
    """
    counts = (
        _append_new_rows(df, table, key)
        if table.exists()
        else LoadCounts(table.append(df))
    )
    log.info(
        "%s: %d rows came in, %d were stored already, %d are new",
        table.name,
        counts.incoming_rows,
        counts.already_stored_rows,
        counts.new_rows,
    )
    return counts


def _append_new_rows(df: DataFrame, table: AppendableTable, key: str) -> LoadCounts:
    """Append rows with new keys. Reads `df` twice: for its keys, then to flag rows for both counting and appending."""
    with cached(df.select(key)) as incoming_keys:
        existing_keys = find_existing_keys(incoming_keys, table.read(), key).selectExpr(
            "*", "true AS _stored"
        )
        with cached(join_null_safe(df, existing_keys, [key], "left")) as flagged_df:
            counts = count_load_rows(flagged_df)
            if counts.new_rows:
                table.append(flagged_df.filter("_stored IS NULL").drop("_stored"))
    return counts


def keep_earliest_load_per_key(
    df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return each key's rows from the earliest load containing it, with loads ordered by `order_by`.

    Loading the result in one batch is equivalent to loading the files or deliveries sequentially.
    """
    earliest_df = (
        df.groupBy(key)
        .agg(F.min(struct(*order_by)).alias("arrival"))
        .select(key, "arrival.*")
    )
    return join_null_safe(df, earliest_df, [key, *order_by], "left_semi")
