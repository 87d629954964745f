"""Streaming pipelines for deliveries: transactions with a `delivered_on` date.

Deliveries must arrive atomically and in date order, for example by moving a complete directory into the input path.
A micro-batch may contain any number of deliveries. Previously seen IDs are kept in tables rather than Spark's
state store because they never expire and are seeded with the full history.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, desc, lag

from tallyhouse.functions.nulls import all_not_null
from tallyhouse.operators.frames import cached
from tallyhouse.operators.loading import keep_earliest_load_per_key, load_incremental
from tallyhouse.operators.ordering import first_per_group
from tallyhouse.sources.extracts import as_opening_load
from tallyhouse.storage.warehouse import MARTS, STAGING, Warehouse
from tallyhouse.streaming.runner import StreamHandle, start_stream

STATUS_CHANGES_DDL = "transaction_id string, delivered_on date, previous_status string, new_status string"

_KEY = "transaction_id"


def start_transaction_load(
    deliveries: DataFrame,
    initial_df: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamHandle:
    """Append staged transactions with new IDs to `staging.streamed_transactions`, seeded from `initial_df`.

    Each micro-batch is appended atomically, so a replay finds all of its IDs already stored and adds no rows.
    """
    fact_table = warehouse.append_table(STAGING, "streamed_transactions")
    if not fact_table.exists():
        fact_table.append(as_opening_load(initial_df))

    def load_batch(batch_df: DataFrame, _: int) -> None:
        with cached(
            keep_earliest_load_per_key(batch_df, _KEY, ["delivered_on"])
        ) as candidates_df:
            load_incremental(candidates_df, fact_table, _KEY)

    query = start_stream(deliveries, load_batch, warehouse, "transaction_load", every)
    return StreamHandle(query, fact_table, deliveries.schema.toDDL())


def _status_per_load(transactions: DataFrame) -> DataFrame:
    """Return one status per transaction ID and load, taking the maximum if rows conflict."""
    return (
        transactions.filter(all_not_null(_KEY))
        .groupBy(_KEY, "delivered_on")
        .agg(F.max("transaction_status").alias("status"))
        .filter(all_not_null("status"))
    )


def start_status_changes(
    deliveries: DataFrame,
    initial_df: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamHandle:
    """Append an event to `marts.status_changes` whenever a delivery changes a known transaction's cleaned status."""
    events_table = warehouse.append_table(MARTS, "status_changes")
    state_table = warehouse.keyed_table(STAGING, "last_status", [_KEY])
    if not state_table.exists():
        state_table.upsert(_status_per_load(as_opening_load(initial_df)))

    def capture_changes(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = _status_per_load(batch_df)
        prev_status = lag("status").over(
            Window.partitionBy(_KEY).orderBy(asc_nulls_first("delivered_on"))
        )
        changes_df = (
            state_table.read_keys(batch_df)
            .unionByName(incoming_df)
            .select(
                _KEY,
                "delivered_on",
                prev_status.alias("previous_status"),
                col("status").alias("new_status"),
            )
            .filter("previous_status != new_status")
        )
        # Write the events first: a replay cannot derive them once the previous statuses are overwritten.
        events_table.append(changes_df, batch_id)
        state_table.upsert(first_per_group(incoming_df, [_KEY], [desc("delivered_on")]))

    statuses_df = deliveries.select(_KEY, "delivered_on", "transaction_status")
    return StreamHandle(
        start_stream(statuses_df, capture_changes, warehouse, "status_changes", every),
        events_table,
        STATUS_CHANGES_DDL,
    )
