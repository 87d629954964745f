"""Maintain a current-state transactions table, in which later deliveries overwrite earlier ones."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    isnull,
    lit,
    xxhash64,
    zeroifnull,
)

from tallyhouse.functions.nulls import all_not_null
from tallyhouse.operators.ordering import first_per_group
from tallyhouse.sources.extracts import get_load_id
from tallyhouse.storage.tables import KeyedTable
from tallyhouse.storage.warehouse import AUDIT, STAGING, Warehouse

_KEY = "transaction_id"
# Deduplication within a load keeps the row that sorts highest by these columns.
_PRECEDENCE = ("transaction_status", "revenue_ngn", "quantity", "transaction_date")


def current_transactions_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table that `merge_transactions` maintains."""
    return warehouse.keyed_table(STAGING, "current_transactions", [_KEY])


def merge_transactions(
    batch_df: DataFrame, delivered_on: date | None, warehouse: Warehouse
) -> None:
    """Upsert a batch of staged transactions. `delivered_on` is None for the initial load.

    `times_delivered` counts the loads that contained an ID. Only a later load overwrites a row, so the
    merge is idempotent. Rows with a null ID go to `audit.rejected_transactions`.
    """
    batch_df = batch_df.withColumn("delivered_on", lit(delivered_on).cast("date"))
    rejected_table = warehouse.append_table(AUDIT, "rejected_transactions")
    rejected_table.append(batch_df.filter(isnull(_KEY)), get_load_id(delivered_on))

    # The hash breaks any remaining ties deterministically across retries.
    order_by = [
        *(desc_nulls_last(column) for column in _PRECEDENCE),
        xxhash64(*batch_df.drop("loaded_at").columns),
    ]
    deduplicated_df = first_per_group(
        batch_df.filter(all_not_null(_KEY)), [_KEY], order_by
    )
    table = current_transactions_table(warehouse)
    if not table.exists():
        table.upsert(deduplicated_df.withColumn("times_delivered", lit(1)))
        return

    existing_df = table.read_keys(batch_df).select(
        _KEY, col("delivered_on").alias("stored_on"), "times_delivered"
    )
    is_later = all_not_null("delivered_on") & (
        isnull("stored_on") | (col("delivered_on") > col("stored_on"))
    )
    table.upsert(
        deduplicated_df.join(existing_df, _KEY, "left")
        .filter(isnull("times_delivered") | is_later)
        .select(
            *deduplicated_df.columns,
            (zeroifnull("times_delivered") + 1).alias("times_delivered")
        )
    )
