"""Simulate the append-only load for a series of deliveries without loading any data.

`initial_load` is the first load and `deliveries` holds all later ones, identified by `delivered_on`. The initial
load is the larger input, so it is filtered to the delivered keys first.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, count, expr, lit, row_number

from tallyhouse.functions.nulls import all_not_null
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import KeyProbe, join_null_safe, lookup
from tallyhouse.operators.loading import find_existing_keys, keep_earliest_load_per_key
from tallyhouse.schemas import Sheet
from tallyhouse.sources.extracts import as_opening_load
from tallyhouse.storage.scratch import materialize

_CORRECTABLE_COLUMNS = ("transaction_status", "quantity", "revenue_ngn")


def appended_rows(
    initial_load: DataFrame, deliveries: DataFrame, key: str
) -> DataFrame:
    """Return the delivered rows that would be appended because their key is not in any earlier load."""
    new_rows = join_null_safe(
        deliveries,
        find_existing_keys(deliveries, initial_load, key),
        [key],
        "left_anti",
    )
    return keep_earliest_load_per_key(new_rows, key, ["delivered_on"])


def _count_rows_per_load(
    initial_load: DataFrame, deliveries: DataFrame, key: str
) -> DataFrame:
    """Return row counts by `delivered_on`, with `is_new` marking keys first seen in that load."""
    existing_keys = as_opening_load(
        find_existing_keys(deliveries, initial_load, key)
    ).withColumn("rows", lit(0))
    key_counts = (
        deliveries.select(key, "delivered_on", lit(1).alias("rows"))
        .unionByName(existing_keys)
        .groupBy(key, "delivered_on")
        .agg(F.sum("rows").alias("rows"))
    )
    is_first = (
        row_number().over(
            Window.partitionBy(key).orderBy(asc_nulls_first("delivered_on"))
        )
        == 1
    )
    initial_count_df = as_opening_load(
        initial_load.agg(count("*").alias("rows"), lit(True).alias("is_new"))
    )
    return key_counts.select(
        "delivered_on", "rows", is_first.alias("is_new")
    ).unionByName(initial_count_df)


def audit_loads(feeds: Mapping[Sheet, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Return incoming, already stored, new and cumulative row counts for each non-empty load.

    `feeds` maps each fact sheet to its initial load and deliveries.
    """
    row_counts = union_all(
        _count_rows_per_load(*loads, sheet.key).withColumn(
            "table_name", lit(sheet.raw_table)
        )
        for sheet, loads in feeds.items()
    )
    cumulative_window = Window.partitionBy("table_name").orderBy(
        asc_nulls_first("delivered_on")
    )
    return (
        row_counts.groupBy("table_name", "delivered_on")
        .agg(
            F.sum("rows").alias("incoming_rows"),
            expr("sum(if(is_new, 0, rows))").alias("already_stored_rows"),
            expr("sum(if(is_new, rows, 0))").alias("new_rows"),
        )
        .filter("incoming_rows > 0")
        .withColumn("stored_rows_after", F.sum("new_rows").over(cumulative_window))
    )


def find_ignored_corrections(
    initial_load: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Return redelivered staged transactions whose status, quantity or revenue differs from the stored values."""
    key = "transaction_id"
    columns = [key, "delivered_on", *_CORRECTABLE_COLUMNS]
    delivered = deliveries.filter(all_not_null(key)).select(*columns)
    probe = KeyProbe(delivered, [key])
    initial_matches = probe.narrow(as_opening_load(initial_load).select(*columns))
    if not probe.exact:
        initial_matches = join_null_safe(
            initial_matches.distinct(), delivered.select(key).distinct(), [key], "inner"
        )
    versions = materialize(initial_matches.unionByName(delivered).distinct())
    stored = keep_earliest_load_per_key(versions, key, ["delivered_on"])
    stored_summary = stored.groupBy(key).agg(
        F.max("transaction_status").alias("stored_status"),
        F.max("revenue_ngn").alias("stored_revenue_ngn"),
    )
    # Rows from an ID's first load are the stored rows, so they match themselves and the anti join removes them.
    corrections = join_null_safe(
        delivered,
        stored.drop("delivered_on"),
        [key, *_CORRECTABLE_COLUMNS],
        "left_anti",
    )
    return lookup(corrections, stored_summary, [key])
