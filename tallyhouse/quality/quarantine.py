"""Split transactions into those that pass every declared rule and those quarantined for review."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, isnull, lit, when

from tallyhouse.functions.nulls import all_not_null
from tallyhouse.operators.joins import lookup
from tallyhouse.quality.checks import find_duplicate_values
from tallyhouse.schemas import ACCEPTED_STATUSES
from tallyhouse.session import run_concurrently
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.warehouse import AUDIT, STAGING, Warehouse

log = logging.getLogger(__name__)


def _flag_members(rows: DataFrame, members: DataFrame, flag: str) -> DataFrame:
    return lookup(rows, members.withColumn(flag, lit(True)), members.columns)


def with_quarantine_reasons(
    transactions: DataFrame, products: DataFrame, salespersons: DataFrame
) -> DataFrame:
    """Add `reasons`: comma-separated codes of the rules a staged transaction violates, or an empty string."""
    reason_conditions = {
        "null_id": isnull("transaction_id"),
        "repeated_id": col("id_repeated"),
        "null_product": isnull("product_id"),
        "unknown_product": all_not_null("product_id") & isnull("product_listed"),
        "null_salesperson": isnull("salesperson_id"),
        "unknown_salesperson": all_not_null("salesperson_id")
        & isnull("salesperson_listed"),
        "bad_status": ~col("transaction_status").isin(*ACCEPTED_STATUSES),
        "null_revenue": isnull("revenue_ngn"),
    }
    reason_codes = concat_ws(
        ",", *(when(condition, code) for code, condition in reason_conditions.items())
    )
    duplicate_ids = find_duplicate_values(transactions, "transaction_id")
    return (
        transactions.transform(_flag_members, duplicate_ids, "id_repeated")
        .transform(
            _flag_members, products.select("product_id").distinct(), "product_listed"
        )
        .transform(
            _flag_members,
            salespersons.select("salesperson_id").distinct(),
            "salesperson_listed",
        )
        .select(*transactions.columns, reason_codes.alias("reasons"))
    )


def quarantine(
    transactions: DataFrame,
    products: DataFrame,
    salespersons: DataFrame,
    warehouse: Warehouse,
) -> DataFrame:
    """Write each staged transaction to the valid or quarantine table, and return the quarantined rows."""
    with_reasons = with_quarantine_reasons(transactions, products, salespersons)
    # Evaluate the rules once and materialize the result, partitioned by outcome.
    classified = materialize(
        with_reasons.withColumn("passes", col("reasons") == ""), partition_by=["passes"]
    )
    valid_table = warehouse.snapshot_table(STAGING, "valid_transactions")
    quarantine_table = warehouse.snapshot_table(AUDIT, "quarantined_transactions")
    valid_count, quarantined_count, total_count = run_concurrently(
        warehouse.spark,
        [
            lambda: valid_table.replace(
                classified.filter("passes").drop("reasons", "passes")
            ),
            lambda: quarantine_table.replace(
                classified.filter("NOT passes").drop("passes")
            ),
            transactions.count,
        ],
    )
    if valid_count + quarantined_count != total_count:
        raise RuntimeError(
            f"{valid_count} valid and {quarantined_count} quarantined rows do not add up to {total_count}"
        )
    log.info(
        "Of %d transactions, %d are valid and %d are quarantined",
        total_count,
        valid_count,
        quarantined_count,
    )
    return quarantine_table.read()
