"""Roll back an incorrect delivery from the raw layer, as if it had never been loaded.

The facts it added are deleted. Later rows with the same keys were skipped as duplicates, so each key is backfilled
from the earliest subsequent delivery containing it. Only the withdrawn load and later loads are rewritten.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.operators.cleaning import clean
from tallyhouse.operators.frames import create_literal_df, union_all
from tallyhouse.operators.joins import join_null_safe
from tallyhouse.operators.loading import keep_earliest_load_per_key
from tallyhouse.operators.staging import stage
from tallyhouse.plans.models import build_models
from tallyhouse.schemas import DISTRIBUTORS, MONTHLY_TARGETS, TRANSACTIONS, Sheet
from tallyhouse.sources.extracts import (
    Extracts,
    as_opening_load,
    delivery_days,
    get_load_id,
)
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.tables import AppendTable
from tallyhouse.storage.warehouse import AUDIT, Warehouse

CHANGES_DDL = "table_name string, change string, row_key string, delivered_on date, amount_ngn decimal(18,2)"
_AMOUNT_COLUMNS = {TRANSACTIONS: "revenue_ngn", MONTHLY_TARGETS: "actual_revenue_ngn"}


def _withdrawals_table(warehouse: Warehouse) -> AppendTable:
    """Return the audit table that stores each withdrawal's changes under the withdrawn delivery's load ID."""
    return warehouse.append_table(AUDIT, "withdrawals")


def exclude_withdrawn_days(days: list[date], warehouse: Warehouse) -> list[date]:
    """Return the days whose deliveries have not been withdrawn."""
    withdrawn_load_ids = set(_withdrawals_table(warehouse).loads())
    return [day for day in days if get_load_id(day) not in withdrawn_load_ids]


def _find_replacement_rows(
    removed_df: DataFrame, later_df: DataFrame, sheet: Sheet, run_at: datetime | None
) -> DataFrame:
    """Return the cleaned rows that would have been loaded instead of the removed ones. Raises if staging fails."""
    redelivered_df = join_null_safe(
        later_df, removed_df.select(sheet.key).distinct(), [sheet.key], "left_semi"
    )
    replacement_df = materialize(
        clean(
            keep_earliest_load_per_key(redelivered_df, sheet.key, ["delivered_on"]),
            sheet,
            run_at,
        )
    )
    stage(replacement_df, sheet).write.format("noop").mode("append").save()
    return replacement_df


def _build_change_records(df: DataFrame, sheet: Sheet, change_type: str) -> DataFrame:
    return df.select(
        lit(sheet.raw_table).alias("table_name"),
        lit(change_type).alias("change"),
        col(sheet.key).alias("row_key"),
        "delivered_on",
        col(_AMOUNT_COLUMNS[sheet]).try_cast("decimal(18,2)").alias("amount_ngn"),
    )


def _correct_facts(table: AppendTable, day: date, replacement_df: DataFrame) -> None:
    is_withdrawn = col("delivered_on").eqNullSafe(day)
    table.register()
    (first_load_id,) = (
        table.spark.table(table.name).filter(is_withdrawn).agg(F.min("load")).first()
    )
    if first_load_id is not None:
        retained_df = table.read(
            [load_id for load_id in table.loads() if load_id >= first_load_id]
        ).filter(~is_withdrawn)
        table.append(retained_df.unionByName(replacement_df), superseding=first_load_id)


def _correct_distributors(
    extracts: Extracts,
    warehouse: Warehouse,
    day: date,
    remaining_days: list[date],
    run_at: datetime | None,
) -> None:
    table = warehouse.raw_table(DISTRIBUTORS)
    delivered_on = col("delivered_on")
    if not table.read().filter(delivered_on == day).isEmpty():
        snapshots_df = extracts.deliveries(DISTRIBUTORS).filter(
            delivered_on.isin(remaining_days)
        )
        days = delivery_days(snapshots_df)
        latest_df = (
            snapshots_df.filter(delivered_on == days[-1])
            if days
            else as_opening_load(extracts.sheet(DISTRIBUTORS))
        )
        table.replace(clean(latest_df, DISTRIBUTORS, run_at))


def withdraw_delivery(
    day: date, extracts: Extracts, warehouse: Warehouse, run_at: datetime | None = None
) -> DataFrame:
    """Roll back a day's delivery, republish the models, and return change records for removed and replacement facts.

    Only deliveries in the load log are considered. Changes are written to `audit.withdrawals` before any table is
    corrected, and each table is updated atomically, so an interrupted withdrawal can be completed by rerunning it.
    Withdrawing a day that was never loaded is a no-op.
    """
    loaded_days = delivery_days(
        warehouse.read_table(AUDIT, "load_log").filter("delivered_on IS NOT NULL")
    )
    if day not in loaded_days:
        return create_literal_df(warehouse.spark, [], CHANGES_DDL)
    remaining_days = [
        other_day
        for other_day in exclude_withdrawn_days(loaded_days, warehouse)
        if other_day != day
    ]
    is_later = col("delivered_on").isin(
        [other_day for other_day in remaining_days if other_day > day]
    )

    replacements, changes = {}, []
    for sheet in _AMOUNT_COLUMNS:
        removed_df = (
            warehouse.raw_table(sheet).read().filter(col("delivered_on") == day)
        )
        replacements[sheet] = _find_replacement_rows(
            removed_df, extracts.deliveries(sheet).filter(is_later), sheet, run_at
        )
        changes += [
            _build_change_records(removed_df, sheet, "removed"),
            _build_change_records(replacements[sheet], sheet, "admitted"),
        ]
    audit_table = _withdrawals_table(warehouse)
    audit_table.append(union_all(changes), get_load_id(day))

    _correct_distributors(extracts, warehouse, day, remaining_days, run_at)
    for sheet, replacement_df in replacements.items():
        _correct_facts(warehouse.raw_table(sheet), day, replacement_df)
    build_models(warehouse, run_at, incremental=True)
    return audit_table.read([get_load_id(day)])
