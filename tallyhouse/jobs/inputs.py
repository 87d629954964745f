"""Helpers that load sheets from an input directory and clean or stage them on the fly."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import resolve_run_timestamp
from tallyhouse.operators.cleaning import clean, clean_transactions
from tallyhouse.operators.staging import stage, stage_transactions
from tallyhouse.schemas import SHEETS, Sheet
from tallyhouse.sources.extracts import Extracts


def load_cleaned(
    spark: SparkSession, data_dir: str, sheet: Sheet, run_at: datetime | None = None
) -> DataFrame:
    """Load one sheet and clean it to match the raw layer."""
    return clean(Extracts(spark, data_dir).sheet(sheet), sheet, run_at)


def load_staged(
    spark: SparkSession, data_dir: str, *sheets: Sheet, run_at: datetime | None = None
) -> list[DataFrame]:
    """Return the staging models for `sheets` in the given order. Unused columns are pruned from the scan."""
    run_at, tables = resolve_run_timestamp(run_at), Extracts(spark, data_dir).sheets(
        sheets
    )
    return [stage(clean(tables[sheet], sheet, run_at), sheet) for sheet in sheets]


def load_staging_models(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Return all six staging models, keyed by model name."""
    return {
        sheet.model: df
        for sheet, df in zip(SHEETS, load_staged(spark, data_dir, *SHEETS))
    }


def stage_deliveries(transactions: DataFrame) -> DataFrame:
    """Clean and stage a batch or stream of delivered transactions, preserving `delivered_on`."""
    return stage_transactions(clean_transactions(transactions), keep=["delivered_on"])
