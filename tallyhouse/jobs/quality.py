"""Data quality jobs that validate, audit and profile the source sheets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs.inputs import load_cleaned, load_staged, load_staging_models
from tallyhouse.operators.cleaning import clean_transactions, standard_status
from tallyhouse.plans.models import derive_reports
from tallyhouse.quality import audits, checks, keys, profiling, warnings
from tallyhouse.quality.quarantine import quarantine
from tallyhouse.quality.rules import REPORT_RULES, STAGING_RULES, Rule
from tallyhouse.schemas import (
    ACCEPTED_STATUSES,
    CALENDAR,
    DISTRIBUTORS,
    PRODUCTS,
    SALESPERSONS,
    SHEETS,
    TRANSACTIONS,
)
from tallyhouse.sources.extracts import Extracts, as_opening_load
from tallyhouse.storage.warehouse import Warehouse, WarehouseLike


def staging_checks(
    spark: SparkSession, data_dir: str, rules: Sequence[Rule] = STAGING_RULES
) -> DataFrame:
    """Validate the staging models and return the failure count per rule, including rules that pass."""
    return checks.run_checks(load_staging_models(spark, data_dir), rules)


def report_checks(
    spark: SparkSession, data_dir: str, rules: Sequence[Rule] = REPORT_RULES
) -> DataFrame:
    """Validate the marts and gold reports and return the failure count per rule, including rules that pass."""
    return checks.run_checks(
        derive_reports(load_staging_models(spark, data_dir)), rules
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged rows that violate a not-null rule, with the offending column."""
    return checks.find_null_violations(
        load_staging_models(spark, data_dir), STAGING_RULES
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in each sheet and report whether their rows are identical or conflicting."""
    return checks.find_key_violations(
        {sheet.model: df for sheet, df in Extracts(spark, data_dir).sheets().items()}
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions and targets whose product or salesperson foreign key has no matching dimension row."""
    return checks.find_relationship_violations(
        load_staging_models(spark, data_dir), STAGING_RULES
    )


def check_accepted_values(
    spark: SparkSession, data_dir: str, accepted: Sequence[str] = ACCEPTED_STATUSES
) -> DataFrame:
    """Find statuses that are still invalid after cleaning, with counts of rows and distinct spellings."""
    transactions = Extracts(spark, data_dir).sheet(TRANSACTIONS)
    return checks.check_accepted_values(
        transactions, "transaction_status", accepted, standard_status
    )


def cleaning_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For the opening load and each delivery, the rows without a distributor and the unexpected statuses."""
    extracts = Extracts(spark, data_dir)
    loads = as_opening_load(extracts.sheet(TRANSACTIONS)).unionByName(
        extracts.deliveries(TRANSACTIONS)
    )
    return warnings.cleaning_warnings(clean_transactions(loads), by=["delivered_on"])


def quarantine_transactions(
    spark: SparkSession, data_dir: str, warehouse: WarehouseLike = None
) -> DataFrame:
    """Write valid and invalid transactions separately, and return the quarantined rows with failure reasons."""
    models = load_staged(spark, data_dir, TRANSACTIONS, PRODUCTS, SALESPERSONS)
    validated_columns = (
        "product_id",
        "salesperson_id",
        "transaction_status",
        "revenue_ngn",
    )
    quarantined = quarantine(*models, Warehouse.at(spark, warehouse))
    return quarantined.select(
        "transaction_id", "transaction_date", *validated_columns, "reasons"
    )


def _load_sheet_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        f"sheet_{sheet.name}": df
        for sheet, df in Extracts(spark, data_dir).sheets().items()
    }


def profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of each source sheet."""
    return profiling.profile_tables(_load_sheet_tables(spark, data_dir))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and cardinality of every column in every sheet, before cleaning."""
    return profiling.profile_columns(_load_sheet_tables(spark, data_dir))


def formula_error_audit(
    spark: SparkSession, data_dir: str, tolerance: float = 2.0
) -> DataFrame:
    """Find discount, revenue and profit values miscalculated by the sheet's formulas."""
    return audits.find_formula_errors(
        Extracts(spark, data_dir).sheet(TRANSACTIONS), tolerance
    )


def calendar_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find errors in the calendar sheet, with the transaction count for each affected date."""
    return audits.find_calendar_errors(
        *load_staged(spark, data_dir, CALENDAR, TRANSACTIONS)
    )


def double_entry_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate sales entered under different transaction IDs."""
    return audits.find_duplicate_sales(load_cleaned(spark, data_dir, TRANSACTIONS))


def price_outliers(
    spark: SparkSession, data_dir: str, factor: float = 2.0
) -> DataFrame:
    """Find likely data entry errors by comparing each transaction's unit price with the product's monthly median."""
    return audits.find_price_outliers(
        load_cleaned(spark, data_dir, TRANSACTIONS), factor
    )


def suggest_key_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unmatched foreign keys that differ from a known key only in case or padding, and report their impact."""
    return keys.key_repairs(
        *load_staged(
            spark, data_dir, TRANSACTIONS, PRODUCTS, DISTRIBUTORS, SALESPERSONS
        )
    )


def dimension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting attribute values for the same dimension key, which split that key across report rows."""
    dimensions = [sheet for sheet in SHEETS if not sheet.is_fact]
    return keys.find_attribute_conflicts(
        dict(zip(dimensions, load_staged(spark, data_dir, *dimensions)))
    )


def suggest_missing_distributor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely distributor for each transaction missing one, based on its salesperson's visits."""
    return audits.suggest_distributors(Extracts(spark, data_dir).sheet(TRANSACTIONS))
