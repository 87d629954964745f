"""End-to-end refresh: load incoming data, rebuild the models, then run data quality checks.

Every step is idempotent, so an interrupted run can be retried with the same input.
Until then, every table and model keeps its last successfully written data.
"""

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from tallyhouse.functions.dates import resolve_run_timestamp
from tallyhouse.plans.models import Models, build_models, run_model_checks
from tallyhouse.plans.star_schema import load_sheets, load_workbooks, record_loads
from tallyhouse.quality.checks import raise_on_failed_checks
from tallyhouse.quality.rules import ALL_RULES, Rule
from tallyhouse.schemas import SHEETS, Sheet
from tallyhouse.storage.warehouse import AUDIT, Warehouse


class MissingSheetsError(ValueError):
    """Raised when a run is missing required sheets."""


def load_run(
    sheets: Mapping[Sheet, DataFrame],
    warehouse: Warehouse,
    run_at: datetime | None = None,
    *,
    delivered_on: date | None = None,
    date_format: str | None = None,
    report_only: bool = False,
) -> None:
    """Run the load phase: call `load_sheets` and record the row counts.

    The whole load is rejected if any row cannot be staged, because storing it would fail every subsequent build.
    """
    run_at = resolve_run_timestamp(run_at)
    options = {
        "delivered_on": delivered_on,
        "date_format": date_format,
        "report_only": report_only,
    }
    counts = load_sheets(sheets, warehouse, run_at, must_stage=True, **options)
    record_loads(counts, warehouse, run_at, delivered_on)


def check_models(
    models: Models,
    warehouse: Warehouse,
    rules: Sequence[Rule] = ALL_RULES,
    *,
    report_only: bool = False,
) -> DataFrame:
    """Evaluate the rules and write the results to `audit.rule_results`.

    Unless `report_only` is set, a failed rule then raises `DataQualityError`. The models stay published either way.
    """
    results_df = warehouse.publish(
        run_model_checks(models, rules), AUDIT, "rule_results"
    )
    if not report_only:
        raise_on_failed_checks(results_df)
    return results_df


def refresh(
    sheets: Mapping[Sheet, DataFrame],
    warehouse: Warehouse,
    run_at: datetime | None = None,
    *,
    date_format: str | None = None,
    report_only: bool = False,
) -> DataFrame:
    """Refresh from a full set of sheets and return the check results. Nothing is written if a sheet is missing."""
    if missing_sheets := [sheet.tab for sheet in SHEETS if sheet not in sheets]:
        raise MissingSheetsError(
            f"These sheets are absent: {', '.join(missing_sheets)}"
        )
    run_at = resolve_run_timestamp(run_at)
    load_run(
        sheets, warehouse, run_at, date_format=date_format, report_only=report_only
    )
    return check_models(
        build_models(warehouse, run_at), warehouse, report_only=report_only
    )


def refresh_from_delivery(
    sheets: Mapping[Sheet, DataFrame],
    warehouse: Warehouse,
    run_at: datetime | None = None,
    *,
    delivered_on: date | None = None,
    date_format: str | None = None,
    report_only: bool = False,
) -> DataFrame:
    """Refresh incrementally from one delivery's sheets and return the check results.

    Other raw tables are left unchanged, and only new facts are staged.
    """
    run_at = resolve_run_timestamp(run_at)
    load_run(
        sheets,
        warehouse,
        run_at,
        delivered_on=delivered_on,
        date_format=date_format,
        report_only=report_only,
    )
    return check_models(
        build_models(warehouse, run_at, incremental=True),
        warehouse,
        report_only=report_only,
    )


def refresh_from_workbooks(
    files: DataFrame,
    warehouse: Warehouse,
    run_at: datetime | None = None,
    *,
    report_only: bool = False,
) -> DataFrame:
    """Refresh from workbook files and return the check results."""
    run_at = resolve_run_timestamp(run_at)
    load_workbooks(files, warehouse, run_at, must_stage=True)
    return check_models(
        build_models(warehouse, run_at), warehouse, report_only=report_only
    )
