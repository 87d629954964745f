"""End-to-end refresh tests covering publishing, quality checks, reruns and restarts."""

from datetime import date
from pathlib import Path

import pytest

from tallyhouse.cli import main
from tallyhouse.jobs.listing import discover_jobs
from tallyhouse.plans.models import GOLD_VIEWS
from tallyhouse.plans.refresh import MissingSheetsError, refresh
from tallyhouse.quality.checks import DataQualityError
from tallyhouse.schemas import PRODUCTS, SHEETS, TRANSACTIONS
from tallyhouse.sources.extracts import Extracts
from tallyhouse.storage.warehouse import AUDIT, GOLD
from tests.support.compare import sort_rows, rows_of
from tests.support.storage import get_file_mtimes
from tests.support.tables import HANDCRAFTED_ROWS, RUN_AT, make_sale, write_input_folder

FAILING_RULES = [
    ("sales_performance", "achievement_pct", "not_null", 1),
    ("salesperson_achievement", "avg_achievement_pct", "not_null", 1),
    ("stage_monthly_targets", "achievement_pct", "not_null", 1),
    ("stage_transactions", "product_id", "relationships", 1),
    ("stage_transactions", "transaction_status", "accepted_values", 1),
]


def failed_rules(results_df):
    return sort_rows(rows_of(results_df.filter("NOT passed").drop("passed")))


def test_failed_rule_raises_after_publishing_and_rerun_appends_no_facts(
    spark, hand_worked_dir, warehouse
):
    sheets = Extracts(spark, hand_worked_dir).sheets()
    with pytest.raises(DataQualityError, match="5 rules failed"):
        refresh(sheets, warehouse, RUN_AT)
    assert failed_rules(warehouse.read_table(AUDIT, "rule_results")) == FAILING_RULES
    gold_tables = spark.catalog.listTables(warehouse.namespace(GOLD))
    assert {table.name for table in gold_tables if table.tableType == "VIEW"} == set(
        GOLD_VIEWS
    )

    mtimes = {sheet: get_file_mtimes(warehouse.raw_table(sheet)) for sheet in SHEETS}
    latest_dim_mtime = max(
        max(files.values()) for sheet, files in mtimes.items() if not sheet.is_fact
    )
    assert latest_dim_mtime <= min(
        min(files.values()) for sheet, files in mtimes.items() if sheet.is_fact
    )

    results_df = refresh(sheets, warehouse.reopened(), report_only=True)
    assert (results_df.count(), failed_rules(results_df)) == (41, FAILING_RULES)
    assert all(
        get_file_mtimes(warehouse.raw_table(sheet)) == mtimes[sheet]
        for sheet in SHEETS
        if sheet.is_fact
    )
    log_df = (
        warehouse.append_table(AUDIT, "load_log")
        .read()
        .filter("table_name = 'fct_transactions'")
    )
    assert rows_of(
        log_df.orderBy("run_at").drop("run_at", "delivered_on", "table_name")
    ) == [(10, 0, 10), (10, 10, 0)]


def test_missing_sheet_fails_before_any_write(spark, hand_worked_dir, warehouse):
    sheets = Extracts(spark, hand_worked_dir).sheets()
    del sheets[PRODUCTS]
    with pytest.raises(MissingSheetsError, match="Products"):
        refresh(sheets, warehouse)
    assert not Path(warehouse.location.removeprefix("file:")).exists()


def test_cli_runs_daily_workflow_across_sessions(spark, warehouse, tmp_path, capsys):
    late_sale = make_sale(
        "t11", product_id="p3", quantity=999, delivered_on=date(2025, 1, 2)
    )
    input_dir = write_input_folder(
        tmp_path / "inputs", HANDCRAFTED_ROWS, {TRANSACTIONS: [late_sale]}
    )

    def run_cli(*args: str, session: str) -> int:
        """Run a CLI command. Each `session` has its own prefix, so it starts with no tables in the catalog."""
        return main(
            [
                *args,
                "--warehouse",
                warehouse.location,
                "--prefix",
                warehouse.prefix + session,
            ]
        )

    assert run_cli("refresh", input_dir, "--report-only", session="first") == 0
    assert (
        run_cli("refresh", input_dir, "--delivery", "2025-01-02", session="second") == 1
    )
    assert run_cli("build", "--output", str(tmp_path / "models"), session="third") == 0
    assert spark.read.parquet(str(tmp_path / "models")).count() == 14
    assert run_cli("check", "--staging-only", session="fourth") == 1

    capsys.readouterr()
    top_product_sql = f"SELECT product_id, total_revenue_ngn FROM {warehouse.prefix}fifthgold.top_products LIMIT 1"
    assert run_cli("query", top_product_sql, session="fifth") == 0
    assert "p3|99900.00" in capsys.readouterr().out.replace(" ", "")
    assert run_cli("withdraw", input_dir, "2025-01-02", session="fifth") == 0
    assert "removed|t11" in capsys.readouterr().out.replace(" ", "")


def test_every_job_is_documented():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in discover_jobs() if f"`{name}`" not in jobs_doc] == []


def test_cli_lists_and_runs_jobs(spark, hand_worked_dir, tmp_path, capsys):
    assert main(["jobs"]) == 0
    assert "top_products: Publish a view" in capsys.readouterr().out
    output_dir = str(tmp_path / "result")
    assert (
        main(
            [
                "run",
                "top_products",
                hand_worked_dir,
                "--set",
                "year=2023",
                "--output",
                output_dir,
            ]
        )
        == 0
    )
    assert rows_of(
        spark.read.parquet(output_dir), "product_id", "total_revenue_ngn"
    ) == [("p2", 100)]
