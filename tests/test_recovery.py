"""Tests for warehouse recovery from bad deliveries, failed builds and withdrawals. The invalid rows are synthetic."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import input_file_name
from tallyhouse.operators.cleaning import MissingColumnsError
from tallyhouse.plans import models, withdrawal
from tallyhouse.plans.refresh import refresh_from_delivery
from tallyhouse.plans.runs import plan_runs
from tallyhouse.schemas import MONTHLY_TARGETS, SHEETS, TRANSACTIONS
from tallyhouse.sources.extracts import Extracts
from tallyhouse.storage.warehouse import STAGING, Warehouse
from tests.support.compare import assert_same_rows, sort_rows, rows_of
from tests.support.storage import INJECTED_FAILURE_MESSAGE
from tests.support.tables import (
    HANDCRAFTED_ROWS,
    make_arrow_table,
    generate_messy_tables,
    make_sale,
    write_input_folder,
)

JAN_2, JAN_3 = date(2025, 1, 2), date(2025, 1, 3)


def collect_model_summaries(warehouse: Warehouse) -> list[tuple]:
    return sort_rows(
        rows_of(models.describe_models(models.read_published_models(warehouse)))
    )


def test_detects_renamed_column_in_sheet_and_in_single_delivery_file(spark, tmp_path):
    invalid_renames = {"quantity": "qty"}
    pq.write_table(
        make_arrow_table(TRANSACTIONS, [make_sale()]).rename_columns(invalid_renames),
        tmp_path / "sheet_transactions.parquet",
    )
    landing_dir = tmp_path / "daily_transactions.parquet"
    landing_dir.mkdir()
    for day, renames in {
        JAN_2: {"quantity": "Quantity"},
        JAN_3: invalid_renames,
    }.items():
        table = make_arrow_table(
            TRANSACTIONS, [make_sale(delivered_on=day)], delivered=True
        ).drop_columns("revenue_ngn")
        pq.write_table(
            table.rename_columns(renames), landing_dir / f"day {day}.parquet"
        )

    extracts = Extracts(spark, str(tmp_path))
    assert rows_of(
        extracts.delivery(JAN_2, [TRANSACTIONS])[TRANSACTIONS],
        "quantity",
        "revenue_ngn",
    ) == [(1, None)]
    for read in (
        lambda: extracts.sheet(TRANSACTIONS),
        lambda: extracts.delivery(JAN_3, [TRANSACTIONS]),
    ):
        with pytest.raises(
            MissingColumnsError, match="Transactions lacks the columns quantity"
        ):
            read()


def test_initial_load_timestamp_precedes_daily_runs(spark, messy_dir, warehouse):
    timestamps = [
        run.run_at for run in plan_runs(Extracts(spark, messy_dir), warehouse)
    ]
    assert len(timestamps) == 4 and timestamps == sorted(set(timestamps))


def test_interrupted_withdrawal_fully_rolls_back_delivery_on_retry(
    spark, messy_dir, warehouse, tmp_path, monkeypatch
):
    sheets, deliveries = generate_messy_tables(seed=1)
    later_deliveries = {
        sheet: [row for row in rows if row["delivered_on"] > JAN_3]
        for sheet, rows in deliveries.items()
    }
    extracts = Extracts(spark, messy_dir)
    baseline = Warehouse.at(spark)
    for source, target in [
        (extracts, warehouse),
        (
            Extracts(spark, write_input_folder(tmp_path, sheets, later_deliveries)),
            baseline,
        ),
    ]:
        for run in plan_runs(source, target):
            run.load(target)
    changes = sort_rows(
        rows_of(withdrawal.withdraw_delivery(JAN_2, extracts, warehouse))
    )
    assert {(change, day) for _, change, _, day, _ in changes} == {
        ("removed", JAN_2),
        ("admitted", JAN_3),
    }

    def fail_append(*_, **__):
        raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    monkeypatch.setattr(warehouse.raw_table(MONTHLY_TARGETS), "append", fail_append)
    with pytest.raises(RuntimeError, match=INJECTED_FAILURE_MESSAGE):
        withdrawal.withdraw_delivery(JAN_3, extracts, warehouse)
    warehouse = warehouse.reopened()
    changed_tables = rows_of(
        withdrawal.withdraw_delivery(JAN_3, extracts, warehouse)
        .select("table_name")
        .distinct()
    )
    assert sort_rows(changed_tables) == [
        ("fct_monthly_targets",),
        ("fct_transactions",),
    ]

    for sheet in SHEETS:
        assert_same_rows(
            *(
                rows_of(wh.raw_table(sheet).read().drop("loaded_at"))
                for wh in (warehouse, baseline)
            )
        )
    assert warehouse.read_table(STAGING, "stage_transactions").count() == len(
        sheets[TRANSACTIONS]
    )
    assert [run.delivered_on for run in plan_runs(extracts, warehouse)] == [
        None,
        date(2025, 1, 5),
    ]


def test_withdrawal_does_not_restage_initial_load(spark, warehouse, tmp_path):
    delivery_rows = [
        make_sale("x", delivered_on=JAN_2),
        make_sale("x", quantity=2, delivered_on=JAN_3),
    ]
    extracts = Extracts(
        spark,
        write_input_folder(
            tmp_path / "inputs", HANDCRAFTED_ROWS, {TRANSACTIONS: delivery_rows}
        ),
    )
    for run in plan_runs(extracts, warehouse):
        run.load(warehouse)

    def collect_initial_rows(staged_df) -> list[tuple]:
        return rows_of(
            staged_df.filter("transaction_id != 'x'").withColumn(
                "file", input_file_name()
            )
        )

    rows_before = collect_initial_rows(
        models.build_models(warehouse)[TRANSACTIONS.model]
    )
    for day, quantities in {JAN_2: [(2,)], JAN_3: []}.items():
        withdrawal.withdraw_delivery(day, extracts, warehouse)
        catalog_df = spark.table(
            f"{warehouse.prefix}{STAGING}.{TRANSACTIONS.model}"
        ).drop("addition", "transaction_month")
        for staged_df in (
            catalog_df,
            warehouse.reopened().snapshot_table(STAGING, TRANSACTIONS.model).read(),
        ):
            assert_same_rows(collect_initial_rows(staged_df), rows_before)
            assert (
                rows_of(staged_df.filter("transaction_id = 'x'"), "quantity")
                == quantities
            )
