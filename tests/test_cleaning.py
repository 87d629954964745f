"""Tests for cleaning and staging individual sheets."""

from datetime import date

import pytest
from pyspark.errors import PySparkException

from tallyhouse.jobs import staging as staging_jobs
from tallyhouse.operators.cleaning import (
    clean,
    clean_products,
    clean_transactions,
    normalize_columns,
)
from tallyhouse.operators.frames import create_literal_df
from tallyhouse.schemas import MONTHLY_TARGETS, SHEETS, TRANSACTIONS
from tallyhouse.sources.extracts import Extracts
from tallyhouse.storage.warehouse import AUDIT
from tests.support.compare import assert_same_rows, rows_of
from tests.support.tables import (
    HANDCRAFTED_ROWS,
    NAN,
    RUN_AT,
    make_sheet_df,
    model,
    make_sale,
    write_input_folder,
)


def test_recomputes_amounts_and_sets_flags(spark):
    raw_df = make_sheet_df(
        spark,
        TRANSACTIONS,
        [row | {"revenue_ngn": -1.0} for row in HANDCRAFTED_ROWS[TRANSACTIONS]],
    )
    cleaned = {row.transaction_id: row for row in clean_transactions(raw_df).collect()}
    amounts = {
        key: (row.discount_amount_ngn, row.revenue_ngn, row.gross_profit_ngn)
        for key, row in cleaned.items()
    }
    assert amounts["t02"] == (500, 1500, 300)
    assert amounts["t07"] == (0.12, 2.38, 1.38)
    assert [cleaned[key].transaction_status for key in ("t02", "t07", "t08")] == [
        "Completed",
        None,
        "Cancelled",
    ]
    assert {key for key, row in cleaned.items() if row.is_returned is not False} == {
        "t05",
        "t09",
    }
    assert {key for key, row in cleaned.items() if row.has_missing_distributor} == {
        "t06"
    }
    assert {row.notes for row in cleaned.values()} == {""}


@pytest.mark.parametrize("sheet", SHEETS, ids=lambda sheet: sheet.name)
def test_cleaning_preserves_row_count_and_is_idempotent(spark, messy_dir, sheet):
    raw_df = Extracts(spark, messy_dir).sheet(sheet)
    cleaned_df = clean(raw_df, sheet, RUN_AT)
    assert cleaned_df.count() == raw_df.count()
    assert_same_rows(rows_of(clean(cleaned_df, sheet, RUN_AT)), rows_of(cleaned_df))


def test_normalizes_raw_headers_and_coerces_types(spark):
    raw_df = create_literal_df(
        spark,
        [
            (7, "1.5", 2.5, "Yes", "a"),
            (8, "NaN", 3.5, " n", "b"),
            (9, None, NAN, None, "c"),
        ],
        "`Product ID` int, ` Unit Price (NGN) ` string, `Pack Size` double, `Is Active` string, Remark string",
    ).selectExpr(
        "*",
        "'Soap' AS `Product Name`",
        "'Home Care' AS CATEGORY",
        "1 AS `Unit Cost (NGN)`",
    )
    cleaned_df = clean_products(raw_df)
    assert rows_of(
        cleaned_df, "product_id", "unit_price_ngn", "pack_size", "is_active", "remark"
    ) == [
        ("7", 1.5, 2, True, "a"),
        ("8", None, 4, False, "b"),
        ("9", None, None, None, "c"),
    ]


@pytest.mark.parametrize(
    "schema", ["`Unit Price` int, unit_price int", "`%` int, price int"]
)
def test_rejects_empty_or_duplicate_normalized_headers(spark, schema):
    with pytest.raises(ValueError, match="empty or equal"):
        normalize_columns(create_literal_df(spark, [], schema))


def test_achievement_pct_is_null_unless_target_is_positive(spark):
    rows = [
        {
            "target_revenue_ngn": target,
            "actual_revenue_ngn": 50.0,
            "achievement_pct": 100.0,
            "year": 2024,
            "month": 2,
        }
        for target in (200.0, 0.0, -5.0, NAN, None)
    ]
    staged_rows = rows_of(
        model(spark, MONTHLY_TARGETS, rows), "achievement_pct", "month_start_date"
    )
    assert staged_rows == [(25, date(2024, 2, 1))] + [(None, date(2024, 2, 1))] * 4


def test_staging_fails_on_out_of_range_values(spark, configure):
    configure("spark.sql.ansi.enabled", False)
    with pytest.raises(PySparkException, match="impossible month 2024-13"):
        model(spark, MONTHLY_TARGETS, [{"year": 2024, "month": 13}]).collect()
    with pytest.raises(PySparkException, match="discount_pct does not fit"):
        model(spark, TRANSACTIONS, [make_sale(discount_pct=1000.0)]).collect()


def test_loaded_at_is_constant_within_a_run(spark, sample_dir):
    (row,) = (
        staging_jobs.stage_transactions(spark, sample_dir)
        .select("loaded_at")
        .distinct()
        .collect()
    )
    assert row.loaded_at is not None
    loaded_at_df = (
        staging_jobs.stage_products(spark, sample_dir, run_at=RUN_AT)
        .select("loaded_at")
        .distinct()
    )
    assert loaded_at_df.toArrow()["loaded_at"].to_pylist() == [RUN_AT]


def test_cleaning_writes_all_warnings_to_audit_table_without_failing(
    spark, warehouse, tmp_path, caplog
):
    statuses = [None, *(f"Odd {i}" for i in range(49))]
    rows = [
        make_sale(distributor_id=None),
        *(make_sale(transaction_status=status) for status in statuses),
    ]
    input_dir = write_input_folder(tmp_path / "inputs", {TRANSACTIONS: rows})
    assert (
        staging_jobs.clean_transactions(spark, input_dir, warehouse=warehouse).count()
        == 51
    )
    assert (
        "1 transactions have no distributor" in caplog.text
        and "50 unexpected statuses" in caplog.text
    )
    expected = [
        ("missing_distributor", None, 1),
        *(("unexpected_status", status, 1) for status in statuses),
    ]
    assert_same_rows(
        rows_of(warehouse.read_table(AUDIT, "cleaning_warnings").drop("run_at")),
        expected,
    )


def test_date_parsing_depends_only_on_configured_format(spark, configure):
    # This time zone skipped 30 December 2011.
    configure("spark.sql.session.timeZone", "Pacific/Apia")
    date_strings = ["05/03/2024", " 30/12/2011 ", "30/02/2024", "2024-03-05", None]
    raw_df = make_sheet_df(
        spark,
        TRANSACTIONS,
        [make_sale(notes=date_string) for date_string in date_strings],
    )
    raw_df = raw_df.withColumn("transaction_date", raw_df.notes)

    def collect_cleaned_dates(date_format: str, **options) -> list:
        cleaned_df = clean(raw_df, TRANSACTIONS, date_format=date_format, **options)
        return [row.transaction_date for row in cleaned_df.collect()]

    assert collect_cleaned_dates("dd/MM/yyyy", strict_dates=False) == [
        date(2024, 3, 5),
        date(2011, 12, 30),
        None,
        None,
        None,
    ]
    assert collect_cleaned_dates("MM/dd/yyyy", strict_dates=False) == [
        date(2024, 5, 3),
        None,
        None,
        None,
        None,
    ]
    with pytest.raises(PySparkException, match="transaction_date is no date"):
        collect_cleaned_dates("dd/MM/yyyy")
