"""Tests for the marts and gold reports against manually calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.jobs import reports
from tallyhouse.reports import gold
from tallyhouse.schemas import DISTRIBUTORS, PRODUCTS, TRANSACTIONS
from tests.support.compare import sort_rows, rows_of
from tests.support.tables import model, make_sale


def to_comparable_rows(df, *drop_columns):
    """Collect rows with decimals as floats and dates as YYYY-MM strings, so expected values are easy to write."""
    converters = {Decimal: float, date: lambda day: f"{day:%Y-%m}"}
    rows = rows_of(df.drop(*drop_columns))
    return [
        tuple(
            converters[type(value)](value) if type(value) in converters else value
            for value in row
        )
        for row in rows
    ]


def test_top_products(spark, hand_worked_dir):
    assert to_comparable_rows(
        reports.top_products(spark, hand_worked_dir), "product_name", "category"
    ) == [
        ("p1", 14500, 150, 4),
        ("p2", 202.38, 5, 2),
    ]
    assert rows_of(
        reports.top_products(spark, hand_worked_dir, year=2023, limit=1), "product_id"
    ) == [("p2",)]


def test_top_products_sorts_null_revenue_first_and_fans_out_on_duplicate_keys(spark):
    transactions_df = model(
        spark,
        TRANSACTIONS,
        [make_sale(), make_sale(None, product_id="p2", unit_price_ngn=None)],
    )
    products_df = model(
        spark, PRODUCTS, [{"product_id": key} for key in ("p1", "p1", "p2")]
    )
    assert to_comparable_rows(
        gold.top_products(transactions_df, products_df), "product_name", "category"
    ) == [
        ("p2", None, 1, 0),
        ("p1", 200, 2, 2),
    ]


def test_mom_growth_compares_to_previous_month_with_sales(spark, hand_worked_dir):
    assert to_comparable_rows(
        reports.region_mom_growth(spark, hand_worked_dir, limit=9)
    ) == [
        ("North", "2024-09", 3000, 1500, 100),
        ("North", "2024-07", 1500, 1000, 50),
    ]


def test_first_quarter_growth_uses_december_baseline_and_skips_zero_baseline(spark):
    quantities = {
        date(2023, 11, 5): 1,
        date(2023, 12, 5): 4,
        date(2024, 1, 5): 0,
        date(2024, 2, 5): 9,
    }
    rows = [
        make_sale(transaction_date=day, quantity=quantity)
        for day, quantity in quantities.items()
    ]
    distributors_df = model(spark, DISTRIBUTORS, [{"distributor_id": "d1"}])
    growth_df = gold.region_mom_growth(
        model(spark, TRANSACTIONS, rows), distributors_df, quarter=1, limit=9
    )
    assert to_comparable_rows(growth_df) == [(None, "2024-01", 0, 400, -100)]


def test_salesperson_achievement(spark, hand_worked_dir):
    assert to_comparable_rows(
        reports.salesperson_achievement(spark, hand_worked_dir),
        "salesperson_name",
        "team",
    ) == [
        ("s2", "South", 1, None, None, None, 300, 0),
        ("s1", "East", 3, 83.33, 50, 110, 5100, 7000),
    ]


def test_return_rate_is_exact_and_breaks_ties_by_lowest_id(spark):
    statuses = ["Returned"] * 23 + ["Pending"] * 137
    rows = [
        make_sale(distributor_id=key, transaction_status=status)
        for key in ("d2", "d1")
        for status in statuses
    ]
    rows.append(make_sale(distributor_id=None, transaction_status="Returned"))
    return_rate_df = gold.distributor_return_rate(
        model(spark, TRANSACTIONS, rows), model(spark, DISTRIBUTORS, [])
    )
    assert to_comparable_rows(return_rate_df) == [
        ("d1", None, None, None, 160, 23, 14.38)
    ]


def test_rolling_revenue_uses_row_based_window(spark, hand_worked_dir):
    assert to_comparable_rows(
        reports.rolling_category_revenue(spark, hand_worked_dir)
    ) == [
        ("Beverages", "2024-06", 1000, 1000, 1000),
        ("Beverages", "2024-07", 1500, 2500, 1250),
        ("Beverages", "2024-09", 3000, 5500, 1833.33),
        ("Beverages", "2024-10", 9000, 13500, 4500),
        ("Home Care", "2023-12", 100, 100, 100),
        ("Home Care", "2024-07", 200, 300, 150),
        ("Home Care", "2024-08", 2.38, 302.38, 100.79),
    ]
    two_period_df = reports.rolling_category_revenue(spark, hand_worked_dir, periods=2)
    assert rows_of(two_period_df, "rolling_2m_revenue_ngn")[:4] == [
        (1000,),
        (2500,),
        (4500,),
        (12000,),
    ]


def test_sales_performance(spark, hand_worked_dir):
    columns = (
        "verified_txn_revenue_ngn",
        "total_transactions",
        "gross_profit_ngn",
        "mom_revenue_change_ngn",
    )
    mart_df = reports.sales_performance(spark, hand_worked_dir)
    assert sort_rows(
        rows_of(mart_df, "salesperson_id", "region", "month", *columns)
    ) == [
        ("s1", "North", 6, 1000, 1, 400, None),
        ("s1", "North", 7, 1500, 1, 300, 1300),
        ("s1", "North", 8, 0, 0, 0, -200),
        ("s2", "South", 7, 200, 1, 80, None),
    ]


def test_product_summary(spark, hand_worked_dir):
    assert sorted(
        to_comparable_rows(
            reports.product_summary(spark, hand_worked_dir), "product_name", "category"
        )
    ) == [
        ("p1", 5, 14500, 5500, 150, 37.93),
        ("p2", 3, 302.38, 121.38, 7, 40.14),
        ("p3", 1, None, None, None, None),
        ("p9", 1, 70, 30, 1, 42.86),
    ]


def test_single_report_is_published_under_its_name(spark, hand_worked_dir, warehouse):
    reports.top_products(spark, hand_worked_dir, warehouse)
    reports.product_summary(spark, hand_worked_dir, warehouse)
    assert spark.table(f"{warehouse.prefix}gold_top_products").count() == 2
    assert spark.table(f"{warehouse.prefix}marts.product_summary").count() == 4


def test_wide_table_is_partitioned_by_month_and_overwritten_on_rerun(
    spark, messy_dir, hand_worked_dir, warehouse
):
    def get_month_partitions(df):
        return {
            path.split("transaction_month=")[1].split("/")[0]
            for path in df.inputFiles()
        }

    assert "__HIVE_DEFAULT_PARTITION__" in get_month_partitions(
        reports.transactions_wide(spark, messy_dir, warehouse)
    )
    overwritten_df = reports.transactions_wide(spark, hand_worked_dir, warehouse)
    assert overwritten_df.count() == 10
    assert len(get_month_partitions(overwritten_df)) == 7


def test_rejects_invalid_parameters():
    with pytest.raises(ValueError, match="quarter"):
        gold.region_mom_growth_sql(quarter=5)
    with pytest.raises(ValueError, match="period"):
        gold.rolling_category_revenue_sql(periods=0)
