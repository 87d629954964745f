"""Analytics tests on small, hand-computed datasets with non-default parameters."""

from datetime import date, timedelta

import pytest

from tallyhouse.analytics import baskets, distributors, revenue, salesforce
from tallyhouse.schemas import DISTRIBUTORS, MONTHLY_TARGETS, PRODUCTS, TRANSACTIONS
from tests.support.compare import sort_rows, rows_of
from tests.support.tables import model, make_sale

JULY = date(2024, 7, 1)


@pytest.fixture
def transactions(spark):
    return lambda rows: model(spark, TRANSACTIONS, rows)


def test_revenue_bridge_separates_volume_price_discount_and_assortment_effects(
    spark, transactions
):
    rows = [
        make_sale(quantity=10),
        make_sale(product_id="dropped"),
        make_sale(
            transaction_date=date(2025, 3, 1),
            quantity=15,
            unit_price_ngn=120.0,
            discount_pct=10.0,
        ),
    ]
    bridge_df = revenue.build_revenue_bridge(
        transactions(rows), model(spark, PRODUCTS, []), year=2025
    )
    assert rows_of(bridge_df) == [(None, 1100, 500, 300, -180, -100, 1620)]


def test_rolling_window_includes_start_date_and_excludes_earlier_dates(transactions):
    rows = [
        make_sale(transaction_status="Returned"),
        *(make_sale(transaction_date=JULY + timedelta(offset)) for offset in (6, 7)),
    ]
    rolling_df = distributors.compute_rolling_return_rate(
        transactions(rows), days=7
    ).orderBy("transaction_date")
    assert rows_of(
        rolling_df, "transactions_7d", "return_rate_7d_pct", "days_since_previous"
    ) == [
        (1, 100, None),
        (2, 50, 6),
        (2, 0, 1),
    ]


def test_smoothing_includes_empty_months_and_stops_at_end_month(transactions):
    rows = [make_sale(), make_sale(transaction_date=date(2024, 9, 1), quantity=50)]
    assert rows_of(distributors.smooth_monthly_revenue(transactions(rows), JULY)) == [
        ("d1", 1, 100, 0)
    ]
    assert rows_of(
        distributors.smooth_monthly_revenue(transactions(rows), date(2024, 8, 1))
    ) == [("d1", 2, 50, -10)]


def test_lapse_threshold_uses_per_distributor_order_interval(spark, transactions):
    rows = [
        make_sale(distributor_id=name, transaction_date=JULY - timedelta(gap_days * i))
        for name, gap_days, order_count in (
            ("weekly", 7, 5),
            ("monthly", 30, 5),
            ("new", 7, 4),
        )
        for i in range(order_count)
    ]
    distributors_df = model(
        spark, DISTRIBUTORS, [{"distributor_id": "weekly", "is_active": True}]
    )
    lapsed_df = distributors.find_lapsed_distributors(
        transactions(rows), distributors_df, as_of=JULY + timedelta(60)
    )
    assert rows_of(lapsed_df) == [("weekly", JULY, 5, 7, 60, 500, True)]


def test_miss_streak_spans_year_boundary_and_ends_at_revised_or_missing_month(spark):
    months = [
        ("a", 2023, 12, 90),
        ("a", 2024, 1, 80),
        ("a", 2024, 2, 0),
        ("b", 2024, 2, 100),
        ("a", 2024, 3, 0),
    ]
    months.append(("a", 2024, 5, 0))
    base_row = {"salesperson_id": "s1", "target_revenue_ngn": 100}
    rows = [
        base_row
        | dict(zip(("record_id", "year", "month", "actual_revenue_ngn"), month))
        for month in months
    ]
    streaks_df = salesforce.find_target_miss_streaks(
        model(spark, MONTHLY_TARGETS, rows), min_months=2
    )
    assert rows_of(streaks_df) == [("s1", date(2023, 12, 1), date(2024, 1, 1), 2, 30)]


def test_territories_do_not_link_salesperson_and_distributor_with_same_id(transactions):
    edges = [("a", "x"), ("b", "x"), ("b", "y"), ("c", "y"), ("x", "a"), ("z", None)]
    rows = [
        make_sale(salesperson_id=salesperson, distributor_id=distributor)
        for salesperson, distributor in edges
    ]
    assert sort_rows(
        rows_of(salesforce.find_sales_territories(transactions(rows)))
    ) == [
        ("a", "a", 3, 2),
        ("b", "a", 3, 2),
        ("c", "a", 3, 2),
        ("x", "x", 1, 1),
    ]


def test_itemset_at_exactly_min_support_is_frequent(transactions):
    rows = [make_sale(distributor_id=f"d{i}") for i in range(100)]
    rows += [make_sale(distributor_id=f"d{i}", product_id="p2") for i in range(7)]
    rows += [make_sale(distributor_id=f"d{i}", product_id="p3") for i in range(6)]
    assert rows_of(
        baskets.find_frequent_itemsets(transactions(rows), min_share=0.07)
    ) == [("p1,p2", 2, 7, 0.07)]
