"""Tests for incrementally maintained tables: current transactions, SCD2 distributor history and restated months."""

from datetime import date

import pytest
from tallyhouse.plans.current_state import (
    current_transactions_table,
    merge_transactions,
)
from tallyhouse.plans.history import apply_scd2_snapshot
from tallyhouse.plans.restatement import restate_months, initialize_summary
from tallyhouse.schemas import DISTRIBUTORS, TRANSACTIONS
from tallyhouse.storage.warehouse import AUDIT, MARTS
from tests.support.compare import sort_rows, rows_of
from tests.support.storage import (
    INJECTED_FAILURE_MESSAGE,
    inject_task_failure,
    get_file_mtimes,
)
from tests.support.tables import model, make_sale

JAN_2, JAN_3, JAN_4 = (date(2025, 1, day) for day in (2, 3, 4))


def test_failed_merge_leaves_table_readable_and_retry_is_idempotent(spark, warehouse):
    def read_current_state():
        df = current_transactions_table(warehouse).read()
        return sort_rows(
            rows_of(
                df,
                "transaction_id",
                "transaction_status",
                "delivered_on",
                "times_delivered",
            )
        )

    initial_df = model(
        spark,
        TRANSACTIONS,
        [make_sale("a", transaction_status="Pending"), make_sale("b")],
    )
    merge_transactions(initial_df, None, warehouse)
    returned_sale = make_sale("a", transaction_status="returned", payment_method="Cash")
    batch_df = model(
        spark, TRANSACTIONS, [returned_sale, make_sale("c"), make_sale(None)]
    ).repartition(2)
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        merge_transactions(
            inject_task_failure(batch_df, "payment_method"), JAN_2, warehouse
        )
    assert read_current_state() == [
        ("a", "Pending", None, 1),
        ("b", "Completed", None, 1),
    ]

    for _ in range(2):
        merge_transactions(batch_df, JAN_2, warehouse)
        assert read_current_state() == [
            ("a", "Returned", JAN_2, 2),
            ("b", "Completed", None, 1),
            ("c", "Completed", JAN_2, 1),
        ]
        assert rows_of(
            warehouse.append_table(AUDIT, "rejected_transactions").read(),
            "delivered_on",
        ) == [(JAN_2,)]


def test_scd2_tracks_updates_deletes_and_reinserts(spark, warehouse):
    history_table = warehouse.snapshot_table(MARTS, "history")
    snapshots = {
        None: {"moves": "North", "pauses": "South", "stays": None},
        JAN_2: {"moves": "East", "stays": None},
        JAN_3: {},
        JAN_4: {"moves": " East ", "pauses": "South", "stays": None},
    }
    for snapshot_date, regions in snapshots.items():
        rows = [
            {"distributor_id": key, "region": region} for key, region in regions.items()
        ]
        apply_scd2_snapshot(
            history_table, model(spark, DISTRIBUTORS, rows), snapshot_date
        )
    assert sort_rows(
        rows_of(history_table.read().drop("outlet_type", "is_active"))
    ) == [
        ("moves", 1, "North", None, JAN_2, False),
        ("moves", 2, "East", JAN_2, None, True),
        ("pauses", 1, "South", None, JAN_2, False),
        ("pauses", 2, "South", JAN_4, None, True),
        ("stays", 1, None, None, None, True),
    ]


def test_restatement_rewrites_only_months_with_late_arriving_sales(spark, warehouse):
    june, july, august = (date(2024, month, 1) for month in (6, 7, 8))
    summary_table = warehouse.table(MARTS, "summary")
    initial_df = model(
        spark,
        TRANSACTIONS,
        [make_sale(transaction_date=june), make_sale(), make_sale(product_id="p2")],
    )
    initialize_summary(summary_table, initial_df)
    june_mtimes = {
        name: mtime
        for name, mtime in get_file_mtimes(summary_table).items()
        if str(june) in name
    }

    late_return = make_sale(transaction_date=june, transaction_status="Returned")
    late_df = model(
        spark,
        TRANSACTIONS,
        [make_sale(quantity=2), make_sale(transaction_date=august), late_return],
    )
    assert restate_months(summary_table, initial_df, late_df) == [july, august]
    restated = rows_of(
        summary_table.read(),
        "month_start",
        "product_id",
        "revenue_before_ngn",
        "revenue_after_ngn",
    )
    assert sort_rows(restated) == [
        (june, "p1", 100, 100),
        (july, "p1", 100, 300),
        (july, "p2", 100, 100),
        (august, "p1", 0, 100),
    ]
    restated_mtimes = get_file_mtimes(summary_table)
    assert june_mtimes and june_mtimes.items() <= restated_mtimes.items()
    assert restate_months(summary_table, initial_df, late_df) == []
    assert get_file_mtimes(summary_table) == restated_mtimes


def test_restatement_fully_rebuilds_month_missing_from_summary(spark, warehouse):
    summary_table = warehouse.table(MARTS, "summary")
    initial_df = model(
        spark, TRANSACTIONS, [make_sale(transaction_date=date(2024, 6, 1)), make_sale()]
    )
    initialize_summary(
        summary_table, initial_df.filter("transaction_date < '2024-07-01'")
    )
    restate_months(
        summary_table, initial_df, model(spark, TRANSACTIONS, [make_sale(quantity=2)])
    )
    assert sort_rows(
        rows_of(summary_table.read(), "revenue_before_ngn", "revenue_after_ngn")
    ) == [(100, 100), (100, 300)]
