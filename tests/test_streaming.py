"""Streams give the batch result however they are cut, stopped and replayed."""

import os
import random
from datetime import date
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.jobs import streams
from tallyhouse.operators.cleaning import clean_transactions
from tallyhouse.operators.staging import stage_transactions
from tallyhouse.schemas import MONTHLY_TARGETS, PRODUCTS, TRANSACTIONS
from tallyhouse.storage.files import Location
from tallyhouse.storage.warehouse import AUDIT, STAGING
from tallyhouse.streaming.monitors import start_target_attainment
from tallyhouse.streaming.runner import read_parquet_stream
from tests.support.compare import (
    assert_matches,
    assert_same_rows,
    run_reference_sql,
    sort_rows,
    rows_of,
)
from tests.support.storage import INJECTED_FAILURE_MESSAGE
from tests.support.tables import (
    make_arrow_table,
    make_files_table,
    generate_messy_tables,
    model,
    make_sale,
)
from tests.support.workbooks import make_branch_workbook, make_file_record


def prepare_streaming_input(table: str, messy_dir: str, folder: Path) -> Path:
    """Make `folder` an input folder like `messy_dir`, except that one table is a folder still waiting for files."""
    inbox = folder / f"{table}.parquet"
    inbox.mkdir(parents=True)
    for other in Path(messy_dir).glob("*.parquet"):
        if other.name != inbox.name:
            os.link(other, folder / other.name)
    return inbox


def fail_after_write(monkeypatch, writes: int) -> None:
    """Fail once, right after the given number of further writes is complete, so the batch has to be replayed."""
    touch, completed = Location.touch, count(1)

    def touch_then_fail(location, name):
        touch(location, name)
        if next(completed) == writes:
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    monkeypatch.setattr(Location, "touch", touch_then_fail)


def test_a_running_stream_moves_the_day_a_target_was_reached(
    spark, warehouse, tmp_path
):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    target = {
        "salesperson_id": "s1",
        "year": 2024,
        "month": 7,
        "target_revenue_ngn": 300.0,
    }
    stream = stage_transactions(
        clean_transactions(read_parquet_stream(spark, str(inbox), TRANSACTIONS.ddl))
    )
    flow = start_target_attainment(
        stream, model(spark, MONTHLY_TARGETS, [target]), warehouse, every="1 second"
    )

    def standing_after(day: int, quantity: int) -> tuple:
        finished_file = tmp_path / f"{day}.parquet"
        late_sale = make_sale(transaction_date=date(2024, 7, day), quantity=quantity)
        pq.write_table(make_arrow_table(TRANSACTIONS, [late_sale]), finished_file)
        os.link(finished_file, inbox / finished_file.name)
        # The first wait can be ended by a look at the inbox that began before the file was there.
        for _ in range(2):
            flow.query.processAllAvailable()
        return rows_of(flow.table.read(), "revenue_to_date_ngn", "reached_on")[0]

    try:
        assert standing_after(day=20, quantity=3) == (300, date(2024, 7, 20))
        assert standing_after(day=15, quantity=-1) == (200, None)
        assert standing_after(day=5, quantity=3) == (500, date(2024, 7, 5))
    finally:
        flow.query.stop()


def test_a_restart_takes_up_new_revised_and_withdrawn_targets(
    spark, warehouse, tmp_path
):
    sales = [
        make_sale(transaction_date=date(2024, month, day))
        for month in (6, 7, 8)
        for day in (1, 2)
    ]
    pq.write_table(make_arrow_table(TRANSACTIONS, sales), tmp_path / "sales.parquet")
    arriving = read_parquet_stream(
        spark, str(tmp_path / "sales.parquet"), TRANSACTIONS.ddl
    )

    def days_reached(targets: dict[int, float]) -> list[tuple]:
        owner = {"salesperson_id": "s1", "year": 2024}
        rows = [
            owner | {"month": month, "target_revenue_ngn": target}
            for month, target in targets.items()
        ]
        stream = stage_transactions(clean_transactions(arriving))
        standings = start_target_attainment(
            stream, model(spark, MONTHLY_TARGETS, rows), warehouse
        ).finish()
        return sort_rows(
            rows_of(standings.selectExpr("month(month_start_date)", "day(reached_on)"))
        )

    assert days_reached({6: 100, 7: 100}) == [(6, 1), (7, 1), (8, None)]
    assert days_reached({7: 200, 8: 100, 9: 100}) == [
        (6, None),
        (7, 2),
        (8, 1),
        (9, None),
    ]


@pytest.mark.parametrize(
    "job, writes",
    [
        (streams.stream_load_transactions, 1),
        (streams.stream_status_changes, 1),
        (streams.stream_status_changes, 2),
    ],
)
def test_deliveries_are_taken_exactly_once(
    spark, messy_dir, warehouse, tmp_path, monkeypatch, job, writes
):
    inbox = prepare_streaming_input(
        "daily_transactions", messy_dir, tmp_path / "inputs"
    )

    def deliver(day: date) -> None:
        rows = [
            row
            for row in generate_messy_tables(seed=1)[1][TRANSACTIONS]
            if row["delivered_on"] == day
        ]
        pq.write_table(
            make_arrow_table(TRANSACTIONS, rows, delivered=True),
            inbox / f"{day}.parquet",
        )

    deliver(date(2025, 1, 2))
    job(spark, str(inbox.parent), warehouse)
    deliver(date(2025, 1, 3))
    fail_after_write(monkeypatch, writes)
    with pytest.raises(StreamingQueryException, match=INJECTED_FAILURE_MESSAGE):
        job(spark, str(inbox.parent), warehouse.reopened())
    assert_matches(
        job(spark, str(inbox.parent), warehouse.reopened()),
        run_reference_sql(job.__name__, messy_dir),
    )


@pytest.mark.parametrize("as_table, writes", [(True, 1), (False, 2)])
def test_every_workbook_is_taken_exactly_once(
    spark, warehouse, tmp_path, monkeypatch, as_table, writes
):
    folder = tmp_path / "inputs"
    inbox = folder / "workbooks.parquet" if as_table else folder
    inbox.mkdir(parents=True)

    def arrive(name: str, content: bytes) -> None:
        if as_table:
            pq.write_table(
                make_files_table([make_file_record(name, content)]),
                inbox / f"{name}.parquet",
            )
        else:
            (inbox / name).write_bytes(content)

    rows = [
        make_sale("a"),
        make_sale("b", distributor_id=None),
        make_sale("c", transaction_status=" returned"),
    ]
    arrive("first.xlsx", make_branch_workbook({TRANSACTIONS: rows}))
    # Made-up bytes that stand in for a failed upload.
    arrive("broken.xlsx", b"Upload failed")
    streams.stream_workbook_intake(spark, str(folder), warehouse)

    arrive(
        "resent.xlsx",
        make_branch_workbook(
            {TRANSACTIONS: [make_sale("a"), make_sale("d", unit_price_ngn=1e30)]}
        ),
    )
    arrive("empty.xls", b"")
    arrive("partial.xlsx", make_branch_workbook({TRANSACTIONS: rows}, without=PRODUCTS))
    fail_after_write(monkeypatch, writes)
    with pytest.raises(StreamingQueryException, match=INJECTED_FAILURE_MESSAGE):
        streams.stream_workbook_intake(spark, str(folder), warehouse.reopened())

    assert sort_rows(
        rows_of(
            streams.stream_workbook_intake(spark, str(folder), warehouse.reopened())
        )
    ) == [
        ("broken.xlsx", "unreadable", 0, 0, 0, 0),
        ("empty.xls", "unreadable", 0, 0, 0, 0),
        ("first.xlsx", "accepted", 3, 1, 200, 0),
        ("partial.xlsx", "missing_sheet", 0, 0, 0, 0),
        ("resent.xlsx", "accepted", 2, 0, 100, 3),
    ]
    assert warehouse.append_table(STAGING, "landed_transactions").read().count() == 5
    oversized = [
        ("resent.xlsx", 3, column, 1e30)
        for column in ("gross_profit_ngn", "revenue_ngn", "unit_price_ngn")
    ]
    assert_same_rows(
        rows_of(warehouse.read_table(AUDIT, "oversized_values")), oversized
    )

    arrive("alone.xlsx", b"")
    logged = rows_of(streams.stream_workbook_intake(spark, str(folder), warehouse))
    assert ("alone.xlsx", "unreadable", 0, 0, 0, 0) in logged
