"""Small input tables for tests. All data is synthetic."""

import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.cleaning import clean
from tallyhouse.operators.staging import stage
from tallyhouse.schemas import (
    CALENDAR,
    DISTRIBUTORS,
    MONTHLY_TARGETS,
    PRODUCTS,
    SALESPERSONS,
    SHEETS,
    TRANSACTIONS,
    Sheet,
)
from tallyhouse.sources.extracts import DELIVERED_SHEETS

RUN_AT = datetime(2025, 1, 1, 6, 30, tzinfo=timezone.utc)
NAN = float("nan")

Rows = Mapping[Sheet, list[dict]]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "double": pa.float64(),
    "date": pa.date32(),
    "boolean": pa.bool_(),
}
_FILES_SCHEMA = pa.schema(
    [
        ("file_name", pa.string()),
        ("received_at", pa.timestamp("us", "UTC")),
        ("content", pa.binary()),
    ]
)


def make_arrow_table(
    sheet: Sheet, rows: Iterable[dict], delivered: bool = False
) -> pa.Table:
    """Build an Arrow table with the sheet's schema, filling missing columns with nulls."""
    columns = {**sheet.columns, **({"delivered_on": "date"} if delivered else {})}
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns.items()]),
    )


def make_files_table(files: Iterable[dict]) -> pa.Table:
    """Build an Arrow table from workbook file records."""
    return pa.Table.from_pylist(list(files), _FILES_SCHEMA)


def make_sheet_df(
    spark: SparkSession, sheet: Sheet, rows: Iterable[dict], delivered: bool = False
) -> DataFrame:
    """Build a raw, uncleaned DataFrame with the sheet's schema."""
    return spark.createDataFrame(make_arrow_table(sheet, rows, delivered))


def model(spark: SparkSession, sheet: Sheet, rows: Iterable[dict]) -> DataFrame:
    """Build the sheet's staging model from raw rows."""
    return stage(clean(make_sheet_df(spark, sheet, rows), sheet, RUN_AT), sheet)


def write_input_folder(
    data_dir: Path,
    sheets: Rows,
    deliveries: Rows | None = None,
    files: Iterable[dict] = (),
) -> str:
    """Write a complete input directory, using empty tables for any that are not provided."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for sheet in SHEETS:
        pq.write_table(
            make_arrow_table(sheet, sheets.get(sheet, [])),
            data_dir / f"sheet_{sheet.name}.parquet",
        )
    for sheet in DELIVERED_SHEETS:
        rows = (deliveries or {}).get(sheet, [])
        pq.write_table(
            make_arrow_table(sheet, rows, delivered=True),
            data_dir / f"daily_{sheet.name}.parquet",
        )
    pq.write_table(make_files_table(files), data_dir / "workbooks.parquet")
    return str(data_dir)


def make_sale(transaction_id: str | None = "t1", **overrides) -> dict:
    """Build a completed transaction with a revenue of 100, then apply any column overrides."""
    return {
        "transaction_id": transaction_id,
        "transaction_date": date(2024, 7, 1),
        "product_id": "p1",
        "distributor_id": "d1",
        "salesperson_id": "s1",
        "quantity": 1,
        "unit_price_ngn": 100.0,
        "discount_pct": 0.0,
        "cogs_ngn": 60.0,
        "transaction_status": "Completed",
    } | overrides


def _rows_to_dicts(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


# Small enough to calculate every report's expected output by hand.
HANDCRAFTED_ROWS: Rows = {
    PRODUCTS: _rows_to_dicts(
        "product_id category is_active",
        ("p1", "Beverages", True),
        ("p2", "Home Care", True),
        ("p3", "Food", True),
    ),
    DISTRIBUTORS: _rows_to_dicts(
        "distributor_id region", ("d1", "North"), ("d2", " South "), ("d3", "West")
    ),
    SALESPERSONS: _rows_to_dicts(
        "salesperson_id region", ("s1", "East"), ("s2", "South")
    ),
    CALENDAR: _rows_to_dicts("date", (date(2024, 7, 1),)),
    TRANSACTIONS: _rows_to_dicts(
        "transaction_id transaction_date product_id distributor_id salesperson_id quantity unit_price_ngn "
        "discount_pct cogs_ngn transaction_status",
        ("t01", date(2024, 6, 10), "p1", "d1", "s1", 10, 100, 0, 600, "Completed"),
        ("t02", date(2024, 7, 10), "p1", "d1", "s1", 20, 100, 25, 1200, " completed "),
        ("t03", date(2024, 9, 30), "p1", "d1", "s1", 30, 100, 0, 1800, "Pending"),
        ("t04", date(2024, 10, 1), "p1", "d1", "s1", 90, 100, 0, 5400, "Completed"),
        ("t05", date(2024, 7, 15), "p1", "d1", "s1", 5, 100, 0, 300, "RETURNED"),
        ("t06", date(2024, 7, 20), "p2", None, "s2", 4, 50, 0, 120, "Completed"),
        ("t07", date(2024, 8, 5), "p2", "d2", "s2", 1, 2.5, 5, 1, None),
        ("t08", date(2023, 12, 31), "p2", "d2", "s2", 2, 50, 0, 60, "cancelled"),
        ("t09", date(2024, 8, 9), "p3", "d3", "s2", 1, 80, 0, 50, "Returned"),
        ("t10", date(2024, 3, 1), "p9", "d9", "s2", 1, 70, 0, 40, "Completed"),
    ),
    MONTHLY_TARGETS: _rows_to_dicts(
        "record_id salesperson_id year month region target_revenue_ngn actual_revenue_ngn",
        ("m1", "s1", 2024, 6, "North", 1000, 900),
        ("m2", "s1", 2024, 7, "North", 2000, 2200),
        ("m3", "s1", 2024, 8, "North", 4000, 2000),
        ("m4", "s2", 2024, 7, "South", 0, 300),
    ),
}


def generate_messy_tables(seed: int) -> tuple[Rows, Rows]:
    """Generate sheets and deliveries from low-cardinality edge-case values, so ties and duplicates are common."""
    rng = random.Random(seed)
    # The last two IDs sort differently by code point than by UTF-16 code unit.
    ids = ["a", "a", "a", "a", "b", "c", "d", "e", "A", "a ", "", "～", "\U0001f69a"]
    dates = [date(2023, 6, 1) + timedelta(days=rng.randrange(600)) for _ in range(30)]
    dates += [date(2024, 7, 1)] * 10 + [
        date(2024, 2, 29),
        date(2024, 9, 28),
        date(2024, 9, 29),
        date(2024, 12, 31),
    ]
    amounts = [
        0.0,
        2.5,
        2.675,
        1.005,
        50.0,
        100.0,
        100.0,
        100.0,
        101.0,
        999.99,
        -40.0,
        NAN,
    ]
    values_by_column = {
        "transaction_id": [f"t{i}" for i in range(900)]
        + ["t1 ", "T1", ""]
        + ["hot"] * 200,
        "record_id": [f"m{i}" for i in range(250)] + ["hot"] * 60,
        "product_id": ids,
        "distributor_id": ids + [f"d{i}" for i in range(4)],
        "salesperson_id": ids,
        "quantity": [0, 1, 1, 1, 2, 7, -1, 40_000],
        "discount_pct": [0.0, 0.0, 0.0, 2.5, 5.0, 12.345, 100.0, -5.0, NAN],
        "transaction_status": ["Completed"] * 6
        + [
            "Pending",
            "Returned",
            " RETURNED\n",
            "　pending",
            " ",
            "on-HOLD",
            "o'clock 2nd",
            "annulé",
        ],
        "notes": ["", 'said "no",\nthen left'] * 200 + ["🚚 " * 20_000],
        "region": ["North", " North\t", "NORTH", " South", "South", " "],
        "year": [2023, 2024, 2024],
        "month": list(range(1, 13)),
    }
    labels = ["x", "y", "Z", ""]
    values_by_type = {
        "string": labels,
        "int": [1, 2, 3],
        "double": amounts,
        "date": dates,
        "boolean": [True, False],
    }

    def generate_rows(sheet: Sheet, count: int, **overrides) -> list[dict]:
        rows = [
            {
                column: (
                    None
                    if rng.random() < 0.07
                    else rng.choice(
                        values_by_column.get(column) or values_by_type[dtype]
                    )
                )
                for column, dtype in sheet.columns.items()
            }
            | overrides
            for _ in range(count)
        ]
        duplicates = rng.choices(rows, k=count // 10)
        return (
            rows
            + duplicates
            + [row | {sheet.key: rng.choice(rows)[sheet.key]} for row in duplicates]
        )

    sizes = {
        PRODUCTS: 16,
        DISTRIBUTORS: 20,
        SALESPERSONS: 12,
        CALENDAR: 40,
        TRANSACTIONS: 700,
        MONTHLY_TARGETS: 300,
    }
    sheets = {sheet: generate_rows(sheet, size) for sheet, size in sizes.items()}
    delivery_specs = {
        TRANSACTIONS: (120, [2, 3]),
        MONTHLY_TARGETS: (40, [3, 5]),
        DISTRIBUTORS: (14, [2, 3]),
    }
    deliveries = {
        sheet: [
            row
            for day in delivery_days
            for row in generate_rows(sheet, size, delivered_on=date(2025, 1, day))
        ]
        for sheet, (size, delivery_days) in delivery_specs.items()
    }
    return sheets, deliveries
