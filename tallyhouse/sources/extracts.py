"""Readers for an extracts directory: the six sheet tables, subsequent daily deliveries and workbook files."""

from collections.abc import Iterator, Sequence
from datetime import date
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.operators.cleaning import require_columns
from tallyhouse.operators.frames import union_all
from tallyhouse.schemas import (
    DISTRIBUTORS,
    MONTHLY_TARGETS,
    SHEETS,
    TRANSACTIONS,
    Sheet,
)
from tallyhouse.session import run_concurrently
from tallyhouse.storage.files import Location

DELIVERED_SHEETS = (DISTRIBUTORS, TRANSACTIONS, MONTHLY_TARGETS)


def delivery_ddl(sheet: Sheet) -> str:
    """Return the DDL schema for a sheet's deliveries: its columns plus `delivered_on`."""
    return f"{sheet.ddl}, delivered_on date"


def delivery_days(*delivery_dfs: DataFrame) -> list[date]:
    """Return the sorted distinct delivery dates. Only one row per date is collected to the driver."""
    dates_df = union_all(df.select("delivered_on") for df in delivery_dfs).distinct()
    return sorted(delivery_date for (delivery_date,) in dates_df.collect())


def as_opening_load(df: DataFrame) -> DataFrame:
    """Mark rows as the initial load by setting `delivered_on` to null."""
    return df.withColumn("delivered_on", lit(None).cast("date"))


def get_load_id(delivered_on: date | None) -> int:
    """Return a chronologically increasing load ID, such as 20250102, or 0 for the initial load."""
    return int(f"{delivered_on:%Y%m%d}") if delivered_on else 0


def iter_loads(
    initial_df: DataFrame, deliveries_df: DataFrame
) -> Iterator[tuple[date | None, DataFrame]]:
    """Yield (delivery date, DataFrame) for the initial load, then for each delivery in date order."""
    yield None, as_opening_load(initial_df)
    for delivery_date in delivery_days(deliveries_df):
        yield delivery_date, deliveries_df.filter(col("delivered_on") == delivery_date)


class Extracts:
    """Reader for tables at `<folder>/<table>.parquet`, each a single file or a directory.

    Raises `MissingColumnsError` if a table lacks a required column. Undeclared columns are dropped.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._tables: dict[str, DataFrame] = {}

    def path(self, table: str) -> str:
        """Return the table's Parquet path."""
        return f"{self.folder}/{table}.parquet"

    def sheet(self, sheet: Sheet) -> DataFrame:
        """Read one sheet's rows, typed but not cleaned."""
        return require_columns(self._table(f"sheet_{sheet.name}"), sheet).select(
            *sheet.columns
        )

    def sheets(self, wanted: Sequence[Sheet] = SHEETS) -> dict[Sheet, DataFrame]:
        """Read the requested sheets (all six by default), resolving their schemas concurrently."""
        return dict(
            zip(
                wanted,
                run_concurrently(
                    self.spark, (partial(self.sheet, sheet) for sheet in wanted)
                ),
            )
        )

    def deliveries(self, sheet: Sheet) -> DataFrame:
        """Read all deliveries for a sheet after the initial load."""
        return require_columns(self._table(f"daily_{sheet.name}"), sheet).select(
            *sheet.columns, "delivered_on"
        )

    def delivery(
        self, delivery_date: date, sheets: Sequence[Sheet] = DELIVERED_SHEETS
    ) -> dict[Sheet, DataFrame]:
        """Read each sheet's rows for one delivery date. Some DataFrames may be empty."""
        return {sheet: self._delivered(delivery_date, sheet) for sheet in sheets}

    def days(self, sheets: Sequence[Sheet] = DELIVERED_SHEETS) -> list[date]:
        """Return the sorted distinct delivery dates across the given sheets."""
        return delivery_days(*(self._table(f"daily_{sheet.name}") for sheet in sheets))

    def _table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self.spark.read.parquet(self.path(name))
        return self._tables[name]

    def _delivered(self, delivery_date: date, sheet: Sheet) -> DataFrame:
        """Read one delivery using the schema of one of its files, since schemas can drift within a directory."""
        name = f"daily_{sheet.name}"
        date_filter = col("delivered_on") == delivery_date
        df = self._table(name)
        if not Location(self.spark, self.path(name)).is_file():
            for (file_path,) in (
                df.filter(date_filter).select("_metadata.file_path").take(1)
            ):
                df = self.spark.read.schema(
                    self.spark.read.parquet(unquote(file_path)).schema
                ).parquet(self.path(name))
        return require_columns(df, sheet).filter(date_filter).select(*sheet.columns)
