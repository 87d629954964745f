"""Jobs that read or inspect workbooks. The input directory contains a `workbooks` table or the files themselves."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schemas import DISTRIBUTORS, SHEETS, TRANSACTIONS, Sheet
from tallyhouse.sources import workbooks
from tallyhouse.sources.workbooks import unpack_workbooks, read_workbook_files
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.warehouse import Warehouse, WarehouseLike


def _read_sheet(
    sheet: Sheet, spark: SparkSession, data_dir: str, warehouse: WarehouseLike
) -> DataFrame:
    blocks = materialize(
        unpack_workbooks(read_workbook_files(spark, data_dir), [sheet])
    )
    workbooks.record_unreadable_files(blocks, Warehouse.at(spark, warehouse))
    return workbooks.read_sheet(blocks, sheet).drop("received_at")


def read_workbook_transactions(
    spark: SparkSession, data_dir: str, warehouse: WarehouseLike = None
) -> DataFrame:
    """Read typed, uncleaned transactions from all workbooks, logging unreadable files to an audit table."""
    return _read_sheet(TRANSACTIONS, spark, data_dir, warehouse)


def read_workbook_distributors(
    spark: SparkSession, data_dir: str, warehouse: WarehouseLike = None
) -> DataFrame:
    """Read typed, uncleaned distributors from all workbooks, logging unreadable files to an audit table."""
    return _read_sheet(DISTRIBUTORS, spark, data_dir, warehouse)


def check_workbook_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the unreadable files and missing sheets that would cause a load to reject a workbook."""
    return workbooks.check_sources(
        unpack_workbooks(read_workbook_files(spark, data_dir), [])
    ).drop("error")


def profile_workbook_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extraction log, with the position and size of every sheet in every file."""
    return workbooks.profile_sheets(
        unpack_workbooks(read_workbook_files(spark, data_dir))
    )


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each header to its normalized column name and report whether that name is usable."""
    return workbooks.header_names(
        unpack_workbooks(
            read_workbook_files(spark, data_dir), SHEETS, headers_only=True
        )
    )


def workbook_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift from the declared schema in branch workbooks, with the first file to show each difference."""
    return workbooks.detect_header_drift(
        unpack_workbooks(
            read_workbook_files(spark, data_dir), SHEETS, headers_only=True
        )
    )
