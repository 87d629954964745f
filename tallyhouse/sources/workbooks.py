"""Read workbook files in bulk from a table of binary content or from a directory.

Workbooks are not splittable, so parsing is parallelized by file. `unpack_workbooks` converts files to *blocks*:
one metadata record per file, plus one record per chunk of a few dozen sheet rows that also includes the
sheet's header and the file's sheet names. All downstream operations in this module are projections or small
aggregations over blocks, so cell data is never shuffled.
"""

import logging
from collections.abc import Iterable, Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_except,
    array_position,
    col,
    count,
    explode,
    explode_outer,
    get,
    isnull,
    lit,
    posexplode_outer,
    size,
    struct,
    substring_index,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.functions.cells import typed_cell_sql
from tallyhouse.functions.nulls import all_not_null
from tallyhouse.functions.text import normalize_header
from tallyhouse.operators.frames import create_literal_df
from tallyhouse.schemas import SHEETS, Sheet
from tallyhouse.sources import xlsx
from tallyhouse.sources.extracts import Extracts
from tallyhouse.storage.files import Location
from tallyhouse.storage.warehouse import AUDIT, Warehouse

log = logging.getLogger(__name__)

FILES_DDL = "file_name string, received_at timestamp, content binary"
FILES_TABLE = "workbooks"

# Pickle the parser by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)


def find_workbook_table(spark: SparkSession, input_dir: str) -> str | None:
    """Return the path of the directory's `workbooks` table, or None if it does not exist."""
    table_path = Extracts(spark, input_dir).path(FILES_TABLE)
    return table_path if Location(spark, table_path).exists() else None


def read_workbook_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the directory's `workbooks` table if it exists, otherwise all files in the directory.

    Files are validated by content, regardless of extension. Spark ignores names that start with
    '.' or '_', so in-progress uploads should use one of these prefixes.
    """
    if table_path := find_workbook_table(spark, input_dir):
        return spark.read.schema(FILES_DDL).parquet(table_path)
    scan_df = spark.read.format("binaryFile").load(input_dir)
    return as_workbook_files(scan_df).unionByName(find_empty_files(scan_df))


def find_empty_files(scan_df: DataFrame) -> DataFrame:
    """Return zero-byte files, which a `binaryFile` scan lists but produces no rows for.

    Spark's file listing is parallelized inside the JVM and anti-joined with the scanned files.
    """
    spark = scan_df.sparkSession
    jvm = scan_df.sparkSession._jvm
    encoder = jvm.org.apache.spark.sql.Encoders.STRING()
    sc = spark._jsparkSession.sparkContext()
    paths = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan_df._jdf.inputFiles()
    )
    paths_rdd = sc.parallelize(paths, sc.defaultParallelism(), encoder.clsTag())
    paths_ds = spark._jsparkSession.createDataset(paths_rdd, encoder)
    expr = (
        "url_decode(replace(substring_index(value, '/', -1), '+', '%2B')) AS file_name"
    )
    listed_df = DataFrame(paths_ds.toDF(), spark).selectExpr(
        expr, "timestamp(NULL) AS received_at", "X'' AS content"
    )
    return listed_df.join(
        as_workbook_files(scan_df).select("file_name"), "file_name", "left_anti"
    )


def as_workbook_files(scan_df: DataFrame) -> DataFrame:
    """Map a `binaryFile` source to the schema of the `workbooks` table."""
    file_name = substring_index("path", "/", -1)
    return scan_df.select(
        file_name.alias("file_name"),
        col("modificationTime").alias("received_at"),
        "content",
    )


def unpack_workbooks(
    files_df: DataFrame,
    sheets: Iterable[Sheet] | None = None,
    *,
    headers_only: bool = False,
) -> DataFrame:
    """Parse the given sheets (all by default) into blocks. An unreadable file yields only an `error` record."""
    files_df = files_df.select("file_name", "received_at", "content")
    # Parsing costs far more per byte than Spark assumes when sizing scan partitions.
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    if files_df.rdd.getNumPartitions() < parallelism:
        files_df = files_df.repartition(parallelism, "file_name")
    sheet_names = None if sheets is None else {sheet.tab for sheet in sheets}
    unpack = partial(xlsx.unpack_batches, wanted=sheet_names, headers_only=headers_only)
    return files_df.mapInArrow(unpack, from_arrow_schema(xlsx.BLOCK_SCHEMA))


def _missing_tabs(sheets: Iterable[Sheet]) -> Column:
    return array_except(lit([sheet.tab for sheet in sheets]), "sheet_names")


def file_outcome(sheets: Iterable[Sheet] = SHEETS) -> Column:
    """Classify a block's source file as 'accepted', 'unreadable' or 'missing_sheet'."""
    return (
        when(all_not_null("error"), "unreadable")
        .when(size(_missing_tabs(sheets)) > 0, "missing_sheet")
        .otherwise("accepted")
    )


def file_records(blocks_df: DataFrame) -> DataFrame:
    """Return the metadata record for each file."""
    return blocks_df.where(isnull("sheet_name"))


def check_sources(blocks_df: DataFrame, sheets: Sequence[Sheet] = SHEETS) -> DataFrame:
    """Return one row per unreadable file, with its `error`, and one per expected sheet missing from a file."""
    return (
        file_records(blocks_df)
        .withColumn("problem", file_outcome(sheets))
        .where("problem != 'accepted'")
        .select(
            "file_name",
            explode_outer(_missing_tabs(sheets)).alias("sheet_name"),
            "problem",
            "error",
        )
    )


def record_unreadable_files(blocks_df: DataFrame, warehouse: Warehouse) -> None:
    """Write unreadable file names and their errors to `audit.unreadable_files`, and log the count."""
    table = warehouse.snapshot_table(AUDIT, "unreadable_files")
    if unreadable_count := table.replace(
        blocks_df.where(all_not_null("error")).select("file_name", "error")
    ):
        log.warning(
            "%d files cannot be read, which %s lists", unreadable_count, table.name
        )


def _column_names() -> Column:
    """Normalize a block's header into column names, with null for non-text cells."""
    return transform(
        "header", lambda cell: when(cell.kind == "text", normalize_header(cell.text))
    )


def read_sheet(blocks_df: DataFrame, sheet: Sheet) -> DataFrame:
    """Return a sheet's typed, uncleaned rows from all files, prefixed with `file_name`, `received_at` and `sheet_row`.

    Columns are matched by normalized header, using the leftmost of any duplicates. Missing columns are null.
    """
    metadata_cols = ["file_name", "received_at"]
    indexes_sql = ", ".join(
        f"int(array_position(names, '{column}')) - 1 AS `{column}`"
        for column in sheet.columns
    )
    cell_exprs = (
        f"get(cells, place.`{column}`) AS `{column}`" for column in sheet.columns
    )
    cast_exprs = (
        f"{typed_cell_sql(f'`{column}`', dtype)} AS `{column}`"
        for column, dtype in sheet.columns.items()
    )
    return (
        blocks_df.where(col("sheet_name") == sheet.tab)
        .withColumn("names", _column_names())
        .selectExpr(
            *metadata_cols,
            "counts_from_1904",
            f"struct({indexes_sql}) AS place",
            "rows",
        )
        .selectExpr(*metadata_cols, "counts_from_1904", "place", "inline(rows)")
        .selectExpr(*metadata_cols, "counts_from_1904", "sheet_row", *cell_exprs)
        .selectExpr(*metadata_cols, "sheet_row", *cast_exprs)
    )


def read_workbooks(
    blocks_df: DataFrame, sheets: Sequence[Sheet] = SHEETS
) -> dict[Sheet, DataFrame]:
    """Apply `read_sheet` to each requested sheet, using only files that contain all of them."""
    accepted_df = blocks_df.where(file_outcome(sheets) == "accepted")
    return {sheet: read_sheet(accepted_df, sheet) for sheet in sheets}


def profile_sheets(blocks_df: DataFrame) -> DataFrame:
    """Return the tab position, data row count and header count for each sheet in each file."""
    position = array_position("sheet_names", col("sheet_name")).cast("int")
    header_count = size(F.filter("header", lambda cell: cell.kind != "error"))
    return (
        blocks_df.where(all_not_null("sheet_name"))
        .groupBy("file_name", "sheet_name", position.alias("sheet_position"))
        .agg(
            F.sum(size("rows")).alias("row_count"),
            F.max(header_count).alias("column_count"),
        )
    )


def _headers(blocks_df: DataFrame) -> DataFrame:
    return blocks_df.where("block = 0").select(
        "file_name",
        "received_at",
        "sheet_name",
        "header",
        _column_names().alias("names"),
    )


def header_names(blocks_df: DataFrame) -> DataFrame:
    """Map each text header to its column name. A name is not `usable` if it is empty or duplicates an earlier one."""
    index, name = col("index"), col("column_name")
    return (
        _headers(blocks_df)
        .select("*", posexplode_outer("names").alias("index", "column_name"))
        .where(all_not_null("column_name"))
        .select(
            "file_name",
            "sheet_name",
            (index + 1).alias("column_position"),
            get("header", index).text.alias("raw_header"),
            name,
            ((name != "") & (array_position("names", name) == index + 1)).alias(
                "usable"
            ),
        )
    )


def detect_header_drift(
    blocks_df: DataFrame, sheets: Sequence[Sheet] = SHEETS
) -> DataFrame:
    """Report missing and extra columns against the declared schema, with the file count and earliest file for each."""
    declared_df = create_literal_df(
        blocks_df.sparkSession,
        ((sheet.tab, list(sheet.columns)) for sheet in sheets),
        "sheet_name string, declared array<string>",
    )
    drift_exprs = {
        "missing": array_except("declared", "names"),
        "extra": array_except(array_compact("names"), "declared"),
    }
    earliest_file = F.min(struct("received_at", "file_name"))
    return (
        _headers(blocks_df)
        .join(declared_df, "sheet_name")
        .withColumns(drift_exprs)
        .unpivot(
            ["file_name", "received_at", "sheet_name"],
            list(drift_exprs),
            "problem",
            "columns",
        )
        .withColumn("column_name", explode("columns"))
        .groupBy("sheet_name", "column_name", "problem")
        .agg(
            count("*").alias("file_count"), earliest_file.file_name.alias("first_file")
        )
    )
