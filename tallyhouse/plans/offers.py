"""Load or reject individually submitted sheets, recording every attempt in an audit log."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from tallyhouse.functions.dates import resolve_run_timestamp
from tallyhouse.functions.money import raw_control_total
from tallyhouse.operators.cleaning import MissingColumnsError
from tallyhouse.plans.star_schema import load_sheets, record_loads
from tallyhouse.schemas import Sheet
from tallyhouse.storage.warehouse import AUDIT, Warehouse

log = logging.getLogger(__name__)

OFFER_LOG = "offer_log"
OFFER_LOG_DDL = (
    "table_name string, delivered_on date, attempt int, outcome string, missing_columns string, "
    "stored_rows bigint, control_total_ngn double"
)


def try_load_sheet(
    df: DataFrame,
    sheet: Sheet,
    warehouse: Warehouse,
    delivered_on: date,
    attempt: int = 1,
) -> bool:
    """Load a sheet into an initialized warehouse unless columns are missing, and return whether it was loaded.

    In both cases, append a row to `audit.offer_log` with the outcome and the raw table's resulting row count.
    """
    run_at = resolve_run_timestamp()
    try:
        counts = load_sheets({sheet: df}, warehouse, run_at, delivered_on=delivered_on)
        record_loads(counts, warehouse, run_at, delivered_on)
        missing_columns = []
    except MissingColumnsError as error:
        log.error("The delivery of %s was refused: %s", delivered_on, error)
        missing_columns = error.columns
    raw_df = warehouse.raw_table(sheet).read()
    audit_df = raw_df.select(
        lit(sheet.raw_table).alias("table_name"),
        lit(delivered_on).alias("delivered_on"),
        lit(attempt).alias("attempt"),
        lit("refused" if missing_columns else "loaded").alias("outcome"),
        lit(",".join(missing_columns)).alias("missing_columns"),
        count("*").alias("stored_rows"),
        raw_control_total(raw_df.columns).alias("control_total_ngn"),
    )
    warehouse.append_table(AUDIT, OFFER_LOG).append(audit_df)
    return not missing_columns
