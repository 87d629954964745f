"""Track SCD Type 2 history for distributors, which overwriting the dimension would otherwise lose."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.functions.nulls import all_not_null
from tallyhouse.operators.ordering import first_per_group
from tallyhouse.sources.extracts import get_load_id
from tallyhouse.storage.tables import SnapshotTable

_KEY = "distributor_id"
TRACKED_COLUMNS = ("region", "outlet_type", "is_active")


def apply_scd2_snapshot(
    history: SnapshotTable, distributors: DataFrame, delivered_on: date | None
) -> None:
    """Apply a full, cleaned snapshot to the history table. `delivered_on` is None for the initial snapshot.

    A version is closed when its distributor changes or is missing, and one is opened for each new, changed
    or reappearing distributor. A snapshot that is empty, or not newer than the last, is a no-op.
    """
    load_id = get_load_id(delivered_on)
    if history.exists() and (load_id <= history.version() or distributors.isEmpty()):
        return

    effective_date = lit(delivered_on).cast("date")
    snapshot_df = distributors.filter(all_not_null(_KEY)).select(_KEY, *TRACKED_COLUMNS)
    deduplicated_df = first_per_group(
        snapshot_df, [_KEY], [asc_nulls_last(column) for column in TRACKED_COLUMNS]
    )
    initial_versions_df = deduplicated_df.select(
        _KEY,
        lit(1).alias("version"),
        *TRACKED_COLUMNS,
        effective_date.alias("valid_from"),
        lit(None).cast("date").alias("valid_to"),
        lit(True).alias("is_current"),
    )
    if not history.exists():
        history.replace(initial_versions_df, load_id)
        return

    history_df = history.read()
    tracked_values = struct(*TRACKED_COLUMNS)
    should_close = col("is_current") & ~tracked_values.eqNullSafe(col("listed_state"))
    updated_df = (
        history_df.join(
            deduplicated_df.select(_KEY, tracked_values.alias("listed_state")),
            _KEY,
            "left",
        )
        .withColumn(
            "valid_to", when(should_close, effective_date).otherwise(col("valid_to"))
        )
        .withColumn("is_current", isnull("valid_to"))
    )
    latest_versions_df = history_df.groupBy(_KEY).agg(
        F.max("version").alias("versions"),
        F.max(when(col("is_current"), tracked_values)).alias("current_state"),
    )
    new_versions_df = (
        initial_versions_df.join(latest_versions_df, _KEY, "left")
        .filter(~tracked_values.eqNullSafe(col("current_state")))
        .withColumn("version", zeroifnull("versions") + 1)
    )
    history.replace(
        updated_df.select(*history_df.columns).union(
            new_versions_df.select(*history_df.columns)
        ),
        load_id,
    )
