"""Tests for writing monthly partitions without sorting the rows first."""

from datetime import date

import pytest
from tallyhouse.jobs.staging import stage_transactions
from tallyhouse.schemas import TRANSACTIONS
from tallyhouse.storage.warehouse import STAGING
from tallyhouse.storage.writing import OPEN_FILES, OPEN_FILES_SETTING, write_partitioned
from tests.support.compare import assert_same_rows, rows_of
from tests.support.storage import (
    INJECTED_FAILURE_MESSAGE,
    inject_task_failure,
    get_table_path,
    max_sort_fallback_rows,
)
from tests.support.tables import make_sale, write_input_folder


def test_task_can_write_more_partitions_than_open_file_limit(spark, tmp_path):
    df = spark.range(1_000, numPartitions=1).selectExpr(
        "id", f"int(nullif(id % {OPEN_FILES + 9}, 0)) AS part"
    )
    write_partitioned(df, str(tmp_path / "rows"), ["part"])
    assert_same_rows(rows_of(spark.read.parquet(str(tmp_path / "rows"))), rows_of(df))


def test_session_config_is_preserved_after_failed_and_successful_writes(
    spark, tmp_path, configure
):
    df = spark.range(9).selectExpr("string(id) AS key", "id % 2 AS part")
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        write_partitioned(
            inject_task_failure(df, "key"), str(tmp_path / "rows"), ["part"]
        )
    assert spark.conf.get(OPEN_FILES_SETTING) == str(OPEN_FILES)
    configure(OPEN_FILES_SETTING, 3)
    write_partitioned(df, str(tmp_path / "rows"), ["part"])
    assert spark.conf.get(OPEN_FILES_SETTING) == "3"


def test_outlier_dates_do_not_trigger_sort_fallback_in_staging(
    spark, tmp_path, warehouse
):
    # Synthetic dates that simulate mistyped years.
    outlier_dates = [None, *(date(2030 + offset, 1, 1) for offset in range(OPEN_FILES))]
    dates = [*outlier_dates, *(date(2024, i % 12 + 1, 1) for i in range(600))]
    sales = [make_sale(f"t{i}", transaction_date=day) for i, day in enumerate(dates)]
    staged_df = stage_transactions(
        spark, write_input_folder(tmp_path / "input", {TRANSACTIONS: sales}), warehouse
    )
    table = warehouse.snapshot_table(STAGING, TRANSACTIONS.model)
    assert max_sort_fallback_rows(get_table_path(table), OPEN_FILES) == 0
    expected = [(f"t{i}", day) for i, day in enumerate(dates)]
    for df in (staged_df, spark.table(table.name)):
        assert_same_rows(
            rows_of(df.select("transaction_id", "transaction_date")), expected
        )


@pytest.mark.parametrize("open_files", [0, 1, 3, 20])
def test_sort_fallback_rows_per_task_are_bounded(
    spark, tmp_path, configure, open_files
):
    configure(OPEN_FILES_SETTING, open_files)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    df = spark.range(4_000, numPartitions=1).selectExpr(
        "id", "int(nullif(id % 20, 0)) AS part"
    )
    rows_written = write_partitioned(df, str(tmp_path / "rows"), ["part"])
    assert max_sort_fallback_rows(tmp_path / "rows", open_files) <= 1_200
    assert rows_written == 4_000
    assert_same_rows(rows_of(spark.read.parquet(str(tmp_path / "rows"))), rows_of(df))
