"""Tests for full-refresh and incremental loads into warehouse and database targets."""

import pytest

from tallyhouse.operators.frames import create_literal_df
from tallyhouse.operators.loading import LoadCounts, load_incremental, load_replace
from tallyhouse.schemas import PRODUCTS, TRANSACTIONS
from tallyhouse.storage import database
from tallyhouse.storage.database import Database
from tests.support.compare import sort_rows, rows_of
from tests.support.storage import (
    INJECTED_FAILURE_MESSAGE,
    inject_task_failure,
    get_file_mtimes,
    get_table_path,
)


@pytest.fixture(params=["warehouse", "database"])
def target(request, spark, warehouse):
    return warehouse if request.param == "warehouse" else Database.in_process(spark)


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_literal_df(
        spark, pairs, "key string, note string"
    ).repartition(2)


def read_sorted_rows(table):
    return sort_rows(rows_of(table.read()))


def test_incremental_load_appends_only_new_keys(target, rows):
    fact_table = target.raw_table(TRANSACTIONS)
    long_note = "é🚚\n" * 20_000
    assert load_incremental(
        rows(("a", long_note), ("b", None), (None, "first")), fact_table, "key"
    ) == LoadCounts(3, 0)
    second_batch_df = rows(
        ("b", "changed"),
        ("b ", "padded"),
        ("c", "twice"),
        ("c", "twice"),
        (None, "second"),
    )
    assert load_incremental(second_batch_df, fact_table, "key") == LoadCounts(5, 2)
    assert load_incremental(second_batch_df, fact_table, "key") == LoadCounts(5, 5)
    assert read_sorted_rows(fact_table) == [
        (None, "first"),
        ("a", long_note),
        ("b", None),
        ("b ", "padded"),
        ("c", "twice"),
        ("c", "twice"),
    ]


def test_empty_load_preserves_dimension(target, rows):
    dim_table = target.raw_table(PRODUCTS)
    load_replace(rows(), dim_table)
    assert read_sorted_rows(dim_table) == []
    load_replace(rows(("a", "old"), ("b", "old")), dim_table)
    assert load_replace(rows(("b", "new")), dim_table) == LoadCounts(1)
    assert load_replace(rows(), dim_table) == LoadCounts(0)
    assert read_sorted_rows(dim_table) == [("b", "new")]


def test_failed_replace_preserves_dimension(target, rows):
    dim_table = target.raw_table(PRODUCTS)
    load_replace(rows(("a", None)), dim_table)
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        load_replace(
            inject_task_failure(rows(("b", None), ("c", "fails")), "note"), dim_table
        )
    assert read_sorted_rows(dim_table) == [("a", None)]


def test_failed_append_commits_no_rows(target, rows):
    fact_table = target.raw_table(TRANSACTIONS)
    load_incremental(rows(("a", None)), fact_table, "key")
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        load_incremental(
            inject_task_failure(rows(("b", None), ("c", "fails")), "note"),
            fact_table,
            "key",
        )
    assert read_sorted_rows(fact_table) == [("a", None)]


def test_incremental_load_skips_write_without_new_rows(warehouse, rows):
    fact_table = warehouse.raw_table(TRANSACTIONS)
    load_incremental(rows(("a", None)), fact_table, "key")
    mtimes_before = get_file_mtimes(fact_table)
    load_incremental(rows(("a", "again")), fact_table, "key")
    load_incremental(rows(), fact_table, "key")
    assert get_file_mtimes(fact_table) == mtimes_before


def test_corrupt_table_fails_load_instead_of_reading_as_empty(warehouse, rows):
    fact_table = warehouse.raw_table(TRANSACTIONS)
    load_incremental(rows(("a", None)), fact_table, "key")
    for file in get_table_path(fact_table).rglob("part-*.parquet"):
        # Simulate a corrupt Parquet file with arbitrary bytes.
        file.write_bytes(b"not parquet at all")
    mtimes_before = get_file_mtimes(fact_table)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        load_incremental(rows(("a", None)), fact_table, "key")
    assert get_file_mtimes(fact_table) == mtimes_before


def test_task_retry_does_not_duplicate_rows_in_database_table(spark, rows, monkeypatch):
    original_write, attempts = database.write_jdbc, []

    def write_duplicates_on_first_attempt(df, *args):
        attempts.append(args)
        original_write(df.union(df) if len(attempts) == 1 else df, *args)

    monkeypatch.setattr(database, "write_jdbc", write_duplicates_on_first_attempt)
    fact_table = Database.in_process(spark).raw_table(TRANSACTIONS)
    load_incremental(rows(("a", None)), fact_table, "key")
    assert len(attempts) == 2
    assert read_sorted_rows(fact_table) == [("a", None)]


def test_database_reconnects_by_url_or_session_config(spark, rows):
    original_db = Database.in_process(spark)
    load_incremental(rows(("a", None)), original_db.raw_table(TRANSACTIONS), "key")
    new_session = spark.newSession()
    new_session.conf.set(database.URL_SETTING, original_db.url)
    for reconnected_db in (
        Database.at(spark, original_db.url),
        Database.at(new_session),
    ):
        assert read_sorted_rows(reconnected_db.raw_table(TRANSACTIONS)) == [("a", None)]


def test_database_table_has_no_helper_column_and_partitions_reads_by_indexed_key(
    spark, rows
):
    target = Database.at(
        spark, schema="sales", connections=3, options={"fetchsize": "7"}
    )
    input_rows = [(None, "keyless"), *((f"o'{i % 900} ", None) for i in range(2_000))]
    fact_table = target.raw_table(TRANSACTIONS)
    load_incremental(rows(*input_rows), fact_table, "key")
    assert spark.read.jdbc(target.url, "sales.fct_transactions").columns == [
        "key",
        "note",
    ]
    assert fact_table.read().rdd.getNumPartitions() == 3
    assert read_sorted_rows(fact_table) == sort_rows(input_rows)
    index_query = """SELECT conglomeratename FROM sys.sysconglomerates NATURAL JOIN sys.systables
                 WHERE isindex AND tablename = 'FCT_TRANSACTIONS'"""
    assert spark.read.jdbc(target.url, f"({index_query}) AS listed").count() == 1


def test_incremental_load_appends_to_preexisting_database_table(spark, rows):
    target = Database.in_process(spark)
    database.write_jdbc(
        rows(("a", "theirs")), target.url, "raw.fct_transactions", "error"
    )
    fact_table = target.raw_table(TRANSACTIONS)
    load_incremental(rows(("a", "ours"), ("b", "ours")), fact_table, "key")
    assert read_sorted_rows(fact_table) == [("a", "theirs"), ("b", "ours")]
