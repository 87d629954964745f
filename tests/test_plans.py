"""Tests for the physical plan properties that jobs need to scale to large tables."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit

from tallyhouse.jobs import quality, reports
from tallyhouse.jobs.inputs import load_staged
from tallyhouse.jobs.listing import discover_jobs
from tallyhouse.learning import anomalies, returns
from tallyhouse.operators.joins import (
    BROADCAST_SETTING,
    KeyProbe,
    join_dimension_attributes,
)
from tallyhouse.operators.loading import (
    find_existing_keys,
    keep_earliest_load_per_key,
    load_incremental,
)
from tallyhouse.operators.ordering import first_per_group
from tallyhouse.quality.checks import check_relationship
from tallyhouse.schemas import CALENDAR, DISTRIBUTORS, PRODUCTS, TRANSACTIONS
from tallyhouse.sources.extracts import Extracts
from tallyhouse.storage.warehouse import MARTS
from tests.support.compare import assert_same_rows, rows_of

# Jobs that do all their work in the plan they return.
LAZY_JOBS = """
    top_products region_mom_growth salesperson_achievement distributor_return_rate rolling_category_revenue
    distributor_product_breakdown staging_checks check_not_null check_relationships check_accepted_values
    cleaning_warnings profile_columns formula_error_audit calendar_audit suggest_missing_distributor
    suggest_key_repairs dimension_conflicts reconcile_reported_revenue reconcile_dimension_joins
    top_products_by_region_quarter region_growth_series revenue_cube calendar_daily_revenue discount_margin
    revenue_by_status revenue_bridge salesperson_ytd_ranking target_miss_streaks distributor_cohorts
    distributor_trailing_returns lapsed_distributors smoothed_distributor_revenue approx_revenue_quantiles
    discount_response
""".split()


@pytest.mark.parametrize("job", LAZY_JOBS)
def test_plan_avoids_python_udfs_single_partition_shuffles_and_cross_joins(
    spark, sample_dir, plan_of, configure, job
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = plan_of(discover_jobs()[job](spark, sample_dir))
    assert not re.search("EvalPython|CartesianProduct|Broadcast", plan)
    # Only the partial results of a global aggregate (one row per task) may be shuffled to a single partition.
    assert not re.search(
        r"Exchange SinglePartition.*\n(?!.*Aggregate\(keys?=\[\])", plan
    )


def test_report_pushes_down_date_filters_and_prunes_columns(spark, sample_dir, plan_of):
    (scan,) = re.findall(
        "FileScan .*sheet_transactions.*",
        plan_of(reports.region_mom_growth(spark, sample_dir)),
    )
    assert (
        "GreaterThanOrEqual(transaction_date,2024-06-01), LessThan(transaction_date,2024-10-01)"
        in scan
    )
    assert not re.search("notes|cogs_ngn|product_id", scan)


def test_small_batch_does_not_shuffle_existing_keys(
    spark, sample_dir, plan_of, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", 1)
    (existing_df,) = load_staged(spark, sample_dir, TRANSACTIONS)
    plan = plan_of(
        find_existing_keys(
            Extracts(spark, sample_dir).deliveries(TRANSACTIONS),
            existing_df,
            "transaction_id",
        )
    )
    assert re.search(
        r"BroadcastHashJoin.*LeftSemi.*\n.*sheet_transactions.*struct<transaction_id:string>",
        plan,
    )


def test_large_batch_is_not_broadcast_and_matches_same_keys(
    spark, messy_dir, plan_of, configure
):
    extracts = Extracts(spark, messy_dir)
    input_dfs = extracts.deliveries(TRANSACTIONS), extracts.sheet(TRANSACTIONS)
    broadcast_df = find_existing_keys(*input_dfs, "transaction_id")
    configure(BROADCAST_SETTING, 1_000)
    prefiltered_df = find_existing_keys(*input_dfs, "transaction_id")
    (join,) = re.findall("BroadcastHashJoin.*", plan_of(prefiltered_df))
    assert "_bits" in join
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    shuffled_df = find_existing_keys(*input_dfs, "transaction_id")
    assert "Broadcast" not in plan_of(shuffled_df)
    for result_df in (prefiltered_df, shuffled_df):
        assert_same_rows(rows_of(result_df), rows_of(broadcast_df))


def test_large_batch_filters_out_most_unmatched_keys_before_shuffle(spark, configure):
    configure(BROADCAST_SETTING, 1_000)
    existing_df = spark.range(200_000).selectExpr(
        "nullif(string(id), '0') AS key", "id % 20 = 0 AS delivered"
    )
    probe = KeyProbe(existing_df.filter("delivered"), ["key"])
    candidate_counts = dict(
        rows_of(probe.narrow(existing_df).groupBy("delivered").count())
    )
    assert (
        not probe.exact
        and candidate_counts[True] == 10_000
        and candidate_counts[False] < 1_900
    )


def test_incremental_load_reads_batch_at_most_twice(spark, warehouse):
    fact_table = warehouse.raw_table(TRANSACTIONS)
    load_incremental(spark.range(100), fact_table, "id")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    assert (
        load_incremental(
            spark.range(50, 150).mapInArrow(count_rows, "id long"), fact_table, "id"
        ).new_rows
        == 50
    )
    assert rows_read.value <= 200


def test_key_lookup_filters_keyed_table_before_any_shuffle(
    spark, warehouse, plan_of, configure
):
    table = warehouse.keyed_table(MARTS, "things", ["id"])
    table.upsert(spark.range(50_000).withColumn("version", lit(1)))
    table.upsert(spark.range(2, 5_000).withColumn("version", lit(2)))
    configure("spark.sql.autoBroadcastJoinThreshold", 1)
    matched_df = table.read_keys(spark.range(3))
    nodes = re.findall(
        r"Exchange hash|BroadcastHashJoin(?=.*LeftSemi)|FileScan", plan_of(matched_df)
    )
    assert {parent for parent, node in zip(nodes, nodes[1:]) if node == "FileScan"} == {
        "BroadcastHashJoin"
    }
    configure(BROADCAST_SETTING, 1)
    for result_df in (matched_df, table.read_keys(spark.range(3))):
        assert_same_rows(rows_of(result_df), [(0, 1), (1, 1), (2, 2)])


def test_report_checks_materialize_cleaned_transactions(
    spark, hand_worked_dir, plan_of
):
    assert "sheet_transactions" not in plan_of(
        quality.report_checks(spark, hand_worked_dir)
    )


def test_regional_rankings_aggregate_sales_before_distributor_join(
    spark, sample_dir, plan_of, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = plan_of(discover_jobs()["top_products_by_region_quarter"](spark, sample_dir))
    assert (
        "partial_sum"
        in plan[plan.index("SortMergeJoin") : plan.index("sheet_transactions")]
    )


@pytest.fixture
def written_plans(monkeypatch, configure) -> list[str]:
    """Capture the physical plan of every DataFrame a test writes, with automatic broadcast joins disabled."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.maxMetadataStringLength", 10_000)
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    return plans


def test_training_data_is_aggregated_before_dimension_joins(
    spark, hand_worked_dir, written_plans
):
    sheets = TRANSACTIONS, DISTRIBUTORS, PRODUCTS, CALENDAR
    transactions_df, distributors_df, products_df, calendar_df = load_staged(
        spark, hand_worked_dir, *sheets
    )
    anomalies.build_daily_series(
        transactions_df, distributors_df, products_df, calendar_df
    )
    returns.aggregate_history(transactions_df, products_df, distributors_df)
    nodes = re.findall(
        r"SortMergeJoin|partial_(?=sum|count)|FileScan(?=.*sheet_transactions)",
        "".join(written_plans),
    )
    assert [parent for parent, node in zip(nodes, nodes[1:]) if node == "FileScan"] == [
        "partial_"
    ] * 3


def test_quarantine_runs_each_join_once(
    spark, hand_worked_dir, warehouse, written_plans
):
    quality.quarantine_transactions(spark, hand_worked_dir, warehouse)
    assert "".join(written_plans).count("SortMergeJoin") == 3


def test_first_per_group_applies_group_limit_before_shuffle(spark, plan_of):
    plan = plan_of(
        first_per_group(
            spark.range(9).selectExpr("id", "id % 2 AS key"), ["key"], ["id"]
        )
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize(
    "join",
    [
        lambda fact_df, dim_df: join_dimension_attributes(
            fact_df, dim_df, "key", "label"
        ),
        lambda fact_df, dim_df: check_relationship(fact_df, "key", dim_df, "key"),
        lambda fact_df, _: keep_earliest_load_per_key(fact_df, "key", ["load"]),
    ],
    ids=["attributes", "relationship", "first arrivals"],
)
def test_aqe_splits_skewed_partition_when_broadcast_is_disabled(
    spark, plan_of, configure, join
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    configure("spark.sql.shuffle.partitions", 64)
    skewed_key_expr = "string(if(id % 3 = 0, 0, id)) AS key"
    fact_df = spark.range(60_000, numPartitions=8).selectExpr(
        "id", "id % 2 AS load", skewed_key_expr
    )
    dim_df = spark.range(30_000).selectExpr("string(id) AS key", "id AS label")
    joined_df = join(fact_df, dim_df)
    joined_df.collect()
    assert "skew=true" in plan_of(joined_df)


def test_key_repairs_aggregate_transactions_before_any_shuffle_or_join(
    spark, sample_dir, plan_of
):
    nodes = re.findall(
        r"Join|Exchange|partial_count|FileScan(?=.*sheet_transactions)",
        plan_of(quality.suggest_key_repairs(spark, sample_dir)),
    )
    assert [parent for parent, node in zip(nodes, nodes[1:]) if node == "FileScan"] == [
        "partial_count"
    ]
