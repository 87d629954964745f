"""Tests for data quality rules, audits and quarantining invalid records."""

import re
from datetime import date

import pytest

from tallyhouse.jobs import quality
from tallyhouse.operators.cleaning import clean_transactions
from tallyhouse.operators.frames import create_literal_df
from tallyhouse.quality import audits, checks
from tallyhouse.quality.checks import (
    DataQualityError,
    raise_on_failed_checks,
    run_checks,
)
from tallyhouse.quality.rules import ALL_RULES, REPORT_RULES, STAGING_RULES, Rule
from tallyhouse.schemas import TRANSACTIONS
from tallyhouse.storage.warehouse import AUDIT, STAGING
from tests.support.compare import assert_matches, run_reference_sql, sort_rows, rows_of
from tests.support.tables import make_sheet_df, make_sale


def test_all_41_rules_are_declared_once():
    assert (len(STAGING_RULES), len(REPORT_RULES), len(set(ALL_RULES))) == (24, 17, 41)


def test_run_checks_supports_custom_rules_and_models(spark):
    models = {
        "child": create_literal_df(
            spark, [[1], [1], [1], [2], [2], [3], [None], [None]], "code int"
        ),
        "parent": create_literal_df(spark, [[2], [2], [4], [4], [None]], "code int"),
    }
    rules = [
        Rule("child", "code", "not_null"),
        Rule("child", "code", "unique"),
        Rule("child", "code", "relationships", parent="parent"),
        Rule("child", "code", "accepted_values", accepted=("1", "2", "3")),
    ]
    results_df = run_checks(models, rules)
    assert sort_rows(rows_of(results_df, "rule", "failures", "passed")) == [
        ("accepted_values", 0, True),
        ("not_null", 2, False),
        ("relationships", 4, False),
        ("unique", 2, False),
    ]
    with pytest.raises(
        DataQualityError, match=r"3 rules failed: child.code not_null \(2\)"
    ):
        raise_on_failed_checks(results_df)
    raise_on_failed_checks(run_checks(models, rules[3:]))


def get_repartition_counts(plan: str) -> list[int]:
    return [
        int(count)
        for count in re.findall(r"value#\d+, (\d+)\), REPARTITION_BY_NUM", plan)
    ]


@pytest.mark.parametrize("size, tasks", [(1_200_000, 3), (4_800_000, 10)])
def test_unique_check_scales_partitions_and_shuffles_before_aggregating(
    spark, plan_of, size, tasks
):
    plan = plan_of(
        run_checks(
            {"facts": spark.range(size, numPartitions=1)},
            [Rule("facts", "id", "unique")],
        )
    )
    assert get_repartition_counts(plan) == [tasks]
    nodes = re.findall("Exchange|Aggregate|Range", plan)
    assert [parent for parent, child in zip(nodes, nodes[1:]) if child == "Range"] == [
        "Exchange"
    ]


def test_unique_check_counts_skewed_keys_exactly_without_repartitioning_them(
    spark, plan_of, monkeypatch
):
    monkeypatch.setattr(checks, "KEYS_PER_TASK", 1_000)
    code_expr = (
        "CASE WHEN id < 3500 THEN id % 3000 WHEN id < 13500 THEN 2999 END AS code"
    )
    models = {
        "child": spark.range(20_000).selectExpr(code_expr, "id"),
        "parent": spark.range(2_990).toDF("code"),
    }
    rules = [
        Rule("child", "code", "not_null"),
        Rule("child", "code", "unique"),
        Rule("child", "code", "relationships", parent="parent"),
        Rule("child", "id", "not_null"),
    ]
    results_df = run_checks(models, rules)
    assert get_repartition_counts(plan_of(results_df)) == [7]
    assert sort_rows(rows_of(results_df, "column_name", "rule", "failures")) == [
        ("code", "not_null", 6_500),
        ("code", "relationships", 10_010),
        ("code", "unique", 501),
        ("id", "not_null", 0),
    ]


@pytest.mark.parametrize(
    "kind, parent", [("positive", None), ("relationships", None), ("unique", "other")]
)
def test_rejects_invalid_rule(kind, parent):
    with pytest.raises(ValueError):
        Rule("model", "column", kind, parent)


def test_every_transaction_is_either_valid_or_quarantined_unchanged(
    spark, messy_dir, warehouse
):
    quality.quarantine_transactions(spark, messy_dir, warehouse)
    valid_df = warehouse.read_table(STAGING, "valid_transactions")
    quarantined_df = warehouse.read_table(AUDIT, "quarantined_transactions")
    assert not valid_df.isEmpty()
    assert_matches(
        valid_df.unionByName(quarantined_df.drop("reasons")),
        run_reference_sql("stage_transactions", messy_dir),
    )


def test_accepted_statuses_are_configurable(spark, hand_worked_dir):
    violations_df = quality.check_accepted_values(
        spark, hand_worked_dir, ["Pending", "Cancelled"]
    )
    assert sort_rows(rows_of(violations_df)) == [
        ("Completed", 5, 2),
        ("Returned", 2, 2),
    ]


def test_formula_audit_flags_differences_above_tolerance(spark):
    entered_values = {
        "discount_amount_ngn": 2.0,
        "revenue_ngn": 102.01,
        "gross_profit_ngn": None,
    }
    sheet_df = make_sheet_df(spark, TRANSACTIONS, [make_sale(**entered_values)])
    assert rows_of(
        audits.find_formula_errors(sheet_df), "column_name", "difference"
    ) == [
        ("revenue_ngn", 2.01),
        ("gross_profit_ngn", None),
    ]
    assert audits.find_formula_errors(sheet_df, tolerance=1).count() == 3


def test_median_price_averages_middle_values_for_even_count(spark):
    prices = [49.0, 50.0, 90.0, 110.0, 200.0, 201.0, float("inf"), -1.0]
    cleaned_df = clean_transactions(
        make_sheet_df(
            spark, TRANSACTIONS, [make_sale(unit_price_ngn=price) for price in prices]
        )
    )
    assert sort_rows(
        rows_of(
            audits.find_price_outliers(cleaned_df), "unit_price_ngn", "median_price_ngn"
        )
    ) == [
        (49, 100),
        (201, 100),
    ]
    assert audits.find_price_outliers(cleaned_df, factor=1.5).count() == 4


def test_suggests_distributor_from_latest_date_with_non_null_distributor(spark):
    visits = [
        (1, None),
        (2, "d2"),
        (2, "d2"),
        (2, "d1"),
        (4, None),
        (4, None),
        (5, "d9"),
    ]
    rows = [
        make_sale(f"t{day}", transaction_date=date(2024, 7, day), distributor_id=key)
        for day, key in visits
    ]
    suggestions_df = audits.suggest_distributors(
        make_sheet_df(spark, TRANSACTIONS, rows)
    )
    assert sort_rows(
        rows_of(suggestions_df.drop("transaction_date", "salesperson_id"))
    ) == [
        ("t1", None, None, 0),
        ("t4", "d2", date(2024, 7, 2), 2),
        ("t4", "d2", date(2024, 7, 2), 2),
    ]
