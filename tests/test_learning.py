"""Tests for fitted models: holdout accuracy, data leakage and edge cases."""

import math
import random
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from tallyhouse.jobs import learning
from tallyhouse.jobs.inputs import load_staged
from tallyhouse.learning import recommendations
from tallyhouse.learning.anomalies import flag_anomalies
from tallyhouse.learning.demand import forecast_demand
from tallyhouse.learning.returns import ReturnRiskModel, add_feature_columns
from tallyhouse.operators.frames import create_literal_df
from tallyhouse.schemas import CALENDAR, DISTRIBUTORS, PRODUCTS, TRANSACTIONS
from tallyhouse.storage.warehouse import AUDIT
from tests.support.compare import assert_same_rows, rows_of, select
from tests.support.tables import (
    generate_messy_tables,
    model,
    make_sale,
    write_input_folder,
)

parametrize_folders = pytest.mark.parametrize("folder", ["large_dir", "messy_dir"])


def write_tables_modified_from_cutoff(folder, cutoff: date, **overrides) -> str:
    """Write the messy tables, applying `overrides` to every transaction dated on or after `cutoff`."""
    sheets, _ = generate_messy_tables(seed=1)
    rows = [
        row | overrides if (row["transaction_date"] or date.min) >= cutoff else row
        for row in sheets[TRANSACTIONS]
    ]
    return write_input_folder(folder, sheets | {TRANSACTIONS: rows})


def test_return_risk_meets_auc_and_calibration_thresholds_on_holdout(
    spark, large_dir, warehouse
):
    scored_pdf = learning.return_risk(spark, large_dir, warehouse).toPandas()
    is_returned = scored_pdf["is_returned"]
    risk = scored_pdf["return_probability"]
    auc = (risk.rank()[is_returned].mean() - (is_returned.sum() + 1) / 2) / (
        ~is_returned
    ).sum()
    assert auc >= 0.7
    assert abs(risk.mean() - is_returned.mean()) <= 0.01
    metrics = warehouse.read_table(AUDIT, "return_risk_quality").first()
    assert (metrics.scored_rows, metrics.area_under_roc) == (
        len(scored_pdf),
        pytest.approx(auc, abs=1e-3),
    )


def test_return_risk_scores_all_holdout_rows_without_label_leakage(
    spark, messy_dir, warehouse, tmp_path
):
    scored_df = learning.return_risk(spark, messy_dir)
    holdout_query = """SELECT transaction_id, transaction_date, is_returned
               FROM stage_transactions WHERE transaction_date >= '2024-07-01'"""
    assert_same_rows(
        rows_of(scored_df.drop("return_probability")), select(messy_dir, holdout_query)
    )
    assert all(0 < risk < 1 for (risk,) in rows_of(scored_df, "return_probability"))

    modified_dir = write_tables_modified_from_cutoff(
        tmp_path / "inputs", date(2024, 7, 1), transaction_status="Returned"
    )
    learning.return_risk(spark, modified_dir, warehouse)
    saved_model = ReturnRiskModel.load(spark, warehouse.folder("fitted", "return_risk"))
    features_df = add_feature_columns(
        *load_staged(spark, messy_dir, TRANSACTIONS, PRODUCTS, DISTRIBUTORS)
    )
    rescored_df = saved_model.score(
        features_df.where("transaction_date >= '2024-07-01'")
    )
    assert_same_rows(rows_of(rescored_df, *scored_df.columns), rows_of(scored_df))


def test_forecast_ignores_holdout_sales(spark, messy_dir, tmp_path):
    modified_dir = write_tables_modified_from_cutoff(
        tmp_path, date(2024, 10, 1), quantity=5_000
    )
    forecasts = (
        learning.demand_forecast(spark, folder).drop("actual_units")
        for folder in (messy_dir, modified_dir)
    )
    assert_same_rows(*map(rows_of, forecasts))


def test_forecast_falls_back_to_mean_for_short_history(spark):
    rows = [
        make_sale(transaction_date=date(2024, month, 5), quantity=units)
        for month, units in ((8, 10), (9, 20))
    ]
    products_df = model(spark, PRODUCTS, [{"product_id": "p1"}])
    forecast_df = forecast_demand(
        model(spark, TRANSACTIONS, rows), products_df, date(2024, 10, 1)
    )
    assert rows_of(forecast_df, "forecast_units") == [(15.0,)] * 3


def test_recommendation_scoring_avoids_joins_and_is_independent_of_tile_size(
    spark, plan_of, monkeypatch
):
    rng = random.Random(0)
    purchases = [
        (f"d{i}", sorted(rng.sample("abcdefghijKLé", 1 + i % 13))) for i in range(40)
    ]
    rows = [
        (distributor_id, products, [rng.randint(1, 3) for _ in products])
        for distributor_id, products in purchases
    ]
    rows += [("loner", ["y"], [1]), ("other loner", ["z"], [1])]
    purchases_df = create_literal_df(
        spark, rows, "distributor_id string, range array<string>, lines array<bigint>"
    )
    single_tile_df = recommendations.recommend(purchases_df)
    assert "Join" not in plan_of(single_tile_df)
    monkeypatch.setattr(recommendations, "TILE_PURCHASES", 10)
    monkeypatch.setattr(recommendations, "TILE_SHARES", 20)
    assert_same_rows(
        rows_of(recommendations.recommend(purchases_df)), rows_of(single_tile_df)
    )


def test_recommendations_ignore_holdout_sales(spark, messy_dir, tmp_path):
    modified_dir = write_tables_modified_from_cutoff(
        tmp_path, date(2024, 7, 1), product_id="e"
    )
    results = (
        learning.recommend_products(spark, folder).drop("bought_later")
        for folder in (messy_dir, modified_dir)
    )
    assert_same_rows(*map(rows_of, results))


def test_flags_injected_anomalies_but_not_seasonal_peaks(spark):
    rng = random.Random(0)
    anomaly_factors = {
        date(2023, 5, 9): 2.0,
        date(2024, 3, 3): 4.0,
        date(2024, 12, 11): 0.5,
        date(2024, 8, 14): 0.0,
    }
    rows = [
        ("region", "Single day", date(2024, 1, 1), Decimal(5)),
        ("region", "Refund", date(2024, 1, 1), Decimal(-5)),
    ]
    for offset in range(731):
        day = date(2023, 1, 1) + timedelta(days=offset)
        baseline = (
            (1 + offset / 1000)
            * (0.25 if day.weekday() == 6 else 1)
            * (1.8 if day.month == 12 else 1)
        )
        revenue = anomaly_factors.get(day, 1) * (
            baseline + rng.gauss(0, 0.06) * math.sqrt(baseline)
        )
        rows += [
            ("region", "North", day, Decimal(round(10_000 * revenue))),
            ("region", "Flat", day, Decimal(7)),
        ]
        rows.append(
            ("region", "Occasional", day, Decimal(500 if rng.random() < 0.05 else 0))
        )
    series_df = create_literal_df(
        spark,
        rows,
        "dimension string, member string, date date, revenue_ngn decimal(28,2)",
    )
    flagged_df = (
        flag_anomalies(series_df)
        .where("is_anomaly")
        .selectExpr("member", "date", "score > 0")
    )
    assert_same_rows(
        rows_of(flagged_df),
        [("North", day, factor > 1) for day, factor in anomaly_factors.items()],
    )


def test_flags_spike_in_intermittent_series_and_trailing_outage(spark, tmp_path):
    rng = random.Random(0)
    days = [date(2023, 1, 2) + timedelta(days=offset) for offset in range(400)]
    days_by_region = {
        "Alternate": [day for day in days if day.weekday() in (0, 2, 4)],
        "Stops": days[:380],
        "Once": days[:1],
    }
    days_by_region["Young"] = days[-12:]
    spikes = {("Alternate", days[140]), ("Young", days[-5])}
    rows = [
        make_sale(
            distributor_id=region, transaction_date=day, quantity=rng.randint(90, 110)
        )
        | ({"quantity": 100_000} if (region, day) in spikes else {})
        for region, active_days in days_by_region.items()
        for day in active_days
    ]
    distributor_rows = [
        {"distributor_id": region, "region": region} for region in days_by_region
    ]
    sheets = {
        TRANSACTIONS: rows,
        DISTRIBUTORS: distributor_rows,
        CALENDAR: [{"date": day} for day in days],
    }
    scored_df = learning.revenue_anomalies(spark, write_input_folder(tmp_path, sheets))
    outage = [("Stops", day) for day in days[380:]]
    assert_same_rows(
        rows_of(scored_df.where("is_anomaly"), "member", "date"), [*spikes, *outage]
    )
    unscored_df = (
        scored_df.where("is_anomaly IS NULL")
        .groupBy("member", "unscored_because")
        .count()
    )
    assert rows_of(unscored_df) == [("Once", "fewer than 3 days with revenue", 400)]
