"""Machine learning jobs. Those with a cutoff train on data before it and are evaluated on data from then on."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.jobs.inputs import load_cleaned, load_staged
from tallyhouse.learning import anomalies, demand, recommendations, segments
from tallyhouse.learning.evaluation import report_model_metrics
from tallyhouse.learning.returns import (
    ReturnRiskModel,
    evaluate_risk_scores,
    aggregate_history,
    add_feature_columns,
)
from tallyhouse.schemas import CALENDAR, DISTRIBUTORS, PRODUCTS, TRANSACTIONS
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.warehouse import MARTS, Warehouse, WarehouseLike


def return_risk(
    spark: SparkSession,
    data_dir: str,
    warehouse: WarehouseLike = None,
    cutoff: date = date(2024, 7, 1),
) -> DataFrame:
    """Fit and save a return risk model, then predict return probabilities for transactions on or after `cutoff`."""
    warehouse = Warehouse.at(spark, warehouse)
    transactions, *dimensions = load_staged(
        spark, data_dir, TRANSACTIONS, PRODUCTS, DISTRIBUTORS
    )
    is_training = col("transaction_date") < cutoff
    training_data = aggregate_history(transactions.filter(is_training), *dimensions)
    model = ReturnRiskModel.fit(
        training_data, warehouse.folder("fitted", "return_risk")
    )
    scored = model.score(
        add_feature_columns(transactions.filter(~is_training), *dimensions)
    )
    risk_scores = scored.select(
        "transaction_id", "transaction_date", "is_returned", "return_probability"
    )
    published = warehouse.publish(risk_scores, MARTS, "return_risk")
    report_model_metrics(evaluate_risk_scores(published), warehouse, "return_risk")
    return published


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    warehouse: WarehouseLike = None,
    cutoff: date = date(2024, 10, 1),
) -> DataFrame:
    """Forecast three months of unit demand per product and record the error versus a naive last-month baseline."""
    warehouse = Warehouse.at(spark, warehouse)
    forecast = demand.forecast_demand(
        *load_staged(spark, data_dir, TRANSACTIONS, PRODUCTS), cutoff
    )
    published = warehouse.publish(forecast, MARTS, "demand_forecast")
    report_model_metrics(
        demand.compute_forecast_errors(published), warehouse, "demand_forecast"
    )
    return published


def discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's order quantity multiplier per additional percentage point of discount."""
    return demand.fit_discount_response(load_cleaned(spark, data_dir, TRANSACTIONS))


def distributor_segments(
    spark: SparkSession,
    data_dir: str,
    warehouse: WarehouseLike = None,
    as_of: date = date(2024, 12, 31),
) -> DataFrame:
    """Cluster distributors into five RFM segments and publish each segment's centroid and size."""
    profiles = segments.build_rfm_profiles(
        *load_staged(spark, data_dir, TRANSACTIONS), as_of
    )
    segmented = segments.assign_segments(profiles)
    Warehouse.at(spark, warehouse).publish(
        segments.compute_segment_centroids(segmented), MARTS, "segment_centres"
    )
    return segmented.drop("point")


def recommend_products(
    spark: SparkSession,
    data_dir: str,
    warehouse: WarehouseLike = None,
    cutoff: date = date(2024, 7, 1),
    limit: int = 5,
) -> DataFrame:
    """Recommend new products to each distributor and record the hit rate versus a popularity baseline."""
    warehouse = Warehouse.at(spark, warehouse)
    history = materialize(
        recommendations.build_purchase_history(
            *load_staged(spark, data_dir, TRANSACTIONS, PRODUCTS), cutoff
        )
    )
    purchases = materialize(recommendations.collect_purchased_products(history))
    peer_based = recommendations.add_purchase_outcome(
        recommendations.recommend(purchases, limit), history
    )
    baseline = recommendations.add_purchase_outcome(
        recommendations.recommend(purchases, limit, by_peers=False), history
    )
    published = warehouse.publish(peer_based, MARTS, "recommended_products")
    report_model_metrics(
        recommendations.compute_hit_rates(published, baseline),
        warehouse,
        "recommended_products",
    )
    return published


def revenue_anomalies(
    spark: SparkSession, data_dir: str, threshold: float = 4.0
) -> DataFrame:
    """Return actual and expected daily revenue for each region and each category, with anomalies flagged."""
    series = anomalies.build_daily_series(
        *load_staged(spark, data_dir, TRANSACTIONS, DISTRIBUTORS, PRODUCTS, CALENDAR)
    )
    return anomalies.flag_anomalies(series, threshold)
