"""Distributor segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    count_distinct,
    datediff,
    expm1,
    lit,
    log1p,
    stddev_pop,
)

from tallyhouse.functions.money import sum_money
from tallyhouse.operators.frames import filter_sales
from tallyhouse.storage.scratch import materialize_with_metrics

RFM_COLUMNS = ("recency_days", "trading_days", "revenue_ngn")


def build_rfm_profiles(transactions: DataFrame, as_of: date) -> DataFrame:
    """Compute each distributor's RFM features from its staged sales with positive revenue up to `as_of`."""
    return (
        filter_sales(transactions, "distributor_id")
        .filter((col("transaction_date") <= as_of) & (col("revenue_ngn") > 0))
        .groupBy("distributor_id")
        .agg(
            datediff(lit(as_of), F.max("transaction_date")).alias("recency_days"),
            count_distinct("transaction_date").alias("trading_days"),
            sum_money("revenue_ngn").alias("revenue_ngn"),
        )
    )


def assign_segments(
    profiles: DataFrame, n_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Assign a `segment` using k-means, numbered from 0 in descending order of centroid revenue.

    The features are heavy-tailed and in different units, so they are log-transformed and standardized first.
    The scaled features are added as `point`.
    """
    log_features = [log1p(column) for column in RFM_COLUMNS]
    materialized, stats = materialize_with_metrics(
        profiles,
        rows=count("*"),
        means=array(*map(avg, log_features)),
        spreads=array(*map(stddev_pop, log_features)),
    )
    standardized = (
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, mean, stddev in zip(log_features, stats["means"], stats["spreads"])
    )
    points = materialized.withColumn("point", array(*standardized))
    if not stats["rows"]:
        return points.withColumn("segment", lit(0))

    vectors = points.withColumn("features", array_to_vector("point"))
    model = KMeans(k=n_segments, seed=seed, tol=0.02).fit(vectors)
    centroid_revenues = [
        centroid[RFM_COLUMNS.index("revenue_ngn")]
        for centroid in model.clusterCenters()
    ]
    ranked_clusters = sorted(
        range(len(centroid_revenues)), key=centroid_revenues.__getitem__, reverse=True
    )
    segment = array_position(lit(ranked_clusters), col("prediction")) - 1
    return model.transform(vectors).select(
        *points.columns, segment.cast("int").alias("segment")
    )


def compute_segment_centroids(segmented: DataFrame) -> DataFrame:
    """Return each segment's size and its centroid in both standardized and original units."""
    return segmented.groupBy("segment").agg(
        count("*").alias("distributors"),
        array(*(avg(col("point")[axis]) for axis in range(len(RFM_COLUMNS)))).alias(
            "centre"
        ),
        *(
            expm1(avg(log1p(column))).alias(f"typical_{column}")
            for column in RFM_COLUMNS
        ),
    )
