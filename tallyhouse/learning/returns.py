"""Model of the probability that a transaction is returned.

A logistic regression is trained on low-cardinality features of a sale. It is fitted to pre-aggregated counts,
so its iterations never rescan the transactions. Product and distributor cardinality is too high to use them
as features; each instead gets a correction factor from its ratio of actual to expected returns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, expr, floor, lit, rint

from tallyhouse.operators.frames import create_literal_df
from tallyhouse.operators.joins import (
    join_null_safe,
    lookup,
    join_dimension_attributes,
    with_category,
)
from tallyhouse.storage.scratch import materialize

_FEATURE_COLUMNS = (
    "delivery_status",
    "payment_method",
    "category",
    "outlet_type",
    "discount_band",
)
_ENTITY_COLUMNS = ("product_id", "distributor_id")
# Pseudo-count added to each entity's actual and expected returns, shrinking its correction factor towards 1.
_PRIOR_RETURNS = 8.0


def add_feature_columns(
    transactions: DataFrame, products: DataFrame, distributors: DataFrame
) -> DataFrame:
    """Add the model's feature columns to staged transactions. None of them depends on the transaction status."""
    return (
        join_dimension_attributes(
            transactions, distributors, "distributor_id", "outlet_type"
        )
        .transform(with_category, products)
        .withColumn(
            "discount_band",
            floor(col("discount_pct").cast("double") / 2.5).cast("string"),
        )
    )


def aggregate_history(
    transactions: DataFrame, products: DataFrame, distributors: DataFrame
) -> DataFrame:
    """Count `lines` by entity, sale attributes and label, then add features. Aggregates before the dimension joins."""
    grouped = transactions.groupBy(
        *_ENTITY_COLUMNS,
        "delivery_status",
        "payment_method",
        "discount_pct",
        "is_returned",
    )
    return materialize(
        add_feature_columns(
            grouped.agg(count("*").alias("lines")), products, distributors
        )
    )


def _hash_features(df: DataFrame) -> DataFrame:
    return FeatureHasher(
        inputCols=list(_FEATURE_COLUMNS), outputCol="features", numFeatures=4096
    ).transform(df)


def _predict_odds(df: DataFrame, regression: LogisticRegressionModel) -> DataFrame:
    log_odds = vector_to_array("rawPrediction")[1]
    return regression.transform(_hash_features(df)).select(
        *df.columns, exp(log_odds).alias("odds")
    )


@dataclass(frozen=True)
class ReturnRiskModel:
    """A logistic regression plus an odds correction `factor` per entity column (`party`) and ID (`party_id`)."""

    regression: LogisticRegressionModel
    corrections: DataFrame

    @classmethod
    def fit(cls, history: DataFrame, model_dir: str) -> ReturnRiskModel:
        """Train on the output of `aggregate_history`, save to `model_dir` and return the reloaded model."""
        spark = history.sparkSession
        label = col("is_returned").cast("double").alias("label")
        counts = materialize(
            history.groupBy(*_FEATURE_COLUMNS, label).agg(F.sum("lines").alias("count"))
        )
        # Add one example per class with null features, so that the fit is defined even without any returns.
        prior = create_literal_df(
            spark, [(0.0, 1), (1.0, 1)], "label double, count bigint"
        )
        training_df = _hash_features(
            counts.unionByName(prior, allowMissingColumns=True)
        )
        fitted_model = LogisticRegression(
            weightCol="count", regParam=1e-4, maxIter=25, tol=1e-5
        ).fit(training_df)
        fitted_model.write().overwrite().save(f"{model_dir}/regression")
        regression = LogisticRegressionModel.load(f"{model_dir}/regression")

        base_odds = _predict_odds(
            counts.select(*_FEATURE_COLUMNS).distinct(), regression
        )
        corrections = (
            join_null_safe(history, base_odds, _FEATURE_COLUMNS, "inner")
            .unpivot(
                ["is_returned", "odds", "lines"],
                list(_ENTITY_COLUMNS),
                "party",
                "party_id",
            )
            .groupBy("party", "party_id")
            .agg(
                expr("sum(if(is_returned, lines, 0))").alias("actual"),
                expr("sum(lines * odds / (1 + odds))").alias("expected"),
            )
            .withColumn(
                "factor",
                (col("actual") + _PRIOR_RETURNS) / (col("expected") + _PRIOR_RETURNS),
            )
        )
        corrections.write.parquet(f"{model_dir}/corrections", "overwrite")
        return cls(regression, spark.read.parquet(f"{model_dir}/corrections"))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> ReturnRiskModel:
        """Load the model that `fit` saved to `model_dir`."""
        return cls(
            LogisticRegressionModel.load(f"{model_dir}/regression"),
            spark.read.parquet(f"{model_dir}/corrections"),
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add `return_probability` to the output of `add_feature_columns`. Unseen entities get no correction."""
        scored = _predict_odds(df, self.regression)
        for entity_col in _ENTITY_COLUMNS:
            factors = self.corrections.filter(col("party") == entity_col).select(
                col("party_id").alias(entity_col), "factor"
            )
            scored = (
                lookup(scored, factors, [entity_col])
                .withColumn("odds", expr("odds * nvl(factor, 1)"))
                .drop("factor")
            )
        return scored.select(
            *df.columns, expr("odds / (1 + odds)").alias("return_probability")
        )


def evaluate_risk_scores(scored: DataFrame) -> DataFrame:
    """Compute the row count, ROC AUC, mean predicted probability and actual return rate of scored rows.

    The ROC curve is built from counts per probability rounded to four decimals, which avoids sorting the rows.
    """
    label = col("is_returned").cast("double")
    bin_counts = scored.groupBy(
        rint(col("return_probability") * 10_000).alias("step"), label.alias("label")
    ).count()
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="step", weightCol="count", numBins=0
    ).evaluate(bin_counts)
    return scored.agg(
        count("*").alias("scored_rows"),
        lit(auc).alias("area_under_roc"),
        avg("return_probability").alias("mean_probability"),
        avg(label).alias("share_returned"),
    )
