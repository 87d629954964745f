"""Document quality scoring that combines a text classifier with hierarchical host and path priors.

Each host's rate of good documents is modeled as a beta distribution around the corpus rate, and each path's as a
beta distribution around its host's rate. The dispersion is estimated from the corpus itself (empirical Bayes).
Sites with few documents are therefore shrunk toward their parent's rate, while large sites are dominated by their
own data. A document's posterior odds are its path's prior odds times the likelihood ratio of its text.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    log,
    log1p,
    sqrt,
    when,
    xxhash64,
)

from tallyhouse.llm.columns import (
    pack_row,
    logistic,
    named,
    materialize_metrics,
    unpack_with_results,
)
from tallyhouse.llm.text_statistics import STATISTICS, text_statistics
from tallyhouse.operators.joins import join_null_safe, materialize_for_join
from tallyhouse.storage.scratch import materialize_with_metrics

_RIDGE_PENALTY = 0.1
_MAX_NEWTON_STEPS = 50
# Bounds on prior strength, as a document pseudo-count. The upper bound represents no between-site variance.
_MIN_STRENGTH, _MAX_STRENGTH = 2.0, 1e9


def _build_features(statistics: Column) -> list[Column]:
    """Return sqrt(log1p(rate)) for each count's per-word or per-line rate, plus an inverse-sqrt length feature."""
    n_words, n_lines = (
        greatest(statistics[name], lit(1)) for name in ("n_words", "n_lines")
    )
    per_line_stats = ("n_dup_lines", "n_ended_lines")
    rates = [
        statistics[name] / (n_lines if name in per_line_stats else n_words)
        for name in STATISTICS
        if name != "n_words"
    ]
    return [*(sqrt(log1p(rate)) for rate in rates), 1 / sqrt(n_words)]


@dataclass(frozen=True)
class QualityClassifier:
    """A logistic regression model with the training set's class prior removed from its intercept."""

    intercept: float
    weights: tuple[float, ...]

    def evidence(self, statistics: Column) -> Column:
        """Return the log-likelihood ratio (good versus bad) of the given `text_statistics`."""
        terms = (
            weight * feature
            for weight, feature in zip(self.weights, _build_features(statistics))
        )
        return sum(terms, lit(self.intercept))


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> QualityClassifier:
    """Fit ridge logistic regression using Newton's method with step halving."""
    design = np.column_stack([np.ones(len(labels)), features])
    penalty = _RIDGE_PENALTY * (np.arange(design.shape[1]) > 0)

    def compute_loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, (1 - 2 * labels) * (design @ weights)).sum()
            + penalty @ weights**2 / 2
        )

    weights = np.zeros(design.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        probabilities = np.exp(-np.logaddexp(0, -design @ weights))
        hessian = design.T @ (
            design * (probabilities * (1 - probabilities))[:, None]
        ) + np.diag(penalty)
        step = np.linalg.solve(
            hessian, design.T @ (labels - probabilities) - penalty * weights
        )
        while compute_loss(weights + step) > compute_loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    base_rate = labels.mean()
    return QualityClassifier(
        float(weights[0] - math.log(base_rate / (1 - base_rate))),
        tuple(weights[1:].tolist()),
    )


def train_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityClassifier:
    """Fit the classifier on at most `max_examples` labeled documents, sampled by id hash.

    A label of 1 or true marks a good document. Null labels and ids are dropped, and examples are deduplicated.
    If fewer than two classes remain, returns a neutral classifier whose evidence is always 0.
    """
    texts_df = documents.select(
        named(id_column).alias("id"), named(text_column).alias("text")
    )
    valid_labels_df = labels.select(
        named(id_column).alias("id"), named(label_column).cast("boolean").alias("good")
    ).dropna()
    sort_keys = [xxhash64("id"), "good"]
    sampled_df = (
        texts_df.select("id")
        .join(valid_labels_df.distinct(), "id")
        .distinct()
        .orderBy(*sort_keys)
        .limit(max_examples)
    )
    examples = (
        texts_df.join(broadcast(sampled_df), "id")
        .select("id", "good", text_statistics(col("text")).alias("statistics"))
        .distinct()
        .orderBy(*sort_keys, "statistics")
        .limit(max_examples)
        .select(col("good").cast("double"), *_build_features(col("statistics")))
        .collect()
    )
    if len({example[0] for example in examples}) < 2:
        return QualityClassifier(0.0, ())
    training_data = np.array(examples)
    return _fit_logistic(training_data[:, 1:], training_data[:, 0])


def _estimate_prior_strength(sites_df: DataFrame, parent_keys: Sequence[str]) -> float:
    """Estimate the strength of the parent prior, as a document pseudo-count, using the ANOVA estimator.

    `sites_df` contains each site's document count (`n`) and expected number of good documents (`good`).
    """
    parents_df = sites_df.groupBy(*parent_keys).agg(
        count("*").alias("sites"),
        F.sum("n").alias("n"),
        F.sum("good").alias("good"),
        expr("sum(good * good / n)").alias("squares"),
        expr("sum(n * n)").alias("n_squares"),
    )
    ss_between, ss_within, dof_between, dof_within, size_weight = parents_df.selectExpr(
        "sum(squares - good * good / n)",
        "sum(good - squares)",
        "sum(sites - 1)",
        "sum(n - sites)",
        "sum(n - n_squares / n)",
    ).first()
    if not dof_between or not dof_within:
        return _MAX_STRENGTH
    var_within = ss_within / dof_within
    var_between = (ss_between - dof_between * var_within) / size_weight
    return (
        min(max(var_within / var_between, _MIN_STRENGTH), _MAX_STRENGTH)
        if var_between > 0
        else _MAX_STRENGTH
    )


def _estimate_site_priors(scored_df: DataFrame) -> tuple[DataFrame, float]:
    """Return the document count `n`, expected `good` count and `host_prior` for each `host` and `path`.

    Each path is excluded from its own host's totals to avoid double-counting evidence. The second return value
    is the strength of the host prior for a path, as a document pseudo-count.
    """
    aggregations = [F.sum("n").alias("n"), F.sum("good").alias("good")]
    documents = scored_df.select(
        "host", "path", lit(1.0).alias("n"), col("alone").alias("good")
    )
    path_totals_df = documents.groupBy("host", "path").agg(*aggregations)
    paths_df, corpus_totals = materialize_with_metrics(
        path_totals_df, n=F.sum("n"), good=F.sum("good")
    )
    hosts_df = paths_df.groupBy("host").agg(*aggregations)
    corpus_rate = ((corpus_totals["good"] or 0) + 1) / ((corpus_totals["n"] or 0) + 2)
    host_strength = _estimate_prior_strength(hosts_df, [])
    path_strength = _estimate_prior_strength(paths_df, ["host"])

    host_prior = (expr("host_good - good") + host_strength * corpus_rate) / (
        expr("host_n - n") + host_strength
    )
    sites_df = join_null_safe(
        paths_df, hosts_df.toDF("host", "host_n", "host_good"), ["host"], "inner"
    )
    return (
        materialize_for_join(
            sites_df.select("host", "path", "n", "good", host_prior.alias("host_prior"))
        ),
        path_strength,
    )


def _estimate_corpus_log_odds(evidence_df: DataFrame) -> float:
    """Estimate the corpus-wide log-odds of a good document by expectation-maximization.

    Runs on a histogram of all documents' evidence, which has at most 601 bins.
    """
    evidence_bin = F.round(greatest(least("evidence", lit(30)), lit(-30)), 1)
    values, counts = (
        np.array(sorted(evidence_df.groupBy(evidence_bin).count().collect()), float)
        .reshape(-1, 2)
        .T
    )
    log_odds = 0.0
    for _ in range(200):
        expected_good = counts @ (1 / (1 + np.exp(-values - log_odds)))
        log_odds = math.log((expected_good + 1) / (counts.sum() - expected_good + 1))
    return log_odds


def _score_documents(
    documents: DataFrame,
    classifier: QualityClassifier,
    host: Column,
    path: Column,
    keep: Sequence[str] | None,
    text_column: str,
) -> DataFrame:
    stats_df = documents.select(
        pack_row(documents, keep),
        host.alias("host"),
        path.alias("path"),
        text_statistics(named(text_column)).alias("statistics"),
    )
    evidence = classifier.evidence(col("statistics")).alias("evidence")
    materialized_df, scored_df = materialize_metrics(
        stats_df.select("row", "host", "path", evidence, "statistics.n_words"),
        text_column,
    )
    text_posterior = logistic(
        col("evidence") + _estimate_corpus_log_odds(materialized_df)
    )
    sites_df, path_strength = _estimate_site_priors(
        materialized_df.withColumn("alone", text_posterior)
    )
    # Leave-one-out: exclude each document from its own path's totals.
    path_prior = (col("good") - text_posterior + path_strength * col("host_prior")) / (
        col("n") - 1 + path_strength
    )
    scored_df = join_null_safe(
        scored_df, sites_df, ["host", "path"], "left"
    ).withColumn("path_prior", path_prior)
    clipped_prior = least(greatest("path_prior", lit(1e-9)), lit(1 - 1e-9))
    quality = logistic(col("evidence") + log(clipped_prior / (1 - clipped_prior)))
    return scored_df.withColumn(
        "quality", when(col("n_words") > 0, quality).otherwise(0.0)
    )


def score_quality(
    documents: DataFrame,
    classifier: QualityClassifier,
    host: Column,
    path: Column,
    *,
    threshold: float = 0.5,
    keep: Sequence[str] | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Score every document and return the columns in `keep` (all by default) with the quality columns.

    `evidence` is the classifier's log-likelihood ratio, `host_prior` and `path_prior` are shrinkage estimates of
    the rate of good documents, `quality` is the posterior probability, and `kept` is `quality >= threshold`.
    Texts are read in full, and a second time only if they are included in the output. Site totals use a grouped
    aggregation, so hot keys add no extra cost.

    Null or blank texts have quality 0. A null host or path is treated like any other site. Duplicate rows are
    all counted. Empty input returns no rows. Output columns overwrite input columns with the same name.
    """
    scored_df = _score_documents(documents, classifier, host, path, keep, text_column)
    result_columns = {
        name: col(name) for name in ("evidence", "host_prior", "path_prior", "quality")
    }
    return unpack_with_results(
        scored_df, **result_columns, kept=col("quality") >= threshold
    )


def filter_quality_documents(
    documents: DataFrame,
    classifier: QualityClassifier,
    host: Column,
    path: Column,
    *,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that `score_quality` marks as `kept`, with only their original columns."""
    scored_df = _score_documents(documents, classifier, host, path, None, text_column)
    return unpack_with_results(scored_df.filter(col("quality") >= threshold))
