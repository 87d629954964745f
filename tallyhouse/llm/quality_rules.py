"""Quality filtering by weak supervision, which requires no labeled data.

Each rule is a labeling function that votes good, votes bad or abstains. Its class-conditional vote rates are
learned from agreement among the rules by expectation-maximization (Dawid and Skene, 1979). Documents are filtered
on the posterior probability, so a single unreliable rule cannot override all the others.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, lit

from tallyhouse.llm.columns import (
    pack_row,
    logistic,
    named,
    materialize_metrics,
    unpack_with_results,
)
from tallyhouse.llm.text_statistics import STATISTICS, text_statistics

BAD, ABSTAIN, GOOD = -1, 0, 1
# The model is fitted on vote pattern counts. This limit caps the number of patterns at 531,441.
MAX_RULES = 12
# Documents matching this condition are rejected regardless of the rule votes.
BASE_FAILURE_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

# Pseudo-counts (bad, abstain, good) for each rule on bad and on good documents. They prevent label switching
# and regularize the model when the corpus is tiny or contains only one class.
_PRIOR_VOTES = np.array([[4.0, 4.0, 2.0], [0.5, 3.5, 6.0]])
_MAX_ITERATIONS, _TOLERANCE = 500, 1e-9


class Rule(NamedTuple):
    """SQL predicates on `text_statistics` for voting bad or good. The rule abstains if neither matches."""

    name: str
    bad: str
    good: str = "false"


RULES = (
    Rule(
        "symbols", bad="n_symbols > 0.1 * n_words", good="n_symbols <= 0.01 * n_words"
    ),
    Rule(
        "plain_words",
        bad="n_plain_words < 0.8 * n_words",
        good="n_plain_words >= 0.9 * n_words",
    ),
    Rule(
        "function_words",
        bad="n_short_words < 0.1 * n_words",
        good="n_short_words >= 0.15 * n_words",
    ),
    Rule(
        "word_length",
        bad="word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
        good="word_chars BETWEEN 4 * n_words AND 7 * n_words",
    ),
    Rule("shouting", bad="n_shouted_words > 0.3 * n_words"),
    Rule("exclamations", bad="n_exclamations > 0.2 * n_words"),
    Rule("stuttering", bad="n_stutters > 0.2 * n_words"),
    Rule(
        "repeated_phrases",
        bad="n_repeat_words > 0.4 * n_words",
        good="n_repeat_words <= 0.2 * n_words",
    ),
    Rule("repeated_lines", bad="n_dup_lines > 0.3 * n_lines"),
    Rule(
        "vocabulary",
        bad="n_distinct_words < 3 * sqrt(n_words)",
        good="n_distinct_words >= 5 * sqrt(n_words)",
    ),
    Rule(
        "sentence_ends",
        bad="n_ended_lines < 0.3 * n_lines",
        good="n_ended_lines >= 0.7 * n_lines",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """A Dawid-Skene label model.

    `vote_rates[c, r, v + 1]` is the probability that rule r votes v on a bad (c = 0) or good (c = 1) document.
    """

    good_share: float
    vote_rates: np.ndarray

    @property
    def accuracies(self) -> np.ndarray:
        """The estimated accuracy of each rule, excluding abstentions."""
        joint_bad = (1 - self.good_share) * self.vote_rates[0]
        joint_good = self.good_share * self.vote_rates[1]
        correct = joint_bad[:, 0] + joint_good[:, 2]
        incorrect = joint_bad[:, 2] + joint_good[:, 0]
        return correct / (correct + incorrect)

    def log_odds(self) -> tuple[float, np.ndarray]:
        """Return the prior log-odds of a good document and the log-likelihood ratio for each rule and vote."""
        return float(np.log(self.good_share / (1 - self.good_share))), np.log(
            self.vote_rates[1] / self.vote_rates[0]
        )

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        prior, weights = self.log_odds()
        terms = (
            lit(weight.tolist())[votes[rule_index] + 1]
            for rule_index, weight in enumerate(weights)
        )
        return logistic(sum(terms, lit(prior)))


def fit_label_model(votes_df: DataFrame, n_rules: int) -> LabelModel:
    """Fit a label model to the `votes` column of all rows by expectation-maximization."""
    if not 0 < n_rules <= MAX_RULES:
        raise ValueError(f"Give between 1 and {MAX_RULES} rules")
    pattern_counts = sorted(votes_df.groupBy("votes").count().collect())
    counts = np.array([count for _, count in pattern_counts], float)
    votes = np.array([pattern for pattern, _ in pattern_counts]).reshape(-1, n_rules)
    one_hot_votes = votes[:, :, None] == np.array([BAD, ABSTAIN, GOOD])

    def m_step(p_good: np.ndarray) -> LabelModel:
        vote_counts = (
            np.einsum(
                "cp,prv->crv", [counts * (1 - p_good), counts * p_good], one_hot_votes
            )
            + _PRIOR_VOTES[:, None]
        )
        return LabelModel(
            (counts @ p_good + 1) / (counts.sum() + 2),
            vote_counts / vote_counts.sum(axis=2, keepdims=True),
        )

    # Pin documents with no bad votes to the good class. Otherwise, a corpus with very few bad
    # documents would be split into two clusters of good ones.
    has_no_bad_votes = ~(votes == BAD).any(axis=1)
    p_good = 0.5 ** (votes == BAD).sum(axis=1)
    for _ in range(_MAX_ITERATIONS):
        prior, weights = m_step(p_good).log_odds()
        posterior = np.exp(
            -np.logaddexp(0, -prior - np.einsum("prv,rv->p", one_hot_votes, weights))
        )
        p_good, prev_p_good = np.where(has_no_bad_votes, 1.0, posterior), p_good
        if np.abs(p_good - prev_p_good).max(initial=0) < _TOLERANCE:
            break
    return m_step(p_good)


def apply_quality_rules(
    documents: DataFrame,
    *,
    rules: Sequence[Rule] = RULES,
    threshold: float = 0.5,
    base_failure: str = BASE_FAILURE_CONDITION,
    keep: Sequence[str] | None = None,
    text_column: str = "text",
) -> tuple[DataFrame, LabelModel]:
    """Score every document and return the results with the label model, fitted on rows with at least one word.

    The output has the columns in `keep` (all by default), the `text_statistics`, `votes` (one per rule),
    `quality` (the posterior), `base_failed`, and `kept` (not `base_failed` and `quality >= threshold`).
    Texts are read in full, and a second time only if they are included in the output. Only vote pattern counts
    are shuffled.

    For null or blank texts, all rules abstain and the base check fails. Duplicate rows are all counted and get
    the same result. The threshold is inclusive. Empty input returns no rows and the prior as the model.
    Output columns overwrite input columns with the same name.
    """
    stats_df = documents.select(
        pack_row(documents, keep),
        text_statistics(named(text_column)).alias("statistics"),
    )
    votes = [
        expr(
            f"CASE WHEN n_words = 0 THEN {ABSTAIN} WHEN {bad} THEN {BAD} WHEN {good} THEN {GOOD} ELSE {ABSTAIN} END"
        )
        for _, bad, good in rules
    ]
    votes_df = stats_df.select("row", "statistics.*").withColumn("votes", array(*votes))
    materialized_df, votes_df = materialize_metrics(votes_df, text_column)
    model = fit_label_model(materialized_df.filter("n_words > 0"), len(rules))
    scored_df = votes_df.withColumns(
        {"quality": model.probability(col("votes")), "base_failed": expr(base_failure)}
    )
    result_columns = {
        name: col(name) for name in (*STATISTICS, "votes", "quality", "base_failed")
    }
    return (
        unpack_with_results(
            scored_df,
            **result_columns,
            kept=~col("base_failed") & (col("quality") >= threshold),
        ),
        model,
    )
