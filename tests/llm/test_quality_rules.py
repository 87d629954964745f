"""Check text statistics against a reference implementation and the label model against ground truth."""

import random
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.quality_rules import (
    BAD,
    RULES,
    Rule,
    apply_quality_rules,
    fit_label_model,
)
from tallyhouse.operators.frames import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    junk,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support.compare import assert_same_rows, rows_of

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for i in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_reference_for_edge_case_long_and_duplicate_rows(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(["a", "é", "#", " ", " ", "\n"], k=rng.randrange(60)))
        for _ in range(300)
    ]
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *random_texts, prose(rng, 250_000)]
        ),
        (3, "one"),
        (None, "no id"),
    ]
    result_df, _ = apply_quality_rules(
        with_conflicting_columns(make_documents_df(spark, rows), "N_WORDS", "votes")
    )
    assert_same_rows(
        rows_of(result_df, *METRIC_COLUMNS), [reference_counts(*row) for row in rows]
    )
    assert result_df.filter(
        "kept AND base_failed OR quality NOT BETWEEN 0 AND 1 OR kept IS NULL"
    ).isEmpty()
    assert_conflicting_columns_preserved(result_df)


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.9, 0.85, 0.8, 0.7, 0.55])
    true_labels = np.where(rng.random((20_000, 1)) < 0.7, 1, -1)
    votes = np.where(
        rng.random((20_000, 7)) < accuracies, true_labels, -true_labels
    ) * (rng.random((20_000, 7)) < 0.8)
    model = fit_label_model(
        create_literal_df(spark, zip(votes.tolist()), "votes array<int>"), 7
    )
    assert model.good_share == pytest.approx(
        0.7, abs=0.02
    ) and model.accuracies == pytest.approx(accuracies, abs=0.02)


@pytest.mark.parametrize("junk_share", [0.3, 0.0])
def test_unreliable_rule_does_not_reject_good_documents(spark, junk_share):
    rng = random.Random(0)
    rows = [
        (
            doc_id,
            (junk if doc_id < 400 * junk_share else prose)(rng, rng.randint(80, 300)),
        )
        for doc_id in range(400)
    ]
    rules = [*RULES, Rule("superstition", bad="n_words % 5 = 0")]
    result_df, model = apply_quality_rules(make_documents_df(spark, rows), rules=rules)
    assert all(
        row.kept == (row.doc_id >= 400 * junk_share) for row in result_df.collect()
    )
    assert result_df.filter(f"kept AND array_contains(votes, {BAD})").count() > 30
    assert model.accuracies[-1] < 0.5


def test_job_matches_reference_counts_and_labels(spark, sample_dir):
    result_df = jobs.rule_verdicts(spark, sample_dir).drop("quality")
    rows = rows_of(jobs.read_table(spark, sample_dir, "documents"), "doc_id", "text")
    assert_same_rows(
        rows_of(result_df, *METRIC_COLUMNS), [reference_counts(*row) for row in rows]
    )
    labeled_df = result_df.filter("NOT base_failed").join(
        jobs.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    assert np.mean(rows_of(labeled_df.selectExpr("kept = (quality = 1)"))) >= 0.99


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(make_documents_df(spark, []))[0].collect() == []
