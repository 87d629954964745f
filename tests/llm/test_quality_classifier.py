"""Tests for the quality classifier and the shrinkage of host and path priors."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from tallyhouse.llm import jobs
from tallyhouse.llm.quality_classifier import (
    QualityClassifier,
    filter_quality_documents,
    score_quality,
    train_quality_classifier,
)
from tallyhouse.llm.urls import extract_host, extract_path_section
from tallyhouse.operators.frames import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    junk,
    prose,
    with_conflicting_columns,
)
from tests.support.compare import rows_of

GOOD = "one two three"
UNCLEAR = "one two"
BAD = "one"


class WordCountStubClassifier(QualityClassifier):
    """Stub that scores three words as confidently good, one as confidently bad and two as neutral."""

    def evidence(self, statistics):
        return 12.0 * (statistics["n_words"] - 2)


def score_by_url(spark, texts_by_url: dict[str, list[str]]):
    pages = [(url, text) for url, texts in texts_by_url.items() for text in texts]
    pages_df = create_literal_df(spark, pages, "url string, text string")
    return score_quality(
        pages_df,
        WordCountStubClassifier(0, ()),
        extract_host(col("url")),
        extract_path_section(col("url")),
    )


def test_ambiguous_document_falls_back_to_available_path_and_host_priors(spark):
    texts_by_url = {
        f"https://{name}{index}.example/{path}/": [text] * 40 + [GOOD, BAD]
        for name, text in [("good", GOOD), ("bad", BAD)]
        for index in range(5)
        for path in "ab"
    }
    texts_by_url["https://good0.example/spam/"] = [BAD] * 60
    texts_by_url["https://tiny.example/a/"] = [BAD]
    probes = [
        "good1.example/a",
        "good1.example/new",
        "unseen.example/a",
        "tiny.example/a",
        "bad1.example/a",
    ]
    texts_by_url |= {
        f"https://{site}/probe": [UNCLEAR] for site in [*probes, "good0.example/spam"]
    }
    scored_rows = score_by_url(spark, texts_by_url).collect()

    scores = {
        row.url.removeprefix("https://").removesuffix("/probe"): row.quality
        for row in scored_rows
    }
    good_path, new_path, new_host, sparse_host, bad_host = (
        scores[site] for site in probes
    )
    assert min(good_path, new_path) > 0.9 and new_host == pytest.approx(0.47, abs=0.02)
    assert (
        bad_host < 0.1 < sparse_host < new_host and scores["good0.example/spam"] < 0.2
    )
    assert all(
        row.kept == (row.text == GOOD) for row in scored_rows if row.text != UNCLEAR
    )


def test_shrinkage_estimates_have_lower_error_than_raw_or_pooled_rates(spark):
    rng = np.random.default_rng(0)
    true_rates = rng.beta(6, 3, 400)
    good_counts = rng.binomial(8, true_rates)
    texts_by_url = {
        f"//{host}.example/a/": [GOOD] * n + [BAD] * (8 - n)
        for host, n in enumerate(good_counts)
    }
    texts_by_url |= {f"//{host}.example/b/": [UNCLEAR] for host in range(400)}
    priors = dict(
        rows_of(
            score_by_url(spark, texts_by_url).filter(col("text") == UNCLEAR),
            "url",
            "host_prior",
        )
    )
    shrunk_rates = np.array([priors[f"//{host}.example/b/"] for host in range(400)])
    errors = [
        np.mean((estimate - true_rates) ** 2)
        for estimate in (shrunk_rates, good_counts / 8, true_rates.mean())
    ]
    assert errors[0] < 0.7 * min(errors[1:])


def test_predicts_held_out_labels(spark, large_dir):
    documents_df, labels_df = (
        jobs.read_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    classifier = train_quality_classifier(
        documents_df, labels_df.filter("doc_id % 2 = 0"), max_examples=1_000
    )
    scored_df = score_quality(
        documents_df, classifier, col("source"), col("lang"), keep=["doc_id"]
    ).select("doc_id", "kept")
    rates_df = (
        scored_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
        .groupBy("quality")
        .agg(expr("avg(int(kept))"))
    )
    keep_rate_by_label = dict(rows_of(rates_df))
    assert keep_rate_by_label[1] >= 0.995 and keep_rate_by_label[0] <= 0.05


def test_scoring_handles_edge_case_long_and_duplicate_rows(spark):
    rng = random.Random(0)
    examples = [
        (doc_id, (prose if doc_id % 3 else junk)(rng, rng.randint(20, 200)))
        for doc_id in range(150)
    ]
    text_with_junk_suffix = prose(rng, 500) + junk(rng, 200_000)
    edge_cases = [
        *enumerate([*EDGE_CASE_TEXTS, text_with_junk_suffix], start=200),
        (None, "no id"),
        examples[1],
    ]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, examples + edge_cases), "evidence", "good"
    )
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in [*range(100), 1, 1]] + [
        (None, 1),
        (200, None),
        (999, 0),
    ]
    classifier = train_quality_classifier(
        documents_df, create_literal_df(spark, labels, "doc_id long, quality int")
    )
    null_col = lit(None).cast("string")
    scored_df = score_quality(documents_df, classifier, null_col, null_col)

    scored_rows = rows_of(scored_df, "doc_id", "quality")
    scores = dict(scored_rows)
    assert len(scored_rows) == documents_df.count() and len(set(scored_rows)) == len(
        scores
    )
    assert all(0 <= score <= 1 for score in scores.values()) and [
        scores[doc_id] for doc_id in (200, 201, 202)
    ] == [0, 0, 0]
    assert (
        all((scores[doc_id] >= 0.5) == (doc_id % 3 > 0) for doc_id in range(100, 150))
        and scores[209] < 0.5
    )
    assert_conflicting_columns_preserved(scored_df)
    filtered_df = filter_quality_documents(documents_df, classifier, null_col, null_col)
    assert (
        filtered_df.dtypes == documents_df.dtypes
        and filtered_df.count() == scored_df.filter("kept").count()
    )


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 0)]])
def test_keeps_all_documents_when_training_labels_lack_a_class(spark, labels):
    documents_df = make_documents_df(
        spark, [(1, "some text"), (2, "other text"), (3, "more")]
    )
    classifier = train_quality_classifier(
        documents_df, create_literal_df(spark, labels, "doc_id long, quality int")
    )
    assert (
        filter_quality_documents(
            documents_df, classifier, lit("host"), col("doc_id") % 2
        ).count()
        == 3
    )


def test_empty_input_returns_no_rows(spark):
    assert score_by_url(spark, {}).collect() == []
