"""Tests for language identification on held-out texts. The languages defined here are synthetic."""

import random

import numpy as np
import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.language_id import (
    identify_languages,
    filter_identified_documents,
    train_language_identifier,
)
from tallyhouse.operators.frames import create_literal_df
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support.compare import sort_rows, rows_of

# Languages in the same family share most of their syllables.
SYLLABLES = {
    "da": "sk en et or ig hv ø aa",
    "no": "sk en et or ig hv ø kj",
    "sv": "sk en et or ig ä ö tt",
    "es": "la ca do ra es ñ ue",
    "pt": "la ca do ra es ão nh",
    "xx": "ки на то ру мо",
}


def make_labelled_df(spark, seed: int, rows_per_language: int, extra_rows=()):
    rng = random.Random(seed)
    rows = [
        (lang, prose(rng, 40, syllables))
        for lang, syllables in SYLLABLES.items()
        for _ in range(rows_per_language)
    ]
    return create_literal_df(
        spark, [*rows, *extra_rows], "lang string, text string"
    ).repartition(3)


@pytest.fixture(scope="module")
def identifier(spark):
    return train_language_identifier(
        make_labelled_df(
            spark, 0, 40, [(None, "unlabelled"), ("zz", None), ("zz", "123")]
        )
    )


def test_distinguishes_related_languages_within_family(spark, identifier):
    assert identifier.families == (("da", "no", "sv"), ("es", "pt"), ("xx",))
    assert len(identifier.weights) == 3 + 3 + 1
    predictions_df = identify_languages(make_labelled_df(spark, 1, 50), identifier)
    assert (
        predictions_df.filter("lang = lang_pred AND score BETWEEN 0.5 AND 1").count()
        >= 297
    )


def test_handles_edge_case_and_long_texts(spark, identifier):
    rng = random.Random(2)
    spanish, swedish = (prose(rng, 3_000, SYLLABLES[lang]) for lang in ("es", "sv"))
    texts = [
        None,
        "",
        " 12 -- 🚚 ",
        spanish,
        spanish,
        spanish.upper().replace(" ", "!! "),
        spanish + swedish * 100,
    ]
    df = with_conflicting_columns(make_documents_df(spark, enumerate(texts)), "SCORE")
    predictions_df = identify_languages(df, identifier)
    languages, scores = zip(
        *rows_of(predictions_df.orderBy("doc_id"), "lang_pred", "score")
    )
    assert languages == ("und", "und", "und", "es", "es", "es", "sv")
    assert scores[:3] == (0, 0, 0) and scores[3] == pytest.approx(scores[4])
    assert_conflicting_columns_preserved(predictions_df)
    assert sort_rows(
        rows_of(filter_identified_documents(df, identifier), "doc_id")
    ) == [(3,), (4,), (5,), (6,)]
    assert rows_of(
        filter_identified_documents(df, identifier, languages=["sv"]), "doc_id", "SCORE"
    ) == [(6, "theirs")]


def test_capped_training_sample_is_independent_of_partitioning_and_duplicates(spark):
    labelled_df = make_labelled_df(spark, 0, 30)
    training_dfs = (
        labelled_df,
        labelled_df.union(labelled_df.filter("lang = 'da'")).repartition(5),
    )
    first_model, second_model = (
        train_language_identifier(df, examples_per_side=10) for df in training_dfs
    )
    assert np.array_equal(first_model.weights, second_model.weights)


@pytest.mark.parametrize(
    "examples, expected", [([], ("und", 0)), ([("en", "only this")], ("en", 1))]
)
def test_fewer_than_two_languages_need_no_classifier(spark, examples, expected):
    model = train_language_identifier(make_labelled_df(spark, 0, 0, examples))
    assert rows_of(
        identify_languages(make_documents_df(spark, [(1, "text")]), model),
        "lang_pred",
        "score",
    ) == [expected]
    assert rows_of(
        filter_identified_documents(
            make_documents_df(spark, [(1, "text"), (2, "42")]), model
        ),
        "doc_id",
    ) == [(1,)]
    assert identify_languages(make_documents_df(spark, []), model).collect() == []


def test_job_is_accurate_on_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs_df = jobs.read_table(spark, sample_dir, "documents")
    corrupted_label_expr = "if(crc32(string(doc_id)) % 5 = 0, 'leaked', lang) AS lang"
    docs_df.selectExpr("doc_id", "text", corrupted_label_expr).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    held_out_df = (
        jobs.document_languages(spark, str(tmp_path))
        .filter("held_out")
        .join(docs_df, "doc_id")
    )
    assert np.mean(rows_of(held_out_df.selectExpr("lang = lang_pred"))) >= 0.98
