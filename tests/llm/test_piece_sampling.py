"""Tests for subword sampling: lossless round trips, reproducibility and the sampling distribution."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm import jobs
from tallyhouse.llm.piece_sampling import (
    PieceVocabulary,
    decode_ids,
    decode_segmentations,
    sample_ids,
    sample_segmentations,
)
from tallyhouse.llm.tokenizing import get_tokenizer_path
from tallyhouse.operators.frames import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, rows_of


@pytest.fixture(scope="module")
def vocabulary():
    return PieceVocabulary.load(get_tokenizer_path(jobs.PIECE_MODEL))


@pytest.fixture(scope="module")
def processor():
    return SentencePieceProcessor(model_file=get_tokenizer_path(jobs.PIECE_MODEL))


def test_round_trip_preserves_edge_case_long_and_duplicate_rows(
    spark, vocabulary, processor
):
    texts = [*EDGE_CASE_TEXTS, prose(random.Random(0), 250_000), "a" * 20_000]
    rows = [*enumerate(texts), (3, "one"), (None, "no key")]
    encoded_df = sample_segmentations(
        with_conflicting_columns(make_documents_df(spark, rows), "ids", "seed"),
        vocabulary,
    )
    decoded_rows = decode_segmentations(encoded_df, vocabulary).collect()
    assert_same_rows([(row.doc_id, row.text) for row in decoded_rows], rows)
    assert all(row.lossless for row in decoded_rows)
    assert all(
        processor.decode(row.ids) == row.text for row in decoded_rows if row.text
    )
    ids_by_text = {
        text: [row.ids for row in decoded_rows if row.text == text]
        for text in (None, "", "one")
    }
    assert (
        ids_by_text[None] == [None]
        and ids_by_text[""] == [[]]
        and ids_by_text["one"][0] == ids_by_text["one"][1]
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text(), min_size=1, max_size=5))
def test_round_trip_preserves_arbitrary_text(vocabulary, texts):
    ids = sample_ids(pa.array(texts), np.arange(len(texts)), vocabulary, alpha=0.2)
    assert decode_ids(ids, vocabulary).to_pylist() == texts


@pytest.mark.parametrize("text, alpha", [("there", 0.2), ("a  été", 0.1), ("in.", 1.0)])
def test_segmentations_are_sampled_in_proportion_to_weight(
    vocabulary, processor, text, alpha
):
    def list_paths(suffix: str) -> list[tuple]:
        prefixes = [
            (end, processor.piece_to_id(suffix[:end]))
            for end in range(1, len(suffix) + 1)
        ]
        return (
            [
                (piece, *path)
                for end, piece in prefixes
                if piece
                for path in list_paths(suffix[end:])
            ]
            if suffix
            else [()]
        )

    paths = list_paths(f" {text}".replace(" ", "▁"))
    weights = np.exp(
        [alpha * vocabulary.log_probabilities[list(path)].sum() for path in paths]
    )
    n_samples = 40_000
    seeds = np.random.default_rng(0).integers(-(2**63), 2**63, n_samples)
    path_counts = Counter(
        map(
            tuple,
            sample_ids(
                pa.array([text] * n_samples), seeds, vocabulary, alpha
            ).to_pylist(),
        )
    )
    assert len(paths) > 3 and path_counts.keys() <= set(paths)
    for path, expected in zip(paths, n_samples * weights / weights.sum()):
        assert abs(path_counts[path] - expected) < 5 * math.sqrt(expected) + 2


def test_sampling_depends_on_seed_and_key_but_not_batching(
    spark, vocabulary, configure
):
    text = prose(random.Random(0), 100)
    documents_df = make_documents_df(spark, [(doc_id, text) for doc_id in range(20)])

    def collect_samples(df, seed: int) -> dict:
        return {
            row.doc_id: tuple(row.ids)
            for row in sample_segmentations(df, vocabulary, seed=seed).collect()
        }

    baseline = collect_samples(documents_df, seed=1)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    assert collect_samples(documents_df.repartition(2, "doc_id"), seed=1) == baseline
    assert (
        len({*baseline.values(), *collect_samples(documents_df, seed=2).values()}) == 40
    )


def test_decoding_handles_special_and_invalid_ids(spark, vocabulary, processor):
    word_id = processor.piece_to_id("▁the")
    ids = [
        [processor.bos_id(), word_id, processor.eos_id()],
        [word_id, -1, None, 10**6],
        [processor.piece_to_id("<0xFF>")],
    ]
    encoded_df = with_conflicting_columns(
        create_literal_df(spark, zip(ids), "ids array<int>"), "TEXT"
    )
    decoded_df = decode_segmentations(encoded_df, vocabulary)
    assert rows_of(decoded_df, "text") == [("the",), ("the���",), ("�",)]
    assert_conflicting_columns_preserved(decoded_df)


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        decode_segmentations(
            sample_segmentations(make_documents_df(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )


def test_job_encodes_all_documents_without_shuffle(spark, sample_dir, plan_of):
    encoded_df = jobs.sampled_pieces(spark, sample_dir)
    assert "Exchange" not in plan_of(encoded_df)
    assert (
        encoded_df.filter("lossless").count()
        == jobs.read_table(spark, sample_dir, "documents").count()
    )
