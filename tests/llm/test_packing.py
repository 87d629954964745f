"""Tests for sequence packing: token ID correctness, sequence validity and packing efficiency."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import jobs
from tallyhouse.llm.packing import assemble_sequences, tokenize_and_chunk, pack_pieces
from tallyhouse.llm.packing_plan import best_fit_decreasing, plan_sequences
from tallyhouse.llm.tokenizing import TextEncoder, get_tokenizer_path
from tallyhouse.operators.frames import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, rows_of

lengths_up_to_20 = st.lists(st.integers(1, 20), max_size=25)


def count_valid_sequences(packed_df, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        rows_of(packed_df, "sequence_id", "offset", "length")
    ):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


def expand_patterns(patterns) -> list[tuple]:
    return [lengths for lengths, repeats in patterns for _ in range(repeats)]


@pytest.mark.parametrize("vocabulary", [jobs.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_pieces_and_sequences_match_tokenizer_ids(spark, vocabulary):
    rng = random.Random(0)
    path = get_tokenizer_path(vocabulary)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" a" * n for n in (62, 63, 64, 127)),
        *(prose(rng, n) for n in [*range(1, 40), 30_000]),
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "no id")]
    tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        pieces = np.split(ids, range(64, len(ids), 64))
        expected += [
            (doc_id, index, 64 * index, len(piece), piece.tobytes())
            for index, piece in enumerate(pieces)
        ]

    documents_df = with_conflicting_columns(
        make_documents_df(spark, rows), "length", "ids"
    )
    packed_df = pack_pieces(
        tokenize_and_chunk(documents_df, path, capacity=64), capacity=64
    )
    assert_same_rows(rows_of(packed_df.drop("sequence_id", "offset")), expected)
    sequences = dict(rows_of(assemble_sequences(packed_df), "sequence_id", "ids"))
    assert len(sequences) == count_valid_sequences(packed_df, 64)
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_df.collect()
    )


@pytest.fixture(scope="module")
def encoders():
    tokenizer_json = Path(get_tokenizer_path(jobs.PACKING_TOKENIZER)).read_text(
        encoding="utf-8"
    )
    return TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.text(
        st.one_of(st.sampled_from(" \n.,!*'sAZéİΣⅧ́"), st.characters(codec="utf-8"))
    )
)
def test_per_word_encoding_matches_tokenizer(encoders, text):
    encoder, tokenizer = encoders
    assert encoder.by_word
    assert (
        encoder.encode(pa.array([text]))[0].tolist()
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


@settings(deadline=None, database=None, max_examples=300)
@given(lengths_up_to_20)
def test_plan_uses_each_piece_once_and_leaves_no_exact_fit(lengths):
    sequences = expand_patterns(plan_sequences(Counter(lengths), 20))
    assert sorted(sum(sequences, ())) == sorted(lengths) and all(
        0 < sum(sequence) <= 20 for sequence in sequences
    )
    residual = [
        length for sequence in sequences if sum(sequence) < 20 for length in sequence
    ]
    assert all(
        sum(subset) != 20
        for size in range(1, 5)
        for subset in combinations(residual, size)
    )


@settings(deadline=None, database=None, max_examples=300)
@given(lengths_up_to_20)
def test_histogram_best_fit_matches_per_piece_best_fit(lengths):
    loads = []
    for length in sorted(lengths, reverse=True):
        loads.append(0)
        loads[loads.index(max(load for load in loads if load + length <= 20))] += length
    assert sorted(
        map(sum, expand_patterns(best_fit_decreasing(Counter(lengths), 20)))
    ) == sorted(filter(None, loads))


def test_exact_fit_beats_best_fit_and_plan_stays_compact_for_large_counts():
    counts = {
        length: weight * 10**9
        for length, weight in {51: 6, 27: 6, 26: 6, 23: 12}.items()
    }
    assert sum(repeats for _, repeats in best_fit_decreasing(counts, 100)) == 11 * 10**9
    assert plan_sequences(counts, 100) == [
        ((51, 26, 23), 6 * 10**9),
        ((27, 27, 23, 23), 3 * 10**9),
    ]


def test_packs_skewed_lengths_and_leaves_invalid_lengths_unassigned(spark):
    pieces_df = create_literal_df(
        spark, zip([3] * 1_000 + [1] * 500 + [None, 0, 11]), "length int"
    ).repartition(5)
    packed_df = pack_pieces(
        with_conflicting_columns(pieces_df, "OFFSET", "run"), capacity=10
    )
    assert_same_rows(
        rows_of(packed_df.filter("sequence_id IS NULL AND offset IS NULL"), "length"),
        [(None,), (0,), (11,)],
    )
    assert count_valid_sequences(packed_df.dropna(subset="sequence_id"), 10) == 350
    assert_conflicting_columns_preserved(packed_df)


def test_job_sequence_count_is_within_half_percent_of_lower_bound(spark, sample_dir):
    packed_df = jobs.packed_documents(spark, sample_dir)
    n_tokens = sum(length for (length,) in rows_of(packed_df, "length"))
    assert count_valid_sequences(packed_df, 2048) <= 1.005 * math.ceil(n_tokens / 2048)


def test_checksums_are_computed_after_packing(spark, tmp_path, monkeypatch):
    def pack_and_corrupt(pieces_df):
        # Simulate losing the token IDs in transit.
        packed_df = pack_pieces(pieces_df)
        return packed_df.withColumn("ids", packed_df["ids"].substr(1, 0))

    monkeypatch.setattr(jobs.packing, "pack_pieces", pack_and_corrupt)
    make_documents_df(spark, [(1, "some text")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert rows_of(
        jobs.packed_documents(spark, str(tmp_path)), "doc_id", "ids_crc32"
    ) == [(1, 0)]


def test_empty_input_returns_no_rows(spark):
    assert jobs.packing_manifest(make_documents_df(spark, [])).collect() == []
