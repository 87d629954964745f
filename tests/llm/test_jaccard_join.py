"""Tests for the grouped prefix-filter join against a brute-force, all-pairs reference."""

import random
from fractions import Fraction
from functools import partial

import pytest

from tallyhouse.llm.jaccard_join import drop_near_duplicates, jaccard_join
from tallyhouse.llm.shingles import build_ordered_shingle_sets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    brute_force_components,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support.compare import assert_same_rows, rows_of


def brute_force_jaccard_join(
    rows: list[tuple], width: int, threshold: float
) -> list[tuple]:
    def build_shingles(text: str | None) -> set:
        words = [word.encode().lower() for word in split_words(text)]
        return {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
            if words
        }

    ids = [doc_id for doc_id, _ in rows]
    shingle_sets = [build_shingles(text) for _, text in rows]

    def is_similar(a: int, b: int) -> bool:
        overlap = len(shingle_sets[a] & shingle_sets[b])
        return overlap > 0 and overlap >= Fraction(str(threshold)) * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        )

    components = brute_force_components(ids, is_similar)
    return [
        (doc_id, len(shingles), min_id, n_links)
        for doc_id, shingles, (n_links, min_id) in zip(ids, shingle_sets, components)
    ]


def perturb_text(text: str, rng: random.Random) -> str:
    words = text.split()
    for _ in range(rng.randint(0, 3)):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [
            rng.choice(["new", "Other", f"rare{rng.random()}"])
        ]
    return " ".join(words[: len(words) - rng.choice([0, 0, 1, 4])] or words)


@pytest.mark.parametrize(
    "width, threshold, bundle_shingles",
    [(4, 0.85, 250_000), (5, 0.8, 1_000), (1, 0.5, 10_000)],
)
def test_links_and_components_match_brute_force(
    spark, width, threshold, bundle_shingles
):
    rng = random.Random(width)
    passage = prose(rng, 60)
    texts = [prose(rng, rng.choice([2, 6, 30, 120])) for _ in range(30)]
    texts += [f"{prose(rng, rng.randint(1, 30))} {passage}" for _ in range(40)]
    texts += (
        [perturb_text(passage, rng) for _ in range(80)]
        + [texts[0].upper()] * 20
        + EDGE_CASE_TEXTS * 2
    )
    for _ in range(120):
        texts.append(perturb_text(rng.choice(texts[:30] + texts[-1:]), rng))
    rows = list(zip(rng.sample(range(-50, 1000), len(texts)), texts))
    rows += [rows[5], (rows[6][0], passage), (None, passage), (None, None)]

    df = with_conflicting_columns(
        make_documents_df(spark, rows), "component_id", "prefix"
    )
    run_join = partial(
        jaccard_join,
        df,
        shingle_words=width,
        threshold=threshold,
        bundle_shingles=bundle_shingles,
    )
    expected = brute_force_jaccard_join(rows, width, threshold)
    assert_same_rows(rows_of(run_join(count_links=True)), expected)
    assert_same_rows(rows_of(run_join()), [row[:-1] for row in expected])


def test_near_duplicate_cluster_is_connected_with_few_tiles_and_includes_outliers(
    spark, count_tiles
):
    rng = random.Random(0)
    words = prose(rng, 100).split()

    def replace_words(*positions: int) -> str:
        return " ".join(
            f"new{rng.randrange(5)}" if pos in positions else word
            for pos, word in enumerate(words)
        )

    texts = [replace_words(*rng.sample(range(100), 2)) for _ in range(500)]
    texts += [
        replace_words(),
        replace_words(10, 30, 50, 70, 90),
        f"{texts[0]} and a longer ending that only this one has",
    ]
    rows = list(enumerate(texts))
    result_df = jaccard_join(
        make_documents_df(spark, rows),
        shingle_words=4,
        threshold=0.84,
        bundle_shingles=3_500,
    )
    assert_same_rows(
        rows_of(result_df),
        [row[:-1] for row in brute_force_jaccard_join(rows, 4, 0.84)],
    )
    assert sum(count_tiles) < 300


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    def make_text(start: int, stop: int) -> str:
        return " ".join(map(str, range(start, stop)))

    long_prefix = make_text(1_000, 300_000)
    texts = [
        make_text(0, 23),
        make_text(0, 20),
        make_text(100, 123),
        make_text(100, 119),
    ]
    texts += [
        long_prefix,
        f"{long_prefix} one more",
        f"{long_prefix} {make_text(400_000, 700_000)}",
    ]
    result_df = jaccard_join(
        make_documents_df(spark, enumerate(texts)), shingle_words=4, threshold=0.85
    )
    assert [
        component_id
        for (component_id,) in rows_of(result_df.orderBy("doc_id"), "component_id")
    ] == [0, 0, 2, 3, 4, 4, 6]


def test_preserves_duplicate_rows_exceeding_block_size(spark, monkeypatch):
    monkeypatch.setattr("tallyhouse.llm.shingles.BLOCK_BYTES", 5_000)
    first, second = (prose(random.Random(seed), 50) for seed in range(2))
    rows = [(5, first), (6, second), (None, second)] * 40 + [
        (1, f"{first} more"),
        (2, "alone"),
    ]
    result_df = jaccard_join(make_documents_df(spark, rows), count_links=True)
    assert_same_rows(rows_of(result_df), brute_force_jaccard_join(rows, 5, 0.8))


def test_common_passage_generates_no_candidates(spark):
    rng = random.Random(0)
    passage = prose(rng, 100)
    texts_df = make_documents_df(
        spark, [(doc_id, f"{passage} {prose(rng, 50)}") for doc_id in range(300)]
    ).toDF("id", "text")
    assert (
        build_ordered_shingle_sets(texts_df, 5, Fraction(4, 5))
        .filter("size(prefix) > 0")
        .count()
        == 0
    )


@pytest.mark.parametrize("repeats", [1, 3])
def test_deduplication_keeps_exactly_one_row_per_component(spark, repeats):
    rng = random.Random(0)
    first, second, unique = (prose(rng, 100) for _ in range(3))
    expected = [
        (1, first),
        (5, second),
        (7, unique),
        (8, None),
        (9, ""),
        (10, ""),
        (None, first),
    ]
    duplicates = [(2, first), (3, f"{first} and more"), (7, second.upper())] + [
        (1, first)
    ] * (repeats - 1)
    df = with_conflicting_columns(
        make_documents_df(spark, expected + duplicates), "text_hash"
    )
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.dtypes == df.dtypes
    assert_same_rows(rows_of(deduplicated_df, "doc_id", "text"), expected)
    assert_conflicting_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(make_documents_df(spark, [])).collect() == []
