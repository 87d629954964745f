"""Tests for near-duplicate vector detection against a brute-force, all-pairs reference."""

import math

import numpy as np
import pytest

from tallyhouse.llm.bundles import Bundling
from tallyhouse.llm.embedding_dedup import (
    collision_probability,
    find_near_duplicate_vectors,
)
from tallyhouse.operators.frames import create_literal_df
from tests.llm.corpus import brute_force_components, with_conflicting_columns
from tests.support.compare import assert_same_rows, rows_of


def make_embeddings_df(spark, rows):
    return create_literal_df(
        spark, rows, "vec_id long, embedding array<double>, label int"
    ).repartition(3)


def make_vector_with_similarity(
    vector: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= (orthogonal @ unit) * unit
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


@pytest.mark.parametrize("bundle_vectors", [4, 16])
def test_clusters_chains_and_duplicates_match_brute_force(spark, bundle_vectors):
    rng = np.random.default_rng(0)
    vectors = list(rng.standard_normal((60, 32)))
    vectors += [
        3 * make_vector_with_similarity(vectors[0], rng.uniform(0.93, 1), rng)
        for _ in range(80)
    ]
    vectors += (
        [make_vector_with_similarity(vectors[1], 0.9999, rng) for _ in range(70)]
        + [vectors[1]] * 50
        + [vectors[2]]
    )
    for _ in range(15):
        vectors.append(make_vector_with_similarity(vectors[-1], 0.95, rng))
    ids = rng.permutation(len(vectors)).tolist()
    labels = (rng.random(len(vectors)) < 0.1).astype(int).tolist()
    unit_vectors = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = brute_force_components(
        ids,
        lambda a, b: labels[a] == labels[b]
        and unit_vectors[a] @ unit_vectors[b] >= 0.93,
    )

    df = make_embeddings_df(spark, zip(ids, map(list, vectors), labels))
    result_df = find_near_duplicate_vectors(
        df, label_column="label", recall=0.999999, bundle_vectors=bundle_vectors
    )
    assert_same_rows(
        rows_of(result_df),
        [
            (vec_id, n_links, min_id, vec_id == min_id)
            for vec_id, (n_links, min_id) in zip(ids, expected)
        ],
    )


def test_dense_cluster_links_are_counted_without_pairwise_comparison(
    spark, count_tiles
):
    rng = np.random.default_rng(0)
    centre = rng.standard_normal(32)
    rows = [
        (
            vec_id,
            list(make_vector_with_similarity(centre, 0.999 if vec_id else 0.97, rng)),
            1,
        )
        for vec_id in range(1_000)
    ]
    result_df = find_near_duplicate_vectors(
        make_embeddings_df(spark, rows), bundle_vectors=10
    )
    assert rows_of(result_df.select("n_links", "component_id").distinct()) == [(999, 0)]
    assert sum(count_tiles) <= 100


def test_finds_pairs_just_above_threshold_and_none_just_below(spark):
    rng = np.random.default_rng(1)
    rows = []
    for i, vector in enumerate(rng.standard_normal((1000, 64))):
        neighbour = make_vector_with_similarity(
            vector, 0.93 + (1e-9 if i % 2 else -1e-9), rng
        )
        rows += [(i, list(vector), None), (i + 1000, list(neighbour), None)]
    dropped = rows_of(
        find_near_duplicate_vectors(make_embeddings_df(spark, rows)).filter("NOT kept"),
        "vec_id",
        "component_id",
    )
    assert len(dropped) >= 495 and all(
        vec_id % 2 and vec_id - component_id == 1000 for vec_id, component_id in dropped
    )


def test_singleton_buckets_are_excluded_from_index(spark, monkeypatch):
    bucket_sizes = []
    original_candidate_pairs = Bundling.candidate_pairs

    def candidate_pairs_spy(bundling, index):
        bucket_sizes.extend(
            count for _, count in index.groupBy("key").count().collect()
        )
        return original_candidate_pairs(bundling, index)

    monkeypatch.setattr(Bundling, "candidate_pairs", candidate_pairs_spy)
    vectors = np.random.default_rng(2).standard_normal((500, 64))
    result_df = find_near_duplicate_vectors(
        make_embeddings_df(
            spark, [(vec_id, list(vector), 1) for vec_id, vector in enumerate(vectors)]
        )
    )
    assert result_df.filter("kept").count() == 500 and min(bucket_sizes) == 2


def test_invalid_vectors_stay_isolated_and_duplicate_rows_are_linked(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    isolated = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)
    ]
    isolated += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0, 0.0], 1),
        (None, [1.0, 2.0], 1),
    ]
    linked = [
        (30, [1.0, 2.0], 1),
        (30, [1.0, 2.0], 1),
        (31, [1e300, 2e300], 1),
        (32, [1e-300, 2e-300], 1),
    ]
    df = with_conflicting_columns(
        make_embeddings_df(spark, isolated + linked), "kept", "vector", "fingerprint"
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in isolated] + [
        (vec_id, 3, 30, vec_id == 30) for vec_id, _, _ in linked
    ]
    assert_same_rows(
        rows_of(find_near_duplicate_vectors(df, label_column="label")), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(
            make_embeddings_df(spark, []), label_column="label"
        ).collect()
        == []
    )


@pytest.mark.parametrize("distance", [0.1, 0.4, 1.4])
def test_collision_probability_matches_simulation(distance):
    rng = np.random.default_rng(0)
    buckets = np.floor(
        rng.random(200_000) + distance * rng.standard_normal(200_000) / 1.5
    )
    assert np.mean(buckets == 0) == pytest.approx(
        collision_probability(distance, 1.5), abs=0.005
    )
