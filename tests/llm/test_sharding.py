"""Tests for sharding: exact shard sizes, uniformity and reproducibility."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.sharding import (
    sample_multivariate_hypergeometric,
    sample_block_allocation,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, sort_rows, rows_of


def assert_exact_shards(sharded_df, n_rows: int, n_shards: int) -> None:
    assert_same_rows(
        rows_of(sharded_df, "shard", "slot"),
        [(i % n_shards, i // n_shards) for i in range(n_rows)],
    )


@pytest.mark.parametrize("n_rows, n_shards", [(0, 8), (3, 8), (1_003, 8), (500, 1)])
def test_shard_sizes_differ_by_at_most_one_and_slots_are_contiguous(
    spark, n_rows, n_shards
):
    assert_exact_shards(
        shuffle_into_shards(spark.range(n_rows), n_shards, ["id"]), n_rows, n_shards
    )


def test_skewed_null_and_duplicate_keys_are_distributed_across_shards(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "long " * 300_000]),
        *[(7, "hot")] * 800,
        *[(None, None)] * 400,
    ]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, rows), "Shard", "serial"
    )
    sharded_df = shuffle_into_shards(documents_df, 4, ["doc_id"], rows_per_block=20)
    assert_exact_shards(sharded_df, len(rows), 4)
    assert_same_rows(rows_of(sharded_df, "doc_id", "text"), rows)
    assert all(
        70 < count < 130
        for _, count in rows_of(
            sharded_df.filter("doc_id IS NULL").groupBy("shard").count()
        )
    )
    assert_conflicting_columns_preserved(sharded_df)


def test_shuffle_depends_on_seed_but_not_partitioning(spark):
    def get_assignments(n_partitions: int, seed: int) -> np.ndarray:
        df = spark.range(8_000, numPartitions=n_partitions)
        return np.array(
            sort_rows(rows_of(shuffle_into_shards(df, 8, ["id"], seed=seed)))
        )

    baseline = get_assignments(1, seed=0)
    reseeded = get_assignments(1, seed=1)
    assert np.array_equal(baseline, get_assignments(7, seed=0))
    correlations = np.corrcoef(np.hstack([baseline, reseeded[:, 1:]]).T)
    assert np.abs(correlations - np.eye(5)).max() < 0.05
    assert np.mean(baseline[1:, 1] == baseline[:-1, 1]) == pytest.approx(
        1 / 8, abs=0.02
    )


def test_block_allocation_matches_uniform_permutation_distribution():
    blocks = np.array([2, 0, 1, 3])
    targets = np.array([3, 2, 1])
    n_samples = 3_000
    offsets = np.append(0, blocks.cumsum())
    observed = Counter(
        tuple(
            tuple(sample_block_allocation(i, offsets, targets, seed)) for i in range(4)
        )
        for seed in range(n_samples)
    )

    def count_orderings(counts) -> int:
        return math.prod(map(math.factorial, np.ravel(counts)))

    probs = {
        m: count_orderings(blocks)
        * count_orderings(targets)
        / math.factorial(6)
        / count_orderings(m)
        for m in observed
    }
    assert sum(probs.values()) == pytest.approx(1)
    for matrix, count in observed.items():
        assert np.array_equal(np.sum(matrix, axis=1), blocks) and np.array_equal(
            np.sum(matrix, axis=0), targets
        )
        assert abs(count - n_samples * probs[matrix]) < 4 * math.sqrt(
            n_samples * probs[matrix]
        )


def test_hypergeometric_sampling_supports_populations_in_the_trillions():
    counts = sample_multivariate_hypergeometric(
        np.array([3 * 10**12, 0, 10**12]), 2 * 10**12, np.random.default_rng(0)
    )
    assert counts.sum() == 2 * 10**12 and counts.tolist() == pytest.approx(
        [1.5e12, 0, 0.5e12], rel=1e-5
    )


def test_shard_parts_are_written_in_slot_order(spark, tmp_path):
    write_shards(
        shuffle_into_shards(spark.range(100), 2, ["id"]),
        str(tmp_path / "out"),
        rows_per_part=20,
    )
    parts = (
        pq.read_table(tmp_path / "out" / "shard=1" / f"part={part}")
        for part in range(3)
    )
    assert [slot for part in parts for slot in part["slot"].to_pylist()] == list(
        range(50)
    )


def test_job_manifest_includes_sizes_and_checksums(spark, tmp_path):
    make_documents_df(spark, [(1, None), (2, "é")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    manifest_df = jobs.document_shards(spark, str(tmp_path)).drop("shard")
    checksum = zlib.crc32("é".encode())
    assert sort_rows(rows_of(manifest_df)) == [
        (1, 1, 0, "rows", 0, None),
        (2, 3, checksum, "rows", 0, None),
    ]


def test_sizes_and_checksums_are_computed_after_sharding(spark, tmp_path, monkeypatch):
    def shard_and_corrupt(*args, **kwargs):
        # Simulate text corruption in transit.
        return shuffle_into_shards(*args, **kwargs).replace("whole text", "cut", "text")

    monkeypatch.setattr(jobs, "shuffle_into_shards", shard_and_corrupt)
    make_documents_df(spark, [(1, "whole text"), (2, "other")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    manifest_rows = rows_of(
        jobs.document_shards(spark, str(tmp_path)), "doc_id", "size", "text_crc32"
    )
    assert_same_rows(
        manifest_rows, [(1, 4, zlib.crc32(b"cut")), (2, 6, zlib.crc32(b"other"))]
    )


def test_text_column_is_shuffled_only_once(spark, configure):
    def count_text_shuffles(node) -> int:
        children = (node.children().apply(i) for i in range(node.children().size()))
        return (
            node.nodeName() == "Exchange" and "text" in node.schema().toDDL()
        ) + sum(map(count_text_shuffles, children))

    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    rows = [(doc_id, f"text {doc_id}") for doc_id in range(100)]
    sharded_df = shuffle_into_shards(make_documents_df(spark, rows), 4, ["doc_id"])
    assert count_text_shuffles(sharded_df._jdf.queryExecution().executedPlan()) == 1
    assert_same_rows(rows_of(sharded_df, "doc_id", "text"), rows)
