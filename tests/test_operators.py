"""Tests comparing the generic operators with brute-force reference implementations."""

import random
from collections import Counter
from decimal import Decimal
from itertools import accumulate, combinations, permutations

import pytest
from pyspark.sql.functions import desc, lit, sequence

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.frames import create_literal_df
from tallyhouse.operators.itemsets import frequent_itemsets, top_cooccurring_items
from tallyhouse.operators.ordering import with_lag, with_running_total
from tests.support.compare import assert_same_rows, rows_of


@pytest.fixture
def many_slices(configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


def test_running_total_continues_across_partitions(spark, many_slices):
    amounts = [
        Decimal(amount) / 4
        for amount in random.Random(0).choices(range(-20, 60), k=300)
    ]
    df = create_literal_df(spark, enumerate(amounts), "id int, amount decimal(28,2)")
    ordered = sorted(enumerate(amounts), key=lambda row: (-row[1], row[0]))
    totals = accumulate(amount for _, amount in ordered)
    expected = [
        (*row, rank, total, sum(amounts))
        for rank, (row, total) in enumerate(zip(ordered, totals), start=1)
    ]
    assert_same_rows(
        rows_of(with_running_total(df, "amount", [desc("amount"), "id"])), expected
    )


@pytest.mark.parametrize("split", [False, True])
def test_lag_carries_values_across_partitions(spark, many_slices, split):
    rng = random.Random(0)
    group_keys = [None, "hot", "hot", "hot", "a", "z"]
    rows = [
        (rng.choice(group_keys), step, rng.choice([None, step])) for step in range(300)
    ]
    last_values, expected = {}, []
    for group, step, value in rows:
        expected.append((group, step, value, last_values.get(group)))
        last_values[group] = value
    df = create_literal_df(spark, rows, "owner string, step int, value int")
    assert_same_rows(
        rows_of(with_lag(df, "value", ["owner"], ["step"], split=split)), expected
    )


def test_connected_components_handles_long_chains_and_hubs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(300), 300)
    edges = list(zip(chain, chain[1:])) + [(500, spoke) for spoke in range(400, 600)]
    edges += [(rng.randrange(700, 900), rng.randrange(700, 900)) for _ in range(120)]
    components = []
    for edge in edges:
        overlapping = [nodes for nodes in components if nodes & set(edge)]
        components = [nodes for nodes in components if nodes not in overlapping] + [
            set(edge).union(*overlapping)
        ]
    expected = [
        (node, min(nodes)) for nodes in components for node in nodes - {min(nodes)}
    ]
    assert_same_rows(
        rows_of(
            connected_components(create_literal_df(spark, edges * 2, "a int, b int"))
        ),
        expected,
    )


def random_baskets(seed: int) -> list[list[str]]:
    rng = random.Random(seed)
    items = [f"p{i}" for i in range(40)]
    baskets = [
        rng.sample(items[: rng.choice([8, 25])], rng.randint(1, 6)) for _ in range(60)
    ]
    return [
        sorted(basket)
        for basket in [*baskets, items[15:], items[15:], items[::2], items]
    ]


@pytest.mark.parametrize("max_paired", [0, 4, 10, 64])
def test_top_cooccurring_items_is_exact_for_any_basket_size_threshold(
    spark, max_paired
):
    baskets = random_baskets(seed=max_paired)
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    expected = []
    for item in {item for item, _ in pair_counts}:
        top_items = sorted(
            (-count, other)
            for (first, other), count in pair_counts.items()
            if first == item
        )[:3]
        expected += [
            (item, other, -neg_count, rank)
            for rank, (neg_count, other) in enumerate(top_items, start=1)
        ]
    baskets_df = create_literal_df(spark, zip(baskets), "items array<string>")
    assert_same_rows(
        rows_of(top_cooccurring_items(baskets_df, 3, max_paired)), expected
    )


def test_large_basket_is_not_exploded_into_all_pairs(spark):
    large_basket_df = spark.range(1).select(
        sequence(lit(1), lit(50_000)).alias("items")
    )
    assert rows_of(
        top_cooccurring_items(large_basket_df, 2)
        .groupBy("companion")
        .count()
        .orderBy("companion")
    ) == [
        (1, 49_999),
        (2, 49_999),
        (3, 2),
    ]


def test_finds_frequent_itemsets_of_all_sizes(spark):
    baskets = [
        *random_baskets(seed=0)[:60],
        *[["p0", "p1", "p2", "p3", "p4", "p5"]] * 2,
    ]
    counts = Counter(
        itemset
        for basket in baskets
        for size in range(1, 7)
        for itemset in combinations(basket, size)
    )
    all_items = sorted(
        {item for basket in baskets for item in basket}
        | {f"rare{i}" for i in range(500)}
    )
    expected = [
        (list(itemset), count + 1)
        for itemset, count in counts.items()
        if count + 1 >= 3
    ]
    baskets_df = create_literal_df(
        spark, zip([*baskets, all_items]), "items array<string>"
    )
    assert max(len(itemset) for itemset, _ in expected) == 6
    assert_same_rows(rows_of(frequent_itemsets(baskets_df, 3)), expected)
