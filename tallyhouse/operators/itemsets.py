"""Exact item co-occurrence counts. A basket is a row whose `items` column is a sorted array of distinct items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    xxhash64,
    zeroifnull,
)

from tallyhouse.operators.frames import repartition_for_fanout, union_all
from tallyhouse.operators.joins import join_null_safe, lookup
from tallyhouse.operators.ordering import top_per_group
from tallyhouse.storage.scratch import materialize, materialize_with_metrics

# Maximum basket size for enumerating all pairs, which caps the fan-out at 32 pairs per item.
MAX_PAIRED_ITEMS = 64


def _explode_with_remaining_items(df: DataFrame) -> DataFrame:
    """Explode `items` into one row per `item`, keeping only the subsequent items in `items`."""
    return (
        df.select("*", posexplode("items").alias("index", "item"))
        .withColumn("items", expr("slice(items, index + 2, size(items))"))
        .drop("index")
    )


def _count_cooccurrences(baskets_df: DataFrame) -> DataFrame:
    """Sum the basket `count` per (`item`, `companion`) pair. Each pair is counted once and emitted in both orders."""
    return (
        _explode_with_remaining_items(baskets_df)
        .select("item", "count", explode("items").alias("companion"))
        .groupBy("item", "companion")
        .agg(F.sum("count").alias("shared"))
        .selectExpr(
            "stack(2, item, companion, companion, item) AS (item, companion)", "shared"
        )
    )


def top_cooccurring_items(
    baskets_df: DataFrame, limit: int, max_paired: int = MAX_PAIRED_ITEMS
) -> DataFrame:
    """Return the top `limit` co-occurring items for each `item`, breaking ties by ascending `companion`.

    The columns are item, companion, shared and position. Small baskets are counted pairwise. That is quadratic
    in basket size, so large baskets are counted in bulk by `_add_large_baskets`, with identical results.
    """
    is_small = size("items") <= max_paired
    pair_counts_df = _count_cooccurrences(
        baskets_df.filter(is_small).withColumn("count", lit(1))
    )
    large_df = baskets_df.filter(~is_small)
    if not large_df.isEmpty():
        pair_counts_df = _add_large_baskets(pair_counts_df, large_df, limit)
    return top_per_group(pair_counts_df, ["item"], [desc("shared"), "companion"], limit)


def _add_large_baskets(
    pair_counts_df: DataFrame, large_df: DataFrame, limit: int
) -> DataFrame:
    """Add the large baskets to the pair counts, for every pair that can still reach the top `limit`.

    Items in exactly the same large baskets form an equivalence class, and co-occurrences are counted per class pair.
    Ignoring small baskets, members of a class tie as companions, so only its smallest `limit + 1` items can
    qualify on large baskets alone. A single huge basket therefore produces `limit + 1` rows per item.
    """
    baskets_df = materialize(
        large_df.groupBy("items")
        .count()
        .withColumn("basket", monotonically_increasing_id())
    )
    basket_items_df = baskets_df.select(
        "basket", "count", explode("items").alias("item")
    )
    # Represent each item's set of baskets as a 128-bit fingerprint, because the set is unbounded.
    fingerprint = array(*(bit_xor(xxhash64(lit(seed), "basket")) for seed in range(2)))
    fingerprints_df = basket_items_df.groupBy("item").agg(fingerprint.alias("pattern"))
    class_ids_df = fingerprints_df.groupBy("pattern").agg(
        F.min("item").alias("item_class")
    )
    members_df = materialize(
        lookup(fingerprints_df, class_ids_df, ["pattern"]).select("item", "item_class")
    )
    companions_df = members_df.toDF("companion", "companion_class")

    basket_classes_df = basket_items_df.join(
        members_df.filter("item = item_class"), "item"
    )
    by_basket = repartition_for_fanout(basket_classes_df, "basket").groupBy(
        "basket", "count"
    )
    within_class_df = basket_classes_df.groupBy("item").agg(
        col("item").alias("companion"), F.sum("count")
    )
    class_keys = ["item_class", "companion_class"]
    class_pairs_df = materialize(
        _count_cooccurrences(
            by_basket.agg(sort_array(collect_list("item")).alias("items"))
        )
        .union(within_class_df)
        .toDF(*class_keys, "shared_large")
    )
    top_companions_df = top_per_group(
        companions_df, ["companion_class"], ["companion"], limit + 1
    )
    candidates_df = class_pairs_df.join(top_companions_df, "companion_class").join(
        members_df, "item_class"
    )
    return (
        pair_counts_df.unionByName(
            candidates_df.select("item", "companion", lit(0).alias("shared"))
        )
        .groupBy("item", "companion")
        .agg(F.sum("shared").alias("shared"))
        .transform(lookup, members_df, ["item"])
        .transform(lookup, companions_df, ["companion"])
        .transform(lookup, class_pairs_df, class_keys)
        .filter("item != companion")
        .select(
            "item",
            "companion",
            (col("shared") + zeroifnull("shared_large")).alias("shared"),
        )
    )


def _frequent_extensions(
    candidates_df: DataFrame, prev_df: DataFrame | None, min_count: int
) -> tuple[DataFrame, int]:
    """Materialize frequent (`parent_id`, `item`) candidates as itemsets with a `set_id`; also return their count."""
    df = (
        candidates_df.groupBy("parent_id", "item")
        .agg(count("*").alias("baskets"))
        .filter(col("baskets") >= min_count)
        .withColumn("itemset", array("item"))
    )
    if prev_df is not None:
        parents_df = prev_df.select(
            col("set_id").alias("parent_id"), col("itemset").alias("parent")
        )
        df = (
            df.join(parents_df, "parent_id")
            .withColumn("itemset", concat("parent", "itemset"))
            .drop("parent")
        )
    level_df, metrics = materialize_with_metrics(
        df.withColumn("set_id", monotonically_increasing_id()), n=count("*")
    )
    return level_df, metrics["n"]


def frequent_itemsets(baskets_df: DataFrame, min_count: int) -> DataFrame:
    """Return every sorted `itemset` found in at least `min_count` baskets, with its support count in `baskets`.

    Itemsets grow by one item per pass. Each pass keeps one row per occurrence of a frequent itemset, along with
    the basket's remaining items that are frequent extensions of it. Only joins and counts are used,
    so, unlike with an FP-tree, no task needs to hold more than one basket at a time.
    """
    occurrences_df = repartition_for_fanout(baskets_df).select(
        lit(0).cast("bigint").alias("parent_id"), "items"
    )
    levels: list[DataFrame] = []
    while True:
        candidates_df = occurrences_df.select(
            "parent_id", explode("items").alias("item")
        )
        level_df, n_itemsets = _frequent_extensions(
            candidates_df, levels[-1] if levels else None, min_count
        )
        levels.append(level_df)
        # Apriori property: a frequent itemset of size k + 1 requires k + 1 frequent subsets of size k.
        if n_itemsets <= len(levels):
            return union_all(
                level_df.select("itemset", "baskets") for level_df in levels
            )

        # With a minimum support of 1/n, an itemset has at most n * (average basket size) frequent extensions,
        # regardless of the number of baskets.
        extensions_df = level_df.groupBy("parent_id").agg(
            sort_array(collect_list("item")).alias("frequent")
        )
        pruned_df = materialize(
            join_null_safe(
                occurrences_df.filter("size(items) > 1"),
                extensions_df,
                ["parent_id"],
                "inner",
            )
            # A separate filter on the size would evaluate the intersection twice.
            .selectExpr(
                "parent_id",
                "explode(filter(array(array_intersect(frequent, items)), x -> size(x) > 1))",
            ).toDF("parent_id", "items")
        )
        extended_df = _explode_with_remaining_items(pruned_df).join(
            level_df, ["parent_id", "item"]
        )
        occurrences_df = extended_df.select(col("set_id").alias("parent_id"), "items")
