"""Product recommendations for distributors using collaborative filtering.

The buyers of a product form a peer group. A distributor belongs to the group of every product it buys, weighted
by purchase frequency. A product's score for a distributor is the share of members who buy it, averaged over all
the distributor's groups. Distributors are never compared pairwise, so the cost is the number of purchases times
the catalog size. Scoring is partitioned into tiles of bounded size, each pairing a block of distributors with a
section of the products, and each tile emits only the top products per distributor.
"""

import math
from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    inline,
    isnull,
    lit,
    pmod,
    posexplode,
    rint,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tallyhouse.operators.frames import filter_sales, repartition_for_fanout
from tallyhouse.operators.ordering import top_per_group
from tallyhouse.storage.scratch import materialize_with_metrics

_PAIR_KEYS = ["distributor_id", "product_id"]
# Exponent applied to order counts in membership weights, so that frequently purchased products dominate.
_LOYALTY_POWER = 3
# Weight of the global group, which contains every distributor. It is the fallback when peers buy no new products.
_GLOBAL_GROUP_WEIGHT = 0.01
# Smoothing pseudo-count added to each group's size to down-weight small groups.
_PRIOR_MEMBERS = 10
# Weights and shares are fixed-point integers, so that sums and ties do not depend on the order of addition.
_FIXED_POINT_SCALE = 10**9
# Target number of purchases and of (peer group, product) shares per tile.
TILE_PURCHASES, TILE_SHARES = 250_000, 2_000_000


def build_purchase_history(
    transactions: DataFrame, products: DataFrame, cutoff: date
) -> DataFrame:
    """Count sales `lines` before `cutoff` and flag `bought_later` for each distributor and catalog product."""
    is_before_cutoff = col("transaction_date") < cutoff
    return (
        filter_sales(transactions, "distributor_id", "transaction_date")
        .groupBy(*_PAIR_KEYS)
        .agg(
            count_if(is_before_cutoff).alias("lines"),
            bool_or(~is_before_cutoff).alias("bought_later"),
        )
        .join(products, "product_id", "left_semi")
    )


def collect_purchased_products(history: DataFrame) -> DataFrame:
    """Collect each distributor's pre-cutoff products (`range`) and line counts (`lines`) into parallel arrays."""
    purchases = sort_array(collect_list(struct("product_id", "lines")))
    by_distributor = history.filter("lines > 0").groupBy("distributor_id")
    return by_distributor.agg(
        purchases.product_id.alias("range"), purchases.lines.alias("lines")
    )


def _assign_peer_groups(purchases: DataFrame, by_peers: bool) -> DataFrame:
    """Return each distributor's `range` and its `groups` as (`peer_group`, `weight`). The global group is null."""
    groups_sql = f"array(struct(string(NULL) AS peer_group, {round(_GLOBAL_GROUP_WEIGHT * _FIXED_POINT_SCALE)}L AS weight))"
    if by_peers:
        weight_sql = f"bigint(rint({_FIXED_POINT_SCALE} * (pow(n, {_LOYALTY_POWER}) / loyalty))) AS weight"
        groups_sql += f" || zip_with(range, lines, (product, n) -> struct(product AS peer_group, {weight_sql}))"
    total_weight = expr(
        f"reduce(lines, 0D, (total, n) -> total + pow(n, {_LOYALTY_POWER}))"
    )
    return purchases.withColumn("loyalty", total_weight).selectExpr(
        "distributor_id", "range", f"{groups_sql} AS groups"
    )


def _top_products_per_tile(
    members: DataFrame,
    group_shares: DataFrame,
    n_blocks: int,
    n_sections: int,
    limit: int,
) -> DataFrame:
    """Score all products for each distributor and keep the top `limit` unpurchased products per section."""

    def score_tile(buyers: pa.Table, section: pa.Table) -> pa.Table:
        def split_by_buyer(values: pa.Array, lists: pa.Array) -> list[np.ndarray]:
            return np.split(
                values.to_numpy(), np.cumsum(lists.value_lengths().to_numpy())
            )[:-1]

        share_lists, groups, purchased = (
            column.combine_chunks()
            for column in (section["chart"], buyers["groups"], buyers["range"])
        )
        (product_ids, shares), (group_ids, weights) = (
            share_lists.flatten().flatten(),
            groups.flatten().flatten(),
        )
        products = product_ids.unique().sort()
        # The last row and column are placeholders for groups and products missing from this section.
        share_matrix = np.zeros((len(section) + 1, len(products) + 1), np.int64)
        share_matrix[
            share_lists.value_parent_indices().to_numpy(),
            pc.index_in(product_ids, products).to_numpy(),
        ] = shares.to_numpy()
        group_indices = split_by_buyer(
            pc.index_in(group_ids, section["peer_group"].combine_chunks()).fill_null(
                len(section)
            ),
            groups,
        )
        purchased_indices = split_by_buyer(
            pc.index_in(purchased.flatten(), products).fill_null(len(products)),
            purchased,
        )

        top_indices = np.zeros(
            (len(buyers), np.clip(limit, 0, len(products))), np.int64
        )
        top_scores = np.zeros(top_indices.shape)
        for buyer, buyer_weights in enumerate(split_by_buyer(weights, groups)):
            scores = (
                buyer_weights
                @ share_matrix[group_indices[buyer]]
                / _FIXED_POINT_SCALE**2
            )
            scores[purchased_indices[buyer]] = -1
            top_indices[buyer] = np.argsort(-scores[:-1], kind="stable")[
                : top_indices.shape[1]
            ]
            top_scores[buyer] = scores[top_indices[buyer]]
        is_new = top_scores >= 0
        key_columns = [
            buyers["distributor_id"].take(is_new.nonzero()[0]),
            products.take(top_indices[is_new]),
        ]
        return pa.table([*key_columns, top_scores[is_new]], [*_PAIR_KEYS, "score"])

    def hash_to_bucket(n_buckets: int, key: str) -> Column:
        return pmod(xxhash64(key), lit(n_buckets)).cast("int")

    def explode_buckets(n_buckets: int) -> Column:
        return explode(sequence(lit(0), lit(n_buckets - 1)))

    blocks = members.withColumn(
        "block", hash_to_bucket(n_blocks, "distributor_id")
    ).withColumn("section", explode_buckets(n_sections))
    sections = (
        group_shares.groupBy(
            hash_to_bucket(n_sections, "product_id").alias("section"), "peer_group"
        )
        .agg(collect_list(struct("product_id", "share")).alias("chart"))
        .withColumn("block", explode_buckets(n_blocks))
    )
    schema = StructType(
        [members.schema["distributor_id"], group_shares.schema["product_id"]]
    ).add("score", "double")
    return (
        blocks.groupBy("block", "section")
        .cogroup(sections.groupBy("block", "section"))
        .applyInArrow(score_tile, schema)
    )


def recommend(
    purchases: DataFrame, limit: int = 5, *, by_peers: bool = True
) -> DataFrame:
    """Return each distributor's top `limit` unpurchased products, scoring all groups and products exhaustively.

    If `by_peers` is false, only the global group is used, which recommends the most popular products.
    """
    members = _assign_peer_groups(
        repartition_for_fanout(purchases, "distributor_id"), by_peers
    )
    # Each member has exactly one product at index 0, so summing those weights gives the group size.
    group_size = (
        F.sum("joined").over(Window.partitionBy("peer_group"))
        + _PRIOR_MEMBERS * _FIXED_POINT_SCALE
    )
    group_shares, metrics = materialize_with_metrics(
        members.select("range", inline("groups"))
        .select(
            "peer_group", "weight", posexplode("range").alias("index", "product_id")
        )
        .groupBy("peer_group", "product_id")
        .agg(
            F.sum("weight").alias("buyers"),
            expr("sum(if(index = 0, weight, 0))").alias("joined"),
        )
        .select(
            "peer_group",
            "product_id",
            rint(col("buyers") / group_size * _FIXED_POINT_SCALE)
            .cast("long")
            .alias("share"),
        ),
        products=count_if(isnull("peer_group")),
    )
    (n_purchases,) = purchases.agg(zeroifnull(F.sum(size("range")))).first()
    n_blocks = max(math.ceil(n_purchases / TILE_PURCHASES), 1)
    n_sections = max(
        math.ceil(metrics["products"] ** (2 if by_peers else 1) / TILE_SHARES), 1
    )
    scores = _top_products_per_tile(members, group_shares, n_blocks, n_sections, limit)
    top_products = top_per_group(
        scores, ["distributor_id"], [desc("score"), "product_id"], limit
    )
    return top_products.select("distributor_id", "position", "product_id", "score")


def add_purchase_outcome(recommendations: DataFrame, history: DataFrame) -> DataFrame:
    """Add `bought_later`: whether the distributor first bought the recommended product on or after the cutoff."""
    new_purchases = history.filter("bought_later AND lines = 0").select(
        *_PAIR_KEYS, "bought_later"
    )
    outcome = col("bought_later").isNotNull().alias("bought_later")
    return recommendations.join(new_purchases, _PAIR_KEYS, "left").select(
        *recommendations.columns, outcome
    )


def compute_hit_rates(recommendations: DataFrame, most_popular: DataFrame) -> DataFrame:
    """Return the fraction of recommendations bought later, for the model and for the popularity baseline."""
    hit = col("bought_later").cast("int")
    outcomes = recommendations.select(hit.alias("model")).unionByName(
        most_popular.select(hit.alias("popular")), True
    )
    return outcomes.agg(
        avg("model").alias("hit_rate"), avg("popular").alias("most_popular_hit_rate")
    )
