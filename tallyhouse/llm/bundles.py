"""Exact verification of similarity candidates without materializing row pairs.

1. Rows with identical content are deduplicated into one *item*, with the row count in `copies`.
2. Likely matches share a blocking key, `home`. Each block is split into *bundles* of bounded size.
3. A *tile* pairs two bundles that share a candidate key, or a bundle with itself.
4. A task compares the two sides of a tile as matrices. For each member it emits only the match count (`links`)
   and one item that the member is connected to.

Each pair of items appears in at most one tile, so match counts sum exactly. For a large cluster of near-duplicates,
the number of tiles is quadratic in the number of bundles. To avoid this, items already known to match each other
can be marked as a *clique*, whose members are compared only with items outside it.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    expr,
    first,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyhouse.llm.arrays import as_numpy, lengths_to_offsets
from tallyhouse.llm.columns import limit_arrow_batch_size
from tallyhouse.llm.memory import releasing
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup
from tallyhouse.storage.scratch import materialize, materialize_with_metrics

# A blocking key with more bundles than this is a hot key, which makes clique detection worthwhile.
HOT_KEY_BUNDLES = 8

# Takes the left and right bundles of a batch of tiles and yields a boolean match matrix for each tile.
Comparator = Callable[[pa.StructArray, pa.StructArray], Iterator[np.ndarray]]


def deduplicate_by_fingerprint(rows: DataFrame, *content: str) -> DataFrame:
    """Deduplicate rows by `fingerprint`, returning `item`, `copies` and the shared content columns.

    Items sort by their minimum `id`, and remain distinct even if different rows have the same id.
    """
    deduplicated = rows.groupBy("fingerprint").agg(
        F.min("id").alias("id"),
        count("*").alias("copies"),
        *(first(name).alias(name) for name in content),
    )
    return deduplicated.select(
        struct("id", "fingerprint").alias("item"), "copies", *content
    )


@dataclass(frozen=True)
class Bundling:
    """Items with their `home`, `load`, `clique` and `bundle`, plus the bundle count (`parts`) of each split block."""

    items: DataFrame
    cut_homes: DataFrame
    has_crowd: bool
    has_cliques: bool

    @classmethod
    def of(cls, items: DataFrame, home: Column, load: Column) -> "Bundling":
        """Assign items, which may have a `clique`, to bundles. `load` is an item's fraction of bundle capacity."""
        has_cliques = "clique" in items.columns
        clique = col("clique") if has_cliques else lit(None).cast("long")
        items = materialize(
            items.withColumns(
                {"home": coalesce(clique, home), "load": load, "clique": clique}
            )
        )
        # Materialize so that Spark knows the table's size and broadcasts it only if it is small.
        bundle_counts = (
            items.groupBy("home")
            .agg(ceil(F.sum("load")).alias("parts"))
            .filter("parts > 1")
        )
        split_blocks, metrics = materialize_with_metrics(
            bundle_counts, crowds=count_if(col("parts") > HOT_KEY_BUNDLES)
        )
        salt = pmod(xxhash64("item"), coalesce("parts", lit(1)))
        bundled = (
            lookup(items, split_blocks, ["home"])
            .withColumn("bundle", xxhash64("home", salt))
            .drop("parts")
        )
        return cls(bundled, split_blocks, metrics["crowds"] > 0, has_cliques)

    def candidate_pairs(
        self, index: DataFrame, extra_condition: str = "true"
    ) -> DataFrame:
        """Return the pairs of bundles that share a key, excluding pairs within the same clique.

        `index` must have `key`, `bundle`, `n_members`, `clique` and any columns used by the SQL predicate
        `extra_condition`, which refers to the two sides of the self-join as `a` and `b`.
        """
        # The smaller bundle goes on the left, because only that side is shuffled once for each of its tiles.
        join_condition = f"a.key = b.key AND (a.n_members, a.bundle) < (b.n_members, b.bundle) AND {extra_condition}"
        left_index = index
        if self.has_cliques:
            # Join each entry to the other cliques with its key first, so that intra-clique pairs are never generated.
            index = materialize(
                index.withColumn("clique", coalesce("clique", "bundle"))
            )
            key_cliques = index.selectExpr("key", "clique AS other").distinct()
            left_index = index.join(key_cliques, "key").filter("clique != other")
            join_condition = f"{join_condition} AND a.other = b.clique"
        pairs = left_index.alias("a").join(
            index.hint("merge").alias("b"), expr(join_condition)
        )
        return pairs.selectExpr(
            "a.bundle AS left_id", "b.bundle AS right_id"
        ).distinct()

    def summarize(self, matches: DataFrame) -> DataFrame:
        """Aggregate the output of `verify` into the `n_links` and `component_id` of each `fingerprint`'s rows."""
        if self.has_cliques:
            members = self.items.filter("clique IS NOT NULL").select(
                "item", "copies", "clique"
            )
            totals = members.groupBy("clique").agg(
                F.min("item").alias("root"), F.sum("copies").alias("rows")
            )
            clique_matches = lookup(members, totals, ["clique"]).selectExpr(
                "item", "root", "rows - copies AS links"
            )
            matches = matches.unionByName(materialize(clique_matches))
        partial_results = (
            self.items.select(
                "item",
                (col("copies") - 1).alias("links"),
                col("item").alias("component"),
            )
            .unionByName(matches.select("item", "links"), allowMissingColumns=True)
            .unionByName(resolve_components(matches), allowMissingColumns=True)
        )
        return partial_results.groupBy(
            col("item.fingerprint").alias("fingerprint")
        ).agg(
            F.sum("links").alias("n_links"), F.min("component.id").alias("component_id")
        )


def resolve_components(matches: DataFrame) -> DataFrame:
    """Map each `item` from `verify` to its smallest connected item (`component`), omitting the smallest itself."""
    return connected_components(matches.select("item", "root")).withColumnRenamed(
        "node", "item"
    )


def build_comparison_tiles(bundles: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the bundle pairs to compare as `left` and `right` structs with `bundle`, `clique` and `members`."""

    def select_side(name: str) -> DataFrame:
        return bundles.select(
            col("bundle").alias(f"{name}_id"), struct("*").alias(name)
        )

    cross_tiles = (
        pairs.join(select_side("left"), "left_id")
        .join(select_side("right"), "right_id")
        .select("left", "right")
    )
    self_pair_bundles = bundles.filter("size(members) > 1 AND clique IS NULL")
    return cross_tiles.unionByName(
        self_pair_bundles.select(struct("*").alias("left"), struct("*").alias("right"))
    )


def _find_component_roots(match_matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowest connected row index for each row and column of a match matrix, or -1 if unmatched."""
    row_roots = np.full(match_matrix.shape[0], -1)
    column_roots = np.full(match_matrix.shape[1], -1)
    for root in np.flatnonzero(match_matrix.any(axis=1)):
        rows = [root] if row_roots[root] < 0 else []
        while len(rows):
            row_roots[rows] = root
            columns = np.flatnonzero(
                match_matrix[rows].any(axis=0) & (column_roots < 0)
            )
            column_roots[columns] = root
            rows = np.flatnonzero(
                match_matrix[:, columns].any(axis=1) & (row_roots < 0)
            )
    return row_roots, column_roots


def _verify_batch(batch: pa.RecordBatch, compare: Comparator) -> pa.RecordBatch:
    left, right = batch["left"], batch["right"]
    member_lists = pa.concat_arrays([left.field("members"), right.field("members")])
    members = member_lists.flatten()
    offsets = lengths_to_offsets(as_numpy(pc.list_value_length(member_lists)))
    copies = as_numpy(members.field("copies"))
    is_same_bundle = as_numpy(pc.equal(left.field("bundle"), right.field("bundle")))
    match_counts = np.zeros(len(members), np.int64)
    roots = np.full(len(members), -1)

    for tile, match_matrix in enumerate(compare(left, right)):
        if is_same_bundle[tile]:
            np.fill_diagonal(match_matrix, False)
        if not match_matrix.any():
            continue
        rows, columns = (
            slice(offsets[i], offsets[i + 1]) for i in (tile, len(batch) + tile)
        )
        match_counts[rows] = match_matrix @ copies[columns]
        if not is_same_bundle[tile]:
            match_counts[columns] = copies[rows] @ match_matrix
        for member_slice, tile_roots in zip(
            (rows, columns), _find_component_roots(match_matrix)
        ):
            roots[member_slice] = np.where(tile_roots < 0, -1, rows.start + tile_roots)

    items = members.field("item")
    matched = np.flatnonzero(roots >= 0)
    return pa.record_batch(
        {
            "item": items.take(matched),
            "root": items.take(roots[matched]),
            "links": match_counts[matched],
        }
    )


def verify(candidates: DataFrame, compare: Comparator) -> DataFrame:
    """Return each matched `item` per tile, with its match count (`links`) and its component `root` in that tile."""
    limit_arrow_batch_size(candidates.sparkSession)
    item_type = candidates.select("left.members.item").schema[0].dataType.elementType
    schema = (
        StructType().add("item", item_type).add("root", item_type).add("links", "long")
    )
    verify_partition = releasing(
        lambda batches: (_verify_batch(batch, compare) for batch in batches)
    )
    return materialize(candidates.mapInArrow(verify_partition, schema))
