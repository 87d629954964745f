"""Exact self-join of documents by the Jaccard similarity of their word shingles.

Implements the grouped prefix join of Bouros, Ge and Mamoulis, "Spatio-textual similarity joins" (2012).
With shingles sorted by ascending frequency, two similar sets must share a shingle in their prefixes.
Sets with the same size and prefix form a group. The prefix, size and positional filters run once per pair of
groups, and only the pairs that pass are expanded to their members and verified.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm import arrays, bundles
from tallyhouse.llm.columns import pack_row, named, unpack_with_results
from tallyhouse.llm.shingles import build_ordered_shingle_sets
from tallyhouse.operators.joins import join_null_safe, lookup, materialize_for_join
from tallyhouse.storage.scratch import materialize

# Target number of shingles per bundle. The per-member overhead caps a bundle at about 1,000 sets, however small.
SHINGLES_PER_BUNDLE = 250_000
_SHINGLES_PER_MEMBER = 250
_MATRIX_CELLS = 4_000_000


class _Sets(NamedTuple):
    """A flattened collection of `count` shingle sets, where `shingles[i]` belongs to set `owners[i]`."""

    shingles: np.ndarray
    owners: np.ndarray
    count: int

    def only(self, wanted: np.ndarray) -> "_Sets":
        """Return a copy in which the sets not selected by the `wanted` mask are empty."""
        return self._replace(
            shingles=self.shingles[wanted[self.owners]],
            owners=self.owners[wanted[self.owners]],
        )


def _intersection_sizes(left: _Sets, right: _Sets) -> np.ndarray:
    """Compute the intersection size of every pair of left and right sets by multiplying incidence matrices."""
    _, codes = np.unique(
        np.concatenate([left.shingles, right.shingles]), return_inverse=True
    )
    left_codes, right_codes = np.split(codes, [len(left.shingles)])
    left_counts, right_counts = (
        np.bincount(side, minlength=len(codes)) for side in (left_codes, right_codes)
    )

    # A shingle in exactly one set on each side contributes to a single cell, so it needs no matrix column.
    right_set_by_code = np.zeros(len(codes), np.int64)
    right_set_by_code[right_codes] = right.owners
    is_single_match = (left_counts * right_counts == 1)[left_codes]
    cells = (
        left.owners[is_single_match] * right.count
        + right_set_by_code[left_codes[is_single_match]]
    )
    overlaps = np.bincount(cells, minlength=left.count * right.count).reshape(
        left.count, right.count
    )

    is_multi_match = left_counts * right_counts > 1
    columns = np.where(is_multi_match, np.cumsum(is_multi_match) - 1, -1)
    n_columns = int(is_multi_match.sum())
    chunk_size = max(1, _MATRIX_CELLS // (left.count + right.count))

    def build_incidence_matrix(
        sets: _Sets, column_indices: np.ndarray, width: int
    ) -> np.ndarray:
        in_chunk = (column_indices >= 0) & (column_indices < width)
        matrix = np.zeros((sets.count, width), np.float32)
        matrix[sets.owners[in_chunk], column_indices[in_chunk]] = 1
        return matrix

    for start in range(0, n_columns, chunk_size):
        width = min(chunk_size, n_columns - start)
        left_matrix = build_incidence_matrix(left, columns[left_codes] - start, width)
        overlaps += (
            left_matrix
            @ build_incidence_matrix(right, columns[right_codes] - start, width).T
        ).astype(np.int64)
    return overlaps


class _Bundle:
    """A bundle's groups and their members, unpacked into NumPy arrays."""

    def __init__(self, bundle: pa.StructScalar):
        groups = bundle["groups"].values
        members = bundle["members"].values
        prefixes, prefix_offsets = arrays.flatten_lists(groups.field("prefix"))
        content, byte_offsets = arrays.flatten_bytes(members.field("shared"))
        member_offsets = arrays.lengths_to_offsets(
            arrays.as_numpy(groups.field("n_members"))
        )
        self.sizes = arrays.as_numpy(groups.field("size"))
        self.prefixes = _Sets(
            prefixes, arrays.offsets_to_row_indices(prefix_offsets), len(groups)
        )
        self.members = _Sets(
            content.view(np.int64),
            arrays.offsets_to_row_indices(byte_offsets // 8),
            len(members),
        )
        self.group_of_member = arrays.offsets_to_row_indices(member_offsets)
        # Overlap upper bound: the number of shingles from the first one that can match. Constant within a group.
        self.reach = np.diff(byte_offsets // 8)[member_offsets[:-1]]


def _links(left: _Bundle, right: _Bundle, threshold: Fraction) -> np.ndarray:
    """Filter group pairs, expand the remaining ones to member pairs, and verify those against the threshold."""
    overlap_ratio = threshold / (1 + threshold)
    min_overlap = -(
        -np.add.outer(left.sizes, right.sizes)
        * overlap_ratio.numerator
        // overlap_ratio.denominator
    )
    group_candidates = np.minimum.outer(left.reach, right.reach) >= min_overlap
    if group_candidates.any():
        group_candidates &= _intersection_sizes(left.prefixes, right.prefixes) > 0
    group_indices = np.ix_(left.group_of_member, right.group_of_member)
    candidates = group_candidates[group_indices]
    if not group_candidates.any():
        return candidates
    overlaps = _intersection_sizes(
        left.members.only(candidates.any(axis=1)),
        right.members.only(candidates.any(axis=0)),
    )
    return candidates & (overlaps >= min_overlap[group_indices])


def _pack_bundle_groups(items: DataFrame) -> DataFrame:
    """Return one row per bundle, with its `groups` of equal size and prefix and their `members` in matching order."""
    max_typicality = F.max("typicality").alias("typicality")
    groups = (
        items.repartition("bundle")
        .groupBy("bundle", "clique", "size", "prefix")
        .agg(
            collect_list(struct("item", "copies", "shared")).alias("members"),
            max_typicality,
        )
    )
    return materialize(
        groups.groupBy("bundle", "clique")
        .agg(
            collect_list(struct("size", "prefix", "members")).alias("listed"),
            max_typicality,
        )
        .selectExpr(
            "* EXCEPT (listed)",
            "transform(listed, g -> struct(g.size, g.prefix, size(g.members) AS n_members)) AS groups",
            "flatten(listed.members) AS members",
        )
    )


def _build_prefix_index(packed_bundles: DataFrame) -> DataFrame:
    """Build an inverted index with one row per bundle and distinct prefix shingle."""
    return packed_bundles.selectExpr(
        "* EXCEPT (groups, members)",
        "reduce(groups.n_members, 0, (total, n) -> total + n) AS n_members",
        "array_min(groups.size) AS least",
        "array_max(groups.size) AS most",
        "array_distinct(flatten(groups.prefix)) AS keys",
    ).selectExpr("* EXCEPT (keys)", "explode(keys) AS key")


def _group_dense_clusters_into_cliques(
    items: DataFrame, compare: bundles.Comparator
) -> DataFrame:
    """Connect dense clusters in linear time by comparing each bundle only with the most typical one sharing a key.

    Components larger than one bundle are treated as cliques, since more links within them cannot change the result.
    """
    packed_bundles = _pack_bundle_groups(items)
    prefix_index = _build_prefix_index(packed_bundles)
    hubs = prefix_index.groupBy("key").agg(
        F.max(struct("typicality", "n_members", "bundle")).alias("hub")
    )
    hub_pairs = (
        lookup(prefix_index, hubs, ["key"])
        .groupBy(col("bundle").alias("left_id"))
        .agg(F.max("hub").bundle.alias("right_id"))
        .filter("left_id != right_id")
    )
    components = bundles.resolve_components(
        bundles.verify(
            bundles.build_comparison_tiles(packed_bundles, hub_pairs), compare
        )
    )
    labelled = lookup(items, components, ["item"]).withColumn(
        "label", xxhash64(coalesce("component", "item"))
    )
    large_components = (
        labelled.groupBy("label").agg(F.sum("load").alias("load")).filter("load > 1")
    )
    return lookup(
        labelled.drop("clique"),
        materialize(large_components.selectExpr("label", "label AS clique")),
        ["label"],
    )


def _find_similarity_components(
    texts: DataFrame,
    shingle_words: int,
    threshold: float,
    bundle_shingles: int,
    count_links: bool,
) -> DataFrame:
    """Return `id`, `text_hash`, `size`, `component_id` and `n_links` for each (`id`, `text`) row.

    If `count_links` is false, `n_links` only indicates whether the row has any links.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle needs at least one word, and the threshold must be above 0 and at most 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)

    def compare_bundles(
        left: pa.StructArray, right: pa.StructArray
    ) -> Iterator[np.ndarray]:
        return (
            _links(_Bundle(left_row), _Bundle(right_row), exact_threshold)
            for left_row, right_row in zip(left, right)
        )

    shingle_sets = materialize(
        build_ordered_shingle_sets(texts, shingle_words, exact_threshold)
    )
    items = bundles.deduplicate_by_fingerprint(
        shingle_sets.filter("size(prefix) > 0"),
        "size",
        "prefix",
        "shared",
        "anchor",
        "typicality",
    )
    # The anchor is derived from the prefix, so each group is co-located, usually along with similar groups.
    bundling_args = {
        "home": col("anchor"),
        "load": (col("size") + _SHINGLES_PER_MEMBER) / bundle_shingles,
    }
    bundling = bundles.Bundling.of(items, **bundling_args)
    if bundling.has_crowd and not count_links:
        bundling = bundles.Bundling.of(
            _group_dense_clusters_into_cliques(bundling.items, compare_bundles),
            **bundling_args,
        )

    packed_bundles, (numerator, denominator) = (
        _pack_bundle_groups(bundling.items),
        exact_threshold.as_integer_ratio(),
    )
    size_filter = f"a.most * {denominator} >= b.least * {numerator} AND b.most * {denominator} >= a.least * {numerator}"
    pairs = bundling.candidate_pairs(_build_prefix_index(packed_bundles), size_filter)
    link_summary = bundling.summarize(
        bundles.verify(
            bundles.build_comparison_tiles(packed_bundles, pairs), compare_bundles
        )
    )
    has_id = col("id").isNotNull()
    return lookup(
        shingle_sets.select("id", "text_hash", "size", "fingerprint"),
        link_summary,
        ["fingerprint"],
    ).withColumns(
        {
            "n_links": coalesce(when(has_id, col("n_links")), lit(0)),
            "component_id": when(has_id, coalesce("component_id", "id")),
        }
    )


def jaccard_join(
    documents: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
    bundle_shingles: int = SHINGLES_PER_BUNDLE,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A text with fewer than `shingle_words`
    words becomes a single shingle. Texts are never truncated.

    Returns one row per input row, with only the id, `n_shingles` and `component_id` (the smallest id in the
    row's connected component). `count_links` adds `n_links`, the number of other rows linked directly. This
    requires verifying every pair in a dense cluster of near-duplicates, rather than just enough to connect it.

    Null or blank texts have no links. Rows with a null id have no links and a null component. Duplicate rows
    link to each other. Empty input returns no rows.
    """
    texts = documents.select(
        named(id_column).alias("id"), named(text_column).alias("text")
    )
    components = _find_similarity_components(
        texts, shingle_words, threshold, bundle_shingles, count_links
    )
    count_columns = ["n_links"] if count_links else []
    return components.select(
        col("id").alias(id_column),
        col("size").alias("n_shingles"),
        "component_id",
        *count_columns,
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each `jaccard_join` component, preserving all columns.

    If several rows tie, exactly one is kept. Rows with no links are always kept, including blank ones.
    """
    join_keys = ["id", "text_hash"]
    rows = documents.select(
        pack_row(documents),
        named(id_column).alias("id"),
        named(text_column).alias("text"),
    )
    components = _find_similarity_components(
        rows.drop("row"),
        shingle_words,
        threshold,
        SHINGLES_PER_BUNDLE,
        count_links=False,
    )
    linked = materialize(
        components.filter("n_links > 0").select(*join_keys, "component_id")
    )
    rows = rows.select("row", "id", xxhash64("text").alias("text_hash"))
    representatives = linked.filter("id = component_id")
    tied_ids = materialize(
        representatives.groupBy("id").count().filter("count > 1").select("id")
    )
    tied_keys = representatives.join(tied_ids, "id").select(*join_keys)
    duplicate_keys = linked.filter("id != component_id").select(*join_keys)
    if tied_ids.isEmpty():
        return unpack_with_results(
            join_null_safe(
                rows, materialize_for_join(duplicate_keys), join_keys, "left_anti"
            )
        )
    untied_rows = join_null_safe(
        rows,
        materialize_for_join(duplicate_keys.union(tied_keys)),
        join_keys,
        "left_anti",
    )
    tied_groups = join_null_safe(
        rows, materialize_for_join(tied_keys), join_keys, "left_semi"
    ).groupBy("id")
    return unpack_with_results(untied_rows).union(
        unpack_with_results(tied_groups.agg(min_by("row", "text_hash").alias("row")))
    )
