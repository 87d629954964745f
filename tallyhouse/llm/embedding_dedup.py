"""Near-duplicate vector detection with Euclidean p-stable LSH (Datar, Immorlica, Indyk and Mirrokni, 2004).

Each normalised vector is projected onto Gaussian directions, and each projection is randomly shifted and quantized
into cells. The cells of several projections form a bucket key, and each hash table has its own projections. Vectors
that share a bucket in any table are candidate pairs, which are verified by exact cosine similarity.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    exists,
    expr,
    forall,
    lit,
    nvl,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.llm import arrays, bundles
from tallyhouse.llm.columns import named
from tallyhouse.llm.frequencies import HashSets, build_hash_sets, map_with_frequencies
from tallyhouse.operators.joins import lookup
from tallyhouse.storage.scratch import materialize_with_metrics

VECTORS_PER_BUNDLE = 512
# Cell width as a multiple of the maximum distance between linked vectors.
_CELL_RADII = 4.0
# Hash tables are sized so that a vector collides with about this many unrelated vectors per table.
_FALSE_POSITIVES_PER_BUCKET = 0.05
_PROJECTIONS_PER_SLICE = 1 << 21
# Approximate number of values (bucket keys plus vector components) per index block.
_BLOCK_NUMBERS = 750_000
# Centroids of this many of the largest dense clusters are sent to every task. The rest are verified tile by tile.
_MAX_CENTRES = 256


def collision_probability(distance: float, cell_width: float) -> float:
    """Return the probability that one projection maps two vectors at this distance to the same cell."""
    ratio = cell_width / distance
    return math.erf(ratio / math.sqrt(2)) + math.sqrt(2 / math.pi) / ratio * math.expm1(
        -(ratio**2) / 2
    )


@dataclass(frozen=True)
class HashTables:
    """LSH index parameters. Tasks derive the projections from the seed."""

    n_tables: int
    projections_per_table: int
    cell_width: float
    seed: int = 0

    @classmethod
    def sized_for(
        cls, n_vectors: int, threshold: float, recall: float, seed: int = 0
    ) -> "HashTables":
        """Size the tables to separate `n_vectors` unrelated vectors and achieve `recall` for pairs at the threshold."""
        radius = max(math.sqrt(2 - 2 * threshold), 1e-3)
        width = _CELL_RADII * radius
        p_near = collision_probability(radius, width)
        p_unrelated = collision_probability(math.sqrt(2), width)
        n_projections = math.ceil(
            math.log(_FALSE_POSITIVES_PER_BUCKET / max(n_vectors, 1), p_unrelated)
        )
        return cls(
            math.ceil(math.log1p(-recall) / math.log1p(-(p_near**n_projections))),
            n_projections,
            width,
            seed,
        )

    def buckets(
        self, vectors: pa.ListArray, scopes: np.ndarray, n_tables: int
    ) -> np.ndarray:
        """Return a hash of each vector's scope and bucket for each of the first `n_tables` tables.

        Vectors and directions are quantized so that their product is exact and reproducible across machines.
        """
        components, offsets = arrays.flatten_lists(vectors)
        keys = np.empty((len(vectors), n_tables), np.uint64)
        n_projections = n_tables * self.projections_per_table
        shifts = np.random.default_rng([self.seed, 0]).random(n_projections)
        multipliers = arrays.splitmix64(
            np.arange(1, n_projections + 1, dtype=np.uint64)
        )
        for dimension in np.unique(np.diff(offsets)).tolist():
            row_indices = np.flatnonzero(np.diff(offsets) == dimension)
            directions = np.random.default_rng([self.seed, dimension]).standard_normal(
                (n_projections, dimension)
            )
            matrix, squared_norms = _scale_rows(
                components[offsets[row_indices, None] + np.arange(dimension)]
            )
            projections = (
                _quantize(matrix / np.sqrt(squared_norms)[:, None], 24)
                @ _quantize(directions, 16).T
            )
            cells = np.floor(projections / self.cell_width + shifts)
            terms = (2 * cells.astype(np.int64) + 1).view(np.uint64) * multipliers
            keys[row_indices] = terms.reshape(len(row_indices), n_tables, -1).sum(
                axis=2
            )
        return arrays.splitmix64(keys + scopes.view(np.uint64)[:, None]).view(np.int64)


def _quantize(matrix: np.ndarray, fractional_bits: int) -> np.ndarray:
    return np.rint(matrix * 2.0**fractional_bits) / 2.0**fractional_bits


def _scale_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows as float64, scaled losslessly so that squaring cannot overflow, and their squared norms."""
    matrix = matrix.astype(np.float64)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, (matrix * matrix).sum(axis=1)


def _iter_member_matrices(side: pa.StructArray) -> Iterator[np.ndarray]:
    members = side.field("members")
    components, offsets = arrays.flatten_lists(members.flatten().field("vector"))
    member_offsets = arrays.lengths_to_offsets(
        arrays.as_numpy(members.value_lengths())
    ).tolist()
    for start, end in zip(member_offsets, member_offsets[1:]):
        yield components[offsets[start] : offsets[end]].reshape(end - start, -1)


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    stacked, squared_norms = _scale_rows(np.concatenate([left, right]))
    n_left = len(left)
    return (
        stacked[:n_left]
        @ stacked[n_left:].T
        / np.sqrt(squared_norms[:n_left, None] * squared_norms[n_left:])
    )


def _build_lsh_index(packed: DataFrame, tables: HashTables, n_blocks: int) -> DataFrame:
    """Return one index entry for each bucket that a bundle's members share with another bundle.

    Nearly all buckets contain a single bundle. These are detected by counting packed keys and never expanded into rows.
    """
    rows_per_slice = max(
        1, _PROJECTIONS_PER_SLICE // (tables.n_tables * tables.projections_per_table)
    )

    def compute_buckets(block: pa.Table) -> HashSets:
        n_members = arrays.as_numpy(block["n_members"])
        vectors = block["vector"].combine_chunks().flatten()
        scopes = np.repeat(arrays.as_numpy(block["scope"]), n_members)
        slices = (
            slice(start, start + rows_per_slice)
            for start in range(0, len(vectors), rows_per_slice)
        )
        keys = np.concatenate(
            [tables.buckets(vectors[s], scopes[s], tables.n_tables) for s in slices]
        )
        return build_hash_sets(
            keys.ravel().view(np.uint64), n_members * tables.n_tables
        )

    def build_entries(
        block: pa.Table, buckets: HashSets, frequency_classes: np.ndarray
    ) -> pa.Table:
        shared = np.flatnonzero(frequency_classes)
        entries = block.select(["bundle", "clique", "n_members"]).take(
            arrays.offsets_to_row_indices(buckets.offsets)[shared]
        )
        return entries.append_column(
            "key", pa.array(buckets.hashes[buckets.places[shared]].view(np.int64))
        )

    members = packed.selectExpr(
        "bundle",
        "clique",
        "size(members) AS n_members",
        "xxhash64(scope) AS scope",
        "members.vector",
    )
    schema = "bundle long, clique long, n_members int, key long"
    return map_with_frequencies(
        members, col("bundle"), n_blocks, compute_buckets, build_entries, schema
    )


def _group_dense_clusters_into_cliques(
    bundling: bundles.Bundling, threshold: float
) -> DataFrame:
    """Group vectors within half the threshold angle of a cluster centroid into a clique, as all such pairs match."""
    dense_clusters = bundling.cut_homes.orderBy(desc("parts"), "home").limit(
        _MAX_CENTRES
    )
    items = bundling.items.withColumn("scope_hash", xxhash64("scope"))
    centroids = (
        items.join(broadcast(dense_clusters), "home")
        .withColumn("peak", expr("greatest(array_max(vector), -array_min(vector))"))
        .selectExpr("parts", "home", "scope_hash", "peak", "posexplode(vector)")
        .groupBy("parts", "home", "scope_hash", "pos")
        .agg(expr("avg(col / peak)").alias("mean"))
        .groupBy("parts", "home", "scope_hash")
        .agg(expr("sort_array(collect_list(struct(pos, mean))).mean"))
        .collect()
    )
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + 1e-9

    @arrow_udf("long")
    def assign_clique(vectors: pa.Array, scopes: pa.Array) -> pa.Array:
        cliques = np.zeros(len(vectors), np.int64)
        is_unassigned = np.ones(len(vectors), bool)
        for _, bucket_key, scope, centroid in sorted(centroids, reverse=True):
            row_indices = np.flatnonzero(
                is_unassigned & (arrays.as_numpy(scopes) == scope)
            )
            matrix = arrays.flatten_lists(vectors.take(row_indices))[0].reshape(
                -1, len(centroid)
            )
            member_indices = row_indices[
                _cosine_similarities(matrix, np.array([centroid]))[:, 0]
                >= half_angle_cosine
            ]
            cliques[member_indices], is_unassigned[member_indices] = ~bucket_key, False
        return pa.array(cliques, mask=is_unassigned)

    return items.withColumn("clique", assign_clique("vector", "scope_hash"))


def _is_valid_vector(vector: Column) -> Column:
    is_finite = forall(
        vector, lambda component: nvl(F.abs(component) < math.inf, lit(False))
    )
    return is_finite & exists(vector, lambda component: component != 0)


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    *,
    threshold: float = 0.93,
    recall: float = 0.999,
    label_column: str | None = None,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    seed: int = 0,
    bundle_vectors: int = VECTORS_PER_BUNDLE,
) -> DataFrame:
    """Link vectors with the same dimension (and label, if specified) whose cosine similarity is at least `threshold`.

    Pairs below the threshold are never linked. A pair exactly at it is found with probability `recall` at any corpus
    size, and closer pairs with higher probability. Returns one row per input row: the id, `n_links` (number of other
    rows directly linked), `component_id` (minimum id in the connected component) and `kept` (id equals `component_id`).

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked. Neither are rows
    with a null label or id; a row with a null id has a null `component_id` and is kept. Duplicate rows are linked to
    each other. Empty input returns no rows, and other columns are not read.
    """
    if not 0 < threshold <= 1 or not 0 < recall < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and the recall between 0 and 1"
        )
    vector = named(vector_column)
    label = named(label_column) if label_column else lit(0)
    is_valid = (
        named(id_column).isNotNull() & label.isNotNull() & _is_valid_vector(vector)
    )
    fingerprint_hashes = (
        xxhash64(lit(name), label, vector).alias(name) for name in ("first", "second")
    )
    fingerprinted = embeddings.select(
        named(id_column).alias("id"),
        when(is_valid, struct(*fingerprint_hashes)).alias("fingerprint"),
        struct(label.alias("label"), size(vector).alias("dimension")).alias("scope"),
        vector.alias("vector"),
    )
    label_counts = (
        embeddings.filter(label.isNotNull())
        .groupBy(label.alias("label"))
        .agg(count("*").alias("n"))
    )
    tables = HashTables.sized_for(
        label_counts.agg(F.max("n")).first()[0] or 0, threshold, recall, seed
    )

    @arrow_udf("long")
    def get_first_bucket(vectors: pa.Array, scopes: pa.Array) -> pa.Array:
        return pa.array(tables.buckets(vectors, arrays.as_numpy(scopes), 1).ravel())

    def compare(left: pa.StructArray, right: pa.StructArray) -> Iterator[np.ndarray]:
        return (
            _cosine_similarities(*tile) >= threshold
            for tile in zip(_iter_member_matrices(left), _iter_member_matrices(right))
        )

    items = bundles.deduplicate_by_fingerprint(
        fingerprinted.filter("fingerprint IS NOT NULL"), "scope", "vector"
    )
    bundling = bundles.Bundling.of(
        items, get_first_bucket("vector", xxhash64("scope")), lit(1 / bundle_vectors)
    )
    if bundling.has_crowd:
        bundling = bundles.Bundling.of(
            _group_dense_clusters_into_cliques(bundling, threshold),
            col("home"),
            col("load"),
        )

    members = collect_list(struct("item", "copies", "vector")).alias("members")
    packed, metrics = materialize_with_metrics(
        bundling.items.groupBy("bundle", "clique", "scope").agg(members),
        numbers=zeroifnull(
            F.sum(
                size("members").cast("long")
                * (col("scope.dimension") + tables.n_tables)
            )
        ),
    )
    index = _build_lsh_index(
        packed, tables, math.ceil(metrics["numbers"] / _BLOCK_NUMBERS)
    )
    candidates = bundles.build_comparison_tiles(packed, bundling.candidate_pairs(index))
    matches = bundles.verify(candidates.filter("left.scope = right.scope"), compare)
    linked = lookup(
        fingerprinted.select("id", "fingerprint"),
        bundling.summarize(matches),
        ["fingerprint"],
    )
    component_id = coalesce("component_id", "id")
    return linked.select(
        col("id").alias(id_column),
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )
