"""Uniform random shuffling into shards of exact sizes, without a global sort.

Follows Gustedt, "Efficient sampling of random permutations" (2008). First, a communication matrix (the number of
rows each source block sends to each target) is sampled from the hypergeometric distribution induced by a uniform
permutation. Each block then permutes its rows and distributes them according to its row of the matrix, and each
target permutes the rows it receives. A target is a bounded range of one shard's slots, so no task holds a whole
shard. Both permutations run on lightweight row identifiers, so the full rows are shuffled only once, to join
with their slot assignments. The only other data moved is one count per block.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    when,
    xxhash64,
)

from tallyhouse.llm.arrays import as_numpy, lengths_to_offsets
from tallyhouse.llm.columns import pack_row, named, unpack_with_results
from tallyhouse.storage.scratch import materialize_with_metrics

ROWS_PER_BLOCK = 50_000
# Use this many blocks even for small tables, to spread their rows evenly across the cluster's tasks.
_MIN_BLOCKS = 512
_MIN_BLOCK_ROWS = 16
# A block that exceeds its intended row count by this factor is assumed to contain a hot key.
_SKEW_FACTOR = 4


def sample_multivariate_hypergeometric(
    population: np.ndarray, wanted: int, rng: np.random.Generator
) -> np.ndarray:
    """Draw an exact multivariate hypergeometric sample from any population size (NumPy's limit is one billion).

    Items are added to or removed from the sample with equal probability until it has `wanted` items. Every step
    is unbiased, so all subsets of that size are equally likely.
    """
    sample = np.zeros_like(population)
    while deficit := wanted - int(sample.sum()):
        pool = population - sample if deficit > 0 else sample
        sample += np.sign(deficit) * rng.binomial(pool, abs(deficit) / pool.sum())
    return sample


def sample_block_allocation(
    block_id: int, block_offsets: np.ndarray, target_sizes: np.ndarray, seed: int
) -> np.ndarray:
    """Sample the number of rows a block sends to each target.

    Target slots are split by recursively bisecting the blocks, with a separate seed for each split. A task
    recomputes only the splits on the path to its block, so the full matrix is never materialized.
    """
    low = 0
    high = len(block_offsets) - 1
    slot_counts = target_sizes
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        lower_counts = sample_multivariate_hypergeometric(
            slot_counts, int(block_offsets[middle] - block_offsets[low]), rng
        )
        low, high, slot_counts = (
            (low, middle, lower_counts)
            if block_id < middle
            else (middle, high, slot_counts - lower_counts)
        )
    return slot_counts


def _plan_targets(
    n_rows: int, n_shards: int, n_blocks: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the shard, first slot and size of each target. Remainder rows go to the first shards."""
    targets_per_shard = math.ceil(n_blocks / n_shards)
    shard_sizes = n_rows // n_shards + (np.arange(n_shards) < n_rows % n_shards)
    bounds = (
        shard_sizes[:, None] * np.arange(targets_per_shard + 1) // targets_per_shard
    )
    return (
        np.repeat(np.arange(n_shards, dtype=np.int32), targets_per_shard),
        bounds[:, :-1].ravel(),
        np.diff(bounds).ravel(),
    )


def _assign_blocks(
    rows: DataFrame, n_blocks: int, rows_per_block: int
) -> tuple[DataFrame, np.ndarray]:
    """Assign each row a `block` by key hash, and return the rows with the block sizes.

    Rows in blocks skewed by a hot key are redistributed by hashing their row id (`serial`).
    """

    def count_rows_by_block(block_expr: Column) -> np.ndarray:
        sizes = np.zeros(n_blocks, np.int64)
        for block_id, size in rows.groupBy(block_expr).count().collect():
            sizes[block_id] = size
        return sizes

    block_expr = pmod("lot", lit(n_blocks))
    sizes = count_rows_by_block(block_expr)
    if skewed_blocks := np.flatnonzero(sizes > _SKEW_FACTOR * rows_per_block).tolist():
        block_expr = when(
            block_expr.isin(skewed_blocks), pmod(xxhash64("serial"), lit(n_blocks))
        ).otherwise(block_expr)
        sizes = count_rows_by_block(block_expr)
    return rows.withColumn("block", block_expr), sizes


def shuffle_into_shards(
    rows: DataFrame,
    n_shards: int,
    key: Sequence[str],
    *,
    seed: int = 0,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Assign each row a random `shard` and `slot` (contiguous from 0). Shard sizes differ by at most one row.

    If the `key` is unique, the result depends only on the key values and the arguments, not on the input
    partitioning. Rows with duplicate or null keys each get their own slot, with ties broken by input order.
    The input is materialized once, so a retried task distributes the same rows.

    Other columns pass through unchanged, including null, empty and large values. Existing `shard` and `slot`
    columns are overwritten. Empty input returns no rows.
    """
    if n_shards < 1 or seed < 0:
        raise ValueError("Give at least one shard, and a seed that is not negative")
    hashed_df = rows.select(
        pack_row(rows),
        xxhash64(lit(seed), *map(named, key)).alias("lot"),
        monotonically_increasing_id().alias("serial"),
    )
    materialized_df, metrics = materialize_with_metrics(hashed_df, n_rows=count("*"))
    n_rows = metrics["n_rows"]
    n_blocks = max(
        math.ceil(n_rows / rows_per_block),
        min(_MIN_BLOCKS, n_rows // _MIN_BLOCK_ROWS),
        1,
    )
    blocks_df, block_sizes = _assign_blocks(
        materialized_df.drop("row"), n_blocks, rows_per_block
    )
    block_offsets = lengths_to_offsets(block_sizes)
    shards, first_slots, target_sizes = _plan_targets(
        block_offsets[-1], n_shards, n_blocks
    )

    @arrow_udf("shard int, first_slot long")
    def assign_targets(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        cached_block_id, rank_bounds = None, None
        for batch in batches:
            block_ids, ranks = map(as_numpy, batch)
            targets = np.empty(len(block_ids), np.int64)
            for block_id in np.unique(block_ids).tolist():
                if block_id != cached_block_id:
                    cached_block_id = block_id
                    rank_bounds = np.cumsum(
                        sample_block_allocation(
                            block_id, block_offsets, target_sizes, seed
                        )
                    )
                targets[block_ids == block_id] = np.searchsorted(
                    rank_bounds, ranks[block_ids == block_id]
                )
            yield pa.StructArray.from_arrays(
                [shards[targets], first_slots[targets]], ["shard", "first_slot"]
            )

    def rank_within(partition_column: str, *sort_keys: Column | str) -> Column:
        return row_number().over(
            Window.partitionBy(partition_column).orderBy(*sort_keys)
        )

    # Number the rows in each block first, so that rows with duplicate keys are permuted independently.
    numbered_df = blocks_df.withColumn("number", rank_within("block", "lot", "serial"))
    permuted_df = numbered_df.withColumn(
        "rank", rank_within("block", xxhash64("lot", "block", "number"), "number")
    )
    targets_df = permuted_df.withColumn("target", assign_targets("block", "rank"))
    target_rank = rank_within(
        "target", xxhash64("lot", "block", "number", "rank"), "block", "rank"
    )
    assignments_df = targets_df.select(
        "serial",
        "target.shard",
        (col("target.first_slot") + target_rank - 1).alias("slot"),
    )
    return unpack_with_results(
        materialized_df.join(assignments_df, "serial"),
        shard=col("shard"),
        slot=col("slot"),
    )


def write_shards(
    sharded_df: DataFrame, path: str, *, rows_per_part: int = ROWS_PER_BLOCK
) -> None:
    """Write the shards to a new path as Parquet, partitioned into `shard=N/part=M` directories.

    Reading a shard's parts in numeric order returns its rows in slot order.
    """
    parts_df = sharded_df.withColumn("part", expr(f"slot DIV {int(rows_per_part)}"))
    sorted_df = parts_df.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    sorted_df.write.partitionBy("shard", "part").parquet(path)
