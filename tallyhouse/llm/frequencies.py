"""Count how many rows of a table contain each hash, for a very large set of 64-bit hashes.

Exploding to one Spark row per hash would shuffle many times the table's size. Instead, rows are partitioned into
blocks and hashes into ranges, both of bounded size. Each block sends each range one packed row of its distinct hashes
and their counts, and receives one byte per hash. A hash that appears in every row therefore adds only one entry
per block to its range.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

from tallyhouse.llm import arrays
from tallyhouse.llm.columns import get_shuffle_partitions
from tallyhouse.llm.memory import release_memory_and_return

BLOCKS_PER_RANGE = 3


class HashSets(NamedTuple):
    """Per-row hash sets of a block, stored as ascending indices (`places`) into the block's sorted distinct hashes."""

    hashes: np.ndarray
    places: np.ndarray
    offsets: np.ndarray


def build_hash_sets(values: np.ndarray, lengths: np.ndarray) -> HashSets:
    """Build per-row hash sets from a flat array of unsigned hashes and the number of hashes in each row."""
    hashes, hash_indices = np.unique(values, return_inverse=True)
    row_prefixes = np.arange(len(lengths) + 1) << 32
    entries = arrays.sorted_distinct(
        np.repeat(row_prefixes[:-1], lengths) | hash_indices
    )
    return HashSets(
        hashes, entries & 0xFFFFFFFF, np.searchsorted(entries, row_prefixes)
    )


def _count_block_hashes(block_id: int, hash_sets: HashSets, n_ranges: int) -> pa.Table:
    """Return a block's partial counts, one row per hash range. Within a range, hashes are truncated to 32-bit tags."""
    counts = np.minimum(
        np.bincount(hash_sets.places, minlength=len(hash_sets.hashes)), 255
    ).astype(np.uint8)
    range_ids = (
        (hash_sets.hashes >> np.uint64(32)) * np.uint64(n_ranges) >> np.uint64(32)
    ).astype(np.int64)
    range_starts = np.flatnonzero(np.diff(range_ids, prepend=-1))
    offsets = np.append(range_starts, len(range_ids))
    return pa.table(
        {
            "range": range_ids[range_starts],
            "sender": np.full(len(range_starts), block_id),
            "tags": arrays.pack_binary_rows(
                hash_sets.hashes.astype(np.uint32), offsets
            ),
            "counts": arrays.pack_binary_rows(counts, offsets),
        }
    )


def _compute_range_frequencies(partial_counts: pa.Table) -> pa.Table:
    """Merge a range's partial counts and return, for each block, the frequency class of every hash it sent."""
    tags = arrays.flatten_bytes(partial_counts["tags"].combine_chunks())[0].view(
        np.uint32
    )
    counts, offsets = arrays.flatten_bytes(partial_counts["counts"].combine_chunks())
    _, indices = np.unique(tags, return_inverse=True)
    classes = np.ceil(np.log2(np.bincount(indices, counts))).astype(np.uint8)
    return partial_counts.select(["sender", "range"]).append_column(
        "classes", arrays.pack_binary_rows(classes[indices], offsets)
    )


def map_with_frequencies(
    df: DataFrame,
    partition_hash: Column,
    n_blocks: int,
    get_hash_sets: Callable[[pa.Table], HashSets],
    map_block: Callable[[pa.Table, HashSets, np.ndarray], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Partition rows by `partition_hash` into at least `n_blocks` blocks and map each with global hash frequencies.

    `map_block` receives the block, its hash sets and a frequency class for each set entry: ceil(log2(n)), where n is
    the number of rows containing that hash. Hashes whose tags collide are counted together, which can overestimate a
    frequency but never makes a shared hash appear unique. `get_hash_sets` runs twice per block, and must return the
    same hashes for a row regardless of machine or row order.
    """
    n_blocks = max(get_shuffle_partitions(df), n_blocks)
    n_ranges = math.ceil(n_blocks / BLOCKS_PER_RANGE)

    def count_hashes(block: pa.Table) -> pa.Table:
        return release_memory_and_return(
            _count_block_hashes(
                block["block"][0].as_py(), get_hash_sets(block), n_ranges
            )
        )

    def merge_counts(partial_counts: pa.Table) -> pa.Table:
        return release_memory_and_return(_compute_range_frequencies(partial_counts))

    def process_block(block: pa.Table, freqs: pa.Table) -> pa.Table:
        hash_sets = get_hash_sets(block)
        classes = arrays.flatten_bytes(
            freqs.sort_by("range")["classes"].combine_chunks()
        )[0]
        return map_block(block, hash_sets, classes[hash_sets.places])

    blocks = df.withColumn("block", pmod(partition_hash, lit(n_blocks))).groupBy(
        "block"
    )
    frequencies = (
        blocks.applyInArrow(
            count_hashes, "range long, sender long, tags binary, counts binary"
        )
        .groupBy("range")
        .applyInArrow(merge_counts, "sender long, range long, classes binary")
    )
    cogrouped = blocks.cogroup(frequencies.groupBy("sender"))
    return cogrouped.applyInArrow(
        lambda block, freqs: release_memory_and_return(process_block(block, freqs)),
        schema,
    )
