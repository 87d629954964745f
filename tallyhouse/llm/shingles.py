"""Word shingle sets, ordered by ascending corpus frequency for prefix filtering."""

import math
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    expr,
    lit,
    nvl,
    octet_length,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyhouse.llm import arrays
from tallyhouse.llm.frequencies import HashSets, build_hash_sets, map_with_frequencies
from tallyhouse.operators.joins import join_null_safe
from tallyhouse.storage.scratch import materialize

BLOCK_BYTES = 3 << 20
# Per-row overhead in a block, excluding the text.
_ROW_BYTES = 64
_WORD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _build_shingle_sets(block: pa.Table, width: int) -> HashSets:
    words = arrays.split_words(pc.ascii_lower(block["text"].combine_chunks()))
    word_bytes = arrays.as_numpy(words.vocabulary.cast(pa.large_binary()))
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )
    counts = np.diff(words.offsets)

    # Zero-pad each document so that a text shorter than `width` words still yields one shingle.
    starts = arrays.lengths_to_offsets(counts + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[arrays.expand_spans(starts[:-1], counts)] = word_hashes[words.codes]
    window_hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(width):
        window_hashes *= _WORD_MULTIPLIER
        window_hashes += padded[shift : shift + len(window_hashes)]
    n_windows = np.maximum(counts - width + 1, np.minimum(counts, 1))
    return build_hash_sets(
        arrays.splitmix64(window_hashes[arrays.expand_spans(starts[:-1], n_windows)]),
        n_windows,
    )


def _order_sets_by_frequency(
    block: pa.Table, sets: HashSets, classes: np.ndarray, threshold: Fraction
) -> pa.Table:
    hashes = sets.hashes.view(np.int64)[sets.places]
    row_indices = arrays.offsets_to_row_indices(sets.offsets)
    sizes = np.diff(sets.offsets)
    n_shared = arrays.row_sums(classes > 0, sets.offsets)

    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    eligible = (
        (sizes > 0)
        & (n_shared >= min_overlap)
        & arrays.as_numpy(block["id"].is_valid())
    )
    selected = np.flatnonzero((classes > 0) & eligible[row_indices])
    selected = selected[np.lexsort((classes[selected], row_indices[selected]))]
    shared = hashes[selected]
    sort_keys = row_indices[selected] << 8 | classes[selected]
    offsets = arrays.lengths_to_offsets(n_shared * eligible)
    prefix_lengths = (n_shared - min_overlap + 1) * eligible
    prefixes = shared[arrays.expand_spans(offsets[:-1], prefix_lengths)]
    starts = offsets[:-1][eligible]
    anchors = np.zeros(len(sizes), np.int64)
    typicality = np.zeros(len(sizes), np.int32)
    anchors[eligible] = shared[
        np.searchsorted(sort_keys, sort_keys[starts + prefix_lengths[eligible] - 1])
    ]
    typicality[eligible] = classes[selected[starts]] * (n_shared == sizes)[eligible]
    return pa.table(
        {
            "id": block["id"],
            "text_hash": block["text_hash"],
            "size": sizes,
            "fingerprint": [
                xxhash.xxh3_128_digest(row_hashes)
                for row_hashes in np.split(hashes, sets.offsets[1:-1])
            ],
            "prefix": pa.ListArray.from_arrays(
                arrays.lengths_to_offsets(prefix_lengths), prefixes
            ),
            "shared": arrays.pack_binary_rows(shared, offsets),
            "anchor": anchors,
            "typicality": typicality,
        }
    )


def build_ordered_shingle_sets(
    texts_df: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Build the shingle set of each (`id`, `text`) row for a prefix-filter join at the given Jaccard threshold.

    Shingles are 64-bit hashes. The result contains `id`, `text_hash`, the set's `size`, 128-bit `fingerprint`
    and `prefix`, and `shared`, the packed shingles that also occur in other rows. Shingles unique to a row
    sort first and cannot match, so they are omitted from the prefix. A row left with an empty prefix
    cannot match any other row, and its `shared` is also empty.

    `anchor` is the first of the most frequent shingles in the prefix, the most likely to occur in other prefixes.
    `typicality` is the frequency class of the rarest shingle; it is highest for the source of many near-duplicates.
    """
    hashed_df = texts_df.withColumn("text_hash", xxhash64("text"))
    keys = ["id", "text_hash"]
    sizes_df = hashed_df.groupBy(*keys).agg(
        count("*").alias("times"),
        F.sum(nvl(octet_length("text"), lit(0)) + _ROW_BYTES).alias("bytes"),
    )
    is_hot_key = expr(f"times > 2 AND bytes > {BLOCK_BYTES}")
    total_bytes, n_hot_keys = sizes_df.agg(
        nvl(F.sum("bytes"), lit(0)), count_if(is_hot_key)
    ).first()
    if not n_hot_keys:
        return _shingle_in_blocks(hashed_df, total_bytes, width, threshold)

    # Duplicate rows hash to the same block. For hot keys that exceed the block size, process only two copies.
    hot_keys_df = materialize(sizes_df.filter(is_hot_key).select(*keys))
    hot_df, other_df = (
        join_null_safe(hashed_df, hot_keys_df, keys, how)
        for how in ("left_semi", "left_anti")
    )
    dedup_df = materialize(hot_df.dropDuplicates(keys))
    sets_df = materialize(
        _shingle_in_blocks(
            other_df.union(dedup_df).union(dedup_df), total_bytes, width, threshold
        )
    )
    hot_sets_df, rest_df = (
        join_null_safe(sets_df, hot_keys_df, keys, how)
        for how in ("left_semi", "left_anti")
    )
    return rest_df.unionByName(
        join_null_safe(
            hot_df.select(*keys), hot_sets_df.dropDuplicates(keys), keys, "inner"
        )
    )


def _shingle_in_blocks(
    hashed_df: DataFrame, total_bytes: int, width: int, threshold: Fraction
) -> DataFrame:
    set_schema = StructType.fromDDL(
        "text_hash long, size long, fingerprint binary, prefix array<long>, shared binary, anchor long, typicality int"
    )
    return map_with_frequencies(
        hashed_df,
        xxhash64("id", "text_hash"),
        math.ceil(total_bytes / BLOCK_BYTES),
        partial(_build_shingle_sets, width=width),
        partial(_order_sets_by_frequency, threshold=threshold),
        StructType([hashed_df.schema["id"], *set_schema]),
    )
