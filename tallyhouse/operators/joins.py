"""Joins between facts and manually maintained dimensions, whose keys may be null, unmatched, duplicated or skewed.

Spark broadcasts a side that it estimates to be under `spark.sql.autoBroadcastJoinThreshold`, and shuffles
otherwise. `KeyProbe` and `materialize_for_join` request larger broadcasts, but measure the data size first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    count,
    expr,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from tallyhouse.functions.nulls import all_not_null
from tallyhouse.operators.frames import estimate_size_bytes
from tallyhouse.storage.scratch import materialize_with_metrics

MAX_BROADCAST_BYTES = 64 << 20
BROADCAST_SETTING = "spark.tallyhouse.maxBroadcastBytes"
# Overhead per key value in a broadcast hash table, in addition to its string length.
_HASH_OVERHEAD_BYTES = 48
# Assumed ratio of broadcast key size to Spark's estimate, which is based on compressed file sizes.
_DECOMPRESSION_FACTOR = 64
# The Bloom filter uses one 64-bit word per few keys, capped to bound its broadcast size.
_KEYS_PER_WORD, _MAX_FILTER_WORDS = 4, 1 << 22


def join_null_safe(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the key columns from `rows`.

    This also lets adaptive query execution split a skewed key in `rows` across tasks, which it does only
    if both sides come directly from a shuffle. In a plain join, a side that was just grouped by the keys
    keeps its partitioning and is not reshuffled; a null-safe comparison forces that shuffle.
    """
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return rows.join(other.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def _estimate_broadcast_bytes(columns: Sequence[str]) -> Column:
    """Return an aggregate expression for an upper bound on the columns' size in a broadcast hash table."""
    row_bytes = " + ".join(
        f"nvl(octet_length(string(`{name}`)), 0) + {_HASH_OVERHEAD_BYTES}"
        for name in columns
    )
    return expr(f"nvl(sum({row_bytes}), 0)")


def _get_broadcast_threshold(rows: DataFrame) -> int:
    """Return the maximum broadcast size in bytes, or -1 if broadcasts are disabled for the session."""
    conf = rows.sparkSession.conf
    if conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    return int(conf.get(BROADCAST_SETTING, str(MAX_BROADCAST_BYTES)))


def materialize_for_join(keys: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame and add a broadcast hint if it is small enough. Otherwise joins shuffle it."""
    materialized_df, metrics = materialize_with_metrics(
        keys, size=_estimate_broadcast_bytes(keys.columns)
    )
    return (
        broadcast(materialized_df)
        if metrics["size"] <= _get_broadcast_threshold(keys)
        else materialized_df
    )


class KeyProbe:
    """Filters stored rows by a delivery's keys without shuffling unmatched rows. Matching is null-safe.

    A small key set is broadcast, and the probe is `exact`. A large one uses a Bloom filter, whose false positive
    rate is under 1% up to 16 million keys and grows beyond that. Unless Spark would broadcast the keys itself, they
    are measured first: Spark estimates one day's rows to be as large as their source table, and would shuffle the
    full history for the join. The delivery is then read twice, so cache it if it is expensive to compute.
    """

    def __init__(self, delivery: DataFrame, keys: Sequence[str]):
        self._keys = keys
        self._wanted = delivery.select(*keys)
        threshold = _get_broadcast_threshold(delivery)
        auto_threshold = (
            delivery.sparkSession._jsparkSession.sessionState()
            .conf()
            .autoBroadcastJoinThreshold()
        )
        self.exact: bool = estimate_size_bytes(self._wanted) <= min(
            auto_threshold, threshold // _DECOMPRESSION_FACTOR
        )
        if not self.exact and threshold >= 0:
            self._wanted = self._wanted.distinct()
            self._count, size_bytes = self._wanted.select(
                count("*"), _estimate_broadcast_bytes(keys)
            ).first()
            self.exact = size_bytes <= threshold

    def narrow(self, df: DataFrame) -> DataFrame:
        """Return all rows of `df` that match a delivery key, plus false positives unless the probe is `exact`."""
        if self.exact:
            return join_null_safe(df, broadcast(self._wanted), self._keys, "left_semi")
        if _get_broadcast_threshold(df) < 0:
            return df
        key_hash = xxhash64(*(col(key).cast("string") for key in self._keys))
        word_index = shiftrightunsigned(key_hash, 24) % min(
            self._count // _KEYS_PER_WORD + 1, _MAX_FILTER_WORDS
        )
        bitmask = lit(0)
        for shift in (0, 6, 12, 18):
            bit_index = shiftright(key_hash, shift).bitwiseAND(63).cast("int")
            bitmask = bitmask.bitwiseOR(
                call_function("shiftleft", expr("1L"), bit_index)
            )
        bloom_filter_df = self._wanted.groupBy(word_index.alias("_word")).agg(
            bit_or(bitmask).alias("_bits")
        )
        might_contain = (word_index == col("_word")) & (
            bitwise_not("_bits").bitwiseAND(bitmask) == 0
        )
        return df.join(broadcast(bloom_filter_df), might_contain, "left_semi")


def lookup(rows: DataFrame, answers: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join the lookup table `answers`, which must be unique on `keys`. Null and unmatched keys get nulls."""
    return join_null_safe(rows, answers.filter(all_not_null(*keys)), keys, "left")


def join_dimension_attributes(
    rows: DataFrame, dimension: DataFrame, key: str, *attributes: str
) -> DataFrame:
    """Add dimension attributes without dropping or duplicating rows.

    If the dimension has duplicate keys, each attribute takes its minimum non-null value.
    """
    deduplicated_df = dimension.groupBy(key).agg(
        *(F.min(attribute).alias(attribute) for attribute in attributes)
    )
    return lookup(rows, deduplicated_df, [key])


def with_category(rows: DataFrame, products: DataFrame) -> DataFrame:
    """Add the category of each row's product."""
    return join_dimension_attributes(rows, products, "product_id", "category")


def with_region(rows: DataFrame, distributors: DataFrame) -> DataFrame:
    """Add the region of each row's distributor."""
    return join_dimension_attributes(rows, distributors, "distributor_id", "region")


def join_dimension_with_counts(
    totals: DataFrame, dimension: DataFrame, key: str, *attributes: str
) -> DataFrame:
    """Join per-key totals to each distinct attribute combination for the key, with its row count in `copies`.

    Multiplying a total by `copies` is equivalent to joining the facts to the dimension and then
    aggregating, but lets the facts be pre-aggregated to one row per key before the join. Unmatched keys
    get null attributes and a `copies` value of 1.
    """
    counts_df = dimension.groupBy(key, *attributes).agg(count("*").alias("copies"))
    return totals.join(counts_df, key, "left").fillna({"copies": 1})
