"""Joins that handle skewed keys and avoid shuffling wide rows."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_KEY_HASH_COLUMN = "_key_hash"

# Maximum number of 64-bit words in a Bloom filter, and the number of bits each key sets in its
# word. The false positive rate is under 1% for five million keys and rises as the filter fills.
_BLOOM_FILTER_WORDS = 2**21
_BITS_PER_KEY = 3


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table that has one row per join key.

    Spark broadcasts the lookup table if it is small enough. Otherwise adaptive query execution
    splits skewed partitions, but only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. Neither holds when the table is an aggregate over
    the same keys, or such an aggregate follows. Adding the key hash as a join key makes both hold.

    Rows with a null key match nothing, so they are salted with the ``spread_by`` columns.
    """
    key_hash = salted_hash = F.xxhash64(*keys)
    if spread_by:
        has_null_key = reduce(or_, map(F.isnull, keys))
        salted_hash = F.when(has_null_key, F.xxhash64(*spread_by)).otherwise(key_hash)
    left = df.withColumn(_KEY_HASH_COLUMN, salted_hash)
    right = lookup.withColumn(_KEY_HASH_COLUMN, key_hash)
    return left.join(right, [*keys, _KEY_HASH_COLUMN], how).drop(_KEY_HASH_COLUMN)


def bloom_semi_join(
    df: DataFrame, build_side: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose key is in ``build_side``, plus false positives, without shuffling ``df``.

    The keys are aggregated into a Bloom filter, which can be broadcast regardless of key count.
    Use this before expensive work on wide rows, then do an exact join once the rows are narrow.
    """
    return df.join(*_build_bloom_filter(build_side, keys), "left_semi")


def bloom_anti_join(
    df: DataFrame, build_side: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return exactly the rows ``bloom_semi_join`` drops, which can skip a ``build_side`` join."""
    return df.join(*_build_bloom_filter(build_side, keys), "left_anti")


def _build_bloom_filter(
    build_side: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Return the Bloom filter's broadcast words and the join condition that tests membership."""
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(
        F.shiftright(key_hash, 6 * _BITS_PER_KEY), F.lit(_BLOOM_FILTER_WORDS)
    )
    bit_positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63) for i in range(_BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), pos.cast("int"))
        for pos in bit_positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    words = build_side.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return F.broadcast(words), might_contain
