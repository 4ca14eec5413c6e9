"""Join helpers for inputs with skewed keys or many unmatched rows."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A Bloom filter of 2^20 words is at most 16 MB to broadcast, and has a false positive rate under
# 1% for up to four million keys.
_BLOOM_FILTER_WORDS = 2**20
_BITS_PER_KEY = 4


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df`, whose keys may be skewed, to a `lookup` table with one row per key.

    Spark broadcasts the lookup if its measured size is small. Otherwise adaptive query execution
    splits the skewed partition across tasks, but only if both sides come directly from a shuffle
    and no downstream operator relies on the join's partitioning. Adding a redundant join key
    ensures both: no aggregate before or after the join can then share its partitioning.
    """
    redundant_key = F.isnull(keys[0])
    return (
        df.withColumn("redundant_key", redundant_key)
        .join(
            lookup.withColumn("redundant_key", redundant_key),
            [*keys, "redundant_key"],
            how,
        )
        .drop("redundant_key")
    )


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `df` whose key is not in `other`. Either side may have skewed keys."""
    return join_lookup(df, other.select(*keys).distinct(), keys, "left_anti")


def bloom_filter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter `df` to the keys in `keys_df` without shuffling `df`.

    Uses a fixed-size Bloom filter, so the result may include false positives. Keys must have the
    same types on both sides.
    """
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(key_hash, F.lit(_BLOOM_FILTER_WORDS))
    # Shift amounts are taken modulo 64, so each bit position uses a different six bits of the hash.
    shifts = (
        F.shiftrightunsigned(key_hash, 58 - 6 * n).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), shift) for shift in shifts
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter = keys_df.groupBy(word_index.alias("filter_word")).agg(
        F.bit_or(mask).alias("filter_bits")
    )
    might_contain = (word_index == F.col("filter_word")) & (
        F.col("filter_bits").bitwiseAND(mask) == mask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, "left_semi")
