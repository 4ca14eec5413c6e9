"""Deterministic sampling and range partitioning.

Spark's built-in range partitioning resamples in every job, so its boundaries vary between runs.
These results depend only on the data, regardless of input partitioning or task retries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

_SAMPLES_PER_RANGE = 100
_MAX_SAMPLED_KEYS = 1_000_000
_HASH_SPACE_SIZE = 2**53


def hash_sample(df: DataFrame, limit: int, *key_columns: str) -> DataFrame:
    """Return up to `limit` rows with the lowest key hashes."""
    unit_hash = (
        F.pmod(F.xxhash64(*key_columns), F.lit(_HASH_SPACE_SIZE)) / _HASH_SPACE_SIZE
    )
    # Without the filter every input task would send its own `limit` rows to the final sort.
    oversample_fraction = (2 * limit + 100) / max(df.count(), 1)
    return (
        df.filter(unit_hash < oversample_fraction)
        .orderBy(unit_hash, *key_columns)
        .limit(limit)
    )


def range_partition_id(df: DataFrame, num_ranges: int, *key_columns: str) -> Column:
    """Return a partition id column that splits `df` into consecutive key ranges of similar size."""
    keys_df = df.select(F.struct(*key_columns).alias("key"))
    sample_df = hash_sample(
        keys_df, min(num_ranges * _SAMPLES_PER_RANGE, _MAX_SAMPLED_KEYS), "key"
    )
    sorted_keys = [
        row[0] for row in sample_df.orderBy("key").select(F.to_json("key")).collect()
    ]
    if num_ranges == 1 or not sorted_keys:
        return F.lit(0)
    bounds = ",".join(
        sorted_keys[len(sorted_keys) * i // num_ranges] for i in range(num_ranges)
    )
    bounds = F.from_json(
        F.lit(f"[{bounds}]"), ArrayType(keys_df.schema["key"].dataType)
    )

    def advance_binary_search(partition_id: Column, step: Column) -> Column:
        meets_lower_bound = F.get(bounds, partition_id + step) <= F.struct(*key_columns)
        return F.when(meets_lower_bound, partition_id + step).otherwise(partition_id)

    step_sizes = [2**bit for bit in reversed(range((num_ranges - 1).bit_length()))]
    return F.aggregate(F.lit(step_sizes), F.lit(0), advance_binary_search)
