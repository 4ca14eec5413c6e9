"""Reproducible shuffling into shards, using a Feistel permutation of global row numbers.

Row number r of n maps to position p(r), in shard p(r) mod shards at slot p(r) div shards. The
permutation depends only on n and the seed, so a loader can map slots to rows and back without a
lookup table (Black and Rogaway, "Ciphers with Arbitrary Finite Domains").
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.execution import get_partition_count
from quotemill.llm.batches import splitmix64
from quotemill.llm.ranges import range_partition_id
from quotemill.sources.scratch import materialize

_ROUNDS = 6
_SMALL_ROW_COUNT = 1000


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudo-random permutation of 0 to `size` - 1."""

    size: int
    seed: int = 0

    def forward(self, row_numbers: np.ndarray) -> np.ndarray:
        """Map row numbers to shuffled positions."""
        return self._walk(
            row_numbers, lambda values: self._network(values, self._keys())
        )

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Map shuffled positions back to row numbers."""
        return self._walk(
            positions, lambda values: self._network(values, self._keys()[::-1])
        )

    def _keys(self) -> np.ndarray:
        return splitmix64(
            splitmix64(np.full(_ROUNDS, self.seed))
            + np.arange(_ROUNDS, dtype=np.uint64)
        )

    def _network(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        """Permute the smallest domain of 4^k values that covers `size`. Reversed keys invert it."""
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        mask = 2**half_bits - 1
        left, right = values >> half_bits, values & mask
        for key in round_keys:
            left, right = right, left ^ (splitmix64(right ^ key) & mask)
        return (right << half_bits) | left

    def _walk(
        self, indices: np.ndarray, permute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Cycle-walk each index until it is back in range, in fewer than four steps on average."""
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Only the numbers from 0 to {self.size - 1} are permuted")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = permute(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def assign_shards(
    df: DataFrame, num_shards: int, *, key: Sequence[str] = ("doc_id",), seed: int = 0
) -> DataFrame:
    """Add `row_number` (zero-based, ordered by `key`), `shard` and `slot` (contiguous from 0).

    Shard sizes differ by at most one row, and the result does not depend on how `df` is
    partitioned. Null keys sort first, ties are broken by a hash of the row content, and duplicate
    rows each get their own slot. Heavily skewed keys or rows are split across tasks.
    Existing columns with those three names are overwritten, and all others pass through. Empty
    input produces empty output.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    numbered_df, row_count = _with_row_numbers(df, key)
    permutation = FeistelPermutation(row_count, seed)

    @F.arrow_udf("long")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(row_numbers.to_numpy()))

    position = permute("row_number")
    return numbered_df.withColumns(
        {
            "shard": (position % num_shards).cast("int"),
            "slot": F.call_function("div", position, F.lit(num_shards)),
        }
    )


def write_shards(df: DataFrame, path: str) -> None:
    """Write a new Parquet directory per shard. Reading its files in name order gives slot order."""
    sorted_df = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _with_row_numbers(df: DataFrame, key: Sequence[str]) -> tuple[DataFrame, int]:
    """Return `df` with a global `row_number`, along with the total row count.

    Rows are ranked within key ranges and offset by the sizes of the preceding ranges, which are
    counted from the keys alone.
    """
    num_ranges = get_partition_count(df)
    range_col, tiebreaker_col = (f"{name}_{uuid4().hex}" for name in ("range", "tie"))
    row_hash = F.xxhash64(F.to_json(F.struct(df["*"])))

    def assign_ranges(input_df: DataFrame, *cols: str) -> tuple[DataFrame, list[int]]:
        ranged_df = input_df.withColumn(
            range_col, range_partition_id(input_df, num_ranges, *cols)
        )
        counts = dict(ranged_df.groupBy(range_col).count().collect())
        return ranged_df, [counts.get(range_id, 0) for range_id in range(num_ranges)]

    ranged_df, sizes = assign_ranges(df.withColumn(tiebreaker_col, row_hash), *key)
    if max(sizes) > max(2 * sum(sizes) / num_ranges, _SMALL_ROW_COUNT):
        # A hot key has skewed its range, so add a unique tiebreaker to split it across ranges.
        # Materializing keeps the ids of exact duplicates stable across task retries.
        row_id = F.struct(
            row_hash.alias("content"), F.monotonically_increasing_id().alias("copy")
        )
        ranged_df, sizes = assign_ranges(
            materialize(df.withColumn(tiebreaker_col, row_id)), *key, tiebreaker_col
        )
    offsets = [0, *accumulate(sizes)]
    offset = F.from_json(F.lit(json.dumps(offsets)), "array<long>")[F.col(range_col)]
    rank = F.row_number().over(
        Window.partitionBy(range_col).orderBy(*key, tiebreaker_col)
    )
    numbered_df = ranged_df.repartitionById(num_ranges, range_col).withColumn(
        "row_number", offset + rank - 1
    )
    return numbered_df.drop(range_col, tiebreaker_col), offsets[-1]
