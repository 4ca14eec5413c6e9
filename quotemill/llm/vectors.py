"""Shared vector search utilities, using index shards and query blocks of bounded size.

Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are
deduplicated by id, keeping the vector that sorts first. Shorter vectors are zero-padded. A query
never matches the row with its own id, ties go to the smaller id, and other columns are ignored.
The result is empty if there are no queries or no candidates.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from quotemill.execution import get_partition_count
from quotemill.sources.scratch import materialize


class Hits(NamedTuple):
    """Candidate matches from one shard, as three parallel arrays."""

    query_id: np.ndarray
    vec_id: np.ndarray
    score: np.ndarray


def select_finite_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Return rows with a non-null id and a finite vector as (vec_id long, vector array<double>)."""
    vectors = df.select(
        F.col(id_column).cast("long").alias("vec_id"),
        F.col(vector_column).cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda component: F.abs(component) < math.inf)
    return vectors.filter(F.col("vec_id").isNotNull() & is_finite)


def build_index(
    vectors: DataFrame,
    shard_rows: int,
    min_shards: int,
    index_shard: Callable[[np.ndarray, np.ndarray], dict[str, pa.Array]],
    index_schema: str,
) -> DataFrame:
    """Hash-partition vectors into shards and materialize `index_shard(ids, matrix)` for each.

    Shards hold up to about `shard_rows` rows. The result is an ordinary table, which can be saved
    and searched by later jobs.
    """
    sharded, shard_count = _assign_hash_buckets(
        vectors, "shard", shard_rows, min_shards
    )

    def build_shard(shard: pa.Table) -> pa.Table:
        index = pa.table(index_shard(*_to_ids_and_matrix(shard)))
        return index.add_column(0, "shard", pa.repeat(shard["shard"][0], len(index)))

    by_shard = sharded.repartitionById(shard_count, "shard").groupBy("shard")
    return materialize(by_shard.applyInArrow(build_shard, f"shard int, {index_schema}"))


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    block_rows: int,
    search_shard: Callable[[pa.Table, np.ndarray, np.ndarray], Hits],
    score_type: str,
) -> DataFrame:
    """Run `search_shard(shard, ids, matrix)` per shard and block; return the top k per query."""
    shard_count = (index.agg(F.max("shard")).first()[0] or 0) + 1
    queries, block_count = _assign_hash_buckets(queries, "block", block_rows, 1)
    partition_count = min(shard_count * block_count, get_partition_count(index))

    def replicate_and_group(
        df: DataFrame, replica_column: str, replica_count: int
    ) -> GroupedData:
        df = df.withColumn(
            replica_column, F.explode(F.sequence(F.lit(0), F.lit(replica_count - 1)))
        )
        # Shard-block pairs are few and expensive, so assign them round-robin to avoid hash skew.
        partition_id = (
            F.col("block").cast("long") * shard_count + F.col("shard")
        ) % partition_count
        partitioned = df.withColumn("task", partition_id.cast("int")).repartitionById(
            partition_count, "task"
        )
        return partitioned.groupBy("task", "block", "shard")

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not (len(shard) and len(block)):
            return pa.table({})
        return pa.table(search_shard(shard, *_to_ids_and_matrix(block))._asdict())

    hits = (
        replicate_and_group(index, "block", block_count)
        .cogroup(replicate_and_group(queries, "shard", shard_count))
        .applyInArrow(search, f"query_id long, vec_id long, score {score_type}")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """Convert lists to matrix rows, zero-padded to the length of the longest list."""
    lengths = pc.list_value_length(lists).to_numpy()
    values = pc.list_flatten(lists).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=1)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def pad_or_truncate(matrix: np.ndarray, width: int) -> np.ndarray:
    """Pad or truncate rows to `width`, preserving inner products with vectors of that width."""
    return np.pad(matrix[:, :width], [(0, 0), (0, max(width - matrix.shape[1], 0))])


def _assign_hash_buckets(
    vectors: DataFrame, bucket_column: str, bucket_rows: int, min_buckets: int
) -> tuple[DataFrame, int]:
    bucket_count = max(math.ceil(vectors.count() / bucket_rows), min_buckets)
    return (
        vectors.withColumn(
            bucket_column, F.pmod(F.xxhash64("vec_id"), F.lit(bucket_count)).cast("int")
        ),
        bucket_count,
    )


def _to_ids_and_matrix(vectors: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate by id and return the sorted ids and the matrix of their vectors."""
    ids = vectors["vec_id"].to_numpy()
    matrix = to_matrix(vectors["vector"])
    order = np.lexsort([*matrix.T[::-1], ids])
    ids, first_indices = np.unique(ids[order], return_index=True)
    return ids, matrix[order[first_indices]]
