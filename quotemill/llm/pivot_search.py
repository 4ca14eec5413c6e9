"""Exact top-k inner product search over integer vectors, using pivot-based pruning.

Each shard stores the distance of every vector x to its pivots. The largest |d(q, p) - d(x, p)| is
a lower bound on d(q, x), and since q.x = (|q|^2 + |x|^2 - d(q, x)^2) / 2, it gives an upper bound
on the score. Candidates are scored in descending order of that bound until it falls below the k-th
best score (Mico, Oncina and Vidal's LAESA). Pruning efficiency depends on how clustered the vectors
are, but the result is always exact. See the `vectors` module for how invalid rows are handled.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.batches import matrix_to_list_array
from quotemill.llm.vectors import (
    Hits,
    build_index,
    select_finite_vectors,
    search_index,
    to_matrix,
    pad_or_truncate,
)

# Below this squared norm, every inner product fits in 64 bits.
_MAX_SQUARED_LENGTH = 2.0**62
# Relative tolerance that keeps the bounds valid despite floating-point rounding.
_ROUNDING_TOLERANCE = 1e-9


def quantize(
    df: DataFrame,
    scale: int,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return (vec_id, vector) with each component x quantized to floor(scale * x).

    Vectors whose norm is large enough for a score to overflow 64 bits are dropped.
    """
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + (F.abs(x) * scale + 1) ** 2
    )
    vectors = select_finite_vectors(df, id_column, vector_column)
    return vectors.filter(squared_norm < _MAX_SQUARED_LENGTH).withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x * scale))
    )


def build_pivot_index(
    vectors: DataFrame,
    *,
    pivots: int = 32,
    shard_rows: int = 16_384,
    min_shards: int = 8,
) -> DataFrame:
    """Build a pivot distance index for quantized `vectors`, with one row per vector."""

    def index_shard(ids: np.ndarray, matrix: np.ndarray) -> dict[str, pa.Array]:
        distances = compute_pivot_distances(matrix, pivots)
        return {
            "vec_id": ids,
            "vector": matrix_to_list_array(matrix),
            "to_pivots": matrix_to_list_array(distances),
        }

    schema = "vec_id long, vector array<long>, to_pivots array<double>"
    return build_index(vectors, shard_rows, min_shards, index_shard, schema)


def search_pivot_index(
    index: DataFrame, queries: DataFrame, k: int, *, block_rows: int = 16_384
) -> DataFrame:
    """Return the top k matches for each quantized query as (query_id, rank, vec_id, score)."""

    def search_shard(
        table: pa.Table, query_ids: np.ndarray, matrix: np.ndarray
    ) -> Hits:
        shard = PivotShard(
            table["vec_id"].to_numpy(),
            to_matrix(table["vector"]),
            to_matrix(table["to_pivots"]),
        )
        query_block = zip(
            query_ids, pad_or_truncate(matrix, shard.vectors.shape[1]), strict=True
        )
        ids, scores = zip(
            *(shard.top(query, query_id, k) for query_id, query in query_block)
        )
        hit_counts = [len(hit_ids) for hit_ids in ids]
        return Hits(
            np.repeat(query_ids, hit_counts),
            np.concatenate(ids),
            np.concatenate(scores),
        )

    return search_index(index, queries, k, block_rows, search_shard, "long")


def compute_pivot_distances(vectors: np.ndarray, pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal and return each vector's distances to them."""
    points = vectors.astype(float)
    distances = np.empty((len(points), pivots))
    min_distances = np.linalg.norm(points - points.mean(axis=0), axis=1)
    for i in range(pivots):
        distances[:, i] = np.linalg.norm(
            points - points[min_distances.argmax()], axis=1
        )
        min_distances = distances[:, : i + 1].min(axis=1)
    return distances


class PivotShard:
    """A searchable in-memory shard. `evaluated` counts the inner products computed so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, to_pivots: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.evaluated = 0
        self._by_pivot = np.ascontiguousarray(to_pivots.T)
        self._pivots = vectors[to_pivots.argmin(axis=0)].astype(float)
        self._squared_lengths = (vectors.astype(float) ** 2).sum(axis=1)

    def top(
        self, query: np.ndarray, query_id: int, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top k ids and scores in descending score order, excluding `query_id`."""
        bounds = self.score_bounds(query)
        queue = np.argsort(-bounds)
        queue = queue[self.ids[queue] != query_id]
        ids = scores = np.array([], np.int64)
        batch_size = 4 * k
        # A candidate whose bound equals the k-th score can still win the tie-break on id.
        while len(queue) and (len(ids) < k or bounds[queue[0]] >= scores[-1]):
            batch = queue[:batch_size]
            queue = queue[batch_size:]
            batch_size = 2 * batch_size
            self.evaluated += len(batch)
            products = self.vectors[batch] @ query
            if len(ids) == k:
                batch = batch[products >= scores[-1]]
                products = products[products >= scores[-1]]
            ids = np.append(ids, self.ids[batch])
            scores = np.append(scores, products)
            top_k = np.lexsort([ids, -scores])[:k]
            ids, scores = ids[top_k], scores[top_k]
        return ids, scores

    def score_bounds(self, query: np.ndarray) -> np.ndarray:
        """Return an upper bound on each candidate's score."""
        point = query.astype(float)
        pivot_distances = np.linalg.norm(self._pivots - point, axis=1)
        distance_lower_bounds = np.abs(self._by_pivot - pivot_distances[:, None]).max(
            axis=0
        )
        squared_norm_sums = (point @ point + self._squared_lengths) * (
            1 + _ROUNDING_TOLERANCE
        )
        return (squared_norm_sums - distance_lower_bounds**2) / 2
