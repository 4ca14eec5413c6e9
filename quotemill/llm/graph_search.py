"""Approximate maximum inner product search, using beam search over a pruned graph per shard.

Edges connect vectors with similar directions. Vectors are inserted in descending norm order, so
searches start from the largest. At search time, an extra coordinate projects the vectors onto a
sphere, where maximizing the inner product is equivalent to minimizing distance. Duplicate vectors
share a node. Candidates are rescored against the original vectors in double precision. Zero vectors
are excluded; see `vectors` for other edge cases.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.batches import (
    list_array,
    matrix_to_list_array,
    lengths_to_offsets,
    splitmix64,
)
from quotemill.llm.pruned_graph import BATCH_SIZE, PrunedGraph
from quotemill.llm.vectors import (
    Hits,
    build_index,
    select_finite_vectors,
    search_index,
    to_matrix,
    pad_or_truncate,
)


def build_graph_index(
    df: DataFrame,
    *,
    degree: int = 32,
    beam: int = 64,
    relaxation: float = 1.2,
    shard_rows: int = 16_384,
    min_shards: int = 8,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Build a sharded graph index with one row per node: `vec_ids`, `vector` and `neighbours`.

    Every query searches every shard, so larger shards are cheaper to search but need a wider beam.
    The defaults give recall above 0.9, even on uniformly distributed 64-dimensional vectors.
    """

    def index_shard(ids: np.ndarray, matrix: np.ndarray) -> dict[str, pa.Array]:
        unique_vectors, first_indices, nodes = np.unique(
            matrix, axis=0, return_index=True, return_inverse=True
        )
        ids_by_node = list_array(
            lengths_to_offsets(np.bincount(nodes)),
            ids[np.argsort(nodes, kind="stable")],
        )
        order = np.lexsort(
            [splitmix64(ids[first_indices]), -np.linalg.norm(unique_vectors, axis=1)]
        )
        graph = PrunedGraph.build(
            _normalize_vectors(unique_vectors[order]), degree, beam, relaxation
        )
        return {
            "node": np.arange(len(order), dtype=np.int32),
            "vec_ids": ids_by_node.take(order),
            "vector": matrix_to_list_array(unique_vectors[order]),
            "neighbours": matrix_to_list_array(graph.edges[:-1]),
        }

    node_schema = (
        "node int, vec_ids array<long>, vector array<double>, neighbours array<int>"
    )
    vectors_df = _select_nonzero_vectors(df, id_column, vector_column)
    return build_index(vectors_df, shard_rows, min_shards, index_shard, node_schema)


def search_graph_index(
    index_df: DataFrame,
    queries_df: DataFrame,
    k: int,
    *,
    beam: int = 128,
    block_rows: int = 16_384,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return the approximate top k matches for each query: query_id, rank, vec_id and score."""

    def search_shard(
        shard: pa.Table, query_ids: np.ndarray, queries: np.ndarray
    ) -> Hits:
        shard = shard.sort_by("node")
        vectors = to_matrix(shard["vector"])
        graph = PrunedGraph(
            _project_to_unit_sphere(vectors), to_matrix(shard["neighbours"])
        )
        # Keep k + 1 ids per node, in case one is the query's own id.
        ids_by_node = pc.list_slice(shard["vec_ids"], 0, k + 1).combine_chunks()
        queries, hits = pad_or_truncate(queries, vectors.shape[1]), []
        for batch in (
            slice(start, start + BATCH_SIZE)
            for start in range(0, len(queries), BATCH_SIZE)
        ):
            targets = np.pad(_normalize_vectors(queries[batch]), [(0, 0), (0, 1)])
            nodes = graph.search(targets, min(max(beam, k + 1), len(vectors)))
            scores = _inner_products(queries[batch], vectors, nodes)
            hits.append(
                _get_top_k_hits(
                    query_ids[batch], ids_by_node.take(nodes.ravel()), scores, k
                )
            )
        return Hits(*map(np.concatenate, zip(*hits)))

    queries_df = _select_nonzero_vectors(queries_df, id_column, vector_column)
    return search_index(index_df, queries_df, k, block_rows, search_shard, "double")


def _select_nonzero_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors_df = select_finite_vectors(df, id_column, vector_column)
    return vectors_df.filter(F.exists("vector", lambda component: component != 0))


def _project_to_unit_sphere(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max()
    sq_norms = (scaled**2).sum(axis=1)
    return np.column_stack([scaled, np.sqrt(sq_norms.max() - sq_norms)]) / np.sqrt(
        sq_norms.max()
    )


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def _inner_products(
    queries: np.ndarray, vectors: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    """Compute inner products, summing left to right so equal vectors tie exactly across shards."""
    scores = np.zeros(nodes.shape)
    for query_axis, vector_axis in zip(queries.T, vectors.T, strict=True):
        scores += query_axis[:, None] * vector_axis[nodes]
    return scores


def _get_top_k_hits(
    query_ids: np.ndarray, candidate_ids: pa.ListArray, scores: np.ndarray, k: int
) -> Hits:
    """Return each query's top k hits, given a list of `candidate_ids` per entry of `scores`."""
    score_indices = pc.list_parent_indices(candidate_ids).to_numpy()
    ids = candidate_ids.flatten().to_numpy()
    hits = Hits(
        query_ids[score_indices // scores.shape[1]], ids, scores.ravel()[score_indices]
    )
    order = np.lexsort([hits.vec_id, -hits.score, hits.query_id])
    order = order[(hits.vec_id != hits.query_id)[order]]
    sorted_query_ids = hits.query_id[order]
    top_k = order[
        np.arange(len(order)) - np.searchsorted(sorted_query_ids, sorted_query_ids) < k
    ]
    return Hits(*(column[top_k] for column in hits))
