"""Connected components: union-find within partitions, and pointer jumping between them."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.sources.scratch import materialize

EDGE_SCHEMA = "node long, root long"

_MAX_EDGES_PER_BATCH = 2_000_000


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each node to its `root`, the smallest node id in its connected component.

    `edges_df` holds undirected (node, root) edges. Roots themselves get no output row. Edges are
    only repartitioned by their larger endpoint, which has at most one edge from each partition,
    so the root of a huge component does not become a hot key. Each iteration halves the path
    lengths and materializes its result.
    """
    edges_df = _build_local_forests(edges_df)
    while True:
        forest_df = materialize(_build_local_forests(edges_df.repartition("node")))
        # Each root is its own candidate root. A node has converged once all its candidates agree.
        unconverged_df = materialize(
            forest_df.select(F.explode(F.array("node", "root")).alias("node"), "root")
            .groupBy("node")
            .agg(F.min("root").alias("least"), F.max("root").alias("greatest"))
            .filter(F.col("least") < F.col("greatest"))
            .select(F.col("node").alias("root"), "least")
        )
        if unconverged_df.isEmpty():
            return forest_df
        edges_df = forest_df.join(unconverged_df, "root", "left").select(
            "node", F.coalesce("least", "root").alias("root")
        )


def union_find(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Return one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(compressed := parent[parent], parent):
            parent = compressed
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = parent != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_child], "root": nodes[parent[is_child]]})


def _build_local_forests(edges_df: DataFrame) -> DataFrame:
    """Reduce each partition's edges to a forest. Sorting keeps task retries deterministic."""
    sorted_df = edges_df.select("node", "root").sortWithinPartitions("node", "root")
    return sorted_df.mapInArrow(_union_find_partition, EDGE_SCHEMA)


def _union_find_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run union-find on a partition's edges in groups of bounded size.

    Components that span groups are merged in later iterations.
    """
    batches = iter(batches)
    for batch in batches:
        buffer, edge_count = [batch], len(batch)
        while (
            edge_count < _MAX_EDGES_PER_BATCH
            and (batch := next(batches, None)) is not None
        ):
            buffer.append(batch)
            edge_count += len(batch)
        edges = pa.Table.from_batches(buffer)
        yield union_find(edges["node"].to_numpy(), edges["root"].to_numpy())
