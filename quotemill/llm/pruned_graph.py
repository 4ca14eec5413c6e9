"""Per-shard proximity graph with batched construction and search.

Each new point is used as a query to find candidate neighbours. Robust pruning then drops candidates
already covered by a closer neighbour (Subramanya et al., "DiskANN"). Points are inserted in batches
that double in size (Manohar et al., "ParlayANN").
"""

import numpy as np

from quotemill.llm.batches import find_run_starts

BATCH_SIZE = 256

_ENTRY_POINTS = 16
_LOW_32_BITS_MASK = 2**32 - 1


class PrunedGraph:
    """Directed graph over randomly ordered `points`. `len(points)` is the sentinel for no node."""

    def __init__(self, points: np.ndarray, edges: np.ndarray):
        self.none = len(points)
        self.points = np.pad(points, [(0, 1), (0, 0)]).astype(np.float32)
        self.edges = np.pad(edges, [(0, 1), (0, 0)], constant_values=self.none)
        self._squared = np.append(
            (self.points[:-1] ** 2).sum(axis=1), np.float32(np.inf)
        )

    @classmethod
    def build(
        cls, points: np.ndarray, degree: int, beam_width: int, alpha: float
    ) -> "PrunedGraph":
        """Build a graph with up to `degree` pruned edges per node.

        Each node also links to the next, forming a ring that keeps every node reachable.
        """
        num_points = len(points)
        # Reserve extra capacity for reverse edges so that nodes are pruned less often.
        graph = cls(
            points, np.full((num_points, degree + degree // 2), num_points, np.int32)
        )
        inserted = 1
        while inserted < num_points:
            nodes = np.arange(
                inserted, min(2 * inserted, inserted + BATCH_SIZE, num_points)
            )
            candidates = graph.search(
                graph.points[nodes], beam_width, among_first=inserted
            )
            graph.edges[nodes, :degree] = graph.prune(nodes, candidates, degree, alpha)
            graph._link_back(nodes, degree, alpha)
            inserted += len(nodes)
        nodes = np.arange(num_points)
        edges = graph.prune(nodes, graph.edges[:-1], degree, alpha)
        next_nodes = np.roll(nodes, -1)[:, None]
        edges[edges == next_nodes] = graph.none
        return cls(points, np.hstack([edges, next_nodes]).astype(np.int32))

    def search(
        self, queries: np.ndarray, width: int, among_first: int | None = None
    ) -> np.ndarray:
        """Return the `width` nearest nodes found by beam search for each query, nearest first."""
        queries = queries.astype(np.float32)
        is_seen = np.zeros((len(queries), self.none + 1), bool)
        is_seen[:, self.none] = True
        # Entries pack a distance, a node id and a low "expanded" bit, so they sort by distance.
        empty_entry = int(np.float32(np.inf).view(np.int32)) << 32 | self.none << 1 | 1
        beams = np.full((len(queries), width), empty_entry)
        rows = np.arange(len(queries))
        nodes = np.tile(
            np.arange(min(_ENTRY_POINTS, among_first or self.none)), (len(rows), 1)
        )
        while len(rows):
            distances = (
                self._distances(queries[rows], nodes).view(np.int32).astype(np.int64)
            )
            flat_idx = rows[:, None] * (self.none + 1) + nodes
            entries = np.where(
                is_seen.ravel()[flat_idx], empty_entry, distances << 32 | nodes << 1
            )
            is_seen.ravel()[flat_idx] = True
            beams[rows] = merged = np.sort(np.hstack([beams[rows], entries]), axis=1)[
                :, :width
            ]
            is_unexpanded = merged & 1 == 0
            is_active = is_unexpanded.any(axis=1)
            rows = rows[is_active]
            nearest_unexpanded = is_unexpanded.argmax(axis=1)[is_active]
            nodes = self.edges[
                (beams[rows, nearest_unexpanded] & _LOW_32_BITS_MASK) >> 1
            ]
            beams[rows, nearest_unexpanded] |= 1
        return (beams & _LOW_32_BITS_MASK) >> 1

    def prune(
        self, nodes: np.ndarray, pools: np.ndarray, degree: int, alpha: float
    ) -> np.ndarray:
        """Select each node's neighbours from its candidate pool, nearest first.

        Each pool must hold distinct nodes and exclude the node itself. A candidate is covered once
        a selected neighbour is closer to it than the node is, and pruned once one is closer by the
        relaxation factor `alpha`. Uncovered candidates take priority, so that edges within a dense
        cluster cannot fill every slot.
        """
        selected = np.full((len(nodes), degree), self.none, np.int32)
        for start in range(0, len(nodes), BATCH_SIZE):
            batch = slice(start, start + BATCH_SIZE)
            dists = self._distances(self.points[nodes[batch]], pools[batch])
            order = dists.argsort(axis=1, kind="stable")
            pool, dists = (
                np.take_along_axis(x, order, axis=1) for x in (pools[batch], dists)
            )
            pool_points = self.points[pool]
            sq_norms = self._squared[pool]
            products = pool_points @ pool_points.transpose(0, 2, 1)
            dists_to_selected = np.full_like(dists, np.inf)
            eligible = pool != self.none
            rows = np.arange(len(pool))
            for slot in range(degree):
                eligible &= dists_to_selected * alpha**2 > dists
                uncovered = eligible & (dists_to_selected > dists)
                best = (eligible.view(np.int8) + uncovered).argmax(axis=1)
                selected[batch, slot] = np.where(
                    eligible[rows, best], pool[rows, best], self.none
                )
                eligible[rows, best] = False
                dists_to_best = (
                    sq_norms + sq_norms[rows, best, None] - 2 * products[rows, best]
                )
                np.minimum(dists_to_selected, dists_to_best, out=dists_to_selected)
        return selected

    def _link_back(self, nodes: np.ndarray, degree: int, alpha: float) -> None:
        """Add reverse edges for the new nodes, and prune adjacency lists that exceed capacity."""
        sources = self.edges[nodes, :degree].ravel()
        targets = np.repeat(nodes, degree)
        order = np.argsort(sources, kind="stable")[
            : np.count_nonzero(sources != self.none)
        ]
        sources, targets = sources[order], targets[order]
        run_starts = find_run_starts(sources)
        sources = sources[run_starts]
        counts = np.diff(run_starts, append=len(targets))
        reverse_edges = np.full((len(sources), counts.max()), self.none, np.int32)
        reverse_edges[np.arange(counts.max()) < counts[:, None]] = targets
        pools = np.sort(np.hstack([self.edges[sources], reverse_edges]), axis=1)
        capacity = self.edges.shape[1]
        overflows = pools[:, capacity] != self.none
        pruned = self.prune(sources[overflows], pools[overflows], degree, alpha)
        pools[overflows] = self.none
        pools[overflows, :degree] = pruned
        self.edges[sources] = pools[:, :capacity]

    def _distances(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return squared distances from each query to its row of nodes (inf for the sentinel)."""
        products = (self.points.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        sq_norm_sums = self._squared[nodes] + (queries**2).sum(axis=1, keepdims=True)
        return np.abs(sq_norm_sums - 2 * products)
