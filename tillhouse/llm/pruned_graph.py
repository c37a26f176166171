"""Proximity graph for a single index shard, based on Subramanya et al., "DiskANN" (2019).

Searches are batched so that the work is vectorized into a few large array operations.
"""

from __future__ import annotations

import numpy as np

from tillhouse.llm.arrays import concat_ranges, find_run_starts

NO_NODE = -1
SEARCH_BATCH_SIZE = 256
# Use multiple entry nodes so that searches do not all get stuck in one dense cluster.
ENTRY_NODE_COUNT = 16
# Sample size and k for estimating recall@k.
TRIAL_NODES, TRIAL_NEIGHBOURS = 48, 10
MAX_BEAM = 2048


class PrunedGraph:
    """Directed graph over distinct points, stored as one adjacency row per node, padded with ``NO_NODE``.

    Points must be in effectively random order: they are inserted sequentially, and the first become the entry nodes.
    """

    def __init__(self, points: np.ndarray, edges: np.ndarray):
        self.edges = edges
        self._middle = np.median(points, axis=0)
        self._scale = np.median(np.abs(points - self._middle).max(axis=1)) or 1.0
        # The last row is a sentinel for ``NO_NODE``, at infinite distance from every point.
        self._points = np.vstack(
            [self._standardised(points), np.zeros((1, points.shape[1]), np.float32)]
        )
        self._squares = np.append(
            (self._points[:-1] ** 2).sum(axis=1), np.float32(np.inf)
        )

    @classmethod
    def build(
        cls, points: np.ndarray, degree: int, beam: int, relaxation: float
    ) -> PrunedGraph:
        """Insert points in growing batches, linking each in both directions to a subset of the nodes its search visits."""
        graph = cls(
            points, np.full((len(points), degree + degree // 2), NO_NODE, np.int32)
        )
        n_inserted = 1
        while n_inserted < len(points):
            new_nodes = np.arange(
                n_inserted,
                min(n_inserted + min(n_inserted, SEARCH_BATCH_SIZE), len(points)),
            )
            _, visited = graph._walk(
                graph._points[new_nodes], beam, min(n_inserted, ENTRY_NODE_COUNT)
            )
            graph._prune(new_nodes, visited, degree, relaxation)
            graph._link_back(new_nodes, degree, relaxation)
            n_inserted += len(new_nodes)
        return graph

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the ``beam`` approximate nearest neighbours of each query, nearest first."""
        return self._walk(
            self._standardised(queries),
            beam,
            min(len(self.edges), max(beam, ENTRY_NODE_COUNT)),
        )[0]

    def sufficient_beam(self, beam: int, recall: float) -> int:
        """Double the beam width until searches for a sample of indexed points reach ``recall`` against brute force."""
        queries = self._points[:-1][-TRIAL_NODES:]
        distances = self._squares - 2 * queries @ self._points.T
        # Add one because each point is its own nearest neighbour.
        k = min(TRIAL_NEIGHBOURS + 1, len(self.edges))
        is_top_k = distances <= np.partition(distances, k - 1)[:, k - 1 : k]
        while beam < min(len(self.edges), MAX_BEAM):
            hits = np.take_along_axis(
                is_top_k, self._walk(queries, beam, beam)[0], 1
            ).sum(axis=1)
            if np.minimum(hits, k).mean() >= recall * k:
                break
            beam *= 2
        return beam

    def _standardised(self, points: np.ndarray) -> np.ndarray:
        return np.clip((points - self._middle) / self._scale, -1e15, 1e15).astype(
            np.float32
        )

    def _distances(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return squared distances from each query to the corresponding row of ``nodes``."""
        dot_products = (self._points[nodes] @ queries[:, :, None])[:, :, 0]
        return np.maximum(
            self._squares[nodes]
            - 2 * dot_products
            + (queries**2).sum(axis=1, keepdims=True),
            0,
        )

    def _walk(
        self, queries: np.ndarray, beam: int, n_entry_nodes: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a greedy beam search and return each query's final beam and expanded nodes."""
        rows = np.arange(len(queries))[:, None]
        is_seen, is_expanded = np.zeros((2, len(queries), len(self._points)), bool)
        is_expanded[:, NO_NODE] = True
        # Pack the distance into the high 32 bits and the node id into the low 32 bits to form one sort key.
        nearest = np.zeros((len(queries), 0), np.int64)
        expanded = []
        candidates = np.tile(
            np.arange(n_entry_nodes, dtype=np.int32), (len(queries), 1)
        )
        while True:
            candidates[is_seen[rows, candidates]] = NO_NODE
            is_seen[rows, candidates] = True
            scored = self._distances(queries, candidates).view(np.int32).astype(
                np.int64
            ) << 32 | candidates.view(np.uint32)
            nearest = np.sort(np.hstack([nearest, scored]))[:, :beam]
            nodes = nearest.astype(np.int32)
            is_done = is_expanded[rows, nodes]
            if is_done.all():
                return nodes, np.hstack(expanded)
            next_nodes = np.where(
                is_done.all(axis=1)[:, None],
                NO_NODE,
                nodes[rows, is_done.argmin(axis=1)[:, None]],
            )
            is_expanded[rows, next_nodes] = True
            expanded.append(next_nodes)
            candidates = np.where(
                next_nodes == NO_NODE, NO_NODE, self.edges[next_nodes[:, 0]]
            )

    def _prune(
        self, nodes: np.ndarray, candidates: np.ndarray, degree: int, relaxation: float
    ) -> None:
        """Select up to ``degree`` neighbours per node, nearest first, skipping occluded candidates.

        A candidate is occluded if it is closer to a selected neighbour than to the node. A second pass fills
        any remaining slots, skipping only candidates that are closer by a factor of ``relaxation``.
        """
        rows = np.arange(len(nodes))
        distances = self._distances(self._points[nodes], candidates)
        order = np.argsort(distances, axis=1)
        candidates = np.take_along_axis(candidates, order, 1)
        distances = np.take_along_axis(distances, order, 1)
        points = self._points[candidates]
        squared_norms = self._squares[candidates]
        pairwise_distances = (
            squared_norms[:, :, None]
            - 2 * points @ points.transpose(0, 2, 1)
            + squared_norms[:, None, :]
        )

        self.edges[nodes], out_degrees = NO_NODE, np.zeros(len(nodes), np.int64)
        is_available = candidates != NO_NODE
        dist_to_selected = np.full_like(distances, np.inf)
        for factor in (1, relaxation**2):
            while (
                is_eligible := is_available
                & (factor * dist_to_selected > distances)
                & (out_degrees < degree)[:, None]
            ).any():
                active = rows[is_eligible.any(axis=1)]
                selected = is_eligible[active].argmax(axis=1)
                self.edges[nodes[active], out_degrees[active]] = candidates[
                    active, selected
                ]
                out_degrees[active] += 1
                is_available[active, selected] = False
                dist_to_selected[active] = np.minimum(
                    dist_to_selected[active], pairwise_distances[active, selected]
                )

    def _link_back(self, new_nodes: np.ndarray, degree: int, relaxation: float) -> None:
        """Add reverse edges for the new nodes and prune any adjacency rows that overflow."""
        rows, slots = np.nonzero(self.edges[new_nodes] != NO_NODE)
        order = np.argsort(self.edges[new_nodes[rows], slots], kind="stable")
        sources = new_nodes[rows[order]]
        targets = self.edges[new_nodes[rows], slots][order]
        starts = find_run_starts(targets)
        counts = np.diff(starts, append=len(sources))
        targets = targets[starts]
        capacity = self.edges.shape[1]
        out_degrees = (self.edges[targets] != NO_NODE).sum(axis=1)
        extended_edges = np.hstack(
            [
                self.edges[targets],
                np.full((len(targets), counts.max()), NO_NODE, np.int32),
            ]
        )
        extended_edges[
            np.repeat(np.arange(len(targets)), counts),
            concat_ranges(out_degrees, counts),
        ] = sources
        self.edges[targets] = extended_edges[:, :capacity]

        new_degrees = out_degrees + counts
        overflowing = np.argsort(new_degrees)[
            np.count_nonzero(new_degrees <= capacity) :
        ]
        for start in range(0, len(overflowing), SEARCH_BATCH_SIZE // 4):
            batch = overflowing[start : start + SEARCH_BATCH_SIZE // 4]
            self._prune(
                targets[batch],
                extended_edges[batch, : new_degrees[batch].max()],
                degree,
                relaxation,
            )
