"""A flat proximity graph over the unit vectors of one shard, based on Vamana (Subramanya et al.).

Points are the rows of a float32 matrix, and distances are squared Euclidean. A graph stores one
adjacency list per point, padded with ``NONE``. All operations are vectorized over many points.
"""

from collections.abc import Iterator

import numpy as np

from curbsight.llm.batches import lengths_to_offsets, concat_ranges, run_starts

NONE = -1
_N_MEDOIDS = 16
_INSERTED_AT_ONCE = 256
_SEARCHES_AT_ONCE = 512
_RANGES_AT_ONCE = 64
_PAIRS_AT_ONCE = 4096
# Small enough that the copied points are still in the CPU cache when they are multiplied.
_COPIED_AT_ONCE = 1024
_EMPTY_SEAT = np.iinfo(np.int64).max


def nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centre for each point."""
    return (np.square(centres).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


def k_means(points: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Compute up to ``k`` cluster centres with Lloyd's algorithm, starting from a seeded sample."""
    centres = points[np.random.default_rng(0).permutation(len(points))[:k]]
    for _ in range(rounds):
        cluster = nearest_centres(points, centres)
        order = np.argsort(cluster, kind="stable")
        starts = run_starts(cluster[order])
        sizes = np.diff(starts, append=len(points))[:, None]
        centres[cluster[order[starts]]] = np.add.reduceat(points[order], starts) / sizes
    return centres


def medoids(points: np.ndarray) -> np.ndarray:
    """Return search entry points: the indices of the points nearest to a few k-means centres."""
    return np.unique(nearest_centres(k_means(points, _N_MEDOIDS, rounds=2), points))


def build(points: np.ndarray, degree: int, beam: int, alpha: float) -> np.ndarray:
    """Build the graph by linking each point to its pruned search results and adding reverse edges.

    Points are inserted in batches of increasing size. A second pass is needed because points in the
    same batch cannot find each other. An adjacency list may grow to twice ``degree`` before it is
    pruned again.
    """
    graph = np.full((len(points), 2 * degree), NONE)
    entries = medoids(points)
    order = np.tile(np.random.default_rng(0).permutation(len(points)), 2)
    n_inserted = 0
    while n_inserted < len(order):
        size = min(max(n_inserted // 2, 4), _INSERTED_AT_ONCE, len(points))
        batch = order[n_inserted : n_inserted + size]
        n_inserted = n_inserted + size
        nearest = greedy_search(points, graph, points[batch], entries, beam)
        candidates = np.hstack(
            [nearest, graph[batch], np.tile(entries, (len(batch), 1))]
        )
        graph[batch] = robust_prune(
            points, batch, candidates, degree, alpha, graph.shape[1]
        )
        _add_reverse_edges(points, graph, batch, degree, alpha)
    return graph


def greedy_search(
    points: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    entries: np.ndarray,
    beam: int,
) -> np.ndarray:
    """Return the ``beam`` nearest points found for each query by best-first beam search."""
    # Each beam slot packs the distance bits, the point index and an "expanded" flag into an int64.
    slots = np.full((len(queries), beam), _EMPTY_SEAT)
    results = np.empty_like(slots)
    unvisited = np.ones((len(queries), len(points) + 1), bool)
    unvisited[:, NONE] = False
    active, candidates = np.arange(len(queries)), np.tile(entries, (len(queries), 1))
    while len(active):
        # Flat indices are much faster than index pairs or masks. NONE still hits the last column.
        flat_idx = (candidates + active[:, None] * unvisited.shape[1]).ravel()
        new_idx = unvisited.take(flat_idx).nonzero()[0]
        unvisited.ravel()[flat_idx[new_idx]] = False
        query = active[new_idx // candidates.shape[1]]
        point = candidates.take(new_idx)
        distance = _pair_distances(queries, query, points, point)
        new_slots = np.full(candidates.shape, _EMPTY_SEAT)
        new_slots.ravel()[new_idx] = (
            distance.view(np.int32).astype(np.int64) << 32 | point << 1
        )
        slots = np.concatenate([slots, new_slots], axis=1)
        slots.sort()
        slots = slots[:, :beam].copy()

        closest = (slots & 1).argmin(axis=1) + np.arange(0, slots.size, beam)
        slot = slots.take(closest)
        slots.put(closest, slot | 1)
        if (converged := slot & 1 == 1).any():
            results[active[converged]] = slots[converged]
            active, slots, slot = (
                x.compress(~converged, axis=0) for x in (active, slots, slot)
            )
        candidates = graph.take(slot.astype(np.int32) >> 1, axis=0)
    return (results.astype(np.int32) >> 1).astype(np.int64)


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
    width: int,
) -> np.ndarray:
    """Select up to ``degree`` neighbours for each node from its ``candidates``, nearest first.

    A candidate is occluded, and skipped, if it is closer to a selected neighbour than to the node.
    Any remaining slots go to candidates that are not ``alpha`` times closer to a selected
    neighbour. A dense cluster therefore uses only a few slots, preserving the edges that leave it.
    """
    candidates = np.sort(candidates, axis=1)
    is_valid = (candidates != nodes[:, None]) & (np.diff(candidates, prepend=NONE) != 0)
    vectors = points.take(candidates, axis=0)
    row_offsets = np.arange(len(nodes)) * candidates.shape[1]
    distance = _distances(vectors, points[nodes, None])
    occlusion = np.where(is_valid, np.float32(0), np.float32(np.inf))
    neighbours = np.full((len(nodes), width), NONE)
    for slot in range(degree):
        # Distances are at most 4, so the penalty ranks by occlusion level first, then by distance.
        penalty = 8 * np.add(occlusion >= 1, occlusion >= alpha, dtype=np.uint8)
        best_idx = row_offsets + (distance + penalty).argmin(axis=1)
        selected = candidates.take(best_idx)
        is_eligible = occlusion.take(best_idx) < alpha
        neighbours[:, slot] = np.where(is_eligible, selected, NONE)
        if slot == degree - 1 or not is_eligible.any():
            break
        dist_to_selected = (
            2 - 2 * (vectors @ points.take(selected, axis=0)[:, :, None])[:, :, 0]
        )
        np.maximum(
            occlusion, distance / np.maximum(dist_to_selected, 1e-12), out=occlusion
        )
        occlusion.put(best_idx, np.inf)
    return neighbours


def build_adjacency(
    sources: np.ndarray, targets: np.ndarray, n_points: int
) -> np.ndarray:
    """Build padded adjacency lists from an edge list."""
    order = np.argsort(sources, kind="stable")
    counts = np.bincount(sources, minlength=n_points)
    graph = np.full((n_points, counts.max(initial=1)), NONE)
    graph[sources[order], concat_ranges(0, counts)] = targets[order]
    return graph


class RangeSearch:
    """Finds the points within a squared ``radius`` of nodes already in the graph."""

    def __init__(self, points: np.ndarray, graph: np.ndarray, radius: float, beam: int):
        self.points = points
        self.graph = graph
        self.radius = radius
        self.beam = beam
        # Pruning can leave a point with no incoming edges, so expand along both edge directions.
        source, slot = np.nonzero(graph != NONE)
        target, n = graph[source, slot], len(points)
        undirected_edges = np.sort(
            np.concatenate([source * n + target, target * n + source])
        )
        source, self._neighbours = np.divmod(
            undirected_edges[run_starts(undirected_edges)], n
        )
        self._degrees = np.bincount(source, minlength=n)
        self._offsets = lengths_to_offsets(self._degrees)

    def around(
        self, nodes: np.ndarray, entries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (node, point) pairs within the radius, searching from ``entries``.

        A greedy search locates each node's neighbourhood. Every point in range is then expanded,
        so the beam width does not limit the result size. A beam is small while a range may contain
        all points, so greedy searches use larger batches than range expansion.
        """
        for search_slice in _block_slices(len(nodes), _SEARCHES_AT_ONCE):
            batch = nodes[search_slice]
            nearest = greedy_search(
                self.points, self.graph, self.points[batch], entries, self.beam
            )
            for range_slice in _block_slices(len(batch), _RANGES_AT_ONCE):
                yield self._grow(batch[range_slice], nearest[range_slice])

    def _grow(
        self, nodes: np.ndarray, nearest: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        queries = self.points[nodes]
        shape = len(nodes), len(self.points) + 1
        discovered, visited, in_range = (np.zeros(shape, bool) for _ in range(3))
        np.put_along_axis(discovered, np.column_stack([nearest, nodes]), True, axis=1)
        visited[:, NONE] = True
        while len(frontier := np.flatnonzero(discovered & ~visited)):
            visited |= discovered
            for pairs in np.array_split(frontier, len(frontier) // _PAIRS_AT_ONCE + 1):
                query, point = np.divmod(pairs, shape[1])
                within_radius = (
                    _pair_distances(queries, query, self.points, point) <= self.radius
                )
                query = query[within_radius]
                point = point[within_radius]
                in_range[query, point] = True
                degrees = self._degrees[point]
                neighbours = self._neighbours[
                    concat_ranges(self._offsets[point], degrees)
                ]
                discovered.ravel()[
                    np.repeat(query * shape[1], degrees) + neighbours
                ] = True
        query, point = np.divmod(np.flatnonzero(in_range), shape[1])
        return nodes[query], point


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.abs(2 - 2 * np.einsum("...i,...i->...", a, b))


def _pair_distances(
    a: np.ndarray, a_idx: np.ndarray, b: np.ndarray, b_idx: np.ndarray
) -> np.ndarray:
    """Return the row-wise distances between ``a[a_idx]`` and ``b[b_idx]``."""
    distances = np.empty(len(a_idx), np.float32)
    for block in _block_slices(len(a_idx), _COPIED_AT_ONCE):
        distances[block] = _distances(
            a.take(a_idx[block], axis=0), b.take(b_idx[block], axis=0)
        )
    return distances


def _block_slices(n_rows: int, size: int) -> list[slice]:
    return [slice(start, start + size) for start in range(0, n_rows, size)]


def _add_reverse_edges(
    points: np.ndarray, graph: np.ndarray, batch: np.ndarray, degree: int, alpha: float
) -> None:
    row, slot = np.nonzero(graph[batch] != NONE)
    source = batch[row]
    target = graph[batch[row], slot]
    missing = (graph[target] != source[:, None]).all(axis=1)
    targets, inverse = np.unique(target[missing], return_inverse=True)
    adjacency = np.hstack(
        [graph[targets], build_adjacency(inverse, source[missing], len(targets))]
    )
    adjacency = -np.sort(-adjacency, axis=1)
    width = graph.shape[1]
    graph[targets] = adjacency[:, :width]
    overflow = adjacency[:, width] != NONE
    graph[targets[overflow]] = robust_prune(
        points, targets[overflow], adjacency[overflow], degree, alpha, width
    )
