"""Tests for batched graph search and pruning, checked against per-point results."""

from unittest.mock import Mock

import numpy as np
import pytest

from curbsight.llm import pruned_graph
from curbsight.llm.pruned_graph import NONE


def corners(n_points):
    """Return unit vectors and their squared distances, which are exact and often tied or zero."""
    signs = np.random.default_rng(0).choice([-1, 1], (n_points, 16), p=[0.3, 0.7])
    points = (signs / 4).astype(np.float32)
    return points, 2 - 2 * points @ points.T


@pytest.mark.parametrize("n_points", [1, 5, 400])
def test_batched_search_matches_single_query_search(n_points):
    (points, distances), beam_width = corners(n_points), 8
    graph = pruned_graph.build(points, 6, beam_width, 1.2)
    entry_points = pruned_graph.medoids(points)

    def search_single_query(query_distances):
        seen, expanded = set(entry_points), set()
        while True:
            beam = sorted(seen, key=lambda point: (query_distances[point], point))[
                :beam_width
            ]
            if expanded >= set(beam):
                return beam + [NONE] * (beam_width - len(beam))
            expanded.add(
                closest := next(point for point in beam if point not in expanded)
            )
            seen |= set(graph[closest]) - {NONE}

    actual = pruned_graph.greedy_search(points, graph, points, entry_points, beam_width)
    assert actual.tolist() == list(map(search_single_query, distances))


def test_pruning_prefers_unoccluded_points_and_skips_padding_duplicates_and_self_loops():
    angles = np.radians([0, 10, 20, -30, 120])
    points = np.float32([np.cos(angles), np.sin(angles)]).T
    candidates = np.array([[4, NONE, 2, 1, 1, 0, 3], [NONE] * 6 + [1]])
    neighbors = pruned_graph.robust_prune(
        points, np.arange(2), candidates, degree=3, alpha=1.2, width=4
    )
    assert neighbors.tolist() == [[1, 3, 4, NONE], [NONE] * 4]


def test_range_search_limits_block_size_and_search_calls(monkeypatch):
    points, _ = corners(700)
    range_search = pruned_graph.RangeSearch(
        points, pruned_graph.build(points, 12, 16, 1.2), 4, 16
    )
    monkeypatch.setattr(
        pruned_graph, "greedy_search", Mock(wraps=pruned_graph.greedy_search)
    )
    blocks = list(range_search.around(np.arange(700), pruned_graph.medoids(points)))
    assert np.array_equal(
        np.concatenate([a * 700 + b for a, b in blocks]), np.arange(700 * 700)
    )
    assert max(len(a) for a, _ in blocks) <= 64 * 700
    assert pruned_graph.greedy_search.call_count == 2
