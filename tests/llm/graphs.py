"""Brute-force reference implementation of connected components."""

import numpy as np


def min_reachable_ids(ids, adjacency):
    """Return the minimum id reachable from each id, given a symmetric ``adjacency`` matrix."""
    labels = np.asarray(ids)
    while (
        (propagated := np.where(adjacency, labels, labels[:, None]).min(axis=1))
        < labels
    ).any():
        labels = np.minimum(labels, propagated)
    return labels.tolist()
