"""Hash keys for runs of consecutive lines, chosen so that shared runs cover every shared block."""

import numpy as np

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)


def shortest_runs(
    sizes: np.ndarray, doc_offsets: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bounds of the shortest runs reaching ``min_bytes`` that start or end at each line.

    Runs never cross the document boundaries in ``doc_offsets``. Any block of at least ``min_bytes``
    is covered by runs within it: the one starting at its first line, and those ending at each line
    after that run.
    """
    line_idx = np.arange(len(sizes))
    byte_offsets = np.append(0, np.cumsum(sizes, dtype=np.int64))
    doc_starts, doc_ends = (
        np.repeat(bound, np.diff(doc_offsets))
        for bound in (doc_offsets[:-1], doc_offsets[1:])
    )
    ends = np.maximum(
        np.searchsorted(byte_offsets, byte_offsets[:-1] + min_bytes), line_idx + 1
    )
    starts = np.minimum(
        np.searchsorted(byte_offsets, byte_offsets[1:] - min_bytes, "right") - 1,
        line_idx,
    )
    fwd_mask = ends <= doc_ends
    bwd_mask = (starts >= doc_starts) & (ends[starts] != line_idx + 1)
    return np.append(line_idx[fwd_mask], starts[bwd_mask]), np.append(
        ends[fwd_mask], line_idx[bwd_mask] + 1
    )


def run_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a rolling hash of each run's line hashes, in constant time per run."""

    def compute_powers(base: int) -> np.ndarray:
        return np.cumprod(np.full(len(hashes), base, np.uint64))

    prefix_sums = np.append(
        np.uint64(0), np.cumsum(hashes.astype(np.uint64) * compute_powers(_HASH_BASE))
    )
    return (
        (prefix_sums[ends] - prefix_sums[starts])
        * compute_powers(_HASH_BASE_INVERSE)[starts]
    ).astype(np.int64)
