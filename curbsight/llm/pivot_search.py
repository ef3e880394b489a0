"""Exact top-k inner product search, using a pivot table to prune candidates.

Distances from every vector to a few dozen pivots are precomputed. By the triangle inequality, the
difference between two vectors' distances to any pivot is a lower bound on the distance between
them. The tightest such bound gives an upper bound on their inner product, which equals
``(|q|^2 + |x|^2 - distance^2) / 2``. Each query scans candidates in descending order of upper bound
and stops once the bound falls below its k-th best score.

Queries and candidates are both partitioned into blocks, so neither side is broadcast or loaded
into a single task.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbsight.llm.vectors import (
    count_and_width,
    finite_vectors,
    to_list_array,
    to_matrix,
    sample_matrix,
)
from curbsight.operators.skew import get_shuffle_partitions
from curbsight.workspace import materialize

_LONG_MAX = (1 << 63) - 1
# Relative tolerance used to widen the bounds; far larger than any floating-point rounding error.
_ROUNDING_TOLERANCE = 1e-10
_QUERY_BATCH_SIZE = 16
_CANDIDATE_BATCH_SIZE = 128


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    scale: float = 1024,
    n_pivots: int = 32,
    pivot_sample: int = 2048,
    block_rows: int = 4096,
) -> DataFrame:
    """Return the top ``k`` candidates for each query by inner product, excluding self-matches.

    Both inputs need ``vec_id`` and ``embedding`` columns. Each component ``x`` is quantized to
    ``floor(scale * x)``, and the score is the exact inner product, clamped to the range of a long.
    The output columns are ``query_id``, ``rank`` (one-based), ``vec_id`` and ``score``, with ties
    broken by ascending id. Rows with a null id, a null vector, or null or non-finite components are
    dropped. Shorter vectors are zero-padded, rows are deduplicated, and other columns are ignored.

    ``n_pivots`` well-separated pivots are chosen from a sample of ``pivot_sample`` candidates, and
    each task holds about ``block_rows`` rows per side. These settings only affect performance.
    """
    query_df, candidate_df = (
        materialize(finite_vectors(df).distinct()) for df in (queries, candidates)
    )
    (n_queries, n_candidates), widths = zip(
        count_and_width(query_df), count_and_width(candidate_df)
    )
    sample = _quantize(sample_matrix(candidate_df, pivot_sample, max(widths)), scale)
    pivots = choose_pivots(sample, n_pivots)
    blocks = {"query_block": n_queries, "candidate_block": n_candidates}
    blocks = {
        name: max(1, ceil(n_rows / block_rows)) for name, n_rows in blocks.items()
    }

    def group_by_tile(vectors: DataFrame, hash_col: str, explode_col: str):
        pivot_table = vectors.mapInArrow(
            partial(_with_pivot_distances, pivots, scale),
            f"{vectors.schema.toDDL()}, distances array<double>",
        )
        return (
            pivot_table.withColumn(
                hash_col,
                F.pmod(F.xxhash64("vec_id"), F.lit(blocks[hash_col])).cast("int"),
            )
            .withColumn(
                explode_col,
                F.explode(F.sequence(F.lit(0), F.lit(blocks[explode_col] - 1))),
            )
            .repartition(get_shuffle_partitions(vectors), *blocks)
            .groupBy(*blocks)
        )

    def search_tile(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        def unpack(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            points = _quantize(to_matrix(rows["vector"], max(widths)), scale)
            return (
                rows["vec_id"].to_numpy(),
                points,
                to_matrix(rows["distances"], len(pivots)),
            )

        matches, _ = search_top_k(unpack(query_rows), unpack(candidate_rows), k)
        return pa.table(list(matches.T), ["query_id", "vec_id", "score"])

    tile_top_k_df = (
        group_by_tile(query_df, "query_block", "candidate_block")
        .cogroup(group_by_tile(candidate_df, "candidate_block", "query_block"))
        .applyInArrow(search_tile, "query_id long, vec_id long, score long")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked_df = tile_top_k_df.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked_df.filter(F.col("rank") <= k)


def choose_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Select pivots by farthest-point sampling, with the origin as the first pivot."""
    pivots = [np.zeros(sample.shape[1])]
    min_distances = np.full(len(sample), np.inf)
    for _ in range(min(n_pivots - 1, len(sample))):
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - pivots[-1], axis=1)
        )
        pivots.append(sample[min_distances.argmax()])
    return np.array(pivots)


def pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from each point to each pivot."""
    return np.stack(
        [np.linalg.norm(points - pivot, axis=1) for pivot in pivots], axis=1
    )


def search_top_k(
    queries: tuple[np.ndarray, ...], candidates: tuple[np.ndarray, ...], k: int
) -> tuple[np.ndarray, int]:
    """Run a top-k search in memory. Each input is (ids, integer-valued points, pivot distances).

    Returns the (query id, candidate id, score) rows and the number of scores computed.
    """
    ids, points, pivot_table = candidates
    sq_norms = np.square(points).sum(axis=1)
    candidate_distances = np.ascontiguousarray(pivot_table.T)
    matches = [np.empty((0, 3), np.int64)]
    n_scored = 0
    for offset in range(0, len(queries[0]) if len(ids) else 0, _QUERY_BATCH_SIZE):
        query_ids, query_points, query_distances = (
            x[offset : offset + _QUERY_BATCH_SIZE] for x in queries
        )
        sq_norm_sums = np.square(query_points).sum(axis=1)[:, None] + sq_norms
        upper_bounds = _score_upper_bounds(
            query_distances, candidate_distances, sq_norm_sums
        )
        order = np.argsort(-upper_bounds, axis=1)
        exact_in_doubles = sq_norm_sums.max() < 2.0**53
        # The minimum long is never a valid score, so it is the sentinel for unscored candidates.
        scores = np.full(upper_bounds.shape, -_LONG_MAX - 1)
        top_scores = np.full((len(query_points), k), -_LONG_MAX - 1)
        active = np.arange(len(query_points))
        for start in range(0, len(ids), _CANDIDATE_BATCH_SIZE):
            active = active[
                upper_bounds[active, order[active, start]] >= top_scores[active, 0]
            ]
            if not len(active):
                break
            batch_idx = order[active, start : start + _CANDIDATE_BATCH_SIZE]
            batch_scores = _inner_products(
                points.take(batch_idx, axis=0), query_points[active], exact_in_doubles
            )
            batch_scores[ids[batch_idx] == query_ids[active, None]] = -_LONG_MAX - 1
            scores[active[:, None], batch_idx] = batch_scores
            top_scores[active] = np.sort(np.hstack([top_scores[active], batch_scores]))[
                :, -k:
            ]
            n_scored += batch_scores.size
        for query_id, row, kth_best in zip(query_ids, scores, top_scores[:, 0]):
            eligible_idx = np.flatnonzero(row >= max(kth_best, -_LONG_MAX))
            top_idx = eligible_idx[
                np.lexsort((ids[eligible_idx], -row[eligible_idx]))[:k]
            ]
            matches.append(
                np.stack(
                    [np.full(len(top_idx), query_id), ids[top_idx], row[top_idx]],
                    axis=1,
                )
            )
    return np.concatenate(matches), n_scored


def _score_upper_bounds(
    query_distances: np.ndarray,
    candidate_distances: np.ndarray,
    sq_norm_sums: np.ndarray,
) -> np.ndarray:
    lower_bounds = np.zeros_like(sq_norm_sums)
    diff = np.empty_like(sq_norm_sums)
    for to_queries, to_candidates in zip(query_distances.T, candidate_distances):
        np.subtract(to_queries[:, None], to_candidates, out=diff)
        np.maximum(lower_bounds, np.abs(diff, out=diff), out=lower_bounds)
    lower_bounds = np.maximum(
        lower_bounds - _ROUNDING_TOLERANCE * query_distances.max(axis=1, keepdims=True),
        0,
    )
    return np.maximum(
        (sq_norm_sums * (1 + _ROUNDING_TOLERANCE) - np.square(lower_bounds)) / 2,
        -_LONG_MAX,
    )


def _inner_products(
    points: np.ndarray, queries: np.ndarray, exact_in_doubles: bool
) -> np.ndarray:
    if exact_in_doubles:
        return (points @ queries[:, :, None])[:, :, 0].astype(np.int64)
    to_python_int = np.frompyfunc(int, 1, 1)
    products = (to_python_int(points) * to_python_int(queries)[:, None, :]).sum(axis=2)
    return products.clip(-_LONG_MAX, _LONG_MAX).astype(np.int64)


def _quantize(points: np.ndarray, scale: float) -> np.ndarray:
    # The clip limit exceeds the float32 range and keeps squared float64 values from overflowing.
    return np.floor(points.clip(-1e100, 1e100) * scale)


def _with_pivot_distances(
    pivots: np.ndarray, scale: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        points = _quantize(to_matrix(batch["vector"], pivots.shape[1]), scale)
        yield batch.append_column(
            "distances", to_list_array(pivot_distances(points, pivots))
        )
