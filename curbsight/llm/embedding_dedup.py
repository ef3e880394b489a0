"""Near-duplicate embedding detection using proximity graphs over overlapping shards.

1. Deduplicate identical vectors into one node with a copy count.
2. Assign each node to its few nearest cluster cells (shards), so that nearby nodes share a shard.
   Split oversized shards into parts of bounded size.
3. Build a pruned graph for each part, and merge each node's neighbour lists across its shards.
4. Run one task per pair of parts in a shard (usually a single part paired with itself). Each task
   runs a range search per node on the merged graph, verifies the candidates in double precision,
   and emits only counts and one edge per node.
5. Audit recall by comparing blocks of nodes against all rows until enough of them have true links.
   If recall is too low, rebuild the index with more overlap and wider searches.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbsight.llm import pruned_graph
from curbsight.llm.batches import lengths_to_offsets
from curbsight.llm.vectors import (
    count_and_width,
    finite_vectors,
    to_list_array,
    to_matrix,
    sample_matrix,
)
from curbsight.operators.components import connected_components, union_components
from curbsight.operators.skew import lookup, get_shuffle_partitions
from curbsight.workspace import materialize

_CENTRES_PER_LEVEL = 256
_ROWS_AT_ONCE = 1024
_QUERIES_AT_ONCE = 64
# Extra search radius, so that single-precision rounding does not drop any links.
_SEARCH_SLACK = 1e-4


class LowRecallError(RuntimeError):
    """Raised when recall against brute force is still too low after the last index build."""


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building the index and auditing its recall.

    Each node is assigned to ``overlap`` shards of about ``shard_rows`` rows, fitted on
    ``sample_rows`` vectors. Each graph is limited to roughly ``part_rows`` nodes and configured by
    ``degree``, ``beam`` and ``alpha``. The audit samples ``audit_rows`` nodes at a time, until
    ``audit_linked`` of them have a true link or no nodes remain. The index is built up to
    ``attempts`` times.
    """

    overlap: int = 3
    shard_rows: int = 1200
    part_rows: int = 2048
    sample_rows: int = 16384
    degree: int = 12
    beam: int = 16
    alpha: float = 1.2
    audit_rows: int = 2048
    min_recall: float = 0.95
    attempts: int = 3
    audit_linked: int = 100


def near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Link and cluster ``embedding`` vectors with cosine similarity of at least ``min_cosine``.

    Returns ``vec_id``, ``n_links`` (the number of other vectors linked directly), ``component_id``
    (the smallest id in the connected component), ``kept`` (whether that is the row's own id) and
    ``audited_recall``. There are no false positives. Raises :class:`LowRecallError` if recall is
    too low. Recall is null if no two distinct vectors are linked; establishing that requires an
    all-pairs comparison.

    Vectors that are null, zero or contain null or non-finite values are never linked. Rows with a
    null id are never linked either, and are kept. Shorter vectors are zero-padded. Duplicate rows
    count once and each receive the result. Other columns are ignored.
    """
    nonzero_df = finite_vectors(embeddings).filter(F.exists("vector", lambda x: x != 0))
    vectors_df = materialize(nonzero_df.distinct())
    nodes_df = materialize(
        vectors_df.groupBy("vector").agg(
            F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")
        )
    )
    n_nodes, width = count_and_width(nodes_df)
    for _ in range(settings.attempts):
        index = _build_index(nodes_df, n_nodes, width, settings)
        matches_df = materialize(_search(index, width, min_cosine, settings))
        link_counts_df = matches_df.groupBy("vec_id").agg(
            F.sum("n_links").alias("n_links")
        )
        recall = _estimate_recall(nodes_df, link_counts_df, width, min_cosine, settings)
        if recall is None or recall >= settings.min_recall:
            break
        doubled_params = {
            name: 2 * getattr(settings, name) for name in ("overlap", "degree", "beam")
        }
        settings = replace(settings, **doubled_params)
    else:
        raise LowRecallError(f"The index finds only {recall:.1%} of the audited links")

    edges_df = (
        matches_df.filter("vec_id != lowest").select("vec_id", "lowest").toDF("a", "b")
    )
    components_df = connected_components(edges_df).toDF("vec_id", "component")
    node_results_df = (
        nodes_df.withColumn("vector", F.when(F.col("copies") > 1, F.col("vector")))
        .join(link_counts_df, "vec_id", "left")
        .join(components_df, "vec_id", "left")
        .select(
            "vec_id",
            "vector",
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component"),
        )
        .filter("n_links > 0")
    )
    linked_df = materialize(
        _expand_to_duplicates(materialize(node_results_df), vectors_df)
    )
    component = F.coalesce("component", "vec_id")
    return lookup(
        embeddings.select(F.col("vec_id").cast("long")), linked_df, "vec_id", "left"
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
        F.lit(recall).cast("double").alias("audited_recall"),
    )


def _expand_to_duplicates(
    node_results_df: DataFrame, vectors_df: DataFrame
) -> DataFrame:
    """Propagate each node's result to every id with the same vector.

    Only nodes with multiple copies have a non-null ``vector``; the rest already have their only id.
    """
    # Use a hash as the first join key so that the sort rarely has to compare full vectors.
    hash_cols = {"hash": F.xxhash64("vector")}
    duplicated_df = materialize(
        node_results_df.filter("vector IS NOT NULL")
        .drop("vec_id")
        .withColumns(hash_cols)
    )
    expanded_df = lookup(
        vectors_df.withColumns(hash_cols), duplicated_df, ["hash", "vector"]
    ).drop("hash")
    return (
        node_results_df.filter("vector IS NULL").unionByName(expanded_df).drop("vector")
    )


def _rescale_rows(points: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two (an exact operation) so that squaring cannot overflow."""
    return np.ldexp(points, -np.frexp(np.abs(points).max(axis=1, keepdims=True))[1])


def _l2_normalize(points: np.ndarray) -> np.ndarray:
    points = _rescale_rows(points)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def _fit_residual_codebooks(sample: np.ndarray, n_cells: int) -> list[np.ndarray]:
    """Fit one k-means codebook per level, each on the residuals of the previous levels.

    A cell combines one centroid per level, so a few small codebooks cover any number of cells.
    """
    n_levels = ceil(log(n_cells, _CENTRES_PER_LEVEL))
    levels = []
    for _ in range(n_levels):
        levels.append(pruned_graph.k_means(sample, ceil(n_cells ** (1 / n_levels))))
        sample = sample - levels[-1][pruned_graph.nearest_centres(sample, levels[-1])]
    return levels


def _assign_shards(
    levels: list[np.ndarray],
    overlap: int,
    width: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in _split_batches(batches):
        residuals = _l2_normalize(to_matrix(batch["vector"], width))[:, None, :]
        cells = np.zeros((len(batch), 1), np.int64)
        rows = np.arange(len(batch))[:, None]
        for centroids in levels:
            squared_norms = np.square(residuals).sum(axis=2, keepdims=True) + np.square(
                centroids
            ).sum(axis=1)
            distances = (squared_norms - 2 * residuals @ centroids.T).reshape(
                len(batch), -1
            )
            path_idx, centroid_idx = np.divmod(
                np.argsort(distances)[:, :overlap], len(centroids)
            )
            residuals = residuals[rows, path_idx] - centroids[centroid_idx]
            cells = cells[rows, path_idx] * len(centroids) + centroid_idx
        yield batch.append_column("shards", to_list_array(cells))


def _build_index(
    nodes_df: DataFrame, n_nodes: int, width: int, settings: IndexSettings
) -> DataFrame:
    """Return one row per node and shard, with ``part``, ``n_parts`` and merged ``neighbours``."""
    is_single_shard = n_nodes <= settings.shard_rows
    n_cells = (
        1 if is_single_shard else ceil(n_nodes * settings.overlap / settings.shard_rows)
    )
    levels = _fit_residual_codebooks(
        _l2_normalize(sample_matrix(nodes_df, settings.sample_rows, width)), n_cells
    )
    assign_shards = partial(_assign_shards, levels, settings.overlap, width)
    assigned_df = materialize(
        nodes_df.mapInArrow(
            assign_shards, f"{nodes_df.schema.toDDL()}, shards array<long>"
        )
    )
    members_df = assigned_df.withColumn("shard", F.explode("shards"))
    n_parts = F.ceil(F.count("*") / settings.part_rows).alias("n_parts")
    partitioned_df = lookup(
        members_df, materialize(members_df.groupBy("shard").agg(n_parts)), "shard"
    )
    partitioned_df = partitioned_df.withColumn(
        "part", F.pmod(F.xxhash64("vec_id"), "n_parts")
    )

    def build_part_graph(part: pa.Table) -> pa.Table:
        part = part.sort_by("vec_id")
        points = _l2_normalize(to_matrix(part["vector"], width)).astype(np.float32)
        graph = pruned_graph.build(
            points, settings.degree, settings.beam, settings.alpha
        )
        ids = part["vec_id"].to_numpy()
        is_edge = graph != pruned_graph.NONE
        neighbours = pa.ListArray.from_arrays(
            lengths_to_offsets(is_edge.sum(axis=1)), ids[graph[is_edge]]
        )
        return pa.table({"vec_id": ids, "neighbours": neighbours})

    parts = _group_without_coalescing(
        partitioned_df.select("shard", "part", "vec_id", "vector"), "shard", "part"
    )
    neighbours_df = parts.applyInArrow(
        build_part_graph, "vec_id long, neighbours array<long>"
    )
    merged_neighbours = F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias(
        "neighbours"
    )
    return partitioned_df.join(
        neighbours_df.groupBy("vec_id").agg(merged_neighbours), "vec_id"
    )


def _search(
    index: DataFrame, width: int, min_cosine: float, settings: IndexSettings
) -> DataFrame:
    """Return each linked node's link count and ``lowest`` reachable id within each search task."""
    tiles_df = index.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1))
    )
    tiles_df = tiles_df.selectExpr(
        "*", "least(part, other) AS low", "greatest(part, other) AS high"
    )

    def search_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("vec_id")
        ids = tile["vec_id"].to_numpy()
        copies = tile["copies"].to_numpy()
        candidate_mask = _search_candidate_pairs(tile, width, min_cosine, settings.beam)
        n_links = np.zeros(len(ids), np.int64)
        roots = np.arange(len(ids))
        for a, b in _verify_pairs(tile, candidate_mask, width, min_cosine):
            np.add.at(n_links, a, copies[b])
            np.add.at(n_links, b, copies[a])
            roots = union_components(roots, a, b)
        results = pa.table({"vec_id": ids, "n_links": n_links, "lowest": ids[roots]})
        return results.filter(n_links > 0)

    return _group_without_coalescing(tiles_df, "shard", "low", "high").applyInArrow(
        search_tile, "vec_id long, n_links long, lowest long"
    )


def _search_candidate_pairs(
    tile: pa.Table, width: int, min_cosine: float, beam: int
) -> np.ndarray:
    """Return an upper-triangular mask of the candidate pairs found in either search direction."""
    ids = tile["vec_id"].to_numpy()
    part_ids = tile["part"].to_numpy()
    points = _l2_normalize(to_matrix(tile["vector"], width)).astype(np.float32)
    neighbours = tile["neighbours"].combine_chunks()
    source = neighbours.value_parent_indices().to_numpy()
    neighbour_ids = neighbours.flatten().to_numpy()
    target = np.searchsorted(ids[:-1], neighbour_ids)
    in_tile = ids[target] == neighbour_ids
    graph = pruned_graph.build_adjacency(source[in_tile], target[in_tile], len(ids))
    range_search = pruned_graph.RangeSearch(
        points, graph, 2 - 2 * min_cosine + _SEARCH_SLACK, beam
    )

    candidate_mask = np.zeros((len(ids), len(ids)), bool)
    part_rows = [
        np.flatnonzero(part_ids == part_id)
        for part_id in {tile[x][0].as_py() for x in ("low", "high")}
    ]
    for query_rows, target_rows in (
        zip(part_rows, reversed(part_rows)) if all(map(len, part_rows)) else ()
    ):
        entry_points = target_rows[pruned_graph.medoids(points[target_rows])]
        for a, b in range_search.around(query_rows, entry_points):
            is_candidate = (a != b) & (part_ids[b] == part_ids[target_rows[0]])
            candidate_mask[
                np.minimum(a, b)[is_candidate], np.maximum(a, b)[is_candidate]
            ] = True
    return candidate_mask


def _verify_pairs(
    tile: pa.Table, candidate_mask: np.ndarray, width: int, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of verified pairs. A pair in several shards counts only in the lowest one."""
    points = _rescale_rows(to_matrix(tile["vector"], width))
    norms = np.linalg.norm(points, axis=1)
    shards = to_matrix(tile["shards"], len(tile["shards"][0]), np.int64)
    lower_shards = np.where(shards < tile["shard"][0].as_py(), shards, -1)
    candidate_rows = np.flatnonzero(candidate_mask.any(axis=1))
    for offset in range(0, len(candidate_rows), _QUERIES_AT_ONCE):
        rows = candidate_rows[offset : offset + _QUERIES_AT_ONCE]
        cosines = points[rows] @ points.T / (norms[rows, None] * norms)
        row, b = np.nonzero(candidate_mask[rows] & (cosines >= min_cosine))
        in_lower_shard = (lower_shards[rows[row], :, None] == shards[b, None, :]).any(
            axis=(1, 2)
        )
        yield rows[row[~in_lower_shard]], b[~in_lower_shard]


def _estimate_recall(
    nodes_df: DataFrame,
    link_counts_df: DataFrame,
    width: int,
    min_cosine: float,
    settings: IndexSettings,
) -> float | None:
    """Estimate recall on a sample, as the lower of overall recall and mean per-node recall.

    The sample grows until it has enough linked nodes. Returns None if no node has a true link.
    """
    counts = []
    for sample in _iter_audit_blocks(nodes_df, settings.audit_rows):
        audit_df = _count_exact_links(nodes_df, sample, width, min_cosine).join(
            link_counts_df, "vec_id", "left"
        )
        counts += audit_df.select(F.coalesce("n_links", F.lit(0)), "n_true").collect()
        if len(counts) >= settings.audit_linked:
            break
    if not counts:
        return None
    n_found, n_true = np.array(counts).T
    return float(min(n_found.sum() / n_true.sum(), (n_found / n_true).mean(), 1))


def _iter_audit_blocks(nodes_df: DataFrame, block_rows: int) -> Iterator[pa.Table]:
    """Yield all nodes in hash order, fetching each block lazily."""
    remaining_df = hashed_df = nodes_df.withColumn(
        "draw", F.xxhash64("vec_id", F.lit("audit"))
    )
    while len(
        block := remaining_df.orderBy("draw", "vec_id").limit(block_rows).toArrow()
    ):
        yield block
        cursor = (
            F.lit(block[key][-1].as_py()).cast("long").alias(key)
            for key in ("draw", "vec_id")
        )
        remaining_df = hashed_df.filter(F.struct("draw", "vec_id") > F.struct(*cursor))


def _count_exact_links(
    nodes_df: DataFrame, sample: pa.Table, width: int, min_cosine: float
) -> DataFrame:
    """Return the brute-force link count ``n_true`` for each node in ``sample`` that has links."""
    ids = sample["vec_id"].to_numpy()
    queries = _l2_normalize(to_matrix(sample["vector"], width))

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_true = np.zeros(len(ids), np.int64)
        for batch in _split_batches(batches):
            query_idx, row_idx = np.nonzero(
                queries @ _l2_normalize(to_matrix(batch["vector"], width)).T
                >= min_cosine
            )
            not_self = batch["vec_id"].to_numpy()[row_idx] != ids[query_idx]
            np.add.at(
                n_true,
                query_idx[not_self],
                batch["copies"].to_numpy()[row_idx[not_self]],
            )
        yield pa.record_batch({"vec_id": ids[n_true > 0], "n_true": n_true[n_true > 0]})

    counts_df = nodes_df.mapInArrow(count_links, "vec_id long, n_true long")
    return counts_df.groupBy("vec_id").agg(F.sum("n_true").alias("n_true"))


def _group_without_coalescing(df: DataFrame, *keys: str):
    """Group by ``keys``, preventing Spark from coalescing small but compute-heavy partitions."""
    return df.repartition(get_shuffle_partitions(df), *keys).groupBy(*keys)


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, len(batch), _ROWS_AT_ONCE):
            yield batch.slice(offset, _ROWS_AT_ONCE)
