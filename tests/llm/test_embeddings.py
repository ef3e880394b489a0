"""Tests for embedding deduplication and exact search against brute-force all-pairs results."""

from math import floor, inf, isfinite, nan
from unittest.mock import Mock

import numpy as np
import pytest

from curbsight.llm import embedding_dedup, pruned_graph
from curbsight.llm.embedding_dedup import (
    IndexSettings,
    LowRecallError,
    near_duplicate_vectors,
)
from curbsight.llm.pivot_search import (
    choose_pivots,
    search_top_k,
    pivot_distances,
    top_inner_products,
)
from curbsight.llm.queries import best_matching_vectors, embedding_groups
from tests.llm.corpus import EMBEDDINGS_SCHEMA, with_conflicting_columns
from tests.llm.graphs import min_reachable_ids
from tests.support import assert_same_rows, get_physical_plan

INVALID_VECTORS = [None, [1.0, None], [nan, 1.0], [inf, 0.0], [1.0, -inf]]


def is_finite(vector):
    return vector is not None and all(x is not None and isfinite(x) for x in vector)


def random_vectors(seed, *shape):
    return np.random.default_rng(seed).normal(size=shape).astype(np.float32)


def brute_force_groups(rows):
    points = np.zeros((len(rows), 64))
    for point, (_, vector) in zip(points, rows):
        if is_finite(vector) and any(vector):
            point[: len(vector)] = vector / np.linalg.norm(vector)
    adjacency = (points @ points.T >= 0.95) & ~np.eye(len(rows), dtype=bool)
    ids = [vec_id for vec_id, _ in rows]
    results = zip(
        ids, adjacency.sum(axis=1).tolist(), min_reachable_ids(ids, adjacency)
    )
    return [
        (vec_id, n_links, min_id, vec_id == min_id)
        for vec_id, n_links, min_id in results
    ]


def test_sample_groups_match_brute_force(sample):
    rows = [(row["vec_id"], row["embedding"]) for row in sample.rows("embeddings")]
    assert_same_rows(
        sample.run(embedding_groups).drop("audited_recall"), brute_force_groups(rows)
    )


def test_handles_edge_case_vectors_chains_and_group_larger_than_shard(
    spark, nothing_fits_broadcast
):
    cluster = random_vectors(0, 64) + 0.1 * random_vectors(1, 330, 64)
    chain = np.float32(
        [[np.cos(angle), np.sin(angle)] for angle in np.arange(9) * 0.25]
    )
    extremes = [[0.0, 0.0, 2.0**120], [0.0, -0.0, 2.0**-140], [0.0, 0.0, 2.0**-140]]
    vectors = [
        *INVALID_VECTORS,
        [],
        [0.0] * 64,
        [0.0] * 64,
        *extremes,
        *chain.tolist(),
        *cluster.tolist(),
    ]
    vectors += (
        random_vectors(2, 600, 64).tolist()
        + [cluster[0].tolist()] * 5
        + [random_vectors(3, 64).tolist()] * 40
    )
    rows = [(300 - 3 * n, vector) for n, vector in enumerate(vectors)]
    expected = brute_force_groups(rows)

    df = spark.createDataFrame(
        [*rows, *rows[10:25], (None, cluster[1].tolist())], EMBEDDINGS_SCHEMA
    )
    settings = IndexSettings(shard_rows=300, part_rows=200)
    actual = near_duplicate_vectors(with_conflicting_columns(df), settings=settings)
    assert_same_rows(
        actual.drop("audited_recall"),
        [*expected, *expected[10:25], (None, 0, None, True)],
    )


def test_id_with_multiple_vectors_gets_result_for_each_linked_vector(spark):
    rows = [
        (1, [1.0, 0.0]),
        (1, [0.0, 1.0]),
        (2, [0.0, 1.0]),
        (3, [1.0, 0.125]),
        (3, None),
    ]
    rows += [(4, [-1.0]), (4, [-1.0]), (None, [-1.0]), (None, None)]
    actual = near_duplicate_vectors(
        spark.createDataFrame(rows, EMBEDDINGS_SCHEMA)
    ).drop("audited_recall")
    repeated_rows = [
        (1, 1, 1, True),
        (1, 2, 1, True),
        (3, 1, 1, False),
        (4, 0, 4, True),
    ]
    assert_same_rows(
        actual, [*repeated_rows * 2, (2, 2, 1, False), *[(None, 0, None, True)] * 2]
    )


def test_only_exact_duplicates_use_vector_as_join_key(
    spark, nothing_fits_broadcast, monkeypatch
):
    similar = (random_vectors(15, 8) + 0.01 * random_vectors(16, 20, 8)).tolist()
    rows = list(
        enumerate([*similar, similar[7], [0.0, 1.0], [-0.0, 1.0], *INVALID_VECTORS])
    )
    for name in ("lookup", "materialize"):
        monkeypatch.setattr(
            embedding_dedup, name, Mock(wraps=getattr(embedding_dedup, name))
        )
    actual = near_duplicate_vectors(spark.createDataFrame(rows, EMBEDDINGS_SCHEMA))
    assert_same_rows(actual.drop("audited_recall"), brute_force_groups(rows))

    lookup_dfs = [call.args[1] for call in embedding_dedup.lookup.call_args_list]
    assert [df.count() for df in lookup_dfs if "vector" in df.columns] == [2]
    plans = [
        get_physical_plan(call.args[0])
        for call in embedding_dedup.materialize.call_args_list
    ]
    assert not any("Sort [knownfloatingpointnormalized" in plan for plan in plans)


@pytest.fixture(scope="module")
def borderline():
    """Vector pairs with cosine similarities just above or below the threshold."""
    originals = random_vectors(4, 1500, 64)
    return list(
        enumerate(
            np.vstack(
                [originals, originals + 0.31 * random_vectors(5, 1500, 64)]
            ).tolist()
        )
    )


def test_high_recall_and_no_false_positives_near_threshold(spark, borderline):
    actual = sorted(
        near_duplicate_vectors(
            spark.createDataFrame(borderline, EMBEDDINGS_SCHEMA)
        ).collect()
    )
    n_true = np.array([row[1] for row in brute_force_groups(borderline)])
    n_found = np.array([row.n_links for row in actual])
    assert (n_found <= n_true).all() and 1000 < n_true.sum() < 2800
    assert n_found.sum() >= 0.97 * n_true.sum()
    assert actual[0].audited_recall == pytest.approx(
        n_found.sum() / n_true.sum(), abs=0.01
    )


def test_audit_rejects_low_recall_index_and_recovers_on_retry(spark, borderline):
    df = spark.createDataFrame(borderline, EMBEDDINGS_SCHEMA)
    low_recall = {"overlap": 1, "shard_rows": 30}
    low_recall |= {"sample_rows": 300, "min_recall": 0.85}
    with pytest.raises(LowRecallError):
        near_duplicate_vectors(df, settings=IndexSettings(**low_recall, attempts=1))
    assert (
        near_duplicate_vectors(df, settings=IndexSettings(**low_recall)).first()[-1]
        >= 0.85
    )


def test_audit_keeps_sampling_until_rare_link_is_found(spark, monkeypatch):
    points = random_vectors(12, 200, 64)
    rows = list(
        enumerate(
            [*points.tolist(), (points[0] + 0.01 * random_vectors(13, 64)).tolist()]
        )
    )
    df = spark.createDataFrame(rows, EMBEDDINGS_SCHEMA)
    no_links = spark.createDataFrame([], "vec_id long, n_links long, lowest long")
    monkeypatch.setattr(embedding_dedup, "_search", lambda *_: no_links)
    with pytest.raises(LowRecallError, match="only 0.0%"):
        near_duplicate_vectors(df, settings=IndexSettings(audit_rows=25, attempts=1))


def test_recall_is_null_without_true_links(spark):
    df = spark.createDataFrame(
        list(enumerate(random_vectors(14, 50, 64).tolist())), EMBEDDINGS_SCHEMA
    )
    actual = near_duplicate_vectors(df).select("n_links", "audited_recall")
    assert dict(actual.dtypes)["audited_recall"] == "double"
    assert actual.collect() == [(0, None)] * 50


def test_greedy_search_from_medoids_escapes_dense_cluster():
    points = np.vstack(
        [
            random_vectors(6, 16) + 0.05 * random_vectors(7, 500, 16),
            random_vectors(8, 500, 16),
        ]
    )
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    graph = pruned_graph.build(points, degree=12, beam=16, alpha=1.2)
    nearest = pruned_graph.greedy_search(
        points, graph, points, pruned_graph.medoids(points), 16
    )
    assert graph.shape == (1000, 24) and (graph != np.arange(1000)[:, None]).all()
    assert (nearest[:, 0] == np.arange(1000)).mean() > 0.98


def brute_force_top_k(rows, k=10):
    quantized = {
        i: [floor(1024 * x) for x in v]
        for i, v in rows
        if i is not None and is_finite(v)
    }
    for query_id in (vec_id for vec_id in quantized if vec_id % 100 == 0):
        products = {
            i: sum(map(int.__mul__, quantized[query_id], v))
            for i, v in quantized.items()
        }
        scores = {
            i: max(1 - 2**63, min(product, 2**63 - 1))
            for i, product in products.items()
        }
        ranked = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        yield from (
            (query_id, rank, i, scores[i]) for rank, i in enumerate(ranked[:k], 1)
        )


def test_sample_top_k_matches_brute_force(sample):
    rows = [(row["vec_id"], row["embedding"]) for row in sample.rows("embeddings")]
    actual = sample.run(best_matching_vectors)
    assert [dtype for _, dtype in actual.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert_same_rows(actual, brute_force_top_k(rows))


@pytest.mark.parametrize("n_ordinary", [0, 700])
def test_top_k_handles_ties_and_edge_case_vectors(spark, n_ordinary):
    extremes = [
        [2.0**19 + 0.25, 3.0],
        [2.0**19, -(2.0**18) - 0.5],
        [2.0**100, 1.0],
        [-(2.0**100)],
    ]
    vectors = [*INVALID_VECTORS, [], [0.0], [-1e-9], *extremes]
    rows = [(100 * n - 500, vector) for n, vector in enumerate(vectors)]
    rows += [
        (1000 + 5 * n, v)
        for n, v in enumerate(random_vectors(9, n_ordinary, 3).round().tolist())
    ]
    rows += [(None, [9.0]), *rows[5:15]]
    df = with_conflicting_columns(spark.createDataFrame(rows, EMBEDDINGS_SCHEMA))
    queries = df.filter("vec_id % 100 = 0")
    actual = top_inner_products(queries, df, block_rows=300 if n_ordinary else 2)
    assert_same_rows(actual, brute_force_top_k(rows))


def test_pivots_prune_most_candidates_on_clustered_data():
    points = np.floor(
        1024
        * (
            np.repeat(random_vectors(10, 20, 32), 150, 0)
            + 0.1 * random_vectors(11, 3000, 32)
        )
    )
    points = points.astype(float)
    ids = np.arange(3000)
    distances = pivot_distances(points, choose_pivots(points, 32))
    actual, n_scored = search_top_k(
        (ids[::50], points[::50], distances[::50]), (ids, points, distances), 10
    )
    scores = points[::50] @ points.T
    scores[np.arange(60), ids[::50]] = -inf
    assert (
        actual[:, 1].tolist()
        == np.argsort(-scores, kind="stable")[:, :10].ravel().tolist()
    )
    assert n_scored < 0.3 * scores.size
