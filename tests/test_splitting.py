"""Tests that splitting hot keys reduces partition skew without changing results."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from curbsight.operators.components import connected_components
from curbsight.operators.skew import (
    deduplicate_within_batches,
    fits_broadcast,
    lookup,
    prefiltered_lookup,
)
from curbsight.operators.timeline import congestion_episodes, rolling_traffic
from curbsight.operators.tracking import track_stationary_objects
from curbsight.queries.boxes import TRACK_STATIONARY_OBJECTS_SQL
from curbsight.queries.timeline import CONGESTION_EPISODES_SQL, ROLLING_TRAFFIC_SQL
from tests.support import assert_same_rows, at, settings


@pytest.fixture
def skewed(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id % 500 END AS key"
    facts_df = spark.range(0, 30_000, numPartitions=64).selectExpr(key_expr, "id")
    return facts_df, spark.range(5, 400).selectExpr("int(id) AS key", "id * 2 AS value")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_matches_plain_join(skewed, how, nothing_fits_broadcast):
    facts_df, dim_df = skewed
    assert not fits_broadcast(dim_df)
    assert_same_rows(
        lookup(facts_df, dim_df, "key", how), facts_df.join(dim_df, "key", how)
    )


def test_salted_lookup_distributes_hot_and_null_keys(
    spark, skewed, nothing_fits_broadcast
):
    spark_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, spark_conf):
        joined_df = lookup(*skewed, "key", "left").select(
            F.spark_partition_id(), "value"
        )
        rows_per_partition = Counter(
            partition_id for partition_id, _ in joined_df.collect()
        )
    assert max(rows_per_partition.values()) < 30_000 / 10


def test_prefiltered_lookup_matches_plain_join(skewed, nothing_fits_broadcast):
    facts_df, dim_df = skewed
    assert_same_rows(
        prefiltered_lookup(facts_df, dim_df, "key"), facts_df.join(dim_df, "key")
    )


def test_removes_duplicates_within_each_batch(spark):
    duplicates_df = spark.range(0, 8000, numPartitions=2).selectExpr("id % 2 AS id")
    assert_same_rows(deduplicate_within_batches(duplicates_df), [(0,), (1,)] * 2)


def test_only_small_tables_fit_broadcast(spark):
    assert fits_broadcast(spark.range(1000))
    assert not fits_broadcast(spark.range(10**9))


@pytest.mark.parametrize("edges_per_task", [150, 10_000])
def test_connected_components_of_chains_stars_and_random_graphs(spark, edges_per_task):
    rng = Random(2)
    chain = rng.sample(range(1000, 1400), 400)
    random_edges = [
        (node, rng.randrange(3000, node))
        for node in range(3001, 3100)
        for _ in range(3)
    ]
    edges = [
        *zip(range(300), range(1, 301)),
        *zip(chain, chain[1:]),
        *random_edges,
        (-4, -4),
    ]
    edges += [(2200, leaf) for leaf in range(2000, 2200)]
    expected = {
        (node, node // 1000 * 1000 if node >= 0 else node) for e in edges for node in e
    }
    actual_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), edges_per_task
    )
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize("block_rows", [1, 2, 7])
def test_congestion_episodes_span_blocks(odd, block_rows):
    episodes_df = congestion_episodes(odd.read("results"), block_rows=block_rows)
    assert_same_rows(episodes_df, odd.sql(CONGESTION_EPISODES_SQL).fetchall())


@pytest.mark.parametrize("block_rows", [1, 2, 50])
def test_tracks_span_blocks(odd, block_rows):
    tracks_df = track_stationary_objects(odd.read("results"), block_rows=block_rows)
    assert_same_rows(tracks_df, odd.sql(TRACK_STATIONARY_OBJECTS_SQL).fetchall())


def test_rolling_windows_span_many_short_slots(odd):
    windows_df = rolling_traffic(odd.read("results"), crowded_slot=0)
    assert_same_rows(windows_df, odd.sql(ROLLING_TRAFFIC_SQL).fetchall())


def make_skewed_results(spark, n_results):
    """Build results 1 ms apart for one camera, except that the last third share a timestamp."""
    offset = F.make_dt_interval(secs=F.least("id", F.lit(n_results * 2 // 3)) / 1000)
    return spark.range(n_results).select(
        "id",
        F.lit(1).cast("long").alias("camera_id"),
        (F.lit(str(at())).cast("timestamp_ntz") + offset).alias("created_at"),
        F.lit('{"car": 1}').alias("labels"),
        F.lit('{"car": [[0, 0, 9, 9]]}').alias("bboxes"),
    )


def test_single_track_can_span_all_rows_of_hot_key(spark):
    tracks_df = track_stationary_objects(make_skewed_results(spark, 90_000))
    assert_same_rows(tracks_df, [(1, "car", 0, 0, 90_000, at(), at(60))])


@pytest.mark.parametrize("crowded_slot", [1000, 1_000_000])
def test_rolling_windows_over_entire_hot_key_scale_linearly(spark, crowded_slot):
    windows_df = rolling_traffic(
        make_skewed_results(spark, 300_000), crowded_slot=crowded_slot
    )
    assert (
        windows_df.filter("n_window = if(id < 200000, id + 1, 300000)").count()
        == 300_000
    )
