"""Tests for spatial joins and neighbourhoods with dense clusters and near-threshold distances."""

from math import degrees
from random import Random

import pytest
from pyspark.sql import functions as F

from curbsight.functions.geo import EARTH_RADIUS_M
from curbsight.operators.neighbourhoods import camera_neighbourhoods
from curbsight.operators.spatial import nearby_correlation, find_nearby_pairs
from curbsight.queries.places import (
    CAMERA_NEIGHBOURHOODS_SQL,
    NEARBY_CAMERA_CORRELATION_SQL,
)
from tests.support import DataFolder, assert_same_rows, at, table

DEGREES_PER_METRE = degrees(1 / EARTH_RADIUS_M)


@pytest.fixture(scope="module")
def clumps(spark, tmp_path_factory):
    """Camera clusters about one search radius apart, including at the antimeridian and a pole."""
    rng, positions = Random(8), []
    for latitude, longitude in [(42, -8), (0, 179.99), (-60, 0)]:
        for _ in range(14):
            north_m, east_m = (rng.uniform(0, 2500) for _ in range(2))
            for _ in range(rng.choice([1, 3, 14])):
                y, x = (
                    (axis + rng.gauss(0, 40)) * DEGREES_PER_METRE
                    for axis in (north_m, east_m)
                )
                positions.append((latitude + y, (longitude + x + 180) % 360 - 180))
    positions += [
        (90 - rng.uniform(0, 0.008), rng.uniform(-180, 180)) for _ in range(12)
    ]
    positions += [(90, 0), (90, 77), *positions[:9]]
    ids = rng.sample(range(5000), len(positions))
    cameras = [(i, None, None, None, *position) for i, position in zip(ids, positions)]
    return DataFolder(spark, tmp_path_factory.mktemp("clumps")).land(
        cameras=cameras, results=[]
    )


@pytest.mark.parametrize("shard_size", [3, 256])
def test_nearby_pairs(clumps, shard_size):
    expected = clumps.sql(NEARBY_CAMERA_CORRELATION_SQL).fetchall()
    pairs_df = find_nearby_pairs(clumps.read("cameras"), shard_size=shard_size)
    assert_same_rows(pairs_df, [row[:3] for row in expected])


@pytest.mark.parametrize("direct_pairs", [1, 4096])
def test_neighbourhoods(clumps, direct_pairs):
    expected = clumps.sql(CAMERA_NEIGHBOURHOODS_SQL).fetchall()
    neighbourhoods_df = camera_neighbourhoods(
        clumps.read("cameras"), direct_pairs=direct_pairs
    )
    assert_same_rows(neighbourhoods_df, [row[:2] for row in expected])


@pytest.mark.parametrize(("gap_m", "sizes"), [(499, [60_000]), (501, [30_000, 30_000])])
def test_dense_clusters_are_grouped_without_pairwise_join(spark, gap_m, sizes):
    north = F.expr(f"(id DIV 2) % 150 + id % 2 * (149 + {gap_m})") * DEGREES_PER_METRE
    east = F.expr("id DIV 300") * DEGREES_PER_METRE
    cameras_df = spark.range(60_000).withColumns(
        {"latitude": 42 + north, "longitude": 7 + east}
    )
    sizes_df = camera_neighbourhoods(cameras_df).groupBy("neighbourhood_id").count()
    assert [size for _, size in sizes_df.collect()] == sizes


def test_correlation_requires_twelve_shared_hours_and_nonzero_variance(spark):
    cars_by_camera = {
        1: range(1, 13),
        2: range(30, 6, -2),
        3: [5] * 12 + [9],
        4: range(1, 12),
    }
    results = [
        (0, camera_id, at(hours=hour), f'{{"car": {cars}}}')
        for camera_id, counts in cars_by_camera.items()
        for hour, cars in enumerate(counts)
    ]
    cameras_df = table(
        spark, "cameras", [(i, None, None, None, 1.0, 1.0) for i in range(1, 6)]
    )
    pairs_df = nearby_correlation(table(spark, "results", results), cameras_df).filter(
        "camera_a = 1"
    )
    assert_same_rows(
        pairs_df.drop("camera_a", "distance_m"),
        [(2, 12, -1.0), (3, 12, None), (4, 11, None), (5, 0, None)],
    )
