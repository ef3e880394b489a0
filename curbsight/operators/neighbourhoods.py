"""Group cameras into neighbourhoods: the connected components of the neighbour graph.

Space is partitioned into grid *cells* small enough that all cameras in a cell are neighbours. Only
edges between cells are then needed, which avoids enumerating all camera pairs in dense areas.

Edges are found by comparing *patches* of cameras, starting with whole cells. A pair is pruned if
its bounding boxes are too far apart, and linked if its representative cameras are within the
radius. Otherwise, small patches are compared camera by camera and large ones are subdivided.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbsight.functions.counts import class_avg_exprs
from curbsight.functions.geo import AXES, grid_cell, haversine_m
from curbsight.operators.cameras import geolocated_cameras
from curbsight.operators.components import connected_components
from curbsight.operators.skew import lookup
from curbsight.operators.spatial import (
    DENSITY_CLASSES,
    NEIGHBOUR_RADIUS_M,
    camera_means,
    build_grid_join_sides,
)
from curbsight.workspace import materialize

# Cell side as a fraction of the radius, chosen so the cube's diagonal is just under one radius.
_CELL_SIDE = 0.57
# Distance tolerance, well above the rounding error of Earth-centred coordinates.
_RESOLUTION_M = 1e-6


def neighbourhood_density(
    results: DataFrame,
    cameras: DataFrame,
    radius_m: float = NEIGHBOUR_RADIUS_M,
    classes: Sequence[str] = DENSITY_CLASSES,
) -> DataFrame:
    """Return each camera's neighbourhood, its size and the average of its cameras' mean counts."""
    members = camera_neighbourhoods(cameras, radius_m)
    density = materialize(
        members.join(camera_means(results, classes), "camera_id", "left")
        .groupBy("neighbourhood_id")
        .agg(F.count("*").alias("n_cameras"), *class_avg_exprs(classes))
    )
    return lookup(members, density, "neighbourhood_id").select(
        "camera_id", *density.columns
    )


def camera_neighbourhoods(
    cameras: DataFrame, radius_m: float = NEIGHBOUR_RADIUS_M, direct_pairs: int = 4096
) -> DataFrame:
    """Assign each geolocated camera a ``neighbourhood_id``: the lowest camera id in its component.

    Two patches are compared exhaustively only if they form at most ``direct_pairs`` camera pairs.
    """
    side_m = radius_m * _CELL_SIDE
    points = _with_grid_cell(geolocated_cameras(cameras), side_m, "camera")
    cells = points.groupBy("cube").agg(F.min("camera.camera_id").alias("cell"))
    members = materialize(lookup(points, cells, "cube").select("camera.*", "cell"))
    edges = _cell_links(members, side_m, radius_m, direct_pairs)
    components = materialize(connected_components(edges).toDF("cell", "group"))
    return lookup(members, components, "cell", "left").select(
        "camera_id", F.coalesce("group", "cell").alias("neighbourhood_id")
    )


def _cell_links(
    members: DataFrame, side_m: float, radius_m: float, direct_pairs: int
) -> DataFrame:
    """Return the cell pairs ``(a, b)`` linked by two cameras within ``radius_m`` of each other."""
    within_radius = haversine_m(F.col("a"), F.col("b")) <= radius_m
    edge = F.struct(F.col("a.cell").alias("a"), F.col("b.cell").alias("b"))
    # Representatives of two linked cells are at most one radius plus two cell diagonals apart.
    left, right = build_grid_join_sides(
        _aggregate_patches(members, side_m), 3 * radius_m
    )
    pairs = left.join(right, "cube").filter("a.cell < b.cell")
    edges = []
    while True:
        candidates = pairs.filter(_min_box_distance() <= radius_m + _RESOLUTION_M)
        is_small = (F.col("a.n") * F.col("b.n") <= direct_pairs) | (
            side_m < _RESOLUTION_M
        )
        decision = (
            F.when(within_radius, "linked").when(is_small, "compare").otherwise("cut")
        )
        classified = materialize(
            candidates.withColumns({"link": edge, "verdict": decision})
        )
        linked = classified.filter("verdict = 'linked'").select("link")
        camera_pairs = _subdivide_patch_pairs(
            classified.filter("verdict = 'compare'"), members, side_m
        )
        edges += [linked, camera_pairs.filter(within_radius).select("link")]
        to_subdivide = classified.filter("verdict = 'cut'")
        if to_subdivide.isEmpty():
            return reduce(DataFrame.union, edges).select("link.*").distinct()
        to_subdivide = materialize(
            lookup(to_subdivide, linked.distinct(), "link", "anti")
        )
        pairs = _subdivide_patch_pairs(
            to_subdivide, materialize(_aggregate_patches(members, side_m / 4)), side_m
        )
        side_m /= 4


def _with_grid_cell(points: DataFrame, side_m: float, struct_col: str) -> DataFrame:
    """Wrap each point in the struct ``struct_col`` and add its grid cell as ``cube``."""
    wrapped = points.select(F.struct(*points.columns).alias(struct_col))
    return wrapped.withColumn("cube", grid_cell(struct_col, side_m))


def _aggregate_patches(members: DataFrame, side_m: float) -> DataFrame:
    """Return a representative camera, camera count ``n`` and bounding box per ``side_m`` cube."""
    bounds = [
        F.expr(f"{agg}(camera.{axis}) AS {agg}_{axis}")
        for agg in ("min", "max")
        for axis in AXES
    ]
    return (
        _with_grid_cell(members, side_m, "camera")
        .groupBy("cube")
        .agg(F.min("camera").alias("camera"), F.count("*").alias("n"), *bounds)
        .select("*", "camera.*")
        .drop("cube", "camera")
    )


def _min_box_distance() -> Column:
    """Return the minimum Euclidean distance between the bounding boxes of ``a`` and ``b``."""
    squared_gaps = [
        f"pow(greatest(a.min_{v} - b.max_{v}, b.min_{v} - a.max_{v}, 0), 2)"
        for v in AXES
    ]
    return F.sqrt(F.expr(" + ".join(squared_gaps)))


def _subdivide_patch_pairs(
    pairs: DataFrame, children: DataFrame, side_m: float
) -> DataFrame:
    """Expand patches ``a`` and ``b`` (``side_m`` cubes) into all pairs of their ``children``."""
    for patch_col in ("a", "b"):
        keyed_pairs = pairs.withColumn("cube", grid_cell(patch_col, side_m)).drop(
            patch_col
        )
        pairs = lookup(
            _with_grid_cell(children, side_m, patch_col), keyed_pairs, "cube"
        ).drop("cube")
    return pairs
