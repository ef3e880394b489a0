"""Spatial operators: traffic density per grid cell and pairs of neighbouring cameras."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbsight.functions.counts import class_avg_exprs
from curbsight.functions.geo import grid_cell, explode_neighbour_cells, haversine_m
from curbsight.operators.cameras import geolocated_cameras
from curbsight.operators.reports import valid_result_counts
from curbsight.operators.rhythm import hourly_means
from curbsight.operators.skew import lookup, get_shuffle_partitions

NEIGHBOUR_RADIUS_M = 500.0
DENSITY_CLASSES = ("person", "car", "bus")


def camera_means(results: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Return each camera's ``n_results`` and one mean count column per class, including zeros."""
    means = [F.avg(label).alias(label) for label in classes]
    counts = valid_result_counts(results, classes)
    return counts.groupBy("camera_id").agg(F.count("*").alias("n_results"), *means)


def build_grid_join_sides(
    points: DataFrame, radius_m: float
) -> tuple[DataFrame, DataFrame]:
    """Build both sides of a self-join on ``cube`` where points within ``radius_m`` match once.

    The left side (struct ``a``) replicates each point to its neighbouring grid cells. The right
    side (struct ``b``) assigns each point to its own cell.
    """
    # Add a one-metre margin so rounding errors cannot drop a pair at the boundary.
    cell_size_m = 2 * radius_m + 1
    point = F.struct(*points.columns)
    return (
        points.select(point.alias("a")).withColumn(
            "cube", explode_neighbour_cells("a", cell_size_m)
        ),
        points.select(point.alias("b")).withColumn("cube", grid_cell("b", cell_size_m)),
    )


def grid_density(
    results: DataFrame,
    cameras: DataFrame,
    cells_per_degree: int = 100,
    classes: Sequence[str] = DENSITY_CLASSES,
) -> DataFrame:
    """Compute mean counts per grid cell, weighting cameras equally regardless of reporting rate."""
    return (
        geolocated_cameras(cameras)
        .join(camera_means(results, classes), "camera_id")
        .groupBy(
            F.floor(F.col("latitude") * cells_per_degree).cast("int").alias("cell_lat"),
            F.floor(F.col("longitude") * cells_per_degree)
            .cast("int")
            .alias("cell_lon"),
        )
        .agg(
            F.count("*").alias("n_cameras"),
            F.sum("n_results").alias("n_results"),
            *class_avg_exprs(classes),
        )
    )


def find_nearby_pairs(
    cameras: DataFrame, radius_m: float = NEIGHBOUR_RADIUS_M, shard_size: int = 256
) -> DataFrame:
    """Return every pair ``camera_a < camera_b`` at most ``radius_m`` apart, with ``distance_m``.

    The number of candidate pairs is within a constant factor of the output size. Dense grid cells
    are split into shards of about ``shard_size`` cameras to spread their pairs across tasks.
    """
    left, right = build_grid_join_sides(geolocated_cameras(cameras), radius_m)
    shard_counts = right.groupBy("cube").agg(
        F.ceil(F.count("*") / shard_size).alias("shards")
    )

    def repartition_by_shard(df: DataFrame, shard: Column) -> DataFrame:
        df = lookup(df, shard_counts, "cube").withColumn("shard", shard).drop("shards")
        return df.repartition(get_shuffle_partitions(cameras), "cube", "shard")

    left = repartition_by_shard(
        left, F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    )
    right = repartition_by_shard(right, F.pmod(F.xxhash64("b.camera_id"), "shards"))
    return (
        left.join(right, ["cube", "shard"])
        .select(
            F.col("a.camera_id").alias("camera_a"),
            F.col("b.camera_id").alias("camera_b"),
            haversine_m(F.col("a"), F.col("b")).alias("distance_m"),
        )
        .filter(
            (F.col("camera_a") < F.col("camera_b")) & (F.col("distance_m") <= radius_m)
        )
    )


def nearby_correlation(
    results: DataFrame,
    cameras: DataFrame,
    radius_m: float = NEIGHBOUR_RADIUS_M,
    label: str = "car",
    min_hours: int = 12,
) -> DataFrame:
    """Compute the Pearson correlation of neighbouring cameras' hourly means over shared hours.

    It is null with fewer than ``min_hours`` shared hours or if either series is constant over them.
    """
    profiles = (
        hourly_means(results, label)
        .groupBy("camera_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("hour", "mean"))))
    )
    shared_hours = F.map_filter(
        F.map_zip_with(
            "hours_a", "hours_b", lambda _, a, b: F.struct(a.alias("a"), b.alias("b"))
        ),
        lambda _, pair: pair.a.isNotNull() & pair.b.isNotNull(),
    )
    n_hours = F.count("a")
    is_defined = (
        (n_hours >= min_hours) & (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    )
    pearson = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    return (
        find_nearby_pairs(cameras, radius_m)
        .join(profiles.toDF("camera_a", "hours_a"), "camera_a", "left")
        .join(profiles.toDF("camera_b", "hours_b"), "camera_b", "left")
        .select(
            "camera_a",
            "camera_b",
            "distance_m",
            F.inline_outer(F.map_values(shared_hours)),
        )
        .groupBy("camera_a", "camera_b", "distance_m")
        .agg(
            n_hours.cast("int").alias("n_hours"),
            F.when(is_defined, pearson).alias("correlation"),
        )
    )
