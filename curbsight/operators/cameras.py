"""Views of the camera registry.

A video URL may be registered several times. For each exact URL, the camera with the highest id is
*active* and the others are *superseded*. Cameras with a null URL form a single group.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbsight.functions.boxes import is_valid_or_null_crop
from curbsight.functions.geo import cartesian_m, is_valid_position


def select_camera_columns(cameras: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus ``id`` aliased to ``camera_id``, the join key in other tables."""
    return cameras.select(F.col("id").alias("camera_id"), *columns)


def active_cameras(cameras: DataFrame) -> DataFrame:
    """Deduplicate cameras by URL, keeping the full row with the highest id."""
    latest = F.max_by(F.struct(*cameras.columns), "id")
    return cameras.groupBy("url").agg(latest.alias("camera")).select("camera.*")


def camera_registry(cameras: DataFrame) -> DataFrame:
    """Return the active cameras with the columns needed for ingestion."""
    return select_camera_columns(active_cameras(cameras), "url", "street", "crop_list")


def camera_status(cameras: DataFrame) -> DataFrame:
    """Return every camera's ``street`` and ``crop_list`` with an ``active`` flag."""
    with_active_duplicates = cameras.union(active_cameras(cameras))
    return (
        select_camera_columns(with_active_duplicates, "street", "crop_list")
        .groupBy("camera_id", "street", "crop_list")
        .agg((F.count("*") > 1).alias("active"))
    )


def croppable_cameras(cameras: DataFrame) -> DataFrame:
    """Return ``camera_id`` and ``crop_list`` for cameras whose crop box is valid or null."""
    return select_camera_columns(
        cameras.filter(is_valid_or_null_crop(F.col("crop_list"))), "crop_list"
    )


def geolocated_cameras(cameras: DataFrame) -> DataFrame:
    """Return cameras with a valid position, in degrees and as ``x``, ``y`` and ``z`` in metres."""
    position = F.col("latitude"), F.col("longitude")
    geolocated = select_camera_columns(
        cameras.filter(is_valid_position(*position)), "latitude", "longitude"
    )
    return geolocated.withColumns(cartesian_m(*position))


def cameras_by_street(cameras: DataFrame) -> DataFrame:
    """Build a street-to-camera lookup table, since files identify a camera only by its street.

    Returns one row per street with an active camera. ``camera_id`` and ``crop_list`` are null
    unless ``n_cameras`` is 1.
    """
    n_cameras = F.count("*")
    unique_camera = F.when(n_cameras == 1, F.first(F.struct("camera_id", "crop_list")))
    return (
        camera_registry(cameras)
        .filter("street IS NOT NULL")
        .groupBy("street")
        .agg(n_cameras.alias("n_cameras"), unique_camera.alias("camera"))
        .select("street", "n_cameras", "camera.*")
    )
