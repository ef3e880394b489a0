"""Geospatial column expressions using a spherical Earth model."""

from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")


def is_valid_position(latitude: Column, longitude: Column) -> Column:
    """Check that both coordinates are in range. Never true if either is null or NaN."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def haversine_m(a: Column, b: Column) -> Column:
    """Return the great-circle distance in metres between two ``(latitude, longitude)`` structs."""
    sin_half_dlat = F.sin(F.radians(b.latitude - a.latitude) / 2)
    sin_half_dlon = F.sin(F.radians(b.longitude - a.longitude) / 2)
    cos_product = F.cos(F.radians(a.latitude)) * F.cos(F.radians(b.latitude))
    half_chord = F.sqrt(
        sin_half_dlat * sin_half_dlat + cos_product * sin_half_dlon * sin_half_dlon
    )
    return 2 * EARTH_RADIUS_M * F.asin(F.least(half_chord, F.lit(1.0)))


def cartesian_m(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Convert a position to Earth-centred Cartesian ``x``, ``y`` and ``z`` in metres.

    A grid over these coordinates has no discontinuity at the poles or the antimeridian, and the
    Euclidean distance between two points never exceeds their great-circle distance.
    """
    axis_distance = EARTH_RADIUS_M * F.cos(F.radians(latitude))
    return {
        "x": axis_distance * F.cos(F.radians(longitude)),
        "y": axis_distance * F.sin(F.radians(longitude)),
        "z": EARTH_RADIUS_M * F.sin(F.radians(latitude)),
    }


def grid_cell(point_col: str, size_m: float) -> Column:
    """Return the 3D grid cell containing the ``(x, y, z)`` struct in column ``point_col``."""
    return F.expr(_grid_cell_sql(point_col, size_m, (0, 0, 0)))


def explode_neighbour_cells(point_col: str, size_m: float) -> Column:
    """Explode a point into the eight grid cells covering everything within ``size_m / 2`` of it."""
    cells = [
        _grid_cell_sql(point_col, size_m, offsets, -0.5)
        for offsets in product((0, 1), repeat=3)
    ]
    return F.expr(f"explode(array({', '.join(cells)}))")


def _grid_cell_sql(
    point_col: str, size_m: float, offsets: tuple[int, ...], shift: float = 0
) -> str:
    index_exprs = [
        f"floor({point_col}.{axis} / {size_m}D + {shift}D) + {offset} AS {axis}"
        for axis, offset in zip(AXES, offsets)
    ]
    return f"struct({', '.join(index_exprs)})"
