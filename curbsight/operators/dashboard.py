"""Chart-ready views of the totals report and the hourly report.

Each view covers all streets and classes, so a dashboard only needs to filter it. Cameras on the
same street are reported separately.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbsight.functions.counts import unpivot_classes
from curbsight.operators.numbering import with_position
from curbsight.operators.skew import lookup
from curbsight.schemas import CHART_CLASSES

# Per-class divisors that scale totals to readable map marker sizes.
MARKER_DIVISORS = {"car": 20, "person": 20, "bus": 3}


def scale_totals(totals: DataFrame) -> DataFrame:
    """Scale the totals of the charted classes to marker sizes."""
    return totals.withColumns(
        {
            f"sum_{label}": F.col(f"sum_{label}") / divisor
            for label, divisor in MARKER_DIVISORS.items()
        }
    )


def map_points(totals: DataFrame) -> DataFrame:
    """Return one map marker per camera and class, sized by the scaled total."""
    markers = unpivot_classes(CHART_CLASSES, marker_size="sum_{}")
    return scale_totals(totals).select(
        "camera_id", "street", "latitude", "longitude", markers
    )


def distinct_streets(report: DataFrame) -> DataFrame:
    """Return the distinct streets that a user can select."""
    return report.select("street").distinct()


def hour_series(hourly: DataFrame, classes: Sequence[str] = CHART_CLASSES) -> DataFrame:
    """Unpivot the hourly report to one row per camera, hour and class."""
    return hourly.select(
        "street", "camera_id", "hour", unpivot_classes(classes, avg_count="avg_{}")
    )


def street_chart_series(hourly: DataFrame, street: str | None, label: str) -> DataFrame:
    """Return the averages for one street and class, sorted by hour."""
    street_hourly = hourly.filter(F.col("street").eqNullSafe(street))
    return street_hourly.select("hour", "camera_id", f"avg_{label}").orderBy(
        "hour", "camera_id"
    )


def sort_by_hour(hourly: DataFrame) -> DataFrame:
    """Sort the hourly report into chart order: by street, hour and camera."""
    return hourly.orderBy("street", "hour", "camera_id")


def street_hour_series(
    hourly: DataFrame, classes: Sequence[str] = CHART_CLASSES
) -> DataFrame:
    """Return each street's series, with ``seq`` numbering its points by hour and camera.

    ``seq`` is derived from the offset to the street's first row in a global sort, so a street with
    many cameras is numbered in parallel across tasks.
    """
    points = hourly.select(
        "street", "hour", "camera_id", *[f"avg_{label}" for label in classes]
    )
    # Wrap the street in an array to make the join key null-safe.
    indexed = with_position(sort_by_hour(points)).withColumn(
        "series", F.array("street")
    )
    series_starts = indexed.groupBy("series").agg(F.min("position").alias("start"))
    return (
        lookup(indexed, series_starts, "series")
        .withColumn("seq", (F.col("position") - F.col("start") + 1).cast("int"))
        .select("*", unpivot_classes(classes, avg_count="avg_{}"))
        .select("street", "label", "seq", "hour", "camera_id", "avg_count")
    )


def pivot_by_hour(
    hourly: DataFrame, classes: Sequence[str] = CHART_CLASSES
) -> DataFrame:
    """Pivot hourly averages into columns ``h00`` to ``h23``, with one row per camera and class."""
    hour_columns = [
        F.expr(f"max(avg_count) FILTER (WHERE hour = {h}) AS h{h:02}")
        for h in range(24)
    ]
    return (
        hour_series(hourly, classes)
        .groupBy("street", "camera_id", "label")
        .agg(*hour_columns)
    )


def city_hour_profile(
    hourly: DataFrame, classes: Sequence[str] = CHART_CLASSES
) -> DataFrame:
    """Sum the per-camera averages by hour and class for the citywide stacked bar chart."""
    return (
        hour_series(hourly, classes)
        .groupBy("hour", "label")
        .agg(
            F.sum("avg_count").alias("bar_height"),
            F.count("avg_count").alias("n_cameras"),
        )
    )


def peak_hours(hourly: DataFrame, classes: Sequence[str] = CHART_CLASSES) -> DataFrame:
    """Return the peak hour per camera and class, breaking ties by earliest hour."""
    ranking_key = F.struct("avg_count", -F.col("hour"))
    return (
        hour_series(hourly, classes)
        .filter("avg_count IS NOT NULL")
        .groupBy("camera_id", "street", "label")
        .agg(
            F.max_by("hour", ranking_key).alias("peak_hour"),
            F.max("avg_count").alias("peak_avg"),
            F.count("*").cast("int").alias("n_hours"),
        )
    )
