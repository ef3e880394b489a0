"""Queries for the dashboard's map, charts and tables."""

from pyspark.sql import DataFrame, SparkSession

from curbsight.operators import dashboard
from curbsight.operators.reports import join_cameras
from curbsight.plans.analysis import prepare_dashboard, run_analysis
from curbsight.queries.reports import (
    HOURLY_REPORT_SQL,
    TOTALS_REPORT_SQL,
    hourly_report,
    totals_report,
)
from curbsight.queries.shared_sql import format_each, union_each
from curbsight.schemas import CHART_CLASSES
from curbsight.sources.catalog import read_table, read_tables
from curbsight.workspace import new_folder

_HOUR_SERIES = f"""(
    WITH hourly AS ({HOURLY_REPORT_SQL})
    {union_each("SELECT *, '{0}' AS label, avg_{0} AS avg_count FROM hourly", CHART_CLASSES)})"""


def _filter_view(view: DataFrame, **filters: str | None) -> DataFrame:
    """Apply equality filters, such as ``street`` or ``label``, skipping any that are ``None``."""
    for column, value in filters.items():
        view = view if value is None else view.filter(view[column] == value)
    return view


def scale_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals report with car, person and bus totals scaled down to marker sizes."""
    return dashboard.scale_totals(totals_report(spark, data_dir))


SCALE_TOTALS_SQL = f"""
SELECT * REPLACE (sum_car / 20 AS sum_car, sum_person / 20 AS sum_person, sum_bus / 3 AS sum_bus)
FROM ({TOTALS_REPORT_SQL})
"""


def map_points(
    spark: SparkSession, data_dir: str, label: str | None = None
) -> DataFrame:
    """Return one map marker per camera and class, sized by the scaled total."""
    markers = _filter_view(
        dashboard.map_points(totals_report(spark, data_dir)), label=label
    )
    return markers.select("camera_id", "label", "latitude", "longitude", "marker_size")


MAP_POINTS_SQL = f"""
WITH scaled AS ({SCALE_TOTALS_SQL})
SELECT camera_id, label, latitude, longitude, marker_size
FROM ({union_each("SELECT *, '{0}' AS label, sum_{0} AS marker_size FROM scaled", CHART_CLASSES)})
"""


def distinct_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the street filter options: distinct streets of cameras with at least one result."""
    results, cameras = read_tables(spark, data_dir, "results", "cameras")
    return dashboard.distinct_streets(
        join_cameras(results.select("camera_id").distinct(), cameras)
    )


DISTINCT_STREETS_SQL = """
SELECT DISTINCT street FROM cameras WHERE id IN (SELECT camera_id FROM results)
"""


def sort_hour_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly averages of the charted classes, sorted by street and hour."""
    avg_columns = [f"avg_{label}" for label in CHART_CLASSES]
    hourly = hourly_report(spark, data_dir).select(
        "street", "hour", "camera_id", *avg_columns
    )
    return dashboard.sort_by_hour(hourly)


SORT_HOUR_SERIES_SQL = f"""
SELECT street, hour, camera_id, avg_car, avg_person, avg_bus FROM ({HOURLY_REPORT_SQL})
ORDER BY street NULLS FIRST, hour, camera_id
"""


def street_hour_series(
    spark: SparkSession,
    data_dir: str,
    street: str | None = None,
    label: str | None = None,
) -> DataFrame:
    """Return each street's chart series for cars, people and buses, numbered in hour order."""
    hourly = _filter_view(hourly_report(spark, data_dir), street=street)
    return _filter_view(dashboard.street_hour_series(hourly), label=label)


STREET_HOUR_SERIES_SQL = f"""
SELECT street, label,
       row_number() OVER (PARTITION BY street, label ORDER BY hour, camera_id)::INT AS seq,
       hour, camera_id, avg_count
FROM {_HOUR_SERIES}
"""


def hour_table(
    spark: SparkSession,
    data_dir: str,
    street: str | None = None,
    label: str | None = None,
) -> DataFrame:
    """Pivot the hourly averages to one row per camera and class, with a column per hour."""
    hourly = _filter_view(hourly_report(spark, data_dir), street=street)
    return _filter_view(dashboard.pivot_by_hour(hourly), label=label)


HOUR_TABLE_SQL = f"""
SELECT street, camera_id, label, {format_each("max(avg_count) FILTER (hour = {0}) AS h{0:02}", range(24))}
FROM {_HOUR_SERIES} GROUP BY ALL
"""


def city_hour_profile(
    spark: SparkSession, data_dir: str, label: str | None = None
) -> DataFrame:
    """Return the citywide hourly profile, where each bar is the sum of per-camera averages."""
    return _filter_view(
        dashboard.city_hour_profile(hourly_report(spark, data_dir)), label=label
    )


CITY_HOUR_PROFILE_SQL = f"""
SELECT hour, label, sum(avg_count) AS bar_height, count(avg_count) AS n_cameras
FROM {_HOUR_SERIES} GROUP BY ALL
"""


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each camera's busiest hour of the day for cars, people and buses."""
    return dashboard.peak_hours(hourly_report(spark, data_dir))


PEAK_HOURS_SQL = f"""
SELECT camera_id, street, label, first(hour ORDER BY avg_count DESC, hour) AS peak_hour,
       max(avg_count) AS peak_avg, count(*)::INT AS n_hours
FROM {_HOUR_SERIES} WHERE avg_count IS NOT NULL GROUP BY ALL
"""


def dashboard_panels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the CSV reports, then write the map, street and city panels from those files."""
    output = output or new_folder(spark, "dashboard")
    cameras = read_table(spark, data_dir, "cameras", extra_columns=True)
    run_analysis(read_table(spark, data_dir, "results"), cameras, f"{output}/reports")
    return prepare_dashboard(spark, f"{output}/reports", output)


DASHBOARD_PANELS_SQL = f"""
SELECT panel, label, camera_id, hour, nullif(street, '') AS street, latitude, longitude, value
FROM (
    SELECT 'map' AS panel, m.*, street, marker_size AS value
    FROM ({MAP_POINTS_SQL}) m JOIN cameras ON camera_id = id
    UNION ALL BY NAME
    SELECT 'street' AS panel, label, camera_id, hour, street, avg_count AS value FROM {_HOUR_SERIES}
    UNION ALL BY NAME
    SELECT 'city' AS panel, label, hour, bar_height AS value FROM ({CITY_HOUR_PROFILE_SQL}))
"""
